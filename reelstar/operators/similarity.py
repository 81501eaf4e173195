"""Set similarity join using locality-sensitive hashing (LSH) with exact candidate verification."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from reelstar.operators.cooccurrence import pair_counts, with_item_counts
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

# Members per LSH band. They are distinct, so one frequent member cannot create a hot bucket alone.
_BAND_WIDTH = 4

_MEMBERS_PER_CHUNK = 10_000


def find_similar_sets(
    memberships: DataFrame,
    set_id_col: str,
    member_col: str,
    min_similarity: Fraction,
    min_size: int,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``min_similarity``.

    Returns ``item_a``, ``item_b``, ``common`` and ``similarity``, with ``item_a < item_b``.
    ``memberships`` must contain distinct non-null rows; sets smaller than ``min_size`` are ignored.
    All returned values are exact. The false negative probability is at most ``miss_rate`` at the
    threshold and drops sharply above it.
    """
    eligible_sets = (
        memberships.groupBy(set_id_col).count().filter(col("count") >= min_size)
    )
    # Co-locate each chunk of a set so its minimum hashes can be aggregated before the shuffle.
    chunk_id = pmod(xxhash64(member_col), ceil(col("count") / _MEMBERS_PER_CHUNK))
    chunks = lookup_join(memberships, eligible_sets, set_id_col).repartition(
        set_id_col, chunk_id
    )
    sets = materialize(
        chunks.sortWithinPartitions(set_id_col).select(set_id_col, member_col)
    )

    buckets = _compute_lsh_buckets(
        sets,
        set_id_col,
        member_col,
        compute_num_bands(min_similarity, min_size, miss_rate),
    )
    shared_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    buckets = materialize(lookup_join(buckets, shared_buckets, "bucket", "semi"))
    candidates = with_item_counts(
        pair_counts(buckets, "bucket", set_id_col, 1), sets, set_id_col
    )

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return (
            numerator * min_similarity.denominator
            >= denominator * min_similarity.numerator
        )

    size_cols = ["count_a", "count_b"]
    candidates = candidates.filter(
        meets_threshold(least(*size_cols), greatest(*size_cols))
    )
    members_a = lookup_join(candidates, sets.toDF("item_a", member_col), "item_a")
    common_members = lookup_join(
        members_a, sets.toDF("item_b", member_col), ["item_b", member_col], "semi"
    )
    union_size = col("count_a") + col("count_b") - col("common")
    return (
        common_members.groupBy("item_a", "item_b", *size_cols)
        .agg(count("*").alias("common"))
        .filter(meets_threshold(col("common"), union_size))
        .select(
            "item_a",
            "item_b",
            "common",
            (col("common") / union_size).alias("similarity"),
        )
    )


def compute_num_bands(min_similarity: Fraction, min_size: int, miss_rate: float) -> int:
    """Return the band count that limits false negatives at the threshold to ``miss_rate``.

    A band matches if every member it samples from the union is in the intersection. Small unions
    are the worst case because sampling is without replacement.
    """
    union_size = 2 * min_size / (1 + min_similarity)
    intersection_size = union_size * min_similarity
    if intersection_size < _BAND_WIDTH:
        raise ValueError(
            f"similar sets must have at least {_BAND_WIDTH} members in common"
        )
    match_prob = math.prod(
        (intersection_size - i) / (union_size - i) for i in range(_BAND_WIDTH)
    )
    return (
        1
        if match_prob == 1
        else math.ceil(math.log(miss_rate) / math.log(1 - match_prob))
    )


def _compute_lsh_buckets(
    sets: DataFrame, set_id_col: str, member_col: str, num_bands: int
) -> DataFrame:
    """Compute LSH buckets using one-permutation MinHash (Li, Owen and Zhang, 2012).

    Each band uses an independent hash to assign members to bins, and its bucket is derived from
    the minimum of each bin. Minima merge across tasks, so no task has to collect a whole set.
    """
    hashed = sets.withColumn("band", explode(lit(list(range(num_bands))))).withColumn(
        "hash", xxhash64("band", member_col)
    )
    bin_id = pmod("hash", _BAND_WIDTH)
    min_hashes = [F.min(when(bin_id == i, col("hash"))) for i in range(_BAND_WIDTH)]
    return (
        hashed.groupBy(set_id_col, "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
