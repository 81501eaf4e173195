"""Find all pairs of 64-bit fingerprints within a Hamming distance using multi-index hashing.

Fingerprints within the distance threshold must be within a smaller radius in at least one segment
(Norouzi, Punjani and Fleet, 2012). Each fingerprint is indexed by its segment values, the Hamming
ball around each value is probed for candidates, and candidates are verified against the full
distance. Buckets are keyed by a bit ``mask`` and the ``value`` of the masked bits.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    explode,
    lit,
    map_from_arrays,
)

from reelstar.operators.frames import union_all
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

# Two tables of 2^32 buckets hold about a dozen fingerprints per bucket at 50 billion documents.
SEGMENTS = 2
MAX_BUCKET_SIZE = 256

_BUCKET_KEYS = ["mask", "value"]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = SEGMENTS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return pairs ``a``, ``b`` of the distinct longs in ``fingerprint`` within ``max_distance``.

    Every matching pair appears at least once. Buckets larger than ``max_bucket_size`` are split on
    their remaining bits before comparison, so no pair is missed and no probe is compared with more
    than ``max_bucket_size`` fingerprints.
    """
    a, b, mask = col("a"), col("b"), col("mask")
    probe_masks = _hamming_ball_masks(max_distance, num_segments)
    masks = sorted({segment_mask for segment_mask, _ in probe_masks})
    index = fingerprints.select(
        col("fingerprint").alias("b"), _explode_patterns(masks).alias("mask")
    )
    index = index.withColumn("value", b.bitwiseAND(mask))
    mask_pair = explode(array(*map(_to_long_array, probe_masks)))
    probes = (
        fingerprints.select(col("fingerprint").alias("a"), mask_pair.alias("ball"))
        .withColumn("mask", col("ball")[0])
        .select(
            "a", "mask", a.bitwiseAND(mask).bitwiseXOR(col("ball")[1]).alias("value")
        )
        # Matches are symmetric, so probe only from the side with the greater segment value.
        .filter(col("value") <= a.bitwiseAND(mask))
    )
    is_greater = (a.bitwiseAND(mask) != col("value")) | (a > b)
    is_match = is_greater & (bit_count(a.bitwiseXOR(b)) <= max_distance)

    pair_dfs = []
    while True:
        is_splittable = bit_count(bitwise_not(mask)) > max_distance
        sizes = index.filter(is_splittable).groupBy(_BUCKET_KEYS).count()
        oversized = materialize(
            sizes.filter(col("count") > max_bucket_size).select(_BUCKET_KEYS)
        )
        if oversized.isEmpty():
            pair_dfs.append(lookup_join(probes, index, _BUCKET_KEYS, where=is_match))
            return union_all(pair_dfs).select("a", "b")
        small_buckets = lookup_join(index, oversized, _BUCKET_KEYS, "anti")
        pair_dfs.append(
            lookup_join(probes, small_buckets, _BUCKET_KEYS, where=is_match)
        )
        # Pigeonhole principle: a matching pair agrees on at least one of max_distance + 1 submasks.
        submasks = {parent: _split_mask(~parent, max_distance + 1) for parent in masks}
        index = _split_buckets(
            lookup_join(index, oversized, _BUCKET_KEYS, "semi"), "b", submasks
        )
        probes = _split_buckets(
            lookup_join(probes, oversized, _BUCKET_KEYS, "semi"), "a", submasks
        )
        masks = sorted(
            {parent | submask for parent in masks for submask in submasks[parent]}
        )


def _hamming_ball_masks(max_distance: int, num_segments: int) -> list[tuple[int, int]]:
    """Return all (segment mask, flip mask) pairs within each segment's search radius.

    If every segment exceeded its radius, the total distance would exceed ``max_distance``.
    """
    radius, remainder = divmod(max_distance, num_segments)
    return [
        (mask, sum(flipped_bits))
        for segment_idx, mask in enumerate(_split_mask(-1, num_segments))
        for num_flips in range(radius + (segment_idx <= remainder))
        for flipped_bits in combinations(_single_bit_masks(mask), num_flips)
    ]


def _split_buckets(
    entries: DataFrame, fingerprint_col: str, submasks: dict[int, list[int]]
) -> DataFrame:
    """Assign each entry to one sub-bucket per submask of the bits outside its current mask."""
    submask_map = map_from_arrays(
        _to_long_array(list(submasks)), array(*map(_to_long_array, submasks.values()))
    )
    submask = col("piece")
    sub_buckets = entries.withColumn("piece", explode(submask_map[col("mask")])).select(
        fingerprint_col,
        col("mask").bitwiseOR(submask).alias("mask"),
        col("value").bitwiseOR(col(fingerprint_col).bitwiseAND(submask)).alias("value"),
    )
    return materialize(sub_buckets)


def _single_bit_masks(mask: int) -> list[int]:
    return [1 << pos for pos in range(64) if mask >> pos & 1]


def _split_mask(mask: int, count: int) -> list[int]:
    """Split the set bits of ``mask`` into ``count`` submasks of roughly equal size."""
    bits = _single_bit_masks(mask)
    return [
        sum(bits[len(bits) * n // count : len(bits) * (n + 1) // count])
        for n in range(count)
    ]


def _to_long_array(patterns: list[int] | tuple[int, ...]) -> Column:
    """Convert unsigned bit patterns to a Spark array of signed longs."""
    return lit([bits - (bits >> 63 << 64) for bits in patterns]).cast("array<long>")


def _explode_patterns(patterns: list[int]) -> Column:
    return explode(_to_long_array(patterns))
