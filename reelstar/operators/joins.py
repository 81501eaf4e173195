"""Join operators that handle skewed join keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    isnull,
    lit,
    octet_length,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from reelstar.functions.clock import time_bucket
from reelstar.operators.frames import as_list, filter_not_null
from reelstar.operators.hot_keys import SALT, salt_hot_keys
from reelstar.session import can_split_skewed_joins
from reelstar.sources.scratch import materialize

# Code lists up to this size are inlined as literals; longer lists are joined.
MAX_INLINE_CODES = 200

# Approximate in-memory size limit for broadcasting a lookup's most frequently referenced rows.
POPULAR_BYTES = 64 << 20

USES = "_uses"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` without sending all rows of a hot key to one task.

    No join hint is used. Spark broadcasts the lookup if its measured size is under the session's
    threshold; otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed
    partitions across tasks. AQE only does so when both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning, which rules out the most common case: an
    aggregate joined back to its source rows. Joining on a copy of the key that is opaque to the
    optimizer, then dropping that copy, meets both conditions anywhere in a query plan. If the
    session cannot split skewed joins, hot keys are detected in an extra pass over ``rows`` and
    salted.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. With ``null_safe``, null keys match each
    other. ``where`` is an additional join condition on the non-key columns of both sides. The
    columns of ``rows`` keep their order and are followed by those of ``lookup``.
    """
    keys = as_list(on)
    if not null_safe:
        # The optimizer cannot infer and push down these null filters through the copied keys.
        lookup = filter_not_null(lookup, *keys)
        rows = filter_not_null(rows, *keys) if how in ("inner", "semi") else rows
    if not can_split_skewed_joins(rows.sparkSession):
        rows, lookup = salt_hot_keys(rows, lookup, keys)
        keys.append(SALT)
    left_keys = {f"_row_key_{i}": greatest(key, key) for i, key in enumerate(keys)}
    right_keys = {f"_lookup_key_{i}": greatest(key, key) for i, key in enumerate(keys)}
    conditions = [
        col(a).eqNullSafe(col(b)) if null_safe else col(a) == col(b)
        for a, b in zip(left_keys, right_keys)
    ]
    if where is not None:
        conditions.append(where)
    joined = rows.withColumns(left_keys).join(
        lookup.withColumns(right_keys).drop(*keys), conditions, how
    )
    return joined.drop(*left_keys, *right_keys, SALT)


def popular_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner", uses: str = USES
) -> DataFrame:
    """Run an ``inner`` or ``left`` lookup join, broadcasting hot keys to avoid shuffling them.

    ``lookup`` must be materialized. Its ``uses`` column holds each key's reference count, which
    must be non-null and the same on all rows of a key. The most referenced keys are broadcast, up
    to ``POPULAR_BYTES``. If any keys remain, ``rows`` is read again and shuffled for those only.
    """
    sizes = lookup.groupBy(uses).agg(F.sum(_estimate_row_bytes(lookup)).alias("_bytes"))
    sizes = sizes.withColumn("_bytes", F.sum("_bytes").over(Window.orderBy(desc(uses))))
    (cutoff,) = sizes.filter(col("_bytes") > POPULAR_BYTES).agg(F.max(uses)).first()
    columns = [*rows.columns, *lookup.drop(on, USES).columns]
    if cutoff is None:
        return rows.join(broadcast(lookup), on, how).select(columns)
    hot_lookup = lookup.filter(col(uses) > cutoff)
    cold_lookup = lookup.filter(col(uses) <= cutoff)
    # Null keys never match, so handle them in the broadcast join to avoid shuffling them.
    hot_joined = rows.join(
        broadcast(hot_lookup.withColumn("_popular", lit(True))), on, how
    )
    hot_joined = hot_joined.filter(col("_popular") | isnull(on)).drop("_popular")
    cold_rows = filter_not_null(rows, on).join(
        broadcast(hot_lookup.select(on)), on, "anti"
    )
    return hot_joined.unionByName(lookup_join(cold_rows, cold_lookup, on, how)).select(
        columns
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Scan ``lookup`` and add a broadcast hint if its estimated size fits in ``POPULAR_BYTES``.

    Spark estimates a filtered table from its full file sizes, and shuffles the other side before
    runtime statistics are available. A lookup over the limit is returned without a hint.
    """
    (size_bytes,) = lookup.agg(F.sum(_estimate_row_bytes(lookup))).first()
    return broadcast(lookup) if (size_bytes or 0) <= POPULAR_BYTES else lookup


def count_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count of each non-null key in the ``USES`` column."""
    return filter_not_null(rows, key).groupBy(key).agg(count("*").alias(USES))


def materialize_referenced_lookup(
    lookup: DataFrame, rows: DataFrame, key: str
) -> DataFrame:
    """Materialize the lookup rows referenced by ``rows``, with counts for ``popular_join``."""
    return materialize(lookup_join(lookup, count_by_key(rows, key), key))


def decode(rows: DataFrame, codes: DataFrame, on: str) -> DataFrame:
    """Inner-join ``rows`` to a code list, such as genres or occupations.

    A short list is inlined as a filter and an array lookup. Spark estimates a join's size as the
    product of its input sizes, so joining even a tiny list would make the result look too large to
    broadcast.
    """
    code_rows = codes.limit(MAX_INLINE_CODES + 1).collect()
    ids = [code[on] for code in code_rows]
    if not 0 < len(ids) <= MAX_INLINE_CODES or len(set(ids)) < len(ids):
        return lookup_join(rows, codes, on)

    def to_array_literal(column: str) -> Column:
        values = lit([code[column] for code in code_rows])
        return values.cast(ArrayType(codes.schema[column].dataType))

    index = array_position(to_array_literal(on), col(on)).cast("int") - 1
    labels = {
        column: get(to_array_literal(column), index)
        for column in codes.columns
        if column != on
    }
    return rows.filter(col(on).isin(ids)).withColumns(labels)


def interval_join(
    rows: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    how: str = "left",
    bucket_size: timedelta = timedelta(days=90),
) -> DataFrame:
    """Join each row to the intervals with the same key where ``start <= at < end``.

    Both interval bounds must be non-null. Each interval is exploded into the time buckets of
    ``bucket_size`` that it overlaps, and the bucket is added to the join key, so a row is compared
    only with nearby intervals rather than the key's full history.
    """
    buckets = sequence(
        time_bucket(col(start), bucket_size), time_bucket(col(end), bucket_size)
    )
    return lookup_join(
        rows.withColumn("_period", time_bucket(col(at), bucket_size)),
        intervals.withColumn("_period", explode(buckets)),
        [key, "_period"],
        how,
        where=(col(start) <= col(at)) & (col(at) < col(end)),
    ).drop("_period")


def _estimate_row_bytes(lookup: DataFrame) -> Column:
    string_bytes = [
        octet_length(name) for name, dtype in lookup.dtypes if dtype == "string"
    ]
    array_bytes = [
        16 + 8 * array_size(name)
        for name, dtype in lookup.dtypes
        if dtype[:6] == "array<"
    ]
    return sum(
        map(zeroifnull, string_bytes + array_bytes), lit(32 + 8 * len(lookup.columns))
    )
