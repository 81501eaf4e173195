"""Gap-free surrogate key generation without a single-partition sort.

Rows are partitioned into ordered buckets and numbered within each. Only the bucket row counts are
moved to a single partition, where a running total converts them to offsets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

# ``monotonically_increasing_id`` stores a row's position in its partition in this many low bits.
_POSITION_BITS = 33


def dense_keys(
    df: DataFrame,
    order_by: str,
    key: str,
    *,
    bucket: Column | None = None,
    after: int = 0,
) -> DataFrame:
    """Prepend a sequential ``key`` column, starting at ``after + 1``, by ascending ``order_by``.

    ``order_by`` must be unique; nulls sort last. To save a pass, set ``bucket`` to a
    low-cardinality expression that is non-decreasing in ``order_by``, such as the year of a date.
    Otherwise the rows are range-partitioned into equal-sized buckets by sampling.
    """
    order = asc_nulls_last(order_by)
    if bucket is None:
        bucketed = _range_partition(df, order)
    else:
        position = row_number().over(Window.partitionBy("_bucket").orderBy(order))
        bucketed = df.withColumn("_bucket", bucket).withColumn("_position", position)

    running_count = F.sum("count").over(Window.orderBy(asc_nulls_last("_bucket")))
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select(
            col("_bucket").alias("_offset_of"),
            (running_count - col("count")).alias("_offset"),
        )
    )
    # Safe to broadcast: one row per shuffle partition or ``bucket`` value, at any table size.
    joined = bucketed.join(
        broadcast(offsets), col("_bucket").eqNullSafe(col("_offset_of"))
    )
    surrogate_key = col("_offset") + col("_position") + after
    return joined.select(surrogate_key.alias(key), *df.columns)


def get_max_surrogate_key(dimension: DataFrame, key: str) -> int:
    """Return the highest assigned surrogate key, or zero for an empty dimension."""
    return dimension.agg(F.max(key)).first()[0] or 0


def assign_surrogate_keys(
    dimension: DataFrame,
    members: DataFrame,
    natural_key: str,
    key: str,
    *,
    bucket: Column | None = None,
) -> DataFrame:
    """Return the ``members`` not in ``dimension`` (null-safe), with the next surrogate keys."""
    existing_keys = dimension.select(natural_key)
    new_members = lookup_join(
        members, existing_keys, natural_key, "anti", null_safe=True
    )
    return dense_keys(
        new_members,
        natural_key,
        key,
        bucket=bucket,
        after=get_max_surrogate_key(dimension, key),
    )


def _range_partition(df: DataFrame, order: Column) -> DataFrame:
    """Range-partition ``df`` and number the rows within each partition.

    The result is materialized because range bounds are resampled on every evaluation.
    """
    position = monotonically_increasing_id() % (1 << _POSITION_BITS) + 1
    sorted_df = df.repartitionByRange(order).sortWithinPartitions(order)
    return materialize(
        sorted_df.withColumns({"_bucket": spark_partition_id(), "_position": position})
    )
