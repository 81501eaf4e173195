"""Detect the first occurrence of each key in a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def track_arrivals(
    stream: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key in a micro-batch with an ``is_new`` flag and ``aggregates`` (in update mode).

    ``dropDuplicates`` would shuffle every copy of a heavily duplicated row to one task, whereas an
    aggregation combines them map-side first. In a stream, ``current_timestamp`` is the micro-batch
    timestamp, even on replay, so a key is new if and only if its earliest and latest arrival
    timestamps are equal.
    """
    is_new = (F.min("_arrived_at") == F.max("_arrived_at")).alias("is_new")
    timestamped_df = stream.withColumn("_arrived_at", current_timestamp())
    return timestamped_df.groupBy(*key_cols).agg(is_new, *aggregates)
