"""Running totals per key over time."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, when

from reelstar.concurrency import map_concurrently
from reelstar.functions.clock import time_bucket
from reelstar.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys
from reelstar.operators.joins import lookup_join

_TIME_BUCKET_SIZE = timedelta(hours=6)


def with_prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Column],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``<key>_<measure>``: the measure's sum over the key's rows with an earlier ``time_col``.

    Keys, timestamps and measures must be non-null. Each key column costs one shuffle and one
    window. To avoid processing a hot key in a single task, its rows are pre-aggregated by
    timestamp, summed within time buckets, and offset by the totals of earlier buckets, which gives
    the same result.
    """
    detect_hot_keys = partial(find_hot_keys, df, min_rows=hot_key_rows)
    result = df
    for key, hot_keys in zip(
        keys, map_concurrently(df.sparkSession, detect_hot_keys, keys)
    ):
        key_measures = {f"{key}_{name}": value for name, value in measures.items()}
        if hot_keys:
            is_hot = col(key).isin(hot_keys)
            hot_totals = _prior_totals_by_time_bucket(
                df.filter(is_hot), key, time_col, key_measures
            )
            hot_rows = lookup_join(result.filter(is_hot), hot_totals, [key, time_col])
            result = _prior_totals_by_window(
                result.filter(~is_hot), key, time_col, key_measures
            ).unionByName(hot_rows)
        else:
            result = _prior_totals_by_window(result, key, time_col, key_measures)
    return result


def _prior_totals_by_window(
    df: DataFrame, key: str, time_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(time_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_new_timestamp = ~lag(time_col).over(window).eqNullSafe(col(time_col))
    # Only the first row per timestamp excludes all ties from its totals, so forward-fill from it.
    first_row_totals = {
        name: when(is_new_timestamp, _exclusive_running_sum(value, running_window))
        for name, value in measures.items()
    }
    filled_totals = {
        name: last(name, ignorenulls=True).over(running_window) for name in measures
    }
    return df.withColumns(first_row_totals).withColumns(filled_totals)


def _prior_totals_by_time_bucket(
    df: DataFrame, key: str, time_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    bucketed = df.withColumn("_slice", time_bucket(col(time_col), _TIME_BUCKET_SIZE))
    sums = [F.sum(value).alias(name) for name, value in measures.items()]

    bucket_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    subtotals = bucketed.groupBy(key, "_slice", time_col).agg(*sums)
    subtotals = subtotals.withColumns(
        {n: _exclusive_running_sum(col(n), bucket_window) for n in measures}
    )

    key_window = Window.partitionBy(key).orderBy("_slice")
    offsets = [
        _exclusive_running_sum(col(name), key_window).alias(f"_offset_{name}")
        for name in measures
    ]
    bucket_offsets = (
        bucketed.groupBy(key, "_slice").agg(*sums).select(key, "_slice", *offsets)
    )

    totals = [(col(name) + col(f"_offset_{name}")).alias(name) for name in measures]
    return lookup_join(subtotals, bucket_offsets, [key, "_slice"]).select(
        key, time_col, *totals
    )


def _exclusive_running_sum(value: Column, running_window: WindowSpec) -> Column:
    return F.sum(value).over(running_window) - value
