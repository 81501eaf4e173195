"""Top-N selection per group, applied before the shuffle so that no task holds a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from reelstar.operators.frames import as_list


def top_n_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based ``position``.

    Spark pushes a limit on ``row_number`` into every task before the shuffle (for limits of up
    to 1,000), so each task shuffles at most ``n`` rows even for a skewed group.
    """
    position = row_number().over(
        Window.partitionBy(as_list(group_by)).orderBy(*order_by)
    )
    return (
        df.withColumn("position", position)
        .filter(col("position") <= n)
        .withColumn("position", col("position").cast("long"))
    )


def last_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the largest ``order_by`` values."""
    return _select_row_per_key(df, as_list(key), order_by, max_by)


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order_by`` values."""
    return _select_row_per_key(df, as_list(key), order_by, min_by)


def _select_row_per_key(
    df: DataFrame, keys: list[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_struct = struct(*[column for column in df.columns if column not in keys])
    deduplicated = df.groupBy(keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)
