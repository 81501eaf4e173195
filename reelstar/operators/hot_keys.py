"""Hot key detection and salting for skewed joins.

A hot key has too many rows for one task. The number of hot keys is capped at the number of shuffle
partitions, so any key excluded by the cap has no more rows than an average partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelstar.operators.frames import filter_not_null
from reelstar.session import get_shuffle_partitions
from reelstar.sources.scratch import materialize

# One task sorts this many rows in well under a second, so smaller keys are never worth splitting.
HOT_KEY_ROWS = 100_000

SALT = "_salt"


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the most frequent non-null keys with more than ``min_rows`` rows."""
    return [
        row[key]
        for row in _find_hot_keys(filter_not_null(rows, key), key, min_rows).collect()
    ]


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` join column to both sides to spread the hot keys of ``rows`` across tasks.

    A hot key's rows are distributed over several salt values, and its lookup rows are replicated
    for each. The salt is derived from the partition ID, so it spreads duplicate rows and is stable
    across task retries.
    """
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    rows, lookup = rows.withColumn("_hash", key_hash), lookup.withColumn(
        "_hash", key_hash
    )
    hot_keys = broadcast(materialize(_find_hot_keys(rows, "_hash", HOT_KEY_ROWS)))
    required_salts = ceil(coalesce("_rows", lit(1)) / HOT_KEY_ROWS)
    num_salts = least(required_salts, lit(get_shuffle_partitions(rows.sparkSession)))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, "_hash", "left")
            .withColumn(SALT, salt)
            .drop("_hash", "_rows")
        )

    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return add_salt(rows, spark_partition_id() % num_salts), add_salt(
        lookup, exploded_salts
    )


def _find_hot_keys(rows: DataFrame, key: str, min_rows: int) -> DataFrame:
    counts = (
        rows.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > min_rows)
    )
    return counts.orderBy(desc("_rows"), key).limit(
        get_shuffle_partitions(rows.sparkSession)
    )
