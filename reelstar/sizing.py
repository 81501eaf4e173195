"""Partition sizing, so that larger inputs increase the task count rather than memory per task.

By default Spark gives a task 128 MB of file input or 64 MB of shuffle data, and only splits skewed
join partitions above 256 MB. These are compressed sizes: for narrow rows such as ratings, that much
data takes gigabytes of memory to sort and aggregate.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelstar.session import get_shuffle_partitions
from reelstar.sources.scratch import materialize

ROWS_PER_TASK = 250_000

# An input that needs at most this many tasks is safe even if a single task processes all of it.
_FEW_TASKS = 4

# More shuffle partitions can hide skew from AQE, so only the session's own config may exceed this.
_MAX_PARTITIONS = 2000

_MAX_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}

# Streams enter the context from separate threads, so the last one to exit restores the settings.
_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def repartition_for_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition ``df`` by a non-skewed key into enough partitions for ``row_count`` rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(row_count / ROWS_PER_TASK), parallelism), key)


@contextmanager
def tasks_sized_for(input_df: DataFrame) -> Iterator[bool]:
    """Limit partition sizes for actions in this context if their main input is large.

    Yields whether ``input_df`` is large. This triggers a count, so pass a materialized table. The
    limits apply to the whole session until the context exits; smaller configured sizes are kept.
    """
    spark = input_df.sparkSession
    num_tasks = math.ceil(input_df.count() / ROWS_PER_TASK)
    if num_tasks <= _FEW_TASKS:
        yield False
        return
    with _lock:
        partition_conf = _get_partition_config_key(spark)
        current_settings = {
            name: spark.conf.get(name, None) for name in [*_MAX_BYTES, partition_conf]
        }
        for name, limit in _MAX_BYTES.items():
            spark.conf.set(
                name, min(limit, _parse_byte_size(current_settings[name] or str(limit)))
            )
        spark.conf.set(
            partition_conf,
            max(min(num_tasks, _MAX_PARTITIONS), get_shuffle_partitions(spark)),
        )
        _original_settings.setdefault(spark, current_settings)
        _active_contexts[spark] += 1
    try:
        yield True
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _restore_settings(spark, _original_settings.pop(spark))


def materialize_if_large(result_df: DataFrame, input_df: DataFrame) -> DataFrame:
    """Materialize ``result_df`` in small tasks if ``input_df`` is large; otherwise keep it lazy."""
    with tasks_sized_for(input_df) as is_large:
        return materialize(result_df) if is_large else result_df


def _get_partition_config_key(spark: SparkSession) -> str:
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(flag).lower() == "true" for flag in required_flags):
        return "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return "spark.sql.shuffle.partitions"


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
