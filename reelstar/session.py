"""Spark session setup and recommended job configuration."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Adaptive query execution (AQE) picks broadcast joins from runtime statistics and splits
    # skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A shuffle with many partitions reports only its average block size, which hides skew, unless
    # large block sizes are recorded accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # No stream drops late rows, so state is unbounded and belongs on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "reelstar", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether the session's settings let AQE detect and split skewed join partitions."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(spark.conf.get(flag).lower() != "true" for flag in required_flags):
        return False
    exact_stats_limit = int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    reports_large_blocks = (
        float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "0")) > 0
    )
    return reports_large_blocks or get_shuffle_partitions(spark) <= exact_stats_limit
