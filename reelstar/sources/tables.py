"""Readers for Parquet input tables at ``<data_dir>/<table>.parquet`` (a file or a directory)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, raise_error, when

from reelstar.schemas import SOURCE_TABLES, get_schema
from reelstar.sources.locations import Location

Tables = Mapping[str, DataFrame]

# Default micro-batch size limit when processing a backlog, in bytes per cluster core.
_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(get_schema(table)).parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all eight source tables, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in SOURCE_TABLES}


def stream_table(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = f"{data_dir}/{table}.parquet"
    if Location(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = f"{data_dir}/{{{table}.parquet}}"
    if bytes_per_batch is None:
        bytes_per_batch = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(get_schema(table))
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` to a source table's schema. Strings over the length limit raise on evaluation."""
    columns = []
    for field in SOURCE_TABLES[table]:
        value = col(field.name).cast(field.type)
        if field.max_length:
            message = (
                f"{table}.{field.name} allows at most {field.max_length} characters"
            )
            too_long = length(value) > field.max_length
            value = when(too_long, raise_error(message)).otherwise(value)
        columns.append(value.alias(field.name))
    return df.select(columns)
