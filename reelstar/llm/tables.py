"""Read corpus tables from ``<data_dir>/<table>.parquet`` and define the held-out split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

HELD_OUT_FOLD = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold excluded from training. Null ids are held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(fold == HELD_OUT_FOLD, lit(True))
