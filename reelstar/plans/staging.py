"""Staging layer: one typed table per source table, between the CSV files and the star schema."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import StructType

from reelstar.concurrency import map_concurrently
from reelstar.operators.frames import union_all
from reelstar.schemas import RECORD_COLUMNS, SOURCE_TABLES, get_column_names, get_schema
from reelstar.sources.csv_files import TEXT_TABLES, read_csv, read_records
from reelstar.sources.namespace import Snapshot, Transaction
from reelstar.sources.tables import Tables, conform_to_schema


@dataclass(frozen=True)
class StagingArea:
    """Eight staging tables in a namespace, named after the source tables plus a ``suffix``."""

    suffix: str

    def name(self, table: str) -> str:
        """Return the staging table name for a source table."""
        return table + self.suffix

    def destination(self) -> Column:
        """Return an expression that maps each row's ``table_name`` to its staging table name."""
        return concat("table_name", lit(self.suffix))

    def tables(self, snapshot: Snapshot) -> dict[str, DataFrame]:
        """Return the staging tables, keyed by source table name."""
        return {table: snapshot.table(self.name(table)) for table in SOURCE_TABLES}

    def rows(self, snapshot: Snapshot, *leading_columns: str) -> DataFrame:
        """Union all staged rows, selecting ``leading_columns``, ``table_name`` and the record."""
        dfs = [
            df.withColumn("table_name", lit(t))
            for t, df in self.tables(snapshot).items()
        ]
        return union_all(dfs).select(*leading_columns, "table_name", *RECORD_COLUMNS)

    def drop(self, txn: Transaction) -> None:
        """Drop each staging table if it exists."""
        for table in SOURCE_TABLES:
            txn.drop(self.name(table))


# A build drops its staging tables when it ends, whereas staged deliveries accumulate. Each loader
# tracks its own load history, so each has its own tables.
BUILD_STAGING = StagingArea("_staging")
DELIVERY_STAGING = StagingArea("_delivery_staging")
WHOLE_FILE_STAGING = StagingArea("_file_staging")
STREAM_STAGING = StagingArea("_stream_staging")

REJECTED_EXPORT_LINES = "rejected_export_lines"


def stage_csv(txn: Transaction, source_dir: str, skip_bad_rows: bool = False) -> None:
    """Load the eight CSV exports into the build's staging tables.

    Any malformed line fails the load, or with ``skip_bad_rows`` goes to ``rejected_export_lines``.
    """

    def load_tables(tables: tuple[str, ...]) -> None:
        records = read_csv(txn.spark, source_dir, tables)
        if len(tables) == 1:
            txn.append(
                BUILD_STAGING.name(tables[0]),
                records.select(get_column_names(tables[0])),
            )
        else:
            txn.append_routed(
                records, BUILD_STAGING.destination(), _build_schemas(tables)
            )

    BUILD_STAGING.drop(txn)
    txn.drop(REJECTED_EXPORT_LINES)
    if skip_bad_rows:
        _stage_valid_records(txn, source_dir)
    else:
        single_line_tables = [
            (table,) for table in SOURCE_TABLES if table not in TEXT_TABLES
        ]
        map_concurrently(txn.spark, load_tables, [TEXT_TABLES, *single_line_tables])


def stage_frames(txn: Transaction, sources: Tables) -> None:
    """Copy typed sources into the build's staging tables so a resumed build sees the same rows."""

    def copy_table(table: str) -> None:
        txn.replace(BUILD_STAGING.name(table), conform_to_schema(sources[table], table))

    map_concurrently(txn.spark, copy_table, SOURCE_TABLES)


def _stage_valid_records(txn: Transaction, source_dir: str) -> None:
    is_bad = col("reason").isNotNull()
    lineage = {
        name: when(is_bad, col(name)) for name in ("file_name", "line_no", "raw_line")
    }
    records = read_records(txn.spark, source_dir, list(SOURCE_TABLES)).withColumns(
        lineage
    )
    rejected_schema = records.select("table_name", *lineage, "reason").schema
    txn.append_routed(
        records,
        when(is_bad, REJECTED_EXPORT_LINES).otherwise(BUILD_STAGING.destination()),
        _build_schemas(SOURCE_TABLES) | {REJECTED_EXPORT_LINES: rejected_schema},
    )


def _build_schemas(tables: Iterable[str]) -> dict[str, StructType]:
    return {BUILD_STAGING.name(table): get_schema(table) for table in tables}
