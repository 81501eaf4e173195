"""Helpers for building small tables and for comparing Spark results with SQL run by DuckDB."""

import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelstar.schemas import DELIVERY_TABLES, SOURCE_TABLES, get_schema

ALL_TABLES = [*SOURCE_TABLES, *DELIVERY_TABLES]

# Maps DuckDB result types to Spark SQL type names.
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}

at = datetime.fromisoformat


def get_sample_dir(scale: str) -> str:
    """Return the directory of the shared sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_table_df(
    spark: SparkSession, table: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from rows using an input table's declared schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), get_schema(table))


def add_file(
    data_dir: Path | str, table: str, rows: Sequence[tuple] | pa.Table
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else _to_arrow_table(table, rows)
    pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in ALL_TABLES:
        add_file(data_dir, table, rows.get(table, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view on each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls last. Compare floats last so rounding error cannot misalign rows."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (1, 0) if isinstance(value, float | None) else (0, value) for value in row
        ]
        return exact_keys, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return in_order(df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan from ``explain``; the final plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, tolerating float differences caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``df`` matches the query's schema and rows, and its row order if ``ordered``."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_dtypes = [
            (n, SPARK_TYPES[str(t)]) for n, t in zip(relation.columns, relation.types)
        ]
        expected_rows = relation.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    normalize = list if ordered else in_order
    assert_same_rows(normalize(map(tuple, df.collect())), normalize(expected_rows))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _to_arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(get_schema(table))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
