"""DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

# Age bands, genres and occupations are short fixed lists; exceeding this indicates a load error.
MAX_CODE_LIST_ROWS = 10_000


def as_list(columns: str | Sequence[str]) -> list[str]:
    """Convert a column name or a sequence of column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(reduce(and_, [col(column).isNotNull() for column in columns]))


def collect_code_list(codes: DataFrame) -> list[Row]:
    """Collect a code list for building expressions. Raise ``ValueError`` if it is too large."""
    rows = codes.limit(MAX_CODE_LIST_ROWS + 1).collect()
    if len(rows) > MAX_CODE_LIST_ROWS:
        raise ValueError(f"a code list cannot have more than {MAX_CODE_LIST_ROWS} rows")
    return rows
