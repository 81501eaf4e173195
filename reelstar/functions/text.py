"""Text expressions. Text is compared and ordered by code point throughout."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collate,
    collect_set,
    lower,
    regexp_replace,
    size,
    sort_array,
    trim,
    when,
)


def concat_distinct_sorted(column: Column | str, separator: str = ", ") -> Column:
    """Concatenate a group's distinct non-null strings in ascending order; null if it has none."""
    values = sort_array(collect_set(column))
    return when(size(values) > 0, array_join(values, separator))


def normal_form(text: Column | str) -> Column:
    """Normalize text by lowercasing, trimming and collapsing whitespace to single spaces."""
    collapsed = trim(regexp_replace(text, r"[ \t\r\n]+", " "))
    # Under the default collation, ``lower`` depends on the JVM locale.
    return collate(lower(collate(collapsed, "UNICODE")), "UTF8_BINARY")


def parse_release_year(year_col: str) -> Column:
    """Parse a four-digit release year with no leading zero; return null for any other value."""
    return when(
        col(year_col).rlike(r"\A[1-9][0-9]{3}\z"), col(year_col).try_cast("long")
    )
