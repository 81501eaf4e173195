"""Rating measures, stored as additive counts and sums so partial aggregates merge exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    try_divide,
    when,
)

# The lowest rating that counts as a recommendation, and the bounds of the rating scale.
MIN_RECOMMEND_RATING = 4
MIN_STARS = 1
MAX_STARS = 5

# Row count, non-null rating count, and sum of ratings.
TOTAL_COLUMNS = ("rating_rows", "rating_count", "rating_sum")

_EXACT_SUM_TYPE = "decimal(38, 0)"


def is_recommended(rating_col: str = "rating") -> Column:
    """Return whether the rating counts as a recommendation, or null for a null rating."""
    return col(rating_col) >= MIN_RECOMMEND_RATING


def recommends_flag(rating_col: str = "rating") -> Column:
    """Return ``Yes`` for a recommendation and ``No`` otherwise, including for null ratings."""
    return when(is_recommended(rating_col), "Yes").otherwise("No")


def clamp_rating(rating_col: str) -> Column:
    """Clamp the rating to the range ``[MIN_STARS, MAX_STARS]``."""
    return least(greatest(rating_col, lit(MIN_STARS)), lit(MAX_STARS))


def row_totals(rating_col: str = "rating") -> dict[str, Column]:
    """Return a single ratings row's contribution to each of ``TOTAL_COLUMNS``."""
    return {
        "rating_rows": lit(1).cast("long"),
        "rating_count": col(rating_col).isNotNull().cast("long"),
        "rating_sum": coalesce(rating_col, lit(0)),
    }


def rating_totals(rating_col: str = "rating") -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from ratings rows."""
    return [F.sum(expr).alias(name) for name, expr in row_totals(rating_col).items()]


def exact_totals(rating_col: str = "rating") -> list[Column]:
    """Return ``rating_totals`` with a decimal sum, so 64-bit ratings cannot overflow it."""
    row_exprs = row_totals(rating_col)
    row_exprs["rating_sum"] = row_exprs["rating_sum"].cast(_EXACT_SUM_TYPE)
    return [F.sum(expr).alias(name) for name, expr in row_exprs.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def mean_rating(total: str = "rating_sum", count: str = "rating_count") -> Column:
    """Compute the unrounded mean from a sum and a count; null when the count is zero."""
    return try_divide(total, count)


def rounded_mean(total: str = "rating_sum", count: str = "rating_count") -> Column:
    """Round the exact mean to two decimal places, half away from zero; null when the count is zero.

    Uses integer arithmetic because a double can fall just below a rounding tie, as 41 / 40 does.
    """
    exact_sum = col(total).cast(_EXACT_SUM_TYPE)
    divisor = nullif(col(count), lit(0))
    quotient = call_function("div", exact_sum, divisor)
    remainder = F.abs(exact_sum % divisor).cast("long")
    hundredths = call_function("div", 200 * remainder + divisor, 2 * divisor)
    signed_hundredths = when(exact_sum < 0, -hundredths).otherwise(hundredths)
    return (quotient.cast(_EXACT_SUM_TYPE) * 100 + signed_hundredths).cast(
        "double"
    ) / 100
