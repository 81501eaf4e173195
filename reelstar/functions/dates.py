"""Calendar attributes that do not depend on the session's locale or time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    lit,
    quarter,
    try_element_at,
    weekofyear,
    year,
)

WeekStart = Literal["monday", "sunday"]

# English day and month names, as stored in the date dimension.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def date_of(timestamp_col: str) -> Column:
    """Return the calendar date of a ``timestamp_ntz`` column."""
    return col(timestamp_col).cast("date")


def year_of(timestamp: Column | str) -> Column:
    """Return the calendar year as a long, the type used for all integers in the warehouse."""
    return year(timestamp).cast("long")


def weekday_number(date: Column | str, week_start: WeekStart = "monday") -> Column:
    """Return the day of the week from 1 to 7, where 1 is ``week_start``."""
    if week_start == "monday":
        return (F.weekday(date) + 1).cast("long")
    if week_start == "sunday":
        return dayofweek(date).cast("long")
    raise ValueError(f"week_start must be 'monday' or 'sunday', not {week_start!r}")


def calendar_attributes(
    date: Column | str, week_start: WeekStart = "monday"
) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name.

    ``week`` is the ISO week and ``year`` the calendar year, so 2016-01-01 is week 53 of 2016.
    Day 1 is always labeled Monday, so with a Sunday week start the names are one day ahead.
    This matches existing warehouses built with that week start.
    """
    weekday = weekday_number(date, week_start)
    month = F.month(date).cast("long")
    return {
        "day": dayofmonth(date).cast("long"),
        "day_of_week": weekday,
        "day_of_week_string": _name_at(WEEKDAY_NAMES, weekday),
        "week": weekofyear(date).cast("long"),
        "month": month,
        "month_string": _name_at(MONTH_NAMES, month),
        "year": year_of(date),
        "quarter": quarter(date).cast("long"),
    }


def _name_at(names: tuple[str, ...], position: Column) -> Column:
    return try_element_at(lit(list(names)), position.cast("int"))
