"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and
shift values that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    hour,
    lit,
    minute,
    second,
    substr,
    unix_date,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)
_EPOCH_DAY = "1970-01-01 "


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would interpret a datetime as local time."""
    return lit(value and value.isoformat(" ")).cast("timestamp_ntz")


def timestamp_ntz_from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return timestamp_ntz_literal(_EPOCH) + lit(timedelta(microseconds=1)) * micros


def is_before(timestamp_col: str, cutoff: datetime) -> Column:
    """Return whether the timestamp is before ``cutoff``; a null timestamp gives false, not null."""
    return col(timestamp_col).isNotNull() & (
        col(timestamp_col) < timestamp_ntz_literal(cutoff)
    )


def micros_of_day(timestamp: Column) -> Column:
    """Return the time of day as microseconds since midnight, a cheap grouping and join key."""
    since_midnight = timestamp - timestamp.cast("date").cast("timestamp_ntz")
    return (since_midnight * MICROS_PER_SECOND).cast("long")


def parse_time_of_day(text: Column | str) -> Column:
    """Parse the time dimension's ``time`` string into microseconds since midnight."""
    return micros_of_day(concat(lit(_EPOCH_DAY), text).cast("timestamp_ntz"))


def time_attributes(micros: Column) -> dict[str, Column]:
    """Derive time dimension attributes, keyed by column name, from microseconds since midnight.

    ``time`` is formatted as ``HH:mm:ss``, plus any fractional seconds without trailing zeros.
    """
    timestamp = timestamp_ntz_from_micros(micros)
    return {
        "time": substr(timestamp.cast("string"), lit(len(_EPOCH_DAY) + 1)),
        "hour": hour(timestamp).cast("long"),
        "minute": minute(timestamp).cast("long"),
        "second": second(timestamp).cast("long"),
        "ampm": am_pm(timestamp),
    }


def am_pm(timestamp: Column | str) -> Column:
    """Return ``AM`` before noon and ``PM`` otherwise, including for null timestamps."""
    return when(hour(timestamp) < 12, "AM").otherwise("PM")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``timestamp``."""
    width_seconds = width // timedelta(seconds=1)
    if width_seconds < 1 or width % timedelta(seconds=1):
        raise ValueError(f"a slot must last a whole number of seconds, not {width}")
    date = timestamp.cast("date")
    second_of_day = (timestamp - date.cast("timestamp_ntz")).cast("long")
    return floor(
        (unix_date(date).cast("long") * 86_400 + second_of_day) / width_seconds
    )
