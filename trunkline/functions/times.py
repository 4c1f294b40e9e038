"""Time arithmetic on ``timestamp_ntz`` values that represent UTC.

A plain cast between ``timestamp_ntz`` and ``timestamp`` uses the session time zone and shifts values
near DST transitions. These functions are independent of that zone. Intervals are in microseconds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    dayofyear,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_timestamp_ltz,
    to_timestamp_ntz,
    unix_micros,
    unix_millis,
    weekday,
    year,
)

LOCAL_ZONE = "America/Chicago"

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# For timestamp input, the to_timestamp functions ignore the supplied pattern and change the
# type without shifting the value.
_UNUSED_PATTERN = "yyyy"


def as_instant(utc_ts: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type required for watermarks."""
    return to_timestamp_ltz(utc_ts, lit(_UNUSED_PATTERN))


def as_utc(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return to_timestamp_ntz(instant, lit(_UNUSED_PATTERN))


def epoch_micros(utc_ts: Column | str) -> Column:
    return unix_micros(as_instant(utc_ts))


def epoch_millis(utc_ts: Column | str) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return unix_millis(as_instant(utc_ts))


def from_epoch_micros(micros: Column | str) -> Column:
    return as_utc(timestamp_micros(micros))


def floor_micros(utc_ts: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its interval, in epoch microseconds."""
    micros = epoch_micros(utc_ts)
    return micros - pmod(micros, lit(interval_micros))


def floor_time(utc_ts: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its interval."""
    return from_epoch_micros(floor_micros(utc_ts, interval_micros))


def period_number(utc_ts: Column | str, interval_micros: int) -> Column:
    """Return the number of complete intervals between the Unix epoch and the timestamp."""
    return call_function(
        "div", floor_micros(utc_ts, interval_micros), lit(interval_micros)
    )


def elapsed_millis(start_col: str, *end_cols: str) -> Column:
    """Return milliseconds from ``start_col`` to the first non-null of ``end_cols``, or 0 if either is null."""
    return coalesce(epoch_millis(coalesce(*end_cols)) - epoch_millis(start_col), lit(0))


def local_time(utc_ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return as_utc(from_utc_timestamp(as_instant(utc_ts), zone))


def local_date(utc_ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date in ``zone``."""
    return local_time(utc_ts, zone).cast("date")


def is_weekend(utc_ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday in ``zone``."""
    return weekday(local_date(utc_ts, zone)) >= 5


def quarter_of_day(timestamp: Column | str, first: int = 1) -> Column:
    """Return the 15-minute bucket index within the day, where 00:00:00 to 00:14:59 is ``first``."""
    micros_since_midnight = pmod(epoch_micros(timestamp), lit(DAY))
    return (micros_since_midnight / QUARTER_HOUR).cast("int") + first


def date_key(date_col: Column | str) -> Column:
    """Build the date dimension's natural key: year and unpadded day of year, such as ``2024-9``."""
    return concat(
        year(date_col).cast("string"), lit("-"), dayofyear(date_col).cast("string")
    )
