"""Date, time and service calendar expressions. All timestamps are TIMESTAMP_NTZ in UTC."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros

HOUR_SECONDS = 3600

# Vehicles operate from 06:00 until 01:00 of the next day.
SERVICE_START_HOUR = 6
SERVICE_END_HOUR = 1

# Accepted formats for dates and ping timestamps. Year 0 is invalid.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?+Z?+"

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_CALENDAR_START = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_timestamp(text: str) -> Column:
    """Parse a feed timestamp, returning null for an unsupported format or invalid value."""
    # Strip the Z to avoid a per-row time zone lookup, which would dominate the cost of the cast.
    timestamp = f"try_cast(substring_index({text}, 'Z', 1) AS TIMESTAMP_NTZ)"
    return expr(rf"IF({text} RLIKE r'^{_TIME}\z', {timestamp}, NULL)")


def parse_date(text: str) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is invalid."""
    return expr(rf"IF({text} RLIKE r'^{_DATE}\z', try_cast({text} AS DATE), NULL)")


def date_literals(*days: date) -> str:
    """Format dates as comma-separated SQL literals.

    ``F.lit`` fails on dates before the year 1000, which a reset device clock can report.
    """
    return ", ".join(f"DATE '{day}'" for day in days)


def micros_between(start: str, end: str) -> Column:
    """Return elapsed microseconds as an integer, for exact sums and comparisons."""
    return expr(f"({end} - {start}) DIV INTERVAL '0.000001' SECOND")


def seconds_between(start: str, end: str) -> Column:
    """Return elapsed time in fractional seconds."""
    return micros_between(start, end) / 1e6


def to_utc_instant(timestamp: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the only type that watermarks accept."""
    return timestamp_micros(micros_between(_UNIX_EPOCH, timestamp))


def time_bucket(timestamp: str, seconds: int = HOUR_SECONDS) -> Column:
    """Return the timestamp's bucket index. Buckets are ``seconds`` wide and in time order."""
    return expr(f"bigint({timestamp} - {_CALENDAR_START}) DIV {seconds}")


def in_operating_hours(timestamp: str) -> Column:
    """Check whether the timestamp is between 06:00 (inclusive) and 01:00 (exclusive)."""
    return expr(
        f"hour({timestamp}) >= {SERVICE_START_HOUR} OR hour({timestamp}) < {SERVICE_END_HOUR}"
    )


def is_weekend(date: str) -> Column:
    """Return 1 for Saturday or Sunday, and 0 for other days or a null date."""
    return expr(f"IF(weekday({date}) >= 5, 1, 0)")


def minute_of_day(timestamp: str) -> Column:
    """Return minutes since midnight, truncating seconds."""
    return expr(f"hour({timestamp}) * 60 + minute({timestamp})")


def format_hhmm(minutes: str) -> Column:
    """Format whole minutes since midnight as HH:MM. Hours past 23 do not wrap."""
    return expr(f"format_string('%02d:%02d', ({minutes}) DIV 60, ({minutes}) % 60)")
