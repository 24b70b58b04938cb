"""Event-time parsing and UTC calendar fields that do not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
CYCLE = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

CYCLE_HOURS = CYCLE / HOUR

_ISO_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_WITH_OFFSET_PATTERN = _ISO_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"
_ISO_WITHOUT_OFFSET_PATTERN = _ISO_DATETIME_PATTERN + r"\z"

# 1 January 1970 was a Thursday.
_EPOCH_WEEKDAY = 3


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null if it is malformed.

    The format is validated first because Spark's cast also accepts bare dates and zone names.
    """
    return when(text.rlike(_ISO_WITH_OFFSET_PATTERN), text.try_cast("timestamp")).when(
        text.rlike(_ISO_WITHOUT_OFFSET_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def sent_at() -> Column:
    """Parse a message's ``timestamp`` field, returning null if it is malformed."""
    return parse_timestamp(col("timestamp"))


def event_time() -> Column:
    """Return a message's send time, falling back to ``received_at`` if it cannot be parsed."""
    return coalesce(sent_at(), col("received_at"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 string with an offset."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def floor_timestamp(timestamp: Column, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC window of length ``period``."""
    return timestamp_micros(
        unix_micros(timestamp) - _micros_into_period(timestamp, period)
    )


def fraction_of_day(timestamp: Column) -> Column:
    """Return the elapsed fraction of the UTC day, in the range [0, 1)."""
    return _micros_into_period(timestamp, DAY) / to_micros(DAY)


def hour_of_day(timestamp: Column) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return _units_into_period(timestamp, DAY, HOUR)


def day_of_week(timestamp: Column) -> Column:
    """Return the UTC weekday, from 0 (Monday) to 6 (Sunday)."""
    return (_units_into_period(timestamp, WEEK, DAY) + _EPOCH_WEEKDAY) % 7


def format_date(timestamp: Column) -> Column:
    """Format the UTC date as ``YYYY-MM-DD``."""
    epoch_days = unix_micros(floor_timestamp(timestamp, DAY)) / to_micros(DAY)
    return date_from_unix_date(epoch_days.cast("int")).cast("string")


def format_hour_minute(timestamp: Column) -> Column:
    """Format the UTC time of day as ``HH:MM``."""
    return format_string(
        "%02d:%02d", hour_of_day(timestamp), _units_into_period(timestamp, HOUR, MINUTE)
    )


def _micros_into_period(timestamp: Column, period: timedelta) -> Column:
    return pmod(unix_micros(timestamp), lit(to_micros(period)))


def _units_into_period(timestamp: Column, period: timedelta, unit: timedelta) -> Column:
    return (_micros_into_period(timestamp, period) / to_micros(unit)).cast("int")
