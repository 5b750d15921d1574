"""Strict timestamp parsing and UTC date arithmetic, independent of the session time zone and ANSI mode."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

EVENT_DATE = "event_date"

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_ISO_TIME_PATTERN = (
    rf"^{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)\z"
)
_PLAIN_TIME_PATTERN = rf"^{_DATE_PATTERN} {_TIME_PATTERN}\z"
_PROBE_TIME_PATTERN = rf"^{_DATE_PATTERN} {_TIME_PATTERN}\.\d{{6}} UTC\z"

# Valid epoch millisecond range, covering years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_iso_time(text: ColumnOrName) -> Column:
    """Read ``2024-01-30T08:15:00.123Z`` or the same with a ``±hh:mm`` offset; anything else is null."""
    text = column(text)
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def parse_plain_time(text: ColumnOrName) -> Column:
    """Read ``2024-01-30 08:15:00`` as UTC; anything else is null."""
    text = column(text)
    return F.when(
        text.rlike(_PLAIN_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_probe_time(text: ColumnOrName) -> Column:
    """Read ``2024-01-30 08:15:00.000000 UTC``; anything else is null."""
    text = column(text)
    return F.when(text.rlike(_PROBE_TIME_PATTERN), text.try_cast("timestamp"))


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` date; return null if invalid."""
    text = column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def format_compact_date(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(column(date_col).cast("string"), F.lit("-"))


def parse_syslog_time(text: ColumnOrName, received_date: ColumnOrName) -> Column:
    """Parse a syslog timestamp like ``Jan  9 08:15:00`` as UTC.

    Syslog omits the year, so it is inferred from ``received_date``. If the parsed month is later than the
    received month, the previous year is used.
    """
    pattern = rf"^(\w+) +(\d\d?) ({_TIME_PATTERN})\z"
    month_name, day, time_str = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    month = F.find_in_set(month_name, F.lit(",".join(MONTHS)))
    year = F.year(received_date) - (month > F.month(received_date)).cast("int")
    return F.concat(
        F.concat_ws("-", year, month, day), F.lit(" "), time_str, F.lit("Z")
    ).try_cast("timestamp")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds; return null outside years 1 to 9999."""
    millis = column(millis)
    seconds = F.call_function("div", millis, F.lit(1000))
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), F.timestamp_seconds(seconds))


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Floor a timestamp to the start of its UTC bucket, such as the hour or quarter hour."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY))


def utc_midnight(date_col: ColumnOrName) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * DAY)


def format_utc_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm`` in UTC."""
    hour = F.pmod(time_bucket_index(timestamp, HOUR), 24)
    minute = F.pmod(time_bucket_index(timestamp, MINUTE), 60)
    return F.concat(F.lpad(hour, 2, "0"), F.lit(":"), F.lpad(minute, 2, "0"))


def add_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add the given number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def event_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC partition date for a timestamp. Pre-epoch values from unset clocks are clamped to 1970-01-01."""
    return F.least(
        F.greatest(utc_date(timestamp), F.lit(date(1970, 1, 1))), F.lit(date.max)
    ).alias(EVENT_DATE)
