"""Arithmetic, parsing and formatting for timezone-naive UTC timestamps.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert TIMESTAMP_NTZ values through the session
time zone, which shifts timestamps that fall in a DST gap. These expressions avoid that conversion.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    rpad,
    trunc,
    unix_micros,
    when,
)

from shelfmark.functions.values import as_column, evaluate_once

SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)

# The ISO 8601 format accepted by Spark casts: a date, optionally followed by a time and then a UTC offset.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Rewrites that normalize timestamps without separators, minutes or seconds to that format.
_TIMESTAMP_REWRITES = {
    r"\A(\d{4})(\d\d)(\d\d)": "$1-$2-$3",
    r"([T ]\d\d)(?=[Z+-]|\z)": "$1:00",
    r"([T ]\d\d):?(\d\d)(?=[Z+-]|\z)": "$1:$2:00",
    r"([T ]\d\d)(\d\d)(\d\d)": "$1:$2:$3",
}


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def instant(moment: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    text = (as_utc(moment) if isinstance(moment, datetime) else moment).isoformat()
    return expr(f"TIMESTAMP_NTZ '{text}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(time: Column | str) -> Column:
    return (seconds_between(instant(_EPOCH), time) * 1_000_000).cast("long")


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(as_column(time).cast("date"), "week")


def month_start(time: Column | str) -> Column:
    return trunc(as_column(time).cast("date"), "month")


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month that is `offset` months after `month`."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, month_index + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from `start` to `end`, including both months."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(start, offset) for offset in range(num_months)]


def format_micros(time: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD hh:mm:ss.ffffff'."""
    text = as_column(time).cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a UTC timestamp as 'YYYY-MM-DDThh:mm:ss.ffffffZ'."""
    return concat(replace(format_micros(time), lit(" "), lit("T")), lit("Z"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string into a UTC timestamp, or null if invalid. Assume UTC if it has no offset."""
    normalized = text
    for pattern, replacement in _TIMESTAMP_REWRITES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return coalesce(
        _parse_standard_timestamp(text),
        evaluate_once(normalized, _parse_standard_timestamp),
    )


def _parse_standard_timestamp(text: Column) -> Column:
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(
        text.try_cast("timestamp_ltz")
    )
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"),
        instant(_EPOCH) + since_epoch,
    ).when(
        text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )
