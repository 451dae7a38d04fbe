"""Date and timestamp parsing and time bucketing. All times are in UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Supported formats as (regex, Spark datetime pattern). Matching the regex first prevents lenient
# parsing and avoids Spark raising and catching an exception for every non-matching pattern.
_YEAR = r"(?!0000)\d{4}"
DATE_FORMATS = (
    (rf"{_YEAR}-\d\d?-\d\d?", "yyyy-M-d"),
    (rf"{_YEAR}-\d\d?", "yyyy-M"),
    (rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy"),
    (_YEAR, "yyyy"),
)
TIMESTAMP_FORMATS = (
    (
        rf"\d\d?/\d\d?/{_YEAR} (?:0?[1-9]|1[0-2]):\d\d?:\d\d? [AaPp][Mm]",
        "M/d/yyyy h:m:s a",
    ),
    (rf"\d\d?/\d\d?/{_YEAR} \d\d?:\d\d?", "M/d/yyyy H:m"),
    (rf"{_YEAR}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?", "yyyy-M-d'T'H:m:s"),
    (rf"{_YEAR}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?", "yyyy-M-d H:m:s"),
    (rf"{_YEAR}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{{1,6}}", "yyyy-M-d'T'H:m:s.SSSSSS"),
)

_YEAR_IN_SPAN = r"(?:\A|[-_])[ \t]*+([0-9]++)[ \t]*+(?=[-_]|\z)"


def parse_timestamp(text: Column, formats: tuple[tuple[str, str], ...]) -> Column:
    """Parse already trimmed ``text`` with the first matching entry in ``formats``, or return null."""
    parsed = F.lit(None).cast("timestamp")
    for regex, pattern in reversed(formats):
        parsed = F.when(
            text.rlike(rf"\A{regex}\z"), F.try_to_timestamp(text, F.lit(pattern))
        ).otherwise(parsed)
    return parsed


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with a UTC offset, including microseconds only if they are nonzero."""
    is_whole_second = F.unix_micros(timestamp) % 1_000_000 == 0
    return F.when(
        is_whole_second, F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssxxx")
    ).otherwise(F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"))


def midpoint_year(span: Column) -> Column:
    """Return the midpoint of a year range such as ``2030-2039``, rounded down; null if missing or outside 1..9999."""
    years = F.regexp_extract_all(span, F.lit(_YEAR_IN_SPAN), 1).cast("array<double>")
    midpoint = (F.array_min(years) + F.array_max(years)) / 2
    return F.when((midpoint >= 1) & (midpoint < 10_000), midpoint.cast("int"))


def month_start(year: Column, month: Column) -> Column:
    """Return midnight on the first day of the month."""
    return F.make_date(year, month, F.lit(1)).cast("timestamp")


def month_end(timestamp: Column, months: Column | int = 1) -> Column:
    """Return the exclusive end of a window of ``months`` months, starting with the month of ``timestamp``."""
    return F.add_months(F.trunc(timestamp, "month"), months).cast("timestamp")


def period_end(timestamp: Column, duration: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window that contains ``timestamp``."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(timestamp), to_micros(duration))
        + to_micros(duration)
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are interpreted as UTC, not as local time."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a Spark timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(timestamp) - EPOCH)))


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)
