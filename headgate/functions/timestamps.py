"""Arithmetic, parsing and formatting for `timestamp_ntz` columns that represent UTC.

`date_trunc`, `timestampdiff` and `date_format` are avoided because they convert these columns through the session
time zone, which shifts values around daylight saving transitions.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_NAIVE_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d\z"
_ZONED_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal, converting timezone-aware values to UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def as_utc(ts: Column) -> Column:
    """Convert a `timestamp` column to `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(ts)


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the signed duration from `start` to `end` as a fractional number of `unit`s."""
    return micros_between(start, end) / (unit // MICROSECOND)


def floor_to(ts: Column, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Round a timestamp down to a multiple of `step` from `origin`."""
    return ts - F.lit(MICROSECOND) * F.pmod(
        micros_between(timestamp_ntz_literal(origin), ts), F.lit(step // MICROSECOND)
    )


def ceil_to(ts: Column, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Round a timestamp up to a multiple of `step` from `origin`."""
    return ts + F.lit(MICROSECOND) * F.pmod(
        micros_between(ts, timestamp_ntz_literal(origin)), F.lit(step // MICROSECOND)
    )


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before `ts`."""
    date = ts.cast("date")
    return F.date_sub(date, F.weekday(date))


def format_with_micros(ts: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS.ffffff`, always with six fractional digits."""
    parts = F.split(ts.cast("string"), r"\.")
    return F.concat(
        parts[0], F.lit("."), F.rpad(F.coalesce(F.get(parts, 1), F.lit("")), 6, "0")
    )


def parse_plain_time(text: Column) -> Column:
    """Strictly parse `YYYY-MM-DD HH:MM:SS`. Return null for any other format or an invalid date."""
    return F.when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_zoned_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]` with `Z` or an offset into UTC. Return null for any other input."""
    offset = F.concat(F.right(text, F.lit(6)), F.lit(":00")).try_cast(
        "interval hour to second"
    )
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    utc_time = F.when(text.endswith("Z"), text.try_cast("timestamp_ntz")).otherwise(
        local_time - offset
    )
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), utc_time)
