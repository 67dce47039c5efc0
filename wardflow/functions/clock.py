"""Arithmetic on UTC wall-clock timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` convert these timestamps through the session time zone, which
shifts values that fall in a daylight-saving gap. These functions use offsets from a fixed origin
instead, so their results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, log1p, signum, trunc

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)

# Midnight on a Monday before any real data, so offsets are non-negative and weeks start on Monday.
_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(UTC))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def since_unix_epoch(offset: Column, unit: timedelta) -> Column:
    """Return the timestamp ``offset`` units after the Unix epoch (1970-01-01)."""
    return timestamp_ntz_lit(_UNIX_EPOCH) + lit(unit) * offset


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing a timestamp. ``period`` must be whole seconds."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    seconds = (timestamp - timestamp_ntz_lit(_ORIGIN)).cast("long")
    return call_function("div", seconds, lit(int(period.total_seconds())))


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_number`."""
    return timestamp_ntz_lit(_ORIGIN) + lit(period) * period_index


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return period_start(period_number(timestamp, period), period)


def week_start(timestamp: Column | str) -> Column:
    """Return the week start date (Monday) for a timestamp or date."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return trunc(timestamp.cast("date"), "week")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Count minute boundaries crossed from ``start`` to ``end``, e.g. 00:00:59 to 00:01:00 is 1."""
    return period_number(end, MINUTE) - period_number(start, MINUTE)


def signed_log(duration: Column) -> Column:
    """Apply a signed log transform so durations from minutes to years are on a comparable scale."""
    return signum(duration) * log1p(F.abs(duration))
