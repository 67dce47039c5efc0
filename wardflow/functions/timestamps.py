"""Source system timestamp formats. Parsers are strict and return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rpad,
    split,
    substring,
    when,
)

from wardflow.functions.clock import MILLISECOND, MINUTE, since_unix_epoch

_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO = (
    rf"\A{_YEAR}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)
_DAY_FIRST = rf"\A(\d\d)/(\d\d)/({_YEAR}) ({_HOUR_MINUTE})\z"
_EPOCH_MILLIS = r"\A\d{13}\z"


def parse_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[(T| )hh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]]`` to UTC; no zone means UTC.

    A plain cast would accept far looser formats and would drop the offset instead of applying it.
    """
    sign = substring(text, -6, 1)
    has_offset = (substring(text, -3, 1) == ":") & sign.isin("+", "-")
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    offset = lit(MINUTE) * (when(sign == "-", -1).otherwise(1) * (hours * 60 + minutes))
    local_ts = left(text, length(text) - len("+hh:mm")).try_cast("timestamp_ntz")
    utc_ts = when(has_offset, local_ts - offset).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return when(text.rlike(_ISO), utc_ts)


def parse_day_first(text: Column) -> Column:
    """Parse ``DD/MM/YYYY hh:mm`` as UTC."""
    iso_text = regexp_replace(text, _DAY_FIRST, "$3-$2-$1 $4:00")
    return when(text.rlike(_DAY_FIRST), iso_text.try_cast("timestamp_ntz"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse exactly 13 digits as milliseconds since the Unix epoch."""
    return when(
        text.rlike(_EPOCH_MILLIS), since_unix_epoch(text.try_cast("long"), MILLISECOND)
    )


def parse_any(text: Column) -> Column:
    """Parse a timestamp in ISO, day-first or epoch-millisecond format."""
    return coalesce(parse_iso(text), parse_day_first(text), parse_epoch_millis(text))


def format_iso(time: Column) -> Column:
    """Format as ``YYYY-MM-DDThh:mm:ss[.ffffff]+00:00``, omitting fractional seconds if zero."""
    parts = split(replace(time.cast("string"), lit(" "), lit("T")), r"\.")
    iso_text = concat_ws(".", get(parts, 0), rpad(get(parts, 1), 6, "0"))
    return when(time.isNotNull(), concat(iso_text, lit("+00:00")))
