"""Helpers for file paths and their ``year=YYYY/month=MM/day=DD`` partition folders."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring,
    substring_index,
    try_to_date,
    url_decode,
    when,
)

DAY_PARTITION_COLUMNS = ("year", "month", "day")

_DAY_PARTITION_PATTERN = r"/year=\d{4}/month=\d\d/day=\d\d/"


def day_partition_path(day: date) -> str:
    """Return the relative partition path for ``day``."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def in_day_partition(path: Column, day: date) -> Column:
    """Return whether a path is in the partition for ``day``."""
    return path.contains(f"/{day_partition_path(day)}/")


def day_partition_values(timestamp: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` of a timestamp or date."""
    date_str = timestamp.cast("date").cast("string")
    return {
        "year": left(date_str, length(date_str) - len("-MM-DD")),
        "month": substring(date_str, -5, 2),
        "day": substring(date_str, -2, 2),
    }


def extract_day_partition(path: Column) -> Column:
    """Extract a path's day partition with its enclosing slashes, or an empty string if absent."""
    return regexp_extract(concat(lit("/"), path), _DAY_PARTITION_PATTERN, 0)


def folder_date(path: Column) -> Column:
    """Return a path's partition date, or null if the partition is missing or not a valid date."""
    return try_to_date(
        extract_day_partition(path), "'/year='yyyy'/month='MM'/day='dd'/'"
    )


def file_name(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return substring_index(path, "/", -1)


def decode_path(uri: Column | str) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def is_valid_file_name(name: Column) -> Column:
    """Return whether a file name is valid on common file systems. Assumes it has no slash."""
    return (
        octet_length(name).between(1, 255)
        & ~name.isin(".", "..")
        & ~name.contains("\0")
    )


def strip_prefix(path: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the start of a path, if present."""
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1))).otherwise(
        path
    )
