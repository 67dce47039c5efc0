"""Surrogate key generation and invalid ID detection."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, trim

from wardflow.schema import MISSING_VALUE_TEXTS

# Placeholder for a null key component. Existing keys depend on this exact value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with hyphens."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns]
    return md5(concat_ws("-", *parts))


def is_blank(column: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return trim(column) == ""


def is_null_placeholder(column: Column) -> Column:
    """Check whether a string is a placeholder that legacy converters wrote for missing values."""
    return column.isin(*MISSING_VALUE_TEXTS)
