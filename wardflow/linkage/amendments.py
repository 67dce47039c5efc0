"""Trace amendment chains back to their original events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from wardflow.functions.strict_json import field_type
from wardflow.ingest.validate import clean_lines
from wardflow.operators.graph import find_chain_roots

_PARENT_COLUMN = "supersedes_event_id"


def find_amendment_roots(lines: DataFrame) -> DataFrame:
    """Return each amendment in the landed lines with its parent, root event and chain depth.

    If an event's lines reference several parents, the smallest parent id is used.
    """
    has_parent = isnotnull(_PARENT_COLUMN) & (
        field_type(col("payload"), _PARENT_COLUMN) == "string"
    )
    amendments = clean_lines(lines, [_PARENT_COLUMN]).where(has_parent)
    roots = find_chain_roots(amendments.groupBy("event_id").agg(F.min(_PARENT_COLUMN)))
    return roots.toDF("event_id", "parent_event_id", "root_event_id", "depth")
