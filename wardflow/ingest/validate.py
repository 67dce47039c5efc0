"""Validate landed lines, parsing typed event fields and recording rejection reasons."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    from_json,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from wardflow.functions.strict_json import field_type, parse_object
from wardflow.functions.timestamps import parse_any, parse_iso
from wardflow.schema import EVENT_FIELDS, TIME_FIELDS


@dataclass(frozen=True)
class ValidationRules:
    """The timestamp parser to use and the event fields that may be missing or null."""

    parse_time: Callable[[Column], Column]
    optional: Sequence[str] = ()


STRICT = ValidationRules(parse_iso)
LENIENT = ValidationRules(parse_any, optional=("patient_name",))


def validate_lines(
    lines: DataFrame, rules: ValidationRules = STRICT, extras: Sequence[str] = ()
) -> DataFrame:
    """Parse ``payload`` into the event fields and ``extras`` (as strings), and add ``reasons``.

    Blank lines are dropped. ``reasons`` is empty for a valid line, ``['malformed']`` for one that
    isn't a JSON object, and otherwise has ``missing_<field>`` or ``bad_<field>`` for each error.
    """
    payload, parsed = col("payload"), col("_sent")
    fields = [*EVENT_FIELDS, *extras]
    typed = (
        lines.where(payload.rlike(r"\S"))
        .withColumn("_sent", parse_object(payload, fields))
        .withColumns(
            {
                n: rules.parse_time(parsed[n]) if n in TIME_FIELDS else parsed[n]
                for n in fields
            }
        )
    )
    field_checks = [
        when(parsed[n].isNull(), f"missing_{n}")
        .when(isnull(n), f"bad_{n}")
        .otherwise("")
        for n in EVENT_FIELDS
        if n not in rules.optional
    ]
    field_errors = array_remove(array(field_checks), "")
    reasons = when(parsed.isNull(), lit(["malformed"])).otherwise(field_errors)
    # The generator blocks predicate pushdown, which would re-parse the line for every filter.
    result_cols = inline(array(struct(*fields, reasons.alias("reasons"))))
    return typed.select(*lines.columns, result_cols)


def is_valid() -> Column:
    """Return a predicate that is true for lines with no validation errors."""
    return size("reasons") == 0


def clean_lines(lines: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Return the lines that pass strict validation, with their parsed fields."""
    return validate_lines(lines, extras=extras).where(is_valid()).drop("reasons")


def valid_lines_with_extras(lines: DataFrame) -> DataFrame:
    """Return valid lines with unvalidated ``supersedes_event_id`` and ``triage_category`` text."""
    events = clean_lines(lines, ["supersedes_event_id", "attributes"])
    attributes = col("attributes")
    is_object = field_type(col("payload"), "attributes") == "object"
    parsed_category = from_json(attributes, "triage_category string")["triage_category"]
    category = when(attributes.isNotNull() & is_object, parsed_category)
    return events.withColumn("triage_category", category).drop("attributes")
