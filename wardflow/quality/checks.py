"""Declarative data quality checks, evaluated in as few scans as possible."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.operators.screen import split_duplicate_candidates
from wardflow.schema import EVENT_TYPES

ERROR = "error"
WARN = "warn"


def recorded_in_future(now: datetime) -> Column:
    return col("recorded_ts") > timestamp_ntz_lit(now)


def discharged_before_arrival() -> Column:
    return col("discharge_ts") < col("arrival_ts")


def has_unknown_type() -> Column:
    return ~col("event_type").isin(*EVENT_TYPES)


# Row-level checks: each maps a column name and the current time to a predicate for failing rows.
_ROW_TESTS: dict[str, Callable[[str, datetime], Column]] = {
    "not_null": lambda column, now: isnull(column),
    "known_event_type": lambda column, now: has_unknown_type(),
    "no_future_events": lambda column, now: recorded_in_future(now),
    "no_discharge_before_arrival": lambda column, now: discharged_before_arrival(),
}
_TABLE_TESTS = ("unique", "not_empty")


@dataclass(frozen=True)
class Check:
    """A check on one model. A failing ``ERROR`` stops a gated build; a ``WARN`` is reported."""

    model: str
    test: str
    column_name: str = ""
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.test not in (*_ROW_TESTS, *_TABLE_TESTS):
            raise ValueError(f"unknown test {self.test!r}")
        if self.severity not in (ERROR, WARN):
            raise ValueError(f"unknown severity {self.severity!r}")


def _build_not_null_checks(
    model: str, *columns: str, severity: str = ERROR
) -> list[Check]:
    return [Check(model, "not_null", column, severity) for column in columns]


_REQUIRED_COLUMNS = (
    "event_id",
    "attendance_id",
    "event_type",
    "event_ts",
    "recorded_ts",
    "source_system",
)

DECLARED_CHECKS = (
    *_build_not_null_checks("raw", *_REQUIRED_COLUMNS, "patient_id"),
    *_build_not_null_checks("stage_events", *_REQUIRED_COLUMNS, "patient_key"),
    Check("stage_events", "unique", "event_id"),
    Check("stage_events", "no_future_events"),
    *_build_not_null_checks("dim_patient", "patient_sk"),
    Check("dim_patient", "unique", "patient_sk"),
    *_build_not_null_checks("fact_events", *_REQUIRED_COLUMNS),
    *_build_not_null_checks("fact_events", "patient_key", "patient_sk", severity=WARN),
    Check("fact_events", "unique", "event_id"),
    Check("fact_events", "not_empty"),
    *_build_not_null_checks("fact_attendances", "attendance_id", "source_system"),
    *_build_not_null_checks(
        "fact_attendances", "patient_key", "patient_sk", severity=WARN
    ),
    Check("fact_attendances", "unique", "attendance_id"),
    Check("fact_attendances", "not_empty"),
    Check("fact_attendances", "no_discharge_before_arrival"),
)


def downgrade_to_warnings(checks: Sequence[Check], test: str) -> list[Check]:
    """Return ``checks`` with those of type ``test`` downgraded to ``WARN`` severity."""
    return [
        replace(check, severity=WARN) if check.test == test else check
        for check in checks
    ]


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check], now: datetime
) -> DataFrame:
    """Return one row per check, with its ``failures`` count and ``status``.

    Each model is scanned once for all row-level checks, and at most twice per uniqueness check.
    """
    result_dfs = []
    for model in dict.fromkeys(check.model for check in checks):
        df = models[model]
        model_checks = [check for check in checks if check.model == model]
        if aggregates := [
            _build_result_struct(c, _count_failures(c, now))
            for c in model_checks
            if c.test != "unique"
        ]:
            result_dfs.append(df.agg(array(aggregates).alias("results")))
        for check in (c for c in model_checks if c.test == "unique"):
            result = array(_build_result_struct(check, count("*"))).alias("results")
            result_dfs.append(find_duplicate_values(df, check.column_name).agg(result))
    status = when(col("failures") == 0, "pass").otherwise(col("severity"))
    return (
        reduce(DataFrame.union, result_dfs)
        .select(inline("results"))
        .withColumn("status", status)
    )


def has_errors(results: DataFrame) -> bool:
    """Return whether any check with ``ERROR`` severity failed."""
    return bool(results.agg(count_if(col("status") == ERROR)).first()[0])


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``key_value`` with its ``row_count``."""
    values = df.select(col(column).alias("key_value")).dropna()
    duplicate_candidates, _ = split_duplicate_candidates(values, ["key_value"])
    counts = duplicate_candidates.groupBy("key_value").agg(
        count("*").alias("row_count")
    )
    return counts.where(col("row_count") > 1)


def find_uniqueness_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the values that fail the uniqueness checks in ``checks``."""
    failures = (
        find_duplicate_values(models[check.model], check.column_name).select(
            lit(check.model).alias("model"),
            lit(check.column_name).alias("column_name"),
            "*",
        )
        for check in checks
        if check.test == "unique"
    )
    return reduce(DataFrame.unionByName, failures)


def _count_failures(check: Check, now: datetime) -> Column:
    if check.test == "not_empty":
        return (count("*") == 0).cast("long")
    return count_if(_ROW_TESTS[check.test](check.column_name, now))


def _build_result_struct(check: Check, failure_count: Column) -> Column:
    check_fields = (lit(value).alias(name) for name, value in asdict(check).items())
    return struct(*check_fields, failure_count.alias("failures"))
