"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.definitions import load_sql_definition
from wardflow.operators.skew import HEAVY_KEY_ROWS
from wardflow.schema import ARRIVAL, EVENT_FIELDS, RAW_EVENT
from wardflow.sources.snapshot import TABLES
from wardflow.storage.sizes import SMALL_INPUT_BYTES

RUN_TS = datetime(2026, 4, 30, 18)

# Force small inputs through the large-input code paths: everything is materialized, most keys are
# split as skewed, and nothing is broadcast without an explicit hint.
LARGE_INPUT_CONF = {
    SMALL_INPUT_BYTES: "0",
    HEAVY_KEY_ROWS: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def shared_folder_conf(checkpoint_dir: str) -> dict[str, str]:
    """Return the config that changes a running session's shared checkpoint directory."""
    return {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": checkpoint_dir,
    }


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(minutes: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from the base test time, 2026-04-01 08:00."""
    return datetime(2026, 4, 1, 8) + timedelta(minutes=minutes, **more)


def delivery(
    event_id, event_type=ARRIVAL, event_ts=at(), recorded_ts=at(), **others
) -> dict:
    """Build a raw event row, with ``others`` adding or overriding fields."""
    return {
        "event_id": event_id,
        "attendance_id": "A1",
        "patient_id": "P1",
        "event_type": event_type,
        "event_ts": event_ts,
        "recorded_ts": recorded_ts,
        "source_system": "NORTH",
        "patient_name": "Ada Test",
        "source_filename": "loaded.parquet",
        "ingestion_ts": at(days=1),
        **others,
    }


def make_event_line(event_id, **others) -> str:
    """Build a JSON line for a landing file, valid unless ``others`` supplies invalid fields."""
    defaults = delivery(event_id)
    payload = {**{name: defaults[name] for name in EVENT_FIELDS}, **others}
    return json.dumps(payload, default=datetime.isoformat)


def write_landing_file(landing_dir: Path, name: str, *lines: str) -> Path:
    """Write a JSON Lines file to the run-date partition of a landing directory."""
    path = landing_dir / "year=2026/month=04/day=30" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return path


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_df(spark, raw_events) -> DataFrame:
    return make_df(spark, RAW_EVENT, raw_events)


def write_snapshot(snapshot_dir: Path, **tables) -> str:
    """Write a snapshot from the given rows. Omitted tables are written empty."""
    snapshot_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def read_snapshot(snapshot_dir) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{snapshot_dir}/{name}.parquet") for name in TABLES}


def run_reference_sql(name: str, **tables: pa.Table) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.from_arrow(table).create(table_name)
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def run_reference_sql_on_raw(name: str, raw_events) -> pa.Table:
    return run_reference_sql(
        name, raw_ed_events=make_arrow_table(RAW_EVENT, raw_events)
    )


def row_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count row occurrences, keyed by a tuple of ``columns`` or a scalar for a single column."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = [
        map(_to_hashable, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return Counter(values[0] if len(values) == 1 else zip(*values))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_counts = row_multiset(actual)
    expected_counts = row_multiset(expected, *actual.column_names)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], []), actual.column_names


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, used to verify that a run wrote nothing."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value
