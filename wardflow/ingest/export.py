"""Export staged events as JSON lines in the source format, for replay into another environment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.functions.timestamps import format_iso
from wardflow.schema import EVENT_FIELDS, TIME_FIELDS


def write_event_lines(staged_events: DataFrame, folder: str) -> None:
    """Write one flat JSON object per event, including null fields. ``folder`` must not exist."""
    events = (
        staged_events.withColumnRenamed("patient_key", "patient_id")
        .withColumns({name: format_iso(col(name)) for name in TIME_FIELDS})
        .select(*EVENT_FIELDS)
    )
    events.write.json(
        folder, compression="none", encoding="UTF-8", ignoreNullFields=False
    )


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export with all fields as strings, failing on any malformed line."""
    schema = ", ".join(f"{name} string" for name in EVENT_FIELDS)
    return spark.read.json(folder, schema=schema, mode="FAILFAST")
