"""Event constants and schemas for the ingest tables."""

from datetime import timedelta

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed event types, in care pathway order.
ARRIVAL = "ARRIVAL"
TRIAGE = "TRIAGE_COMPLETED"
REVIEW = "CLINICAL_REVIEW_STARTED"
HOME = "DISCHARGE_HOME"
WARD = "TRANSFER_TO_WARD"
LEFT_UNSEEN = "LEFT_WITHOUT_BEING_SEEN"

DEPARTURES = (HOME, WARD, LEFT_UNSEEN)
EVENT_TYPES = (ARRIVAL, TRIAGE, REVIEW, *DEPARTURES)

# Maps each attendance milestone to the event types that set it.
MILESTONES = {
    "arrival": (ARRIVAL,),
    "triage": (TRIAGE,),
    "review": (REVIEW,),
    "discharge": (HOME,),
}

# Placeholder ID shared by all unidentified patients.
UNIDENTIFIED_PATIENT = "P000000000"

# Source systems whose events are test traffic.
TEST_SENDERS = ("SMOKE_TEST",)

# Sentinel strings that older converters wrote instead of null.
MISSING_VALUE_TEXTS = ("nan", "None")

# Target and maximum acceptable latency from recording an event to loading it into the raw table.
TARGET_LATENCY = timedelta(minutes=15)
ACCEPTED_LATENCY = timedelta(minutes=30)

EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("attendance_id", StringType()),
        StructField("patient_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("recorded_ts", TimestampNTZType()),
        StructField("source_system", StringType()),
        StructField("patient_name", StringType()),
    ]
)
EVENT_FIELDS = tuple(EVENT.fieldNames())
TIME_FIELDS = ("event_ts", "recorded_ts")

# Maximum column widths, in UTF-8 bytes, that consumers of the raw table may rely on.
DECLARED_WIDTHS = {
    "event_id": 50,
    "attendance_id": 50,
    "patient_id": 50,
    "event_type": 50,
    "source_system": 50,
}

_FILEPATH_FIELD = StructField("filepath", StringType())

LEDGER = StructType([_FILEPATH_FIELD])
LANDED_LINE = StructType(
    [
        _FILEPATH_FIELD,
        StructField("line_no", LongType()),
        StructField("payload", StringType()),
    ]
)
LANDED_FILE = StructType(
    [
        _FILEPATH_FIELD,
        StructField("size_bytes", LongType()),
        StructField("landed_ts", TimestampNTZType()),
    ]
)
CONVERTED_EVENT = StructType([*EVENT, _FILEPATH_FIELD])
CONVERTED_FILE = StructType(
    [
        _FILEPATH_FIELD,
        StructField("content_length", LongType()),
        StructField("written_ts", TimestampNTZType()),
    ]
)
RAW_EVENT = StructType(
    [
        *EVENT,
        StructField("source_filename", StringType()),
        StructField("ingestion_ts", TimestampNTZType()),
    ]
)
CLEAN_EVENT = StructType(
    [
        *EVENT,
        StructField("landed_file", StringType()),
        StructField("line_no", LongType()),
        StructField("converted_ts", TimestampNTZType()),
    ]
)
QUARANTINED_LINE = StructType(
    [
        *LANDED_LINE,
        StructField("reasons", ArrayType(StringType())),
        StructField("quarantined_ts", TimestampNTZType()),
    ]
)
