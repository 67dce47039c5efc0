"""Queries that train models on the earlier part of a snapshot and apply them to the later part."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.learning import triage
from wardflow.learning.anomalies import detect_anomalous_hours
from wardflow.learning.seasonal import forecast_arrivals
from wardflow.plans.queries import attendance_outcomes
from wardflow.sources.snapshot import HISTORY_START, SNAPSHOT_TS, raw_events
from wardflow.storage.scratch import materialize

PREDICT_FROM = datetime(2026, 4, 13)
FORECAST_FROM = datetime(2026, 4, 20)


def predict_ward_transfer(
    spark: SparkSession, data_dir: str, predict_from: datetime = PREDICT_FROM
) -> DataFrame:
    """Return each test-set attendance's ward transfer probability at triage and actual outcome."""
    train_df, test_df = _split_train_test(spark, data_dir, predict_from)
    return triage.with_transfer_probability(train_df, test_df).select(
        "attendance_id", triage.transferred().alias("transferred"), "probability"
    )


def predict_stay_minutes(
    spark: SparkSession, data_dir: str, predict_from: datetime = PREDICT_FROM
) -> DataFrame:
    """Return each test-set attendance's actual length of stay and the prediction at triage."""
    train_df, test_df = _split_train_test(spark, data_dir, predict_from)
    predictions = triage.with_predicted_stay(train_df, test_df)
    return predictions.select("attendance_id", "stay_mins", "predicted_mins")


def forecast_hourly_arrivals(
    spark: SparkSession,
    data_dir: str,
    train_from: datetime = HISTORY_START,
    forecast_from: datetime = FORECAST_FROM,
) -> DataFrame:
    """Return forecast and actual arrivals per site and hour for one week."""
    return forecast_arrivals(
        attendance_outcomes(spark, data_dir), train_from, forecast_from
    )


def detect_feed_anomalies(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TS,
    threshold: float = 4.0,
) -> DataFrame:
    """Return the hours in which a source deviates from its baseline volume, event mix or delay."""
    return detect_anomalous_hours(raw_events(spark, data_dir), now, threshold)


def _split_train_test(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split triaged attendances into training (arrived before ``cutoff``) and test sets."""
    triaged = materialize(
        attendance_outcomes(spark, data_dir).dropna(subset="triage_mins")
    )
    in_training = col("arrival_ts") < timestamp_ntz_lit(cutoff)
    return triaged.where(in_training), triaged.where(~in_training)
