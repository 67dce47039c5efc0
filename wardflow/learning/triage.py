"""Predictions from the features available at triage: site, arrival time and wait.

The wait for triage is a proxy for urgency, since the most urgent patients are seen first. The
history is scanned once and aggregated to one weighted row per site, weekday, hour and wait, so the
cost of a training iteration does not depend on the length of the history.
"""

from math import tau

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    expm1,
    greatest,
    hour,
    least,
    lit,
    log1p,
    sin,
    weekday,
    when,
)

from wardflow.functions.clock import signed_log
from wardflow.schema import WARD
from wardflow.storage.scratch import materialize

MAX_PLAUSIBLE_STAY_MINS = 1440

_MAX_PLAUSIBLE_WAIT_MINS = 360
_PREDICTOR_COLUMNS = ("source_system", "_weekday", "_hour", "_wait")
# Feature hashing keeps the model size fixed and handles sites not seen in training.
_NUM_HASH_FEATURES = 512
_FIT_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 50, "tol": 1e-5}


def transferred() -> Column:
    """Return whether an attendance ended in a ward transfer, or null if it has no outcome yet."""
    return col("outcome") == WARD


def with_transfer_probability(history: DataFrame, attendances: DataFrame) -> DataFrame:
    """Add the ward transfer ``probability`` from a logistic regression fit only on ``history``."""
    train_df, label_stats = _build_training_set(
        history, transferred().cast("double"), apart=transferred()
    )
    if label_stats.least == label_stats.greatest:
        # The training set is empty or has a single class, so fall back to a Laplace-smoothed rate.
        rate = (label_stats.least * label_stats.rows + 1) / (label_stats.rows + 2)
        return attendances.withColumn("probability", lit(rate))
    model = LogisticRegression(**_FIT_PARAMS).fit(_with_features(train_df))
    scored = model.transform(_with_features(_with_predictors(attendances)))
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*attendances.columns, probability.alias("probability"))


def with_predicted_stay(history: DataFrame, attendances: DataFrame) -> DataFrame:
    """Add ``predicted_mins`` from a linear regression fit only on plausible stays in ``history``.

    The label is log-transformed to predict a typical stay rather than a mean skewed by long stays.
    """
    plausible = history.where(col("stay_mins").between(0, MAX_PLAUSIBLE_STAY_MINS))
    train_df, label_stats = _build_training_set(plausible, log1p("stay_mins"))
    if label_stats.least == label_stats.greatest:
        scored = attendances.withColumn("prediction", lit(label_stats.least))
    else:
        model = LinearRegression(**_FIT_PARAMS).fit(_with_features(train_df))
        scored = model.transform(_with_features(_with_predictors(attendances)))
    minutes = least(greatest(expm1("prediction"), lit(0)), lit(MAX_PLAUSIBLE_STAY_MINS))
    return scored.select(*attendances.columns, minutes.alias("predicted_mins"))


def _build_training_set(
    history: DataFrame, label: Column, apart: Column | None = None
) -> tuple[DataFrame, Row]:
    """Return ``weight`` and mean ``label`` grouped by predictors and ``apart``, and label stats."""
    keys = (
        _PREDICTOR_COLUMNS
        if apart is None
        else (*_PREDICTOR_COLUMNS, apart.alias("_apart"))
    )
    train_df = materialize(
        _with_predictors(history.where(label.isNotNull()))
        .groupBy(*keys)
        .agg(count("*").alias("weight"), avg(label).alias("label"))
    )
    label_stats = train_df.agg(
        F.sum("weight").alias("rows"),
        F.min("label").alias("least"),
        F.max("label").alias("greatest"),
    )
    return train_df, label_stats.fillna(0).first()


def _with_predictors(attendances: DataFrame) -> DataFrame:
    return attendances.withColumns(
        {
            "_weekday": weekday("arrival_ts").cast("string"),
            "_hour": hour("arrival_ts"),
            "_wait": col("triage_mins"),
        }
    )


def _with_features(df: DataFrame) -> DataFrame:
    # Waits that are likely clock errors get a separate slope, so they don't bias the main one.
    implausible = when(
        col("_wait").between(0, _MAX_PLAUSIBLE_WAIT_MINS), 0.0
    ).otherwise(1.0)
    raw_log_wait = coalesce(signed_log(col("_wait")), lit(0.0))
    log_wait = (1 - implausible) * raw_log_wait
    numeric_features = {
        "_implausible_wait": implausible,
        "_implausible_log_wait": implausible * raw_log_wait,
        "_log_wait": log_wait,
        "_log_wait_squared": log_wait * log_wait,
        **{
            f"_{trig_fn.__name__}_{harmonic}": trig_fn(
                col("_hour") * (harmonic * tau / 24)
            )
            for trig_fn in (sin, cos)
            for harmonic in (1, 2)
        },
    }
    hasher = FeatureHasher(
        inputCols=["source_system", "_weekday"],
        outputCol="_hashed",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "_hashed"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df.withColumns(numeric_features)))
