"""Detect hours where a source's volume, event mix or recording delay deviates from its baseline.

Deliveries are aggregated once to one row per source and hour, and all baselines use those rows.
Each score is scaled to be read as a z-score. Deliveries with a null source are treated as a single
source, and those without a recording time fall back to their ingestion hour.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    cbrt,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    median,
    percentile_approx,
    signum,
    size,
    sqrt,
    try_divide,
    upper,
    when,
)

from wardflow.functions.clock import (
    HOUR,
    WEEK,
    floor_time,
    minutes_between,
    signed_log,
    timestamp_ntz_lit,
)
from wardflow.learning.seasonal import (
    SITE_HOUR_KEY,
    fill_missing_hours,
    with_seasonal_baseline,
)
from wardflow.schema import EVENT_TYPES
from wardflow.storage.scratch import materialize

_EVENT_CATEGORIES = (*EVENT_TYPES, "OTHER")
# A source's service starts one week before its cumulative share of rows reaches this quantile.
_SERVICE_START_QUANTILE = 0.01
# Ratio of the standard error of the median to the standard error of the mean.
_MEDIAN_SE_FACTOR = 1.2533
# An hour is low-volume if it has less than this fraction of its expected deliveries.
_LOW_VOLUME_RATIO = 1 / 3
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_SD = 1.4826


def detect_anomalous_hours(
    raw: DataFrame, now: datetime, threshold: float
) -> DataFrame:
    """Return the hours with an anomaly score beyond ``threshold``, with their ``reasons``.

    Hours after ``now``, or long before the source went into service, indicate clock errors. They
    are reported without scores, and the gap between them and the real history is not an outage.
    """
    hours = materialize(_with_service_start(_aggregate_hourly(raw)))
    hour = col("hour_start")
    clock_error = when(hour >= timestamp_ntz_lit(now), "future_dated").when(
        hour < col("service_start"), "before_service"
    )
    checks = {
        "low_volume": least("volume_score", "lull_score") < -threshold,
        "high_volume": col("volume_score") > threshold,
        "event_mix": col("mix_score") > threshold,
        "long_delay": col("delay_score") > threshold,
        "short_delay": col("delay_score") < -threshold,
    }
    reasons = array_compact(array([when(cond, name) for name, cond in checks.items()]))
    scored = _score_hours(hours.where(clock_error.isNull()), now).withColumn(
        "reasons", reasons
    )
    misdated = hours.where(clock_error.isNotNull()).select(
        *SITE_HOUR_KEY, "deliveries", "delay_mins", array(clock_error).alias("reasons")
    )
    return scored.where(size("reasons") > 0).unionByName(
        misdated, allowMissingColumns=True
    )


def _score_hours(counts: DataFrame, now: datetime) -> DataFrame:
    """Compute anomaly scores for every hour from each source's first hour up to ``now``."""
    sources = counts.groupBy("source_system").agg(
        F.min("hour_start").alias("first_hour")
    )
    hours = fill_missing_hours(counts, sources, col("first_hour"), now)
    hours = hours.withColumn("delay_mins", when(col("timed") > 0, col("delay_mins")))
    hours = with_seasonal_baseline(
        hours, col("deliveries"), "usual_deliveries"
    ).withColumn(
        "usual_delay_mins",
        median("delay_mins").over(Window.partitionBy("source_system")),
    )
    raw_scores = {
        "volume": _volume_score(col),
        "mix": _event_mix_score(),
        "delay": _delay_score(),
    }
    return _with_low_volume_scores(hours.withColumns(raw_scores)).select(
        *SITE_HOUR_KEY,
        "deliveries",
        "usual_deliveries",
        "delay_mins",
        "usual_delay_mins",
        *(
            (col(name) / _dispersion(name)).alias(f"{name}_score")
            for name in raw_scores
        ),
        (col("lull") / _dispersion("daily_volume")).alias("lull_score"),
    )


def _aggregate_hourly(raw: DataFrame) -> DataFrame:
    """Aggregate by source and hour. ``delay_mins`` is a median, robust to backdated outliers."""
    event_type = upper("event_type")
    log_delay = signed_log(col("delay"))
    deliveries = raw.select(
        upper("source_system").alias("source_system"),
        floor_time(coalesce("recorded_ts", "ingestion_ts"), HOUR).alias("hour_start"),
        when(event_type.isin(*EVENT_TYPES), event_type)
        .otherwise("OTHER")
        .alias("kind"),
        minutes_between("event_ts", "recorded_ts").alias("delay"),
    )
    return deliveries.groupBy(SITE_HOUR_KEY).agg(
        count("*").alias("deliveries"),
        *(
            count_if(col("kind") == category).alias(category)
            for category in _EVENT_CATEGORIES
        ),
        count("delay").alias("timed"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("delay_mins"),
        F.sum(log_delay).alias("log_delay"),
        F.sum(log_delay * log_delay).alias("log_delay_squares"),
    )


def _with_service_start(hours: DataFrame) -> DataFrame:
    window = Window.partitionBy("source_system")
    share = F.sum("deliveries").over(window.orderBy("hour_start")) / _sum_per_source(
        "deliveries"
    )
    quantile_hour = F.min(
        when(col("share") >= _SERVICE_START_QUANTILE, col("hour_start"))
    ).over(window)
    return hours.withColumn("share", share).withColumn(
        "service_start", quantile_hour - lit(WEEK)
    )


def _sum_per_source(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("source_system"))


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson unit deviance of an observed count."""
    log_term = when(
        observed > 0, observed * log(try_divide(observed, expected))
    ).otherwise(0.0)
    return greatest(2 * (log_term - observed + expected), lit(0.0))


def _volume_score(get_total: Callable[[str], Column]) -> Column:
    observed = get_total("deliveries")
    expected = get_total("usual_deliveries")
    return signum(observed - expected) * sqrt(_poisson_deviance(observed, expected))


def _with_low_volume_scores(hours: DataFrame) -> DataFrame:
    """Score each run of consecutive low-volume hours as a whole, and each day for comparison.

    At a small site, no single hour of an outage is significant on its own.
    """

    def score_period(period: Column) -> Column:
        return _volume_score(
            lambda name: F.sum(name).over(Window.partitionBy("source_system", period))
        )

    is_low_volume = col("deliveries") < col("usual_deliveries") * _LOW_VOLUME_RATIO
    run_id = count_if(~is_low_volume).over(
        Window.partitionBy("source_system").orderBy("hour_start")
    )
    return hours.withColumn("run", when(is_low_volume, run_id)).withColumns(
        {
            "lull": when(is_low_volume, score_period(col("run"))),
            "daily_volume": score_period(col("hour_start").cast("date")),
        }
    )


def _event_mix_score() -> Column:
    """Return the G statistic against the source's baseline mix, as a Wilson-Hilferty z-score."""
    hour_share = try_divide("deliveries", _sum_per_source("deliveries"))
    g_statistic = sum(
        _poisson_deviance(col(category), _sum_per_source(category) * hour_share)
        for category in _EVENT_CATEGORIES
    )
    degrees_of_freedom = len(_EVENT_CATEGORIES) - 1
    variance = 2 / (9 * degrees_of_freedom)
    z_score = (cbrt(g_statistic / degrees_of_freedom) - (1 - variance)) / variance**0.5
    return when(col("deliveries") > 0, z_score)


def _delay_score() -> Column:
    mean = try_divide(_sum_per_source("log_delay"), _sum_per_source("timed"))
    variance = (
        try_divide(_sum_per_source("log_delay_squares"), _sum_per_source("timed"))
        - mean * mean
    )
    residual = signed_log(col("delay_mins")) - signed_log(col("usual_delay_mins"))
    return when(
        variance > 1e-9, residual * sqrt(col("timed") / variance) / _MEDIAN_SE_FACTOR
    )


def _dispersion(score_col: str) -> Column:
    """Estimate each source's spread from its MAD, since bursty events cause overdispersion."""
    mad = percentile_approx(F.abs(score_col), 0.5).over(
        Window.partitionBy("source_system")
    )
    return greatest(mad * _MAD_TO_SD, lit(1.0))
