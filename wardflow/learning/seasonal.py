"""Seasonal baselines per site and hour of the week, and arrival forecasts based on them."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    weekday,
    when,
)

from wardflow.functions.clock import (
    HOUR,
    MICROSECOND,
    WEEK,
    floor_time,
    timestamp_ntz_lit,
)
from wardflow.operators.calendar import explode_periods
from wardflow.operators.joins import null_safe_join
from wardflow.storage.scratch import materialize

SITE_HOUR_KEY = ["source_system", "hour_start"]

# Prior strength: at this many events, a site's seasonal factor and the pooled one weigh the same.
_PRIOR_EVENTS = 200.0


def fill_missing_hours(
    counts: DataFrame, sites: DataFrame, start: Column, end: datetime
) -> DataFrame:
    """Return ``counts`` for every site and hour from ``start`` up to ``end``, zero-filling gaps."""
    grid = explode_periods(
        sites, start, timestamp_ntz_lit(end - MICROSECOND), HOUR, "hour_start"
    )
    return null_safe_join(
        grid.select(SITE_HOUR_KEY), counts, SITE_HOUR_KEY, "left"
    ).fillna(0)


def with_seasonal_baseline(
    hours: DataFrame, observed: Column, output_col: str
) -> DataFrame:
    """Add a baseline: the site's mean hourly count times its hour-of-day and weekday factors.

    ``hours`` has one row per site and hour. Only rows where ``observed`` is not null are used for
    fitting. A small site's factors are shrunk towards the pooled factors of all sites.
    """
    level = avg(observed).over(Window.partitionBy("source_system"))
    season_cols = {"_hour": F.hour("hour_start"), "_weekday": weekday("hour_start")}
    df = base_df = hours.withColumns(
        {
            "_seen": observed,
            "_mean": when(observed.isNotNull(), level),
            output_col: level,
            **season_cols,
        }
    )
    observed_sum = F.sum("_seen")
    expected_sum = F.sum("_mean")
    for season_col in season_cols:
        pooled_factor = coalesce(
            try_divide(observed_sum, expected_sum), lit(1.0)
        ).alias("_shared")
        window = Window.partitionBy("source_system", season_col)
        prior = col("_shared")
        site_factor = (observed_sum.over(window) + _PRIOR_EVENTS * prior) / (
            expected_sum.over(window) + _PRIOR_EVENTS
        )
        # Safe to broadcast: a seasonal column has at most 24 distinct values.
        df = df.join(
            broadcast(base_df.groupBy(season_col).agg(pooled_factor)), season_col
        )
        df = df.withColumn(
            output_col, col(output_col) * coalesce(site_factor, prior)
        ).drop("_shared")
    return df.select(*hours.columns, output_col)


def forecast_arrivals(
    outcomes: DataFrame,
    train_from: datetime,
    train_to: datetime,
    horizon: timedelta = WEEK,
) -> DataFrame:
    """Return the ``forecast`` and known ``arrivals`` per site and hour from ``train_to`` onwards.

    Both training bounds must be on the hour. Sites with no arrivals between them get no forecast.
    """
    hour = col("hour_start")
    counts = materialize(
        outcomes.dropna(subset="source_system")
        .groupBy("source_system", floor_time("arrival_ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("arrivals"))
    )
    in_training = (hour >= timestamp_ntz_lit(train_from)) & (
        hour < timestamp_ntz_lit(train_to)
    )
    sites = counts.where(in_training).select("source_system").distinct()
    hours = fill_missing_hours(
        counts, sites, timestamp_ntz_lit(train_from), train_to + horizon
    )
    forecast = with_seasonal_baseline(
        hours, when(in_training, col("arrivals")), "forecast"
    )
    return forecast.where(hour >= timestamp_ntz_lit(train_to))
