"""Reports on wait times, length of stay and attendance outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count_if,
    grouping_id,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardflow.functions.clock import minutes_between, week_start
from wardflow.operators.latest import pivot_latest
from wardflow.operators.percentiles import build_histogram, percentile
from wardflow.plans import attendances
from wardflow.plans.staging import VERSION_ORDER, standardise
from wardflow.schema import EVENT_TYPES, HOME, LEFT_UNSEEN, WARD

FOUR_HOURS_MINS = 240
# From most to least urgent.
TRIAGE_CATEGORIES = ("1", "2", "3", "4", "5")


def compute_durations(outcomes: DataFrame) -> DataFrame:
    """Unpivot to one row per attendance and ``measure`` (triage, review, stay).

    Rows with null or negative ``mins`` are dropped.
    """
    measures = {f"{name}_mins": name for name in ("triage", "review", "stay")}
    return (
        outcomes.withColumnsRenamed(measures)
        .unpivot(
            ["source_system", "arrival_ts"], list(measures.values()), "measure", "mins"
        )
        .where(col("mins") >= 0)
    )


def compute_daily_waits(outcomes: DataFrame) -> DataFrame:
    """Compute exact statistics for each measure per site and arrival date."""
    group_cols = ["source_system", "arrival_date", "measure"]
    durations = compute_durations(outcomes).withColumn(
        "arrival_date", col("arrival_ts").cast("date")
    )
    count = F.sum("frequency")
    return (
        build_histogram(durations, group_cols, "mins")
        .groupBy(*group_cols)
        .agg(
            count.alias("attendances"),
            (F.sum(col("mins") * col("frequency")) / count).alias("mean_mins"),
            percentile("mins", 50).alias("median_mins"),
            percentile("mins", 95).alias("p95_mins"),
            F.max("mins").alias("max_mins"),
        )
    )


def estimate_wait_percentiles(
    outcomes: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each measure's percentiles per site and overall (null site) using small sketches."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "mins", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        compute_durations(outcomes.dropna(subset="source_system"))
        .groupingSets(
            [["source_system", "measure"], ["measure"]], "source_system", "measure"
        )
        .agg(
            F.count("*").alias("attendances"),
            *(
                estimates[index].alias(f"p{p}_mins")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def compute_outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes and stays within four hours by site and week.

    The result includes subtotals and a grand total.
    """
    outcome = col("outcome")
    stay_mins = col("stay_mins")
    conditions = {
        "attendances": lit(True),
        "home": outcome == HOME,
        "ward": outcome == WARD,
        "left_unseen": outcome == LEFT_UNSEEN,
        "no_outcome": outcome.isNull(),
        "timed": stay_mins >= 0,
        "within_4h": stay_mins.between(0, FOUR_HOURS_MINS),
    }
    # Pre-aggregate by week because the cube expands each input row into four.
    weekly = outcomes.groupBy(
        "source_system", week_start("arrival_ts").alias("week_start")
    ).agg(*(count_if(condition).alias(name) for name, condition in conditions.items()))
    level = lit(["system_week", "system", "week", "total"])[grouping_id()]
    totals = weekly.cube("source_system", "week_start").agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in conditions)
    )
    share = try_divide("within_4h", "timed").alias("within_4h_share")
    return totals.select(
        "level", "source_system", "week_start", *conditions, share
    ).drop("within_4h")


def summarise_pathways(staged: DataFrame) -> DataFrame:
    """Compute the attendance count, share and median duration of each event type sequence."""
    latest = pivot_latest(
        staged.dropna(subset="attendance_id"),
        ["attendance_id"],
        "event_type",
        {event_type: [event_type] for event_type in EVENT_TYPES},
        ["recorded_ts", "event_ts"],
    )
    step_structs = [
        struct(
            col(event_type)["event_ts"].alias("at"),
            lit(rank),
            lit(event_type).alias("kind"),
        )
        for rank, event_type in enumerate(EVENT_TYPES)
    ]
    steps = sort_array(
        F.filter(array(step_structs), lambda step: step["at"].isNotNull())
    )
    timestamped = latest.where(
        coalesce(*(step["at"] for step in step_structs)).isNotNull()
    )
    pathways = timestamped.select(steps.alias("steps")).select(
        array_join("steps.kind", ">").alias("pathway"),
        minutes_between(array_min("steps.at"), array_max("steps.at")).alias(
            "span_mins"
        ),
    )
    counts = (
        build_histogram(pathways, ["pathway"], "span_mins")
        .groupBy("pathway")
        .agg(
            F.sum("frequency").alias("attendances"),
            percentile("span_mins", 50).alias("median_span_mins"),
        )
    )
    # Six event types give at most 1,956 pathways, so an unpartitioned window is safe at any scale.
    share = col("attendances") / F.sum("attendances").over(Window.partitionBy())
    return counts.select(
        "pathway", "attendances", share.alias("share"), "median_span_mins"
    )


def compute_waits_by_category(events: DataFrame) -> DataFrame:
    """Compute review waits and ward transfers by the ``triage_category`` column of ``events``.

    If duplicates of a triage event's latest version disagree, the most urgent category is used.
    """
    category = col("triage_category")
    urgency = -when(category.isin(*TRIAGE_CATEGORIES), category).cast("long")
    staged = (
        standardise(events, "triage_category")
        .groupBy("event_id")
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("version"),
            F.max(struct("recorded_ts", urgency.alias("urgency"))).alias("latest"),
        )
        .select(
            "event_id", "version.*", (-col("latest.urgency")).alias("triage_category")
        )
    )
    wait_mins = when(col("review_mins") >= 0, col("review_mins"))
    return (
        attendances.build_outcomes(staged, of_triage=["triage_category"])
        .groupBy("triage_category")
        .agg(
            F.count("*").alias("attendances"),
            count_if(col("outcome") == WARD).alias("ward_transfers"),
            F.count(wait_mins).alias("reviewed"),
            avg(wait_mins).alias("mean_review_mins"),
        )
    )
