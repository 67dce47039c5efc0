"""Tests for the ML models: holdout accuracy, data leakage and detection of injected anomalies."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    at,
    row_multiset,
    run_reference_sql,
    delivery,
    make_df,
    make_raw_df,
    read_snapshot,
)
from wardflow.learning import queries
from wardflow.learning.anomalies import detect_anomalous_hours
from wardflow.learning.seasonal import forecast_arrivals
from wardflow.learning.triage import with_predicted_stay, with_transfer_probability
from wardflow.schema import EVENT_TYPES, HOME, LEFT_UNSEEN, WARD
from wardflow.sources.snapshot import HISTORY_START

HOUR = timedelta(hours=1)
OUTCOME_SCHEMA = (
    "source_system string, arrival_ts timestamp_ntz, triage_mins long, "
    "outcome string, stay_mins long"
)


def get_reference_outcomes(snapshot_dir):
    return run_reference_sql(
        "attendance_outcomes", **read_snapshot(snapshot_dir)
    ).to_pandas()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_transfer_probabilities_meet_holdout_auc_and_calibration_thresholds(
    spark, samples, size
):
    predictions = (
        queries.predict_ward_transfer(spark, str(samples / size)).toArrow().to_pandas()
    )
    assert predictions.probability.between(0, 1).all()
    labeled = predictions.dropna()
    transferred = labeled.transferred.astype(bool)
    mean_rank = labeled.probability.rank()[transferred].mean()
    assert (mean_rank - (transferred.sum() + 1) / 2) / (~transferred).sum() >= 0.62
    assert labeled.probability.mean() == pytest.approx(transferred.mean(), abs=0.08)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_stay_predictions_outperform_median_baseline(spark, samples, size):
    triaged = get_reference_outcomes(samples / size).dropna(subset="triage_mins")
    training_stays = triaged.stay_mins[triaged.arrival_ts < queries.PREDICT_FROM]
    predictions = (
        queries.predict_stay_minutes(spark, str(samples / size)).toArrow().to_pandas()
    )
    assert len(predictions) == len(triaged) - len(training_stays)
    assert predictions.predicted_mins.between(0, 1440).all()
    holdout = predictions[predictions.stay_mins.between(0, 1440)]
    baseline_mae = (
        (holdout.stay_mins - training_stays[training_stays.between(0, 1440)].median())
        .abs()
        .mean()
    )
    assert (
        holdout.stay_mins - holdout.predicted_mins
    ).abs().mean() <= 0.92 * baseline_mae


def test_forecast_outperforms_site_mean_baseline(spark, samples):
    start, end = HISTORY_START, queries.FORECAST_FROM
    arrivals = get_reference_outcomes(samples / "sf0.1")
    training = arrivals[arrivals.arrival_ts.between(start, end, inclusive="left")]
    site_means = training.source_system.value_counts() / ((end - start) / HOUR)
    holdout = (
        queries.forecast_hourly_arrivals(spark, str(samples / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    assert holdout.source_system.value_counts().to_dict() == dict.fromkeys(
        site_means.index, 168
    )
    baseline_sse = (
        (holdout.arrivals - holdout.source_system.map(site_means)) ** 2
    ).sum()
    assert ((holdout.arrivals - holdout.forecast) ** 2).sum() <= 0.85 * baseline_sse


def test_forecast_ignores_arrivals_outside_the_training_period(spark):
    def run_forecast(*extra_arrivals):
        arrivals = [("NORTH", at(days=day)) for day in range(7)] + list(extra_arrivals)
        arrivals_df = make_df(
            spark, "source_system string, arrival_ts timestamp_ntz", arrivals
        )
        return forecast_arrivals(arrivals_df, at(), at(days=7)).toArrow()

    excluded_arrivals = [("NORTH", at(days=8))] * 9 + [
        ("NORTH", at(-1)),
        ("NEW", at(days=8)),
        (None, at()),
    ]
    actual = run_forecast(*excluded_arrivals)
    assert row_multiset(actual.drop_columns("arrivals")) == row_multiset(
        run_forecast().drop_columns("arrivals")
    )
    assert row_multiset(actual, "arrivals") == {0: 167, 9: 1}


def test_predictions_handle_unseen_sites_and_outlier_waits(spark):
    training_rows = [
        ("NORTH", at(hours=n), wait, WARD if wait < 10 else HOME, 400 - 5 * wait)
        for n, wait in enumerate(Random(0).choices(range(40), k=200))
    ]
    edge_cases = [
        ("NEW", at(), 2),
        (None, at(), 30),
        ("NORTH", at(), -525_600),
        ("", at(), 10**9),
    ]
    training_df = make_df(spark, OUTCOME_SCHEMA, training_rows)
    test_df = make_df(spark, OUTCOME_SCHEMA, edge_cases)
    probabilities = dict(
        row_multiset(
            with_transfer_probability(training_df, test_df),
            "triage_mins",
            "probability",
        ).keys()
    )
    stays = dict(
        row_multiset(
            with_predicted_stay(training_df, test_df), "triage_mins", "predicted_mins"
        ).keys()
    )
    assert all(
        0 <= probabilities[wait] <= 1 and 0 <= stays[wait] <= 1440
        for _, _, wait in edge_cases
    )
    assert probabilities[2] > 0.5 > probabilities[30] and stays[2] > stays[30]


def test_predictions_handle_zero_or_one_training_example(spark):
    unlabeled_df = make_df(spark, OUTCOME_SCHEMA, [("NORTH", at(), 5, None, -3)])
    assert row_multiset(
        with_transfer_probability(unlabeled_df, unlabeled_df), "probability"
    ) == {0.5: 1}
    assert row_multiset(
        with_predicted_stay(unlabeled_df, unlabeled_df), "predicted_mins"
    ) == {0.0: 1}
    labeled_df = unlabeled_df.withColumns({"outcome": lit(WARD), "stay_mins": lit(90)})
    assert with_transfer_probability(labeled_df, unlabeled_df).first().probability > 0.5
    assert row_multiset(
        with_predicted_stay(labeled_df, unlabeled_df), "predicted_mins"
    ) == {90.0: 1}


def test_flags_injected_anomalies_without_false_positives(spark):
    rng = Random(0)
    start = datetime(2026, 3, 2)
    hours = 28 * 24
    anomalies_by_hour = {
        108: "low_volume",
        204: "high_volume",
        300: "event_mix",
        396: "long_delay",
    }
    deliveries = [delivery(None, None, None, None), delivery("x", source_system=None)]
    for hour in range(hours):
        anomaly = anomalies_by_hour.get(hour)
        baseline_count = sum(
            rng.random() < (0.2 if hour % 24 >= 8 else 0.05) for _ in range(200)
        )
        for _ in range(
            {"low_volume": 0, "high_volume": 200}.get(anomaly, baseline_count)
        ):
            recorded_ts = start + (hour + rng.random()) * HOUR
            delay = timedelta(
                minutes=90 if anomaly == "long_delay" else rng.randrange(1, 10)
            )
            event_type = (
                LEFT_UNSEEN if anomaly == "event_mix" else rng.choice(EVENT_TYPES[:4])
            )
            deliveries.append(
                delivery("e", event_type, recorded_ts - delay, recorded_ts)
            )
    flagged_df = detect_anomalous_hours(
        make_raw_df(spark, deliveries), start + hours * HOUR, 4.0
    )
    expected = {
        (start + hour * HOUR, (anomaly,)): 1
        for hour, anomaly in anomalies_by_hour.items()
    }
    expected |= {(at(days=days), ("future_dated",)): 1 for days in (0, 1)}
    assert row_multiset(flagged_df, "hour_start", "reasons") == expected


def test_flags_long_outage_of_low_volume_sender_within_hourly_threshold(spark):
    outage_hours = range(200, 230)
    deliveries = [
        delivery("e", recorded_ts=at(hours=n))
        for n in range(600)
        if n not in outage_hours
    ] * 2
    raw_df = make_raw_df(spark, deliveries).withColumn("event_ts", col("recorded_ts"))
    flagged = detect_anomalous_hours(raw_df, at(hours=600), 4.0).toArrow()
    assert row_multiset(flagged, "hour_start") == {at(hours=n): 1 for n in outage_hours}
    assert min(row_multiset(flagged, "volume_score")) > -4


def test_scores_large_and_negative_delays_against_per_sender_baseline(spark):
    rng, start = Random(0), datetime(2019, 1, 7)
    anomalous_delays = {100: 3 * 24 * 60, 200: -150}

    def make_delayed_delivery(sender, hour, baseline_delay):
        delay = timedelta(
            minutes=anomalous_delays.get(hour, baseline_delay + rng.randrange(-3, 4))
        )
        recorded_ts = start + hour * HOUR
        return delivery(
            "e", HOME, recorded_ts - delay, recorded_ts, source_system=sender
        )

    deliveries = [
        make_delayed_delivery("SLOW", hour, 150) for hour in [*range(300)] * 5 + [-9000]
    ]
    deliveries += [make_delayed_delivery(None, hour, 8) for hour in [*range(300)] * 5]
    flagged = detect_anomalous_hours(
        make_raw_df(spark, deliveries), start + 300 * HOUR, 4.0
    ).collect()
    assert {(r.source_system, r.hour_start, *r.reasons) for r in flagged} == {
        ("SLOW", start - 9000 * HOUR, "before_service"),
        *((sender, start + 100 * HOUR, "long_delay") for sender in ("SLOW", None)),
        *((sender, start + 200 * HOUR, "short_delay") for sender in ("SLOW", None)),
    }
    assert {r.delay_mins for r in flagged if r.delay_score} == set(
        anomalous_delays.values()
    )
