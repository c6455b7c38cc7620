"""Tests for predictive models, workload forecasting and anomaly detection."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from labtrail.mining.queries import handover_rank
from labtrail.models import anomalies, queries, workload
from labtrail.models.contexts import ShrinkageEstimator
from labtrail.schemas import EVENT_LOG, TABLES
from tests.compare import query_definitions
from tests.lab import make_audit_row, make_dataframe, rows_of, trail, utc_after

ROUTES_SQL = """
SELECT *, coalesce(specimen_type, '?') AS kind, min(first_at) OVER route AS began_at,
       lead(event_name) OVER route AS next_name, lead(first_at) OVER route AS next_at
FROM case_visits LEFT JOIN requisitions USING (requisitionid)
WINDOW route AS (PARTITION BY requisitionid ORDER BY first_at, event_name)"""
CUTOFF = pd.Timestamp("2024-10-01")


def compute_unexplained_variance_ratio(
    profiles: pd.DataFrame, clusters: pd.Series
) -> float:
    assert sorted(profiles.index) == sorted(clusters.index)
    residuals = profiles - profiles.groupby(clusters).transform("mean")
    return (
        np.square(residuals).to_numpy().sum()
        / np.square(profiles - profiles.mean()).to_numpy().sum()
    )


def get_activity_counts(lab_dir: str, key: str) -> pd.DataFrame:
    sql = f"SELECT {key}, event_name, count(*) AS n FROM event_log WHERE {key} IS NOT NULL GROUP BY ALL"
    return (
        query_definitions(lab_dir, sql)
        .pivot(index=key, columns="event_name", values="n")
        .fillna(0)
    )


def test_ihc_need_prediction_exceeds_auc_threshold(spark, sample_lab):
    predictions = queries.ihc_need_prediction(spark, sample_lab).toPandas()
    assert predictions.probability.between(0, 1).all()
    positives, negatives = (
        predictions.probability[predictions.needs_ihc == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.8


def test_workload_forecast_beats_daily_mean_baseline(spark, sample_lab):
    history_sql = (
        "SELECT * FROM lab_events WHERE eventdate BETWEEN '2024-01-01' AND '2024-11-03'"
    )
    daily_mean = (
        query_definitions(sample_lab, history_sql).eventcategory.value_counts() / 308
    )
    forecasts = queries.daily_workload_forecast(spark, sample_lab).toPandas()
    baseline_error = (
        (forecasts.actual - forecasts.eventcategory.map(daily_mean)).abs().sum()
    )
    assert (forecasts.actual - forecasts.forecast).abs().sum() < 0.7 * baseline_error


def test_workload_forecast_repeats_weekly_pattern_without_data_leakage(spark):
    mondays = [
        datetime(2024, 1, 1) + timedelta(weeks=week)
        for week in [0, 0, 1, 1, 2, 2, *[3] * 9]
    ]
    forecast_df = workload.forecast(
        trail(spark, *(make_audit_row(None, "SKAN", day) for day in mondays)),
        date(2024, 1, 22),
        2,
    )
    assert rows_of(
        forecast_df.where("eventcategory = 'SKAN'"), "actual", "forecast"
    ) == [(0, 0), (9, pytest.approx(2))]
    assert (
        rows_of(forecast_df.where("eventcategory != 'SKAN'"), "actual", "forecast")
        == [(0, 0)] * 8
    )


def test_rare_and_unseen_contexts_shrink_toward_global_mean(spark):
    train_df = spark.createDataFrame(
        [("a", 1.0)] * 8 + [(None, 0.0)] * 2, "kind string, outcome double"
    )
    model = ShrinkageEstimator.fit(
        train_df, [["kind"]], "outcome", "avg(outcome)", prior=2
    )
    predictions_df = model.predict(
        spark.createDataFrame([("a",), (None,), ("new",)], "kind string"), "estimate"
    )
    assert dict(rows_of(predictions_df)) == pytest.approx(
        {"a": 0.96, None: 0.4, "new": 0.8}
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("turnaround_prediction", "predicted_hours"),
        ("ihc_need_prediction", "probability"),
        ("next_activity_prediction", "predicted_next"),
        ("daily_workload_forecast", "forecast"),
        ("case_anomaly_scores", "score"),
    ],
)
def test_estimates_are_finite_and_non_negative_on_messy_data(
    spark, messy_lab, name, column
):
    estimates = getattr(queries, name)(spark, messy_lab).toPandas()[column]
    assert len(estimates) > 0
    assert (np.isfinite(estimates) & (estimates >= 0)).all()


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = random.Random(1)
    normal_trace = [20, 30, 40, 60, 80]

    def make_case(case_id, activities=normal_trace, wait_factor=1.0, users=None):
        hours = np.cumsum(
            [0, *(wait_factor * rng.uniform(8, 12) for _ in activities[1:])]
        )
        steps = zip(activities, hours, users or activities, strict=True)
        base_event = {"requisitionid": case_id, "event_type": 2}
        return [
            base_event
            | {
                "event_name": activity,
                "happened_at": utc_after(3600 * hour),
                "username": user,
            }
            for activity, hour, user in steps
        ]

    anomalous_events = (
        make_case(-1, [20, 60, 40, 30, 80])
        + make_case(-2, wait_factor=30)
        + make_case(-3, users=[20, 30, 40, 20, 80])
    )
    anomalous_events += make_case(
        -4, [20, 30, 40, 60, 80, 80, 80], users=[20, 30, 40, 60, 80, 81, 82]
    )
    log_df = make_dataframe(
        spark,
        anomalous_events
        + [event for case_id in range(500) for event in make_case(case_id)],
        EVENT_LOG,
    )
    scores_df = anomalies.score_cases(
        log_df, make_dataframe(spark, [], TABLES["requisitions"])
    )
    top_anomalies_df = (
        scores_df.where("flagged").orderBy("score", ascending=False).limit(4)
    )
    assert dict(rows_of(top_anomalies_df, "requisitionid", "reason")) == {
        -1: "route",
        -2: "wait",
        -3: "staffing",
        -4: "staffing",
    }
    assert scores_df.where("flagged").count() <= 15
