"""Verdict rules of the anomaly detector on hand-built baselines."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import daily
from spendlens.operators import anomaly

AS_OF = datetime(2024, 3, 20, 12)
B = [10, 12, 8, 11, 9, 10, 10]


def _score(spark, baseline_values, current, threshold=2.5):
    series = daily(spark, baseline_values, AS_OF.date()) if baseline_values else daily(spark, [], AS_OF.date())
    stats = anomaly.recent_baseline(series, AS_OF, ("project_id",))
    current_df = spark.createDataFrame([("p1", float(current))], "project_id string, current double")
    return anomaly.score_anomalies(current_df, stats, ("project_id",), threshold).collect()[0]


@pytest.mark.parametrize(
    "values, current, threshold, z, dev, flagged, severity",
    [
        ([], 50, 2.5, 0.0, 0.0, False, "unknown"),
        ([10, 12], 50, 2.5, 0.0, 0.0, False, "unknown"),
        (B, 20, 2.5, 7.75, 100.0, True, "critical"),
        (B, 13.5, 2.5, 2.71, 35.0, True, "high"),
        (B, 13, 2.5, 2.32, 30.0, False, "normal"),
        (B, 13, 2.0, 2.32, 30.0, True, "medium"),
        (B, 11.5, 1.0, 1.16, 15.0, True, "low"),
        (B, 0, 2.5, -7.75, -100.0, False, "normal"),
        ([8, 10, 12], 15, 2.5, 2.5, 50.0, False, "normal"),
        ([8, 10, 12], 16, 2.5, 3.0, 60.0, True, "high"),
        ([10, 10, 10], 10.01, 2.5, 5.0, 0.1, True, "critical"),
        ([10, 10, 10], 10, 2.5, 0.0, 0.0, False, "normal"),
    ],
)
def test_verdict_cases(spark, values, current, threshold, z, dev, flagged, severity):
    row = _score(spark, values, current, threshold)
    assert row.z_score == pytest.approx(z)
    assert row.deviation_percent == pytest.approx(dev)
    assert row.is_anomaly is flagged
    assert row.severity == severity


def test_messages_and_threshold(spark):
    assert _score(spark, [], 5).message == "Insufficient baseline data"
    short = _score(spark, [10, 12], 5)
    assert short.message == "Need at least 3 days of data"
    assert short.threshold is None
    high = _score(spark, B, 13.5)
    assert high.message == "Spending is 35% above normal - minor anomaly"
    assert high.threshold == 2.5
    assert _score(spark, B, 20).message == "Spending is 100% above normal - moderate anomaly"
    assert _score(spark, B, 13).message == "Spending is within normal range"


def test_today_inside_its_baseline_cannot_alert(spark):
    """With today among seven rows, z stays below (n-1)/sqrt(n) ~ 2.27."""
    values = [10] * 6 + [1000]
    series = daily(spark, values, date(2024, 3, 21))
    stats = anomaly.recent_baseline(series, AS_OF, ("project_id",), include_current=True)
    current = spark.createDataFrame([("p1", 1000.0)], "project_id string, current double")
    row = anomaly.score_anomalies(current, stats, ("project_id",)).collect()[0]
    assert row.z_score == pytest.approx(2.27)
    assert row.deviation_percent == pytest.approx(560.4)
    assert row.is_anomaly is False


def test_history_matches_pointwise_scoring(spark):
    """Each day of the one-pass history equals scoring that day on its own."""
    values = [10, 12, 8, 11, 9, 10, 10, 30, 9, 11]
    series = daily(spark, values, date(2024, 3, 21))
    history = {r.date: r for r in anomaly.anomaly_history(series, ("project_id",)).collect()}
    for d, r in history.items():
        earlier = [v for (dd, v) in zip(sorted(history), values) if dd < d][-7:]
        one = _score(spark, earlier, values[sorted(history).index(d)]) if earlier else None
        if one is not None:
            assert (r.z_score, r.is_anomaly, r.severity) == (one.z_score, one.is_anomaly, one.severity)


def test_history_ignores_rows_older_than_thirty_days(spark):
    rows = daily(spark, [10, 10, 10], date(2024, 1, 4))
    late = daily(spark, [50], date(2024, 3, 2))
    history = anomaly.anomaly_history(rows.unionByName(late), ("project_id",))
    last = history.where(F.col("date") == date(2024, 3, 1)).collect()[0]
    assert last.baseline_days == 0
    assert last.severity == "unknown"


def test_weekday_baseline_needs_two_samples(spark):
    from spendlens.schemas import BASELINE

    rows = [
        ("p1", date(2024, 3, 4), 2, 10.0, None),
        ("p1", date(2024, 3, 11), 2, 20.0, None),
        ("p1", date(2024, 3, 12), 3, 7.0, None),
    ]
    out = {r.day_of_week: r for r in anomaly.weekday_baseline(spark.createDataFrame(rows, BASELINE)).collect()}
    assert out[2].mean_spend == 15.0 and out[2].samples == 2
    assert out[3].mean_spend is None and out[3].samples == 1
