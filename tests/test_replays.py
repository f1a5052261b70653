"""Replays: each replayed hour equals a single run of the check (and its alerts) at that hour."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
from spendlens.functions.clock import AsOf, end_of_hour
from spendlens.functions.columns import ts_lit
from spendlens.operators import filters, monitor, replay
from spendlens.plans import checks
from spendlens.plans.common import billing_lines

START, END = datetime(2026, 3, 30, 22), datetime(2026, 4, 1, 1)


@pytest.fixture(scope="module")
def replayed(spark, medium, tmp_path_factory):
    hours = checks.hourly_check_replay(spark, medium, START, END).cache()
    alerts = checks.alert_history_replay(spark, medium, START, END, str(tmp_path_factory.mktemp("outbox"))).cache()
    return hours, alerts


@pytest.mark.parametrize("hour", [START, datetime(2026, 3, 31, 0), datetime(2026, 3, 31, 13), datetime(2026, 4, 1, 0), END])
def test_replayed_hour_equals_one_check(spark, medium, replayed, hour, tmp_path):
    hours, alerts = replayed
    one = checks.project_cost_check(spark, medium, end_of_hour(hour), str(tmp_path / "w"))
    got = hours.where(F.col("check_hour") == ts_lit(hour)).drop("check_hour")
    assert not oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(one))
    outbox = checks.cost_alert_outbox(spark, medium, end_of_hour(hour), str(tmp_path / "a"))
    got_alerts = alerts.where(F.col("check_hour") == ts_lit(hour))
    assert not oracle.diff(oracle.rows_of_spark(got_alerts), oracle.rows_of_spark(outbox))


def test_replay_covers_every_hour(replayed):
    hours, _ = replayed
    assert hours.select("check_hour").distinct().count() == int((END - START).total_seconds() // 3600) + 1


def test_lasting_anomaly_alerts_every_hour(replayed):
    _, alerts = replayed
    per_project = alerts.groupBy("project_id").count().collect()
    assert per_project and max(r["count"] for r in per_project) > 1


def test_account_alerts_equal_single_checks_of_the_account(spark, small, tmp_path):
    """At the first, a middle and the last alerting hour of each account, and at an hour before each without an alert."""
    lines = billing_lines(spark, small)
    alerts = checks.account_cost_alerts(spark, small, warehouse=str(tmp_path)).collect()
    found = {(r["billing_account_id"], r["check_hour"]): r for r in alerts}
    assert found and len(found) == len(alerts)
    for account in sorted({a for a, _ in found}):
        hours = sorted(h for a, h in found if a == account)
        quiet = next(h - timedelta(hours=1) for h in hours if (account, h - timedelta(hours=1)) not in found)
        for hour in {hours[0], hours[len(hours) // 2], hours[-1], quiet}:
            own = lines.where(F.col("billing_account_id") == account)
            at = AsOf(hour + timedelta(hours=1) - timedelta(microseconds=1))
            check = monitor.cost_check(monitor.check_rollup(own, at, ()), at, ()).first()
            row = found.get((account, hour))
            assert check["is_anomaly"] == (row is not None)
            if row is None:
                continue
            assert (row["severity"], round(row["month_total"], 6)) == (check["severity"], round(check["month_total"], 6))
            assert row["subject"] == f"[{row['severity'].upper()}] Cost anomaly detected (${row['month_total']:.2f})"
            month = filters.charges_only(filters.month_to_date(own, at))
            top = month.groupBy("service_name").agg(F.sum("cost").alias("c")).orderBy(F.desc("c"), "service_name").limit(5).collect()
            assert [c["service_name"] for c in row["contributors"]] == [t["service_name"] for t in top]
            vms = month.where("resource_name is not null").groupBy("project_id", "resource_name").agg(F.sum("cost").alias("c"))
            best = vms.orderBy(F.desc("c"), F.asc_nulls_last("project_id"), "resource_name").first()
            assert (row["target_project_id"], row["target_resource"]) == (best["project_id"], best["resource_name"])


def test_charges_meet_the_days_of_alerts_before_they_are_repeated(spark):
    """Each alerting hour has the charges of its month's shards so far whose usage has begun, null keys and repeated rows too."""
    charges = [
        ("p", "a", date(2026, 3, 5), datetime(2026, 3, 5, 7), Decimal(1)), ("p", "a", date(2026, 3, 5), datetime(2026, 3, 5, 7), Decimal(1)),
        ("p", "a", date(2026, 3, 5), datetime(2026, 3, 5, 9), Decimal(2)), ("p", None, date(2026, 3, 6), datetime(2026, 2, 27, 9), Decimal(4)),
        ("p", "b", date(2026, 3, 5), datetime(2026, 3, 6, 1), Decimal(8)), ("p", "b", date(2026, 2, 28), datetime(2026, 3, 1), Decimal(16)),
        ("p", "b", date(2026, 3, 31), datetime(2026, 3, 31, 23), Decimal(32)), (None, "a", date(2026, 3, 1), datetime(2026, 3, 1), Decimal(64)),
        ("q", "a", date(2026, 3, 1), datetime(2026, 3, 1), Decimal(128)), ("p", "a", date(2026, 3, 1), datetime(2026, 3, 1), None),
    ]
    alerts = [("p", datetime(2026, 3, 5, 8)), ("p", datetime(2026, 3, 6, 0)), ("p", datetime(2026, 3, 6, 1)), ("p", datetime(2026, 4, 1)), (None, datetime(2026, 3, 1))]
    rollup = spark.createDataFrame(charges, "project_id string, name string, shard_date date, uh timestamp, pos decimal(18,6)")
    anomalous = spark.createDataFrame(alerts, "project_id string, check_hour timestamp").withColumn("D", F.to_date("check_hour"))
    got = replay._amounts_at(rollup, anomalous, datetime(2026, 3, 1), datetime(2026, 4, 1), "name")
    want = {}
    for project, hour in alerts:
        for owner, name, shard, start, cost in charges:
            if owner == project and shard <= hour.date() and shard.month == hour.month and start <= hour and cost is not None:
                want[project, hour, name] = want.get((project, hour, name), 0) + float(cost)
    assert {(r["project_id"], r["check_hour"], r["name"]): r["amount"] for r in got.collect()} == want
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
