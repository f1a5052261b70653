"""Report operators on hand-built billing lines: periods, unnesting, shares, rates, budgets."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

import oracle
from builders import line, lines
from spendlens.operators import filters, monitor, reports
from spendlens.settings import RESOURCE_LABEL_KEY


def test_month_follows_the_shard_not_the_usage(spark):
    usage = datetime(2024, 2, 29, 10)
    df = lines(spark, [line(usage, 5, shard=date(2024, 2, 29)), line(usage, 7, shard=date(2024, 3, 1))])
    kept = filters.month_to_date(df, datetime(2024, 3, 10, 12)).collect()
    assert [float(r.cost) for r in kept] == [7.0]


def test_trailing_days_keeps_n_plus_one_shards(spark):
    as_of = datetime(2024, 3, 31, 12)
    df = lines(spark, [line(datetime(2024, 3, 31) - timedelta(days=i), 1) for i in range(40)])
    assert filters.trailing_days(df, as_of, 30).select("shard_date").distinct().count() == 31


def test_with_label_unnests_only_the_exact_key(spark):
    key = RESOURCE_LABEL_KEY
    t = datetime(2024, 3, 1)
    df = lines(
        spark,
        [
            line(t, 1, labels=None),
            line(t, 1, labels=[]),
            line(t, 1, labels=[("team", "a")]),
            line(t, 1, labels=[(key, "vm-1"), ("x", "y"), (key, "vm-2")]),
            line(t, 1, labels=[(key.upper(), "vm-3")]),
        ],
    )
    assert sorted(r.resource_name for r in filters.with_label(df).collect()) == ["vm-1", "vm-2"]


def test_month_total_of_nothing_is_zero(spark):
    df = lines(spark, [line(datetime(2024, 1, 1), 5)])
    assert reports.month_total(df, datetime(2024, 3, 10), ()).collect()[0].month_total == 0.0


def test_burn_rate_under_an_hour(spark):
    as_of = datetime(2024, 3, 10, 12, 0)
    df = lines(spark, [line(as_of - timedelta(minutes=59), 5)])
    rated = reports.burn_rate(reports.sku_spend(df, as_of), as_of).collect()[0]
    assert rated.hours_running == 0 and rated.cost_per_hour is None
    top = reports.top_skus(df, as_of, ("project_id",)).collect()[0]
    assert top.hours_running == 0 and top.cost_per_hour == 0.0


def test_sunday_is_day_one(spark):
    df = lines(spark, [line(datetime(2024, 3, 10, 3), 5)])
    row = reports.daily_spend(df, datetime(2024, 3, 10, 23), ("project_id",)).collect()[0]
    assert row.day_of_week == 1


def test_service_share_divides_by_the_net_total(spark):
    t = datetime(2024, 3, 5)
    df = lines(spark, [line(t, 60, service="a"), line(t, 40, service="b"), line(t, -20, service="c")])
    shares = {r.service_name: r.percentage_of_total for r in reports.service_share(df, t, ("project_id",)).collect()}
    assert shares == {"a": 75.0, "b": 50.0}
    zero = lines(spark, [line(t, 10, service="a"), line(t, -10, service="b")])
    assert reports.service_share(zero, t, ()).collect()[0].percentage_of_total is None


def test_today_spend_over_all_skus_or_the_top_ten(spark):
    as_of = datetime(2024, 3, 20, 12)
    rows = [line(datetime(2024, 3, 5), 100, sku=f"s{i}") for i in range(10)]
    rows.append(line(datetime(2024, 3, 20, 1), 50, sku="new"))
    skus = reports.sku_spend(lines(spark, rows), as_of)
    assert reports.today_spend(skus, ("project_id",)).collect()[0].today_spend == 50.0
    assert reports.today_spend(skus, ("project_id",), top_n=10).collect()[0].today_spend == 0.0


def test_rolling_window_spans_twenty_five_rows(spark):
    rows = [("p1", datetime(2024, 3, 1) + timedelta(hours=i), float(i + 1)) for i in range(26)]
    hourly = spark.createDataFrame(rows, "project_id string, hour timestamp, hourly_spend double")
    out = reports.cost_velocity(hourly, ("project_id",)).orderBy("hour").collect()
    assert out[0].rolling_24h_avg == 1.0 and out[0].rolling_24h_stddev is None
    assert out[24].rolling_24h_avg == 13.0
    assert out[25].rolling_24h_avg == 14.0
    assert out[25].rolling_24h_stddev == pytest.approx(7.3598, abs=1e-4)


def test_budget_threshold_is_strict_and_zero_budget_has_no_percent(spark):
    totals = spark.createDataFrame(
        [("a", 75.0), ("b", 75.01), ("c", 20.0), ("d", 80.0)], "project_id string, month_total double"
    )
    budgets = spark.createDataFrame(
        [("a", 100.0, None, None), ("b", 100.0, None, None), ("c", 0.0, None, None)],
        "project_id string, budget_limit double, alert_fraction double, alert_email string",
    )
    out = {r.project_id: r for r in monitor.budget_status(totals, budgets).collect()}
    assert out["a"].budget_exceeded is False and out["b"].budget_exceeded is True
    assert out["c"].budget_percent == 0.0
    assert out["d"].budget_limit == 100.0 and out["d"].budget_exceeded is True


def test_null_project_is_its_own_series(spark):
    t = datetime(2024, 3, 5)
    df = lines(spark, [line(t, 3, project=None), line(t, 4, project="p1"), line(t, 5, project=None)])
    totals = {r.project_id: r.month_total for r in reports.month_total(df, t, ("project_id",)).collect()}
    assert totals == {None: 8.0, "p1": 4.0}


def test_results_do_not_depend_on_partitioning(spark, medium):
    from spendlens.plans.common import billing_lines, default_as_of

    base = billing_lines(spark, medium)
    as_of = default_as_of(base)
    one = reports.service_share(base.coalesce(1), as_of, ("project_id",))
    many = reports.service_share(base.repartition(13, F.rand(7)), as_of, ("project_id",))
    assert oracle.rows_of_spark(one) == oracle.rows_of_spark(many)


def test_keyed_run_equals_one_run_per_key(spark, small):
    from spendlens.plans.common import billing_lines, default_as_of

    base = billing_lines(spark, small)
    as_of = default_as_of(base)
    keyed = {r.project_id: r.today_spend for r in
             reports.today_spend(reports.sku_spend(base, as_of), ("project_id",)).collect()}
    for project in list(keyed)[:3]:
        alone = base.where(F.col("project_id").eqNullSafe(F.lit(project)))
        single = reports.today_spend(reports.sku_spend(alone, as_of, ()), ()).collect()[0].today_spend
        assert single == pytest.approx(keyed[project])
