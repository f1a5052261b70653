"""Report jobs over a data folder holding ``billing_export.parquet``.

Each job takes ``(spark, data_dir, as_of=None)``; without ``as_of`` the check
runs at the end of the newest usage hour in the export. Jobs read only the
columns and shards they need: period filters are literals on ``shard_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import date_lit, money, positive_cost, usage_date
from spendlens.operators import anomaly, policy, reports
from spendlens.operators.filters import (
    charges_only,
    month_to_date,
    trailing_days,
    with_label,
    with_label_or_null,
)
from spendlens.plans.common import billing_lines, resolve_as_of, table
from spendlens.settings import TEAM_LABEL_KEY
from spendlens.sources.billing import flat_columns, read_flat_billing, write_flat_billing
from spendlens.session import run_dir

P = ("project_id",)
PS = ("project_id", "service_name")
PSK = ("project_id", "service_name", "sku_name")


def _setup(spark: SparkSession, data_dir: str, as_of):
    lines = billing_lines(spark, data_dir)
    return lines, resolve_as_of(lines, as_of)


def current_month_total(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-to-date charges of the whole export as one row (0.0 when none)."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.month_total(lines, t, ())


def project_month_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-to-date charges of every project in one pass; null project is its own row."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.month_total(lines, t, P)


def project_sku_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-to-date cost per project, service and SKU with today's part and first/last usage."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.sku_spend(lines, t, P)


def sku_burn_rates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Whole hours since each project/service/SKU was first seen this month, and cost per hour."""
    lines, t = _setup(spark, data_dir, as_of)
    rated = reports.burn_rate(reports.sku_spend(lines, t, P), t)
    return rated.select(*PSK, "total_cost", "first_seen", "hours_running", "cost_per_hour")


def project_hourly_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Charges per project and usage hour over the trailing seven days of shards."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.hourly_spend(lines, t, P)


def project_resource_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-to-date cost and active days of every named VM resource row."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.resource_spend(lines, t)


def project_daily_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily charges per project over the trailing thirty days of shards: the baseline feed."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.daily_spend(lines, t, P)


def project_service_shares(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each service's month-to-date charges as a percentage of its project's net total."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.service_share(lines, t, P)


def project_today_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Today's charges per project over all SKUs."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.today_spend(reports.sku_spend(lines, t, P), P)


def project_today_spend_top10(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Today's charges per project over its ten costliest SKUs of the month only."""
    lines, t = _setup(spark, data_dir, as_of)
    out = reports.today_spend(reports.sku_spend(lines, t, P), P, top_n=10)
    return out.withColumnRenamed("today_spend", "today_spend_top10")


def recent_baseline_stats(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per project, statistics of its newest seven daily rows before today."""
    lines, t = _setup(spark, data_dir, as_of)
    return anomaly.recent_baseline(reports.daily_spend(lines, t, P), t, P)


def weekday_baseline(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean daily spend per project and weekday over the stored thirty-day series."""
    lines, t = _setup(spark, data_dir, as_of)
    return anomaly.weekday_baseline(reports.daily_spend(lines, t, P), P)


def project_cost_velocity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rolling 25-row mean and deviation of each project's hourly spend over the last week."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.cost_velocity(reports.hourly_spend(lines, t, P), P)


def daily_anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day verdict of every project and day, today outside its own baseline."""
    lines = billing_lines(spark, data_dir)
    return anomaly.anomaly_history(reports.daily_rollup(lines, P), P)


def daily_anomaly_history_with_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same history with each day counted inside its own baseline (z then stays below about 2.27)."""
    lines = billing_lines(spark, data_dir)
    return anomaly.anomaly_history(reports.daily_rollup(lines, P), P, include_current=True)


def service_anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily verdicts of every project and service pair, to see which service drove a spike."""
    lines = billing_lines(spark, data_dir)
    return anomaly.anomaly_history(reports.daily_rollup(lines, PS), PS)


def project_top_skus(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each project's ten costliest service/SKU pairs this month with burn rate."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.top_skus(lines, t, P, 10).select(
        "project_id", F.col("rank").cast("int"), "service_name", "sku_name", "total_cost",
        "today_cost", "first_seen", "last_seen", "hours_running", "cost_per_hour",
    )


def project_latest_velocity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each project's newest 168 hourly rows with rolling statistics computed before the cut."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.latest_velocity(lines, t, P, 168)


def project_top_resources(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each project's twenty costliest named VM resource rows this month."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.top_resources(lines, t, P, 20).select(
        "project_id", F.col("rank").cast("int"), "service_name", "sku_name", "resource_name",
        "region", "total_cost", "days_active",
    )


def project_top_contributors(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each project's five services with the largest charges and their share of its net total."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.top_contributors(lines, t, P, 5).select(
        "project_id", F.col("rank").cast("int"), "service_name", "total_cost", "percentage_of_total"
    )


def remediation_targets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The resource to act on per project: its costliest named VM this month, or unknown."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.remediation_target(lines, t, P)


def sku_anomaly_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Today's spend of every project, service and SKU scored against its recent baseline."""
    lines, t = _setup(spark, data_dir, as_of)
    rollup = trailing_days(lines, t, 30).groupBy(*PSK, usage_date().alias("date")).agg(
        F.sum(positive_cost()).alias("daily")
    )
    return anomaly.score_daily(rollup, t, PSK).select(
        *PSK, "current", "baseline", "z_score", "deviation_percent", "is_anomaly", "severity"
    )


def team_label_costs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-to-date charges per project and ``team`` label value, for cost allocation."""
    lines, t = _setup(spark, data_dir, as_of)
    teams = with_label_or_null(charges_only(month_to_date(lines, t)), TEAM_LABEL_KEY, "team")
    return teams.groupBy("project_id", "team").agg(
        money(F.sum("cost")).alias("total_cost"), F.count(F.lit(1)).alias("lines")
    )


def region_month_costs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-to-date charges per region and service across projects, with project counts."""
    lines, t = _setup(spark, data_dir, as_of)
    mtd = charges_only(month_to_date(lines, t))
    per_project = mtd.groupBy("region", "service_name", "project_id").agg(F.sum("cost").alias("cost"))
    return per_project.groupBy("region", "service_name").agg(
        money(F.sum("cost")).alias("total_cost"), F.count("project_id").alias("projects")
    )


def weekday_adjusted_scores(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Today's spend per project against its usual spend on the same weekday."""
    lines, t = _setup(spark, data_dir, as_of)
    daily = reports.daily_spend(lines, t, P)
    day = date_lit(t.day)
    same_weekday = (F.col("date") < day) & (F.col("day_of_week") == F.dayofweek(day))
    out = daily.groupBy(*P).agg(
        F.coalesce(F.sum(F.when(F.col("date") == day, F.col("daily_spend"))), F.lit(0.0)).alias("today_spend"),
        F.count(F.when(same_weekday, F.lit(1))).cast("int").alias("weekday_samples"),
        F.avg(F.when(same_weekday, F.col("daily_spend"))).alias("__mean"),
    )
    mean = F.when(F.col("weekday_samples") >= 2, F.col("__mean"))
    return out.select(
        *P,
        "today_spend",
        "weekday_samples",
        mean.alias("weekday_mean"),
        F.when(mean > 0, (F.col("today_spend") - mean) / mean * 100).alias("deviation_percent"),
    )


def non_running_instance_costs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-to-date cost billed to named VMs the inventory shows as not running or absent."""
    lines, t = _setup(spark, data_dir, as_of)
    named = with_label(charges_only(month_to_date(lines, t)))
    per_vm = named.groupBy("project_id", "zone", "resource_name").agg(
        money(F.sum("cost")).alias("total_cost"), F.count(F.lit(1)).alias("lines")
    )
    inventory = policy.one_instance_per_name(table(spark, data_dir, "vm_inventory")).select(
        "project_id", "zone", F.col("instance_name").alias("resource_name"), "status"
    )
    joined = per_vm.join(inventory, ["project_id", "zone", "resource_name"], "left")
    return joined.where(F.col("status").isNull() | (F.col("status") != "RUNNING")).select(
        "project_id",
        "zone",
        "resource_name",
        F.coalesce("status", F.lit("absent")).alias("inventory_status"),
        "total_cost",
        "lines",
    )


def late_shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard, its lines and cost that belong to earlier usage days or an earlier month."""
    lines = billing_lines(spark, data_dir)
    used = usage_date()
    prior_month = F.trunc(used, "month") < F.trunc("shard_date", "month")
    return lines.groupBy("shard_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(used < F.col("shard_date"), F.lit(1))).alias("late_lines"),
        F.count(F.when(prior_month, F.lit(1))).alias("prior_month_lines"),
        F.coalesce(money(F.sum(F.when(prior_month & (F.col("cost") > 0), F.col("cost")))), F.lit(0.0)).alias(
            "prior_month_cost"
        ),
        F.max(F.datediff("shard_date", used)).cast("int").alias("max_lag_days"),
    )


def instance_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per VM-name label of every line, to attribute costs to instances."""
    lines = billing_lines(spark, data_dir)
    return with_label(lines).select(
        "project_id", "service_name", "sku_name", "zone", "resource_name", "usage_start_time", "cost", "shard_date"
    )


def month_to_date_sku_costs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The ten costliest service/SKU pairs of the whole export this month, with burn rate."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.top_skus(lines, t, (), 10).select(
        "service_name", "sku_name", "total_cost", "today_cost", "first_seen", "last_seen",
        "hours_running", "cost_per_hour",
    )


def cost_velocity_last_week(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Hourly spend of the whole export over the last week with rolling statistics, newest 168 hours."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.latest_velocity(lines, t, (), 168)


def top_resource_costs(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The twenty costliest named VM resource rows of the whole export this month."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.top_resources(lines, t, (), 20)


def daily_spend_pattern(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily charges of the whole export over the trailing thirty days of shards."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.daily_spend(lines, t, ())


def top_cost_contributors(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The five services with the largest charges this month and their share of the net total."""
    lines, t = _setup(spark, data_dir, as_of)
    return reports.top_contributors(lines, t, (), 5)


def billing_shard_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land every shard as flat lines in a table partitioned by shard date and read it back.

    Landing the same shards again replaces their partitions, so the table holds
    each line once per appearance in the export.
    """
    lines = billing_lines(spark, data_dir)
    target = target or f"{run_dir(spark, 'billing_shard_ingest')}/billing"
    write_flat_billing(lines, target)
    return flat_columns(read_flat_billing(spark, target))
