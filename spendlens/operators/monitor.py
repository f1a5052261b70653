"""The hourly cost check for many series at once, budget status and alert rows.

One pruned scan of the trailing thirty days of shards feeds a small rollup per
series and usage date; month totals, today's spend and the baseline all come
from that rollup, so a check reads the export once however many series it
scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import as_of_from
from spendlens.functions.columns import (
    date_lit,
    drop_series_key,
    money,
    null_safe_join,
    positive_cost,
    series_keys,
    ts_lit,
    usage_date,
)
from spendlens.operators import anomaly, reports
from spendlens.operators.filters import charges_only, month_to_date, trailing_days
from spendlens.schemas import CONTRIBUTORS
from spendlens.session import checkpointed
from spendlens.settings import RESOURCE_LABEL_KEY, Settings

CHECK_COLUMNS = (
    "month_total",
    "today_spend",
    "baseline",
    "z_score",
    "deviation_percent",
    "is_anomaly",
    "severity",
    "budget_limit",
    "budget_exceeded",
    "budget_percent",
)


def check_rollup(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), days: int = 30) -> DataFrame:
    """Per series and usage date: charges (``daily``) and month-to-date charges (``mtd``).

    Reads the shards of the month so far and the trailing ``days``; only the latter count as daily charges.
    Every series with any line in the window gets rows, even if it has no charge.
    """
    as_of = as_of_from(as_of)
    window = trailing_days(lines, as_of, max(days, as_of.day.day - 1))
    in_month = (F.col("shard_date") >= date_lit(as_of.month_start)) & (F.col("cost") > 0)
    recent = F.col("shard_date") >= date_lit(as_of.days_back(days))
    return window.groupBy(*by, usage_date().alias("date")).agg(
        F.sum(F.when(recent, positive_cost())).alias("daily"),
        F.sum(F.when(in_month, F.col("cost"))).alias("mtd"),
    )


def daily_from_rollup(rollup: DataFrame, by: Sequence[str]) -> DataFrame:
    """The baseline feed: days with charges, with weekday (1 = Sunday)."""
    return rollup.where(F.col("daily").isNotNull()).select(
        *by, "date", F.dayofweek("date").alias("day_of_week"), money("daily").alias("daily_spend")
    )


def budget_status(
    totals: DataFrame, budgets: DataFrame | None = None, settings: Settings = Settings(), key: str = "project_id"
) -> DataFrame:
    """Month total against the series' budget; defaults apply without a budget row.

    ``budget_exceeded`` is strict (total above limit times fraction) and never
    null; ``budget_percent`` is 0 when the limit is 0 or less. Budgets hold one
    row per project, so the join is small; adaptive execution broadcasts it
    once its measured size allows.
    """
    if budgets is not None:
        b = budgets.select(key, F.col("budget_limit").alias("__limit"), F.col("alert_fraction").alias("__fraction"))
        totals = totals.join(b, on=key, how="left")
    else:
        totals = totals.withColumn("__limit", F.lit(None).cast("double")).withColumn(
            "__fraction", F.lit(None).cast("double")
        )
    limit = F.coalesce(F.col("__limit"), F.lit(float(settings.budget_limit)))
    fraction = F.coalesce(F.col("__fraction"), F.lit(float(settings.alert_fraction)))
    return (
        totals.withColumn("budget_limit", limit)
        .withColumn("alert_fraction", fraction)
        .withColumn("budget_exceeded", F.coalesce(F.col("month_total") > limit * fraction, F.lit(False)))
        .withColumn(
            "budget_percent", F.when(limit <= 0, F.lit(0.0)).otherwise(F.col("month_total") / limit * 100)
        )
        .drop("__limit", "__fraction")
    )


def cost_check(
    rollup: DataFrame,
    as_of,
    by: Sequence[str] = ("project_id",),
    budgets: DataFrame | None = None,
    settings: Settings = Settings(),
    baseline_daily: DataFrame | None = None,
    include_current: bool = False,
) -> DataFrame:
    """The check per series: month total, today's spend, verdict and budget status.

    ``rollup`` comes from :func:`check_rollup`. ``baseline_daily`` may be a
    stored baseline snapshot (keys, date, daily_spend) so scoring reads it
    instead of the rollup. Keeps the extra columns ``threshold``, ``message``,
    ``baseline_days`` and ``alert_fraction`` for alerts.
    """
    as_of = as_of_from(as_of)
    if baseline_daily is None and not include_current:
        scored = anomaly.score_daily(
            rollup, as_of, by, settings.baseline_rows, settings.z_threshold, settings.min_baseline_rows,
            extra=[F.coalesce(money(F.sum("mtd")), F.lit(0.0)).alias("month_total")],
        )
        checked = scored
    else:
        rollup, keys = series_keys(rollup, by)
        day = date_lit(as_of.day)
        series = rollup.groupBy(*keys).agg(
            F.coalesce(money(F.sum("mtd")), F.lit(0.0)).alias("month_total"),
            F.coalesce(money(F.sum(F.when(F.col("date") == day, F.col("daily")))), F.lit(0.0)).alias("current"),
        )
        daily = daily_from_rollup(rollup, keys) if baseline_daily is None else series_keys(baseline_daily, by)[0]
        baseline = anomaly.recent_baseline(
            daily, as_of, keys, settings.baseline_rows, include_current=include_current
        )
        scored = anomaly.score_anomalies(
            series.select(*keys, "current"), baseline, keys, settings.z_threshold, settings.min_baseline_rows
        )
        checked = drop_series_key(null_safe_join(series.select(*keys, "month_total"), scored, keys, "left"), by)
    if list(by) == ["project_id"]:
        checked = budget_status(checked, budgets, settings)
    else:
        checked = budget_status(checked, None, settings)
    return checked.withColumnRenamed("current", "today_spend")


def estimate_savings(scored: DataFrame) -> DataFrame:
    """One day's excess over baseline, from the rounded values, floored at 0."""
    return scored.withColumn(
        "estimated_savings", F.greatest(F.lit(0.0), F.col("current") - F.col("baseline"))
    )


# grouping_id() of each set over (project_id, date, service_name, resource_name).
_BY_DAY, _BY_SERVICE, _BY_RESOURCE = 3, 5, 6


def check_and_alert_rollup(
    lines: DataFrame, as_of, days: int = 30, label_key: str = RESOURCE_LABEL_KEY
) -> DataFrame:
    """One scan for a check with alerts: three small rollups from one aggregation.

    Grouping sets give, per project, the daily rollup of :func:`check_rollup`,
    month-to-date charges per service, and month-to-date charges per named VM
    (one row per VM label, so a line naming two VMs counts for both), all
    from one read of the trailing shard window and one shuffle. Split the
    result with :func:`split_alert_rollup`.
    """
    as_of = as_of_from(as_of)
    window = trailing_days(lines, as_of, max(days, as_of.day.day - 1))
    recent = F.col("shard_date") >= date_lit(as_of.days_back(days))
    vms = F.transform(F.filter("labels", lambda l: l["key"] == F.lit(label_key)), lambda l: l["value"])
    rows = window.select(
        "project_id", "service_name", "cost", "shard_date", usage_date().alias("date"),
        F.posexplode_outer(vms).alias("vm_pos", "resource_name"),
    )
    once = F.col("vm_pos").isNull() | (F.col("vm_pos") == 0)
    named = F.col("vm_pos").isNotNull()
    charge = F.col("cost") > 0
    in_month = (F.col("shard_date") >= date_lit(as_of.month_start)) & charge
    keys = ["project_id", "date", "service_name", "resource_name"]
    # Lines are summed by all keys first, so that only these few sums are repeated for each grouping set.
    finest = rows.groupBy(*keys).agg(
        F.sum(F.when(once & charge & recent, F.col("cost"))).alias("daily"),
        F.sum(F.when(once & in_month, F.col("cost"))).alias("mtd"),
        F.sum(F.when(named & in_month, F.col("cost"))).alias("vm_cost"),
        F.max(named & in_month).alias("vm_named"),
    )
    return finest.groupingSets(
        [["project_id", "date"], ["project_id", "service_name"], ["project_id", "resource_name"]], *keys
    ).agg(
        F.grouping_id().alias("set_id"),
        *[F.sum(c).alias(c) for c in ("daily", "mtd", "vm_cost")],
        F.max("vm_named").alias("vm_named"),
    )


def split_alert_rollup(rollup: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The daily rollup, service totals and VM totals of :func:`check_and_alert_rollup`."""
    daily = rollup.where(F.col("set_id") == _BY_DAY).select("project_id", "date", "daily", "mtd")
    services = rollup.where((F.col("set_id") == _BY_SERVICE) & F.col("mtd").isNotNull()).select(
        "project_id", "service_name", money("mtd").alias("total_cost")
    )
    resources = rollup.where((F.col("set_id") == _BY_RESOURCE) & F.col("vm_named")).select(
        "project_id", "resource_name", F.col("vm_cost").alias("cost")
    )
    return daily, services, resources


def contributor_lists(services: DataFrame, k: int = 5) -> DataFrame:
    """Per project, its ``k`` costliest services as an ordered array (bounded by ``k``)."""
    top = reports.top_k(
        services, ("project_id",), k, [F.desc("total_cost"), F.asc_nulls_last("service_name")], rank_col="__rank"
    )
    ordered = F.sort_array(F.collect_list(F.struct("__rank", "service_name", "total_cost")))
    return top.groupBy("project_id").agg(
        F.transform(
            ordered,
            lambda e: F.struct(e["service_name"].alias("service_name"), e["total_cost"].alias("total_cost")),
        ).alias("contributors")
    )


def costliest_resource(resources: DataFrame) -> DataFrame:
    """Per project, the named VM with the largest charges (ties by name)."""
    best = reports.top_k(resources, ("project_id",), 1, [F.desc("cost"), F.asc_nulls_last("resource_name")])
    return best.select("project_id", F.col("resource_name").alias("target_resource"))


def alert_subject(severity: Column, month_total: Column) -> Column:
    """The subject line of an alert: severity in capitals and the month total, halves of a cent to the even one."""
    amount = F.bround(month_total.cast("decimal(28,6)"), 2).cast("decimal(28,2)").cast("string")
    return F.concat(F.lit("["), F.upper(severity), F.lit("] Cost anomaly detected ($"), amount, F.lit(")"))


def build_alerts(
    checks: DataFrame,
    contributors: DataFrame,
    targets: DataFrame,
    as_of,
    budgets: DataFrame | None = None,
) -> DataFrame:
    """One outbox row per anomalous project check, in place of an email.

    Carries the recipient, badge, month total, budget percent, top services,
    the VM to act on and the savings offered. Checks that do not alert give no
    row; an anomaly that persists alerts again on every run.
    """
    as_of = as_of_from(as_of)
    anomalous = estimate_savings(checks.where(F.col("is_anomaly")))
    if budgets is not None:
        anomalous = anomalous.join(
            budgets.select("project_id", F.col("alert_email").alias("recipient")), "project_id", "left"
        )
    else:
        anomalous = anomalous.withColumn("recipient", F.lit(None).cast("string"))
    badge = (
        F.when(F.col("severity") == "critical", F.lit("CRITICAL"))
        .when(F.col("severity") == "high", F.lit("HIGH"))
        .otherwise(F.lit("MODERATE"))
    )
    joined = null_safe_join(
        null_safe_join(anomalous, contributors, ["project_id"], "left"), targets, ["project_id"], "left"
    )
    return joined.select(
        ts_lit(as_of.hour).alias("check_hour"),
        "project_id",
        "recipient",
        badge.alias("badge"),
        "severity",
        "month_total",
        "budget_percent",
        F.coalesce("contributors", F.array().cast(CONTRIBUTORS)).alias("contributors"),
        F.coalesce("target_resource", F.lit("unknown")).alias("target_resource"),
        "estimated_savings",
    )


def check_with_alerts(
    lines: DataFrame,
    as_of,
    budgets: DataFrame | None = None,
    settings: Settings = Settings(),
    baseline_daily: DataFrame | None = None,
    rollup: DataFrame | None = None,
    parts: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The per-project check and its alert rows from one scan of the export.

    The small rollup is checkpointed to the shared folder once, so the check,
    the service lists and the target VMs all read it instead of the export
    (the optimizer would otherwise push each use's filter into its own scan).
    Pass a ``rollup`` from :func:`check_and_alert_rollup` to reuse one, or
    ``parts`` (daily rollup, service totals, VM totals) built elsewhere, such
    as from :func:`parts_from_deltas`.
    """
    as_of = as_of_from(as_of)
    if parts is None:
        if rollup is None:
            rollup = checkpointed(
                check_and_alert_rollup(lines, as_of, settings.baseline_days, settings.resource_label_key)
            )
        parts = split_alert_rollup(rollup)
    daily, services, resources = parts
    checks = cost_check(daily, as_of, ("project_id",), budgets, settings, baseline_daily)
    alerts = build_alerts(
        checks.withColumnRenamed("today_spend", "current"),
        contributor_lists(services, settings.contributors),
        costliest_resource(resources),
        as_of,
        budgets,
    )
    return checks, alerts


# grouping_id() of each delta set over (project_id, service_name, resource_name, shard_date, usage_start_time).
_DELTA_PROJECT, _DELTA_SERVICE, _DELTA_RESOURCE = 12, 4, 8


def alert_deltas(lines: DataFrame, label_key: str = RESOURCE_LABEL_KEY) -> DataFrame:
    """An additive rollup of some lines that any later check can still filter by time.

    Per shard date and exact usage start: lines and charges per project, charges
    per project and service, and charges per project and named VM. Sums of
    deltas from separate batches equal the rollup of all their lines, so a
    stream can keep checks current without rereading landed lines.
    """
    vms = F.transform(F.filter("labels", lambda l: l["key"] == F.lit(label_key)), lambda l: l["value"])
    rows = lines.select(
        "project_id", "service_name", "cost", "shard_date", "usage_start_time",
        F.posexplode_outer(vms).alias("vm_pos", "resource_name"),
    )
    once = F.col("vm_pos").isNull() | (F.col("vm_pos") == 0)
    named = F.col("vm_pos").isNotNull()
    charge = F.col("cost") > 0
    cols = ["project_id", "service_name", "resource_name", "shard_date", "usage_start_time"]
    finest = rows.groupBy(*cols).agg(
        F.sum(F.when(once & charge, F.col("cost"))).alias("pos"),
        F.count(F.when(once, F.lit(1))).alias("n"),
        F.sum(F.when(named & charge, F.col("cost"))).alias("vm_cost"),
        F.max(named).alias("named"),
    )
    return finest.groupingSets(
        [
            ["project_id", "shard_date", "usage_start_time"],
            ["project_id", "service_name", "shard_date", "usage_start_time"],
            ["project_id", "resource_name", "shard_date", "usage_start_time"],
        ],
        *cols,
    ).agg(
        F.grouping_id().cast("int").alias("set_id"),
        *[F.sum(c).alias(c) for c in ("pos", "n", "vm_cost")],
        F.max("named").alias("named"),
    )


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """One row for each series, shard and usage start of several :func:`alert_deltas`."""
    keys = ["set_id", "project_id", "service_name", "resource_name", "shard_date", "usage_start_time"]
    return deltas.groupBy(*keys).agg(
        F.sum("pos").alias("pos"), F.sum("n").alias("n"), F.sum("vm_cost").alias("vm_cost"), F.max("named").alias("named")
    )


def parts_from_deltas(deltas: DataFrame, as_of, days: int = 30) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The daily rollup, service totals and VM totals a check at ``as_of`` needs, from deltas."""
    as_of = as_of_from(as_of)
    visible = trailing_days(deltas, as_of, max(days, as_of.day.day - 1))
    recent = F.col("shard_date") >= date_lit(as_of.days_back(days))
    in_month = F.col("shard_date") >= date_lit(as_of.month_start)
    by_project = visible.where(F.col("set_id") == _DELTA_PROJECT)
    daily = by_project.groupBy("project_id", usage_date().alias("date")).agg(
        F.sum(F.when(recent, F.col("pos"))).alias("daily"), F.sum(F.when(in_month, F.col("pos"))).alias("mtd")
    )
    services = (
        visible.where((F.col("set_id") == _DELTA_SERVICE) & in_month)
        .groupBy("project_id", "service_name")
        .agg(F.sum("pos").alias("pos"))
        .where(F.col("pos").isNotNull())
        .select("project_id", "service_name", money("pos").alias("total_cost"))
    )
    resources = (
        visible.where((F.col("set_id") == _DELTA_RESOURCE) & in_month & F.col("named"))
        .groupBy("project_id", "resource_name")
        .agg(F.sum("vm_cost").alias("cost"))
        .where(F.col("cost").isNotNull())
    )
    return daily, services, resources


def budget_history(
    lines: DataFrame, as_of, budgets: DataFrame | None = None, settings: Settings = Settings()
) -> DataFrame:
    """Per project and day of the month so far, the month total at day end and its budget status.

    A line counts from the later of its shard date and usage date. Daily sums
    are gathered per project into a map of at most 31 days, each day of the
    month so far is generated from it and a running window accumulates them,
    so the export is read once and nothing is rescanned per day.
    """
    as_of = as_of_from(as_of)
    mtd = charges_only(month_to_date(lines, as_of))
    counted_from = F.greatest(F.col("shard_date"), usage_date())
    per_day = mtd.groupBy("project_id", counted_from.alias("date")).agg(F.sum("cost").alias("cost"))
    by_day = per_day.groupBy("project_id").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "cost"))).alias("by_day")
    )
    days = F.sequence(date_lit(as_of.month_start), date_lit(as_of.day))
    grid = by_day.select("project_id", F.explode(days).alias("date"), "by_day")
    filled = grid.select("project_id", "date", F.try_element_at("by_day", F.col("date")).alias("cost"))
    running = F.sum("cost").over(
        Window.partitionBy("project_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = filled.withColumn("month_total", F.coalesce(money(running), F.lit(0.0))).drop("cost")
    return budget_status(totals, budgets, settings).select(
        "project_id", "date", "month_total", "budget_exceeded", "budget_percent"
    )
