"""Replays of the hourly check and its alerts over a period of check hours.

A check at hour h sees lines in shards dated up to h's day whose usage began
by the end of h. Rather than rerunning the check per hour (one scan each),
the export is read once into a rollup per series, shard and usage hour. Each
rollup row is fanned out to the check days that can see it (at most 31),
earlier days collapse into one row per check day, and running sums inside a
day give every hour's totals. All windows are per series and check day, so
they hold at most a few dozen rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import end_of_hour
from spendlens.functions.columns import date_lit, money, null_safe_join, positive_cost, ts_lit
from spendlens.operators import anomaly, monitor, reports
from spendlens.session import checkpointed, written
from spendlens.settings import Settings

P = ("project_id",)

#: Days from the first to the last day of the longest month.
LONGEST_MONTH = 30


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _visible_rollup(lines: DataFrame, first_shard, end: datetime, keys: Sequence[str], extra=()):
    """Lines any check of the period can see, summed per keys, shard and usage hour."""
    window = lines.where(
        (F.col("shard_date") >= date_lit(first_shard))
        & (F.col("shard_date") <= date_lit(end.date()))
        & (F.col("usage_start_time") <= ts_lit(end_of_hour(end)))
    )
    return window.groupBy(*keys, *extra, "shard_date", F.date_trunc("hour", "usage_start_time").alias("uh")).agg(
        F.sum(positive_cost()).alias("pos"), F.count(F.lit(1)).alias("n")
    )


def _fan_to_days(rollup: DataFrame, start: datetime, end: datetime, last_day) -> DataFrame:
    """One row per rollup row and check day D that sees it (shard <= D <= last_day, usage by D)."""
    lo = F.greatest(F.col("shard_date"), date_lit(start.date()), F.to_date("uh"))
    hi = F.least(last_day, date_lit(end.date()))
    fanned = rollup.where(lo <= hi).withColumn("D", F.explode(F.sequence(lo, hi)))
    return fanned.withColumn("u", F.to_date("uh"))


def replay_checks(
    lines: DataFrame,
    start: datetime,
    end: datetime,
    budgets: DataFrame | None = None,
    settings: Settings = Settings(),
    rollup: DataFrame | None = None,
) -> DataFrame:
    """The per-project check for every hour from ``start`` to ``end`` (whole hours, inclusive).

    Rows for one hour equal one run of the check at the end of that hour.
    The small rollup is checkpointed to the shared folder so its several uses
    below share one read of the export; ``rollup`` may instead be the
    per-project part of :func:`alert_replay_rollup`.
    """
    keys = list(P)
    days = max(settings.baseline_days, LONGEST_MONTH)
    if rollup is None:
        rollup = checkpointed(_visible_rollup(lines, start.date() - timedelta(days=days), end, keys))
    fanned = _fan_to_days(rollup, start, end, F.date_add("shard_date", days))
    recent = F.col("shard_date") >= F.date_sub("D", settings.baseline_days)
    fanned = fanned.withColumn("in_month", F.col("shard_date") >= F.trunc("D", "month"))
    kd = [*keys, "D"]

    prior = fanned.where(F.col("u") < F.col("D")).groupBy(*kd, "u").agg(
        F.sum(F.when(recent, F.col("pos"))).alias("daily"), F.sum(F.when(F.col("in_month"), F.col("pos"))).alias("mtd")
    )
    daily = prior.where(F.col("daily").isNotNull())
    w = Window.partitionBy(*kd).orderBy(F.desc("u"))
    newest = daily.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= settings.baseline_rows)
    stats = newest.groupBy(*kd).agg(
        F.count(F.lit(1)).alias("baseline_days"),
        F.avg(money("daily")).alias("mean_spend"),
        F.stddev_samp(money("daily")).alias("stddev_spend"),
        (F.min("daily") == F.max("daily")).alias("flat"),
    )
    day_totals = prior.groupBy(*kd).agg(F.sum("mtd").alias("prior_mtd"), F.lit(True).alias("seen_before"))

    today = fanned.where(F.col("u") == F.col("D")).groupBy(*kd, F.col("uh").alias("hour")).agg(
        F.sum("pos").alias("tp"), F.sum(F.when(F.col("in_month"), F.col("pos"))).alias("tm")
    )
    first_today = today.groupBy(*kd).agg(F.min("hour").alias("first_hour"))
    days_seen = null_safe_join(day_totals.select(*kd, "seen_before"), first_today, kd, "full")
    day_start = F.to_timestamp(F.col("D"))
    first = F.when(F.col("seen_before"), day_start).otherwise(F.col("first_hour"))
    lo = F.greatest(first, day_start, ts_lit(start))
    hi = F.least(day_start + F.expr("INTERVAL 23 HOURS"), ts_lit(end))
    grid = days_seen.where(lo <= hi).select(*kd, F.explode(F.sequence(lo, hi, _hour())).alias("hour"))

    events = today.select(*kd, "hour", "tp", "tm", F.lit(0).alias("is_grid"))
    marks = grid.select(*kd, "hour", F.lit(None).cast(today.schema["tp"].dataType).alias("tp"),
                        F.lit(None).cast(today.schema["tm"].dataType).alias("tm"), F.lit(1).alias("is_grid"))
    running = Window.partitionBy(*kd).orderBy("hour", "is_grid").rowsBetween(Window.unboundedPreceding, 0)
    hourly = (
        events.unionByName(marks)
        .withColumn("cum_tp", F.sum("tp").over(running))
        .withColumn("cum_tm", F.sum("tm").over(running))
        .where(F.col("is_grid") == 1)
    )
    joined = null_safe_join(null_safe_join(hourly, day_totals, kd, "left"), stats, kd, "left")
    current = F.coalesce(money("cum_tp"), F.lit(0.0))
    month_total = money(F.coalesce(F.col("prior_mtd"), F.lit(0)) + F.coalesce(F.col("cum_tm"), F.lit(0)))
    scored_in = joined.withColumn("current", current).withColumn("month_total", month_total)
    v = anomaly.verdict(
        F.col("current"), F.col("baseline_days"), F.col("mean_spend"), F.col("stddev_spend"), F.col("flat"),
        settings.z_threshold, settings.min_baseline_rows,
    )
    scored = scored_in.select(
        F.col("hour").alias("check_hour"),
        *keys,
        "month_total",
        *anomaly.rounded_verdict_columns(F.col("current"), F.col("mean_spend"), v),
    )
    return monitor.budget_status(scored, budgets, settings).withColumnRenamed("current", "today_spend")


def _amounts_at(rollup: DataFrame, anomalous: DataFrame, start: datetime, end: datetime, dim: str) -> DataFrame:
    """Month-to-date charges per project and ``dim`` at each anomalous check hour.

    ``rollup`` holds charges per project, ``dim``, shard and usage hour. Rows
    meet the check days of their shard's month that have an anomaly, so a row
    is dealt out once and not once for each day; rows from before the check
    day collapse to one, and each row then fans out to the check hours of its
    day from its usage hour on (at most 24).
    """
    charged = rollup.where(F.col("pos").isNotNull()).withColumn("month", F.trunc("shard_date", "month"))
    alert_days = anomalous.select(*P, F.trunc("D", "month").alias("month"), "D").distinct()
    seen = null_safe_join(charged, alert_days, [*P, "month"]).where(F.col("D") >= F.greatest("shard_date", F.to_date("uh")))
    day_start = F.to_timestamp(F.col("D"))
    collapsed = seen.withColumn("uh", F.greatest("uh", day_start))
    per_hour = collapsed.groupBy(*P, dim, "D", "uh").agg(F.sum("pos").alias("pos"))
    lo = F.greatest(F.col("uh"), ts_lit(start))
    hi = F.least(day_start + F.expr("INTERVAL 23 HOURS"), ts_lit(end))
    hours = per_hour.where(lo <= hi).select(
        *P, dim, "pos", F.explode(F.sequence(lo, hi, _hour())).alias("check_hour")
    )
    amounts = hours.groupBy(*P, "check_hour", dim).agg(money(F.sum("pos")).alias("amount"))
    return null_safe_join(amounts, anomalous.select(*P, "check_hour"), [*P, "check_hour"], "left_semi")


# grouping_id() of each set over (project_id, service_name, resource_name, shard_date, uh).
_PROJECT_SET, _SERVICE_SET, _RESOURCE_SET = 12, 4, 8


def alert_replay_rollup(
    lines: DataFrame, start: datetime, end: datetime, settings: Settings = Settings()
) -> DataFrame:
    """One read of the export for a replay with alerts.

    Grouping sets give, per shard and usage hour, the per-project rollup of the
    check, charges per project and service, and charges per project and named
    VM (one row per VM label). The baseline window reaches back further than
    the month, so it covers both.
    """
    first_shard = start.date() - timedelta(days=max(settings.baseline_days, LONGEST_MONTH))
    window = lines.where(
        (F.col("shard_date") >= date_lit(first_shard))
        & (F.col("shard_date") <= date_lit(end.date()))
        & (F.col("usage_start_time") <= ts_lit(end_of_hour(end)))
    )
    hourly = window.withColumn("usage_start_time", F.date_trunc("hour", "usage_start_time"))
    deltas = monitor.alert_deltas(hourly, settings.resource_label_key)
    return deltas.withColumnsRenamed({"usage_start_time": "uh", "vm_cost": "vm_pos_cost"})


def replay_alerts(
    lines: DataFrame,
    start: datetime,
    end: datetime,
    budgets: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Outbox rows for every hour from ``start`` to ``end``; a lasting anomaly alerts every hour."""
    rollup = checkpointed(alert_replay_rollup(lines, start, end, settings))
    per_project = rollup.where(F.col("set_id") == _PROJECT_SET).select(*P, "shard_date", "uh", "pos", "n")
    checks = replay_checks(lines, start, end, budgets, settings, per_project)
    # Anomalous check hours feed three branches below; writing them once keeps the replayed
    # checks from being computed for each, and the joins with them know their size.
    anomalous = checks.where(F.col("is_anomaly")).withColumn("D", F.to_date("check_hour"))
    anomalous = written(anomalous.withColumnRenamed("today_spend", "current"), "replayed_alerts")
    keyed = [*P, "check_hour"]
    per_service = rollup.where(F.col("set_id") == _SERVICE_SET).select(*P, "service_name", "shard_date", "uh", "pos")
    services = _amounts_at(per_service, anomalous, start, end, "service_name")
    top = reports.top_k(
        services.withColumnRenamed("amount", "total_cost"), keyed, settings.contributors,
        [F.desc("total_cost"), F.asc_nulls_last("service_name")], rank_col="__rank",
    )
    contributors = top.groupBy(*keyed).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("__rank", "service_name", "total_cost"))),
            lambda e: F.struct(e["service_name"].alias("service_name"), e["total_cost"].alias("total_cost")),
        ).alias("contributors")
    )
    per_vm = rollup.where((F.col("set_id") == _RESOURCE_SET) & F.col("named")).select(
        *P, "resource_name", "shard_date", "uh", F.col("vm_pos_cost").alias("pos")
    )
    resources = _amounts_at(per_vm, anomalous, start, end, "resource_name")
    target = reports.top_k(resources, keyed, 1, [F.desc("amount"), F.asc_nulls_last("resource_name")])
    rows = null_safe_join(null_safe_join(anomalous, contributors, keyed, "left"),
                          target.select(*keyed, F.col("resource_name").alias("target_resource")), keyed, "left")
    if budgets is not None:
        rows = rows.join(budgets.select("project_id", F.col("alert_email").alias("recipient")), "project_id", "left")
    else:
        rows = rows.withColumn("recipient", F.lit(None).cast("string"))
    badge = (
        F.when(F.col("severity") == "critical", F.lit("CRITICAL"))
        .when(F.col("severity") == "high", F.lit("HIGH"))
        .otherwise(F.lit("MODERATE"))
    )
    return monitor.estimate_savings(rows).select(
        "check_hour",
        "project_id",
        "recipient",
        badge.alias("badge"),
        "severity",
        "month_total",
        "budget_percent",
        F.coalesce("contributors", F.array().cast("array<struct<service_name:string,total_cost:double>>")).alias(
            "contributors"
        ),
        F.coalesce("target_resource", F.lit("unknown")).alias("target_resource"),
        "estimated_savings",
    )


def replay_account_alerts(lines: DataFrame, start: datetime, end: datetime, settings: Settings = Settings()) -> DataFrame:
    """Alerts of whole billing accounts for every hour from ``start`` to ``end``, with their subject line.

    Each account is one series. Its target is the project and VM of greatest cost; a line counts for the VM
    that its first label names. The pair is kept as one text that sorts by project, then VM, those without a project last.
    """
    pair = F.concat(F.coalesce(F.concat(F.lit("p"), "project_id"), F.lit("q")), F.lit("\t"), "resource_name")
    label = F.struct(F.lit(settings.resource_label_key).alias("key"), pair.alias("value"))
    accounts = lines.withColumn("labels", F.when(F.col("resource_name").isNotNull(), F.array(label)))
    alerts = replay_alerts(accounts.withColumn("project_id", F.col("billing_account_id")), start, end, None, settings)
    named = F.col("target_resource").contains("\t")
    return alerts.select(
        "check_hour",
        F.col("project_id").alias("billing_account_id"),
        monitor.alert_subject(F.col("severity"), F.col("month_total")).alias("subject"),
        "severity",
        "month_total",
        "budget_percent",
        "contributors",
        F.when(F.col("target_resource").startswith("p") & named, F.expr("substring(substring_index(target_resource, '\t', 1), 2)")).alias("target_project_id"),
        F.when(named, F.expr("substring(target_resource, instr(target_resource, '\t') + 1)")).otherwise(F.lit("unknown")).alias("target_resource"),
        "estimated_savings",
    )
