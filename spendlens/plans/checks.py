"""The hourly check jobs: per-project and whole-account checks, verdicts, budget
status, the baseline snapshot, the alert outbox and the grants alerts offer.

Jobs that write take ``warehouse``, a folder for their tables; when it is not
given they write under a new folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf, as_of_from, from_micros
from spendlens.functions.columns import ts_lit
from spendlens.operators import monitor, policy, replay, reports
from spendlens.plans.common import billing_lines, latest_usage_hour, resolve_as_of, table
from spendlens.schemas import BASELINE, CHECKS, OUTBOX
from spendlens.session import checkpointed, run_dir
from spendlens.settings import Settings
from spendlens.sources.sinks import load_baseline, read_newest, save_baseline, write_alerts, write_partitioned

P = ("project_id",)
CHECK_OUTPUT = ("project_id", *monitor.CHECK_COLUMNS)


def _setup(spark: SparkSession, data_dir: str, as_of):
    lines = billing_lines(spark, data_dir)
    return lines, resolve_as_of(lines, as_of)


def _budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "project_budgets")


def check_projects(
    lines: DataFrame, budgets: DataFrame, as_of: AsOf, settings: Settings = Settings(), baseline_daily=None
) -> DataFrame:
    """Per-project check with every column alerts need."""
    rollup = monitor.check_rollup(lines, as_of, P, settings.baseline_days)
    return monitor.cost_check(rollup, as_of, P, budgets, settings, baseline_daily)


def project_cost_check(
    spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None, settings: Settings = Settings()
) -> DataFrame:
    """The hourly check for every project at once.

    Refreshes the stored baseline snapshot from the trailing thirty days, scores
    today's spend against it, compares month totals with budgets, writes the
    check table partitioned by check hour and returns the rows written.
    """
    lines, t = _setup(spark, data_dir, as_of)
    warehouse = warehouse or run_dir(spark, "project_cost_check")
    rollup = checkpointed(monitor.check_rollup(lines, t, P, settings.baseline_days))
    save_baseline(monitor.daily_from_rollup(rollup, P), f"{warehouse}/baseline", t)
    stored = load_baseline(spark, f"{warehouse}/baseline")
    checks = monitor.cost_check(rollup, t, P, _budgets(spark, data_dir), settings, stored)
    out = checks.select(*CHECK_OUTPUT).withColumn("check_hour", ts_lit(t.hour))
    write_partitioned(out, f"{warehouse}/checks", "check_hour")
    written = read_newest(spark, f"{warehouse}/checks", CHECKS, "check_hour")
    return written.where(F.col("check_hour") == ts_lit(t.hour)).select(*CHECK_OUTPUT)


def account_cost_check(spark: SparkSession, data_dir: str, as_of=None, settings: Settings = Settings()) -> DataFrame:
    """The single-series check over the whole export with the default budget."""
    lines, t = _setup(spark, data_dir, as_of)
    rollup = monitor.check_rollup(lines, t, (), settings.baseline_days)
    checks = monitor.cost_check(rollup, t, (), None, settings)
    return checks.select(*[c for c in monitor.CHECK_COLUMNS if c != "budget_limit"])


def anomaly_scores(spark: SparkSession, data_dir: str, as_of=None, settings: Settings = Settings()) -> DataFrame:
    """Today's spend of every project scored against its recent baseline, with a message."""
    lines, t = _setup(spark, data_dir, as_of)
    checks = check_projects(lines, _budgets(spark, data_dir), t, settings)
    return checks.select(
        "project_id",
        F.col("today_spend").alias("current"),
        "baseline",
        "z_score",
        "deviation_percent",
        "is_anomaly",
        "severity",
        "threshold",
        "message",
    )


def budget_status(spark: SparkSession, data_dir: str, as_of=None, settings: Settings = Settings()) -> DataFrame:
    """Every project's month-to-date total against its budget and alert fraction."""
    lines, t = _setup(spark, data_dir, as_of)
    totals = reports.month_total(lines, t, P)
    return monitor.budget_status(totals, _budgets(spark, data_dir), settings).select(
        "project_id", "month_total", "budget_limit", "alert_fraction", "budget_exceeded", "budget_percent"
    )


def savings_estimates(spark: SparkSession, data_dir: str, as_of=None, settings: Settings = Settings()) -> DataFrame:
    """Savings offered with each anomalous project's alert: today's excess over baseline."""
    scores = anomaly_scores(spark, data_dir, as_of, settings)
    return monitor.estimate_savings(scores.where(F.col("is_anomaly"))).select(
        "project_id", "current", "baseline", "estimated_savings"
    )


def alerts_for(lines: DataFrame, budgets: DataFrame, t: AsOf, settings: Settings = Settings()) -> DataFrame:
    """Alert rows of the check at ``t``; the check and its alerts share one scan."""
    return monitor.check_with_alerts(lines, t, budgets, settings)[1]


def cost_alert_outbox(
    spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None, settings: Settings = Settings()
) -> DataFrame:
    """Alert rows of anomalous project checks, written to an outbox partitioned by check hour.

    A rerun for the same hour replaces that hour's rows.
    """
    lines, t = _setup(spark, data_dir, as_of)
    warehouse = warehouse or run_dir(spark, "cost_alert_outbox")
    alerts = alerts_for(lines, _budgets(spark, data_dir), t, settings)
    write_alerts(alerts, f"{warehouse}/outbox", t.hour)
    return read_outbox_hour(spark, f"{warehouse}/outbox", t)


def read_outbox_hour(spark: SparkSession, path: str, t: AsOf) -> DataFrame:
    """The outbox rows of one check hour (its newest run); an outbox never written reads as empty."""
    written = read_newest(spark, path, OUTBOX, "check_hour")
    return written.where(F.col("check_hour") == ts_lit(t.hour)).select(*OUTBOX.fieldNames())


def remediation_grants(spark: SparkSession, data_dir: str, as_of=None, settings: Settings = Settings()) -> DataFrame:
    """Stop, snapshot and ignore grants for each alert, expiring four hours after issue."""
    lines, t = _setup(spark, data_dir, as_of)
    alerts = alerts_for(lines, _budgets(spark, data_dir), t, settings)
    return policy.issue_grants(alerts, t, settings.grant_ttl_hours)


def baseline_snapshot(spark: SparkSession, data_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Store each project's trailing daily spend as the baseline snapshot and read it back."""
    lines, t = _setup(spark, data_dir, as_of)
    path = f"{warehouse or run_dir(spark, 'baseline_snapshot')}/baseline"
    save_baseline(reports.daily_spend(lines, t, P), path, t)
    return load_baseline(spark, path).select(*[f.name for f in BASELINE.fields])


def daily_budget_history(spark: SparkSession, data_dir: str, as_of=None, settings: Settings = Settings()) -> DataFrame:
    """Each project's month total at every day end of the month so far, with its budget status."""
    lines, t = _setup(spark, data_dir, as_of)
    return monitor.budget_history(lines, t, _budgets(spark, data_dir), settings)




REPLAY_OUTPUT = ("check_hour", *CHECK_OUTPUT)


def _period(lines: DataFrame, start, end):
    """Whole check hours; by default the last day of checks ending at the newest usage hour."""
    end = latest_usage_hour(lines) if end is None else as_of_from(end).hour
    start = end - timedelta(hours=23) if start is None else as_of_from(start).hour
    return start, end


def hourly_check_replay(
    spark: SparkSession, data_dir: str, start=None, end=None, settings: Settings = Settings()
) -> DataFrame:
    """The project check for every hour of a period, as the hourly scheduler would have produced it."""
    lines = billing_lines(spark, data_dir)
    start, end = _period(lines, start, end)
    checks = replay.replay_checks(lines, start, end, _budgets(spark, data_dir), settings)
    return checks.select(*REPLAY_OUTPUT)


def alert_history_replay(
    spark: SparkSession, data_dir: str, start=None, end=None, warehouse: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """The alert outbox rebuilt for every hour of a period, repeated alerts included.

    Writes the outbox partitioned by check hour (rerunning an hour replaces its
    partition) and returns the rows of the period.
    """
    lines = billing_lines(spark, data_dir)
    start, end = _period(lines, start, end)
    alerts = replay.replay_alerts(lines, start, end, _budgets(spark, data_dir), settings)
    path = f"{warehouse or run_dir(spark, 'alert_history_replay')}/outbox"
    write_alerts(alerts, path, start, end)
    written = read_newest(spark, path, OUTBOX, "check_hour")
    return written.where(F.col("check_hour").between(ts_lit(start), ts_lit(end))).select(*OUTBOX.fieldNames())


def account_cost_alerts(
    spark: SparkSession, data_dir: str, start=None, end=None, warehouse: str | None = None, settings: Settings = Settings()
) -> DataFrame:
    """The alerts of every billing account as a whole, with subject line and VM to act on, for each hour of a period.

    By default the period reaches from the first usage hour of the export to the last. The alerts are written
    to an outbox partitioned by check hour; rerunning an hour replaces its alerts, also when it now has none.
    """
    lines = billing_lines(spark, data_dir)
    if start is None or end is None:
        least, greatest = lines.agg(F.unix_micros(F.min("usage_start_time")), F.unix_micros(F.max("usage_start_time"))).first()
        start, end = (from_micros(least) if start is None else start), (from_micros(greatest) if end is None else end)
    start, end = as_of_from(start).hour, as_of_from(end).hour
    alerts = replay.replay_account_alerts(lines, start, end, settings)
    path = f"{warehouse or run_dir(spark, 'account_cost_alerts')}/outbox"
    write_alerts(alerts, path, start, end)
    written = read_newest(spark, path, alerts.schema, "check_hour")
    return written.where(F.col("check_hour").between(ts_lit(start), ts_lit(end)))
