"""Physical plans: filters reach the scan, columns are pruned, Python runs only where it must."""

from __future__ import annotations

import pytest

from spendlens.plans import remediation, reports
from spendlens.sources.billing import read_flat_billing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filters_and_pruning_reach_the_scan(spark, small):
    plan = _plan(reports.project_month_totals(spark, small))
    assert "PushedFilters" in plan and "shard_date" in plan.split("PushedFilters")[1].split("]")[0]
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    for unused in ("credits", "usage", "currency", "billing_account_id", "labels"):
        assert f"{unused}:" not in schema


def test_shard_partitions_are_pruned(spark, small, tmp_path):
    target = str(tmp_path / "landed")
    reports.billing_shard_ingest(spark, small, target)
    from spendlens.operators.filters import month_to_date

    plan = _plan(month_to_date(read_flat_billing(spark, target), "2026-03-31T23:59:59"))
    assert "PartitionFilters: [isnotnull(shard_date" in plan


def test_reports_run_without_python(spark, small):
    for job in (reports.project_top_skus, reports.daily_anomaly_history, reports.project_cost_velocity):
        plan = _plan(job(spark, small))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_only_the_ordered_limit_runs_python(spark, small, monkeypatch):
    """Dry runs use no Python; live runs use it only in the ordered pass, whose rounds are
    checkpointed before the decisions are joined."""
    from spendlens.operators import policy

    dry = _plan(remediation.action_request_decisions(spark, small, dry_run=True))
    assert "MapInPandas" not in dry and "Python" not in dry
    rounds = []
    run_chunks = policy._run_chunks

    def recorded(*args):
        df = run_chunks(*args)
        rounds.append(_plan(df))
        return df

    monkeypatch.setattr(policy, "_run_chunks", recorded)
    live = _plan(remediation.action_request_decisions(spark, small, dry_run=False))
    assert rounds and all("MapInPandas" in p for p in rounds)
    assert "EvalPython" not in live


def test_newest_run_reads_prune_by_partition(spark, small, tmp_path):
    """Reading one check hour's newest run lists only that hour's folders, on both sides
    of the newest-run join."""
    from datetime import datetime

    from pyspark.sql import functions as F

    from spendlens.functions.columns import ts_lit
    from spendlens.plans import checks
    from spendlens.schemas import OUTBOX
    from spendlens.sources.sinks import read_newest

    warehouse = str(tmp_path / "w")
    hour = datetime(2026, 3, 30, 22, 0, 0)
    checks.cost_alert_outbox(spark, small, datetime(2026, 3, 30, 22, 59, 59), warehouse)
    checks.cost_alert_outbox(spark, small, datetime(2026, 3, 29, 22, 59, 59), warehouse)
    df = read_newest(spark, f"{warehouse}/outbox", OUTBOX, "check_hour").where(F.col("check_hour") == ts_lit(hour))
    plan = _plan(df)
    scans = [line for line in plan.split("\n") if "FileScan" in line and "check_hour" in line]
    assert len(scans) == 1
    wanted = "(check_hour#"
    for line in scans:
        pruned = line.split("PartitionFilters: [")[1].split("]")[0]
        assert wanted in pruned and "= 2026-03-30 22:00:00)" in pruned


def test_lines_are_summed_before_they_are_repeated_for_grouping_sets(spark, small):
    from datetime import datetime

    from spendlens.operators import monitor, replay
    from spendlens.plans.common import billing_lines

    lines, at = billing_lines(spark, small), datetime(2026, 3, 30, 22, 59, 59)
    for rollup in (monitor.check_and_alert_rollup(lines, at), monitor.alert_deltas(lines), replay.alert_replay_rollup(lines, at, at)):
        below = _plan(rollup).split("Expand", 1)[1]
        assert "HashAggregate" in below.split("FileScan")[0]


@pytest.mark.parametrize("job", [remediation.policy_change_impact, remediation.audit_rows, remediation.action_outcome_rollup])
def test_tables_that_grow_with_the_data_are_not_copied_to_every_executor(spark, small, job):
    assert "Broadcast" not in _plan(job(spark, small))
