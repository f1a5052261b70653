"""Streams over several files and a restart end with the batch result."""

from __future__ import annotations

import os
import time
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from spendlens.operators import filters, policy
from spendlens.plans import checks, remediation
from spendlens.plans.common import billing_lines, table
from spendlens.schemas import BILLING, BUDGETS
from spendlens.streaming import admission, monitor, spend
from spendlens.streaming.batch_log import BatchLog


def stage(source_file: str, folder: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in row order; return their paths, not yet visible."""
    data = pq.read_table(source_file)
    step = -(-data.num_rows // parts)
    os.makedirs(f"{folder}/pending", exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{folder}/pending/part-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    os.makedirs(f"{folder}/source", exist_ok=True)
    return paths


def arrive(paths: list[str], folder: str) -> None:
    """Make files visible to the stream one after another, in order."""
    for p in paths:
        os.replace(p, f"{folder}/source/{os.path.basename(p)}")
        time.sleep(0.05)


def test_hourly_spend_resumes_and_ends_with_batch_sums(spark, small, tmp_path):
    parts = stage(f"{small}/billing_export.parquet", str(tmp_path), 4)
    parts.reverse()  # the newest lines first, so all later ones are late
    state = str(tmp_path / "state")
    arrive(parts[:2], str(tmp_path))
    spend.run_hourly_spend(spark, str(tmp_path / "source"), state, max_files=1)
    arrive(parts[2:], str(tmp_path))
    got = spend.run_hourly_spend(spark, str(tmp_path / "source"), state, max_files=1)
    lines = filters.charges_only(billing_lines(spark, small))
    want = lines.groupBy("project_id", F.date_trunc("hour", "usage_start_time").alias("window_start")).agg(
        F.sum("cost").cast("double").alias("hourly_spend")
    )
    assert not oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want))


def test_admission_stream_resumes_and_equals_batch(spark, medium, tmp_path):
    parts = stage(f"{medium}/action_requests.parquet", str(tmp_path), 5)
    state = str(tmp_path / "state")
    grants = table(spark, medium, "action_grants")
    arrive(parts[:2], str(tmp_path))
    admission.run_admission(spark, str(tmp_path / "source"), grants, state, max_files=1)
    arrive(parts[2:], str(tmp_path))
    got = admission.run_admission(
        spark, str(tmp_path / "source"), grants, state, max_files=1,
        finish=True, all_requests=table(spark, medium, "action_requests"),
    )
    want = remediation.action_admission(spark, medium)
    assert not oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want))


def test_live_decision_stream_equals_batch_and_audits_once(spark, medium, tmp_path):
    parts = stage(f"{medium}/action_requests.parquet", str(tmp_path), 4)
    state = str(tmp_path / "state")
    audit = str(tmp_path / "audit")
    table(spark, medium, "action_audit").write.parquet(audit)
    before = spark.read.parquet(audit).count()
    args = dict(grants=table(spark, medium, "action_grants"), inventory=table(spark, medium, "vm_inventory"),
                state_dir=state, audit_table=audit, dry_run=False, max_files=1)
    arrive(parts[:2], str(tmp_path))
    admission.run_decisions(spark, str(tmp_path / "source"), **args)
    arrive(parts[2:], str(tmp_path))
    requests = table(spark, medium, "action_requests")
    got = admission.run_decisions(spark, str(tmp_path / "source"), finish=True, all_requests=requests, **args)
    want = remediation.action_request_decisions(spark, medium, dry_run=False)
    assert not oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want))
    appended = spark.read.parquet(audit).count() - before
    granted = remediation.decisions(spark, medium, False).where(F.col("grant_action").isNotNull()).count()
    assert appended == granted


@pytest.mark.parametrize("dry_run", [None, False])
def test_a_stream_can_be_finished_again_and_again(spark, medium, tmp_path, dry_run):
    """Each finish follows new requests and gives the batch result of all so far; the audit has each request once."""
    requests = table(spark, medium, "action_requests")
    grants, inventory = table(spark, medium, "action_grants"), table(spark, medium, "vm_inventory")
    half, n = requests.count() // 2, requests.count()
    cuts = [0, half, half + 20, half + 22, n]
    folder = tmp_path / "source"
    folder.mkdir()
    args = dict(source=str(folder), grants=grants, state_dir=str(tmp_path / "state"), max_files=1, finish=True)
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(pq.read_table(f"{medium}/action_requests.parquet").slice(start, end - start), folder / f"part-{i}.parquet")
        so_far = spark.read.schema(requests.schema).parquet(str(folder))
        if dry_run is None:
            got = admission.run_admission(spark, all_requests=so_far, **args)
            eligible = policy.eligible_for_admission(policy.with_grants(so_far, grants)).select("request_id", "user_email", "request_ts")
            want = policy.admit_in_order(eligible).withColumn("limited", ~F.col("limited"))
        else:
            audit = str(tmp_path / "audit")
            got = admission.run_decisions(spark, all_requests=so_far, inventory=inventory, audit_table=audit, dry_run=dry_run, **args)
            decided = policy.decide_actions(so_far, grants, inventory, dry_run)
            want = decided.select("request_id", "user_email", "instance_id", "decision")
            known = decided.where(F.col("grant_action").isNotNull()).count()
            assert spark.read.parquet(audit).count() == known
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_cost_monitor_resumes_and_ends_with_the_batch_check(spark, small, tmp_path):
    parts = stage(f"{small}/billing_export.parquet", str(tmp_path), 3)
    state = str(tmp_path / "state")
    budgets = table(spark, small, "project_budgets")
    arrive(parts[:1], str(tmp_path))
    monitor.run_cost_monitor(spark, str(tmp_path / "source"), budgets, state, max_files=1)
    arrive(parts[1:], str(tmp_path))
    got = monitor.run_cost_monitor(spark, str(tmp_path / "source"), budgets, state, max_files=1)
    newest = billing_lines(spark, small).agg(F.max("export_time")).first()[0]
    want = checks.project_cost_check(spark, small, newest, warehouse=str(tmp_path / "batch"))
    assert not oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want))
    landed = spark.read.parquet(f"{state}/billing").count()
    assert landed == billing_lines(spark, small).count()


def test_cost_monitor_sums_past_usage_by_day_and_counts_later_usage_once_it_has_begun(spark, tmp_path):
    def at(hour: int, day: int = 10) -> datetime:
        return datetime(2026, 3, day, hour, 30)

    def land(rows: list[tuple]) -> None:
        lines = [
            {"project": {"id": project}, "service": {"description": "s"}, "labels": labels, "usage_start_time": start,
             "export_time": exported, "cost": cost, "shard_date": date(2026, 3, 10)}
            for project, start, exported, cost, labels in rows
        ]
        spark.createDataFrame(lines, BILLING).coalesce(1).write.mode("append").parquet(str(tmp_path / "billing_export.parquet"))

    vms = [{"key": "goog-compute-instance-name", "value": name} for name in ("vm1", "vm2")]
    spark.createDataFrame([], BUDGETS).write.parquet(str(tmp_path / "project_budgets.parquet"))
    batches = [
        [("p", at(1), at(10), Decimal(1), vms), ("p", at(2), at(9), Decimal(2), vms), ("p", at(3, 9), at(9), Decimal(4), None),
         ("p", at(12), at(10), Decimal(8), vms), (None, at(5), None, Decimal(16), None), ("q", at(13), at(9), None, None)],
        [("p", at(11), at(12), Decimal(32), None), ("p", at(11), at(12), Decimal(32), None), ("p", at(15), at(12), Decimal(64), None),
         ("p", None, at(12), Decimal(128), None), (None, at(1, 9), at(12), Decimal(-1), None)],
    ]
    for batch, rows in enumerate(batches):
        land(rows)
        got = monitor.run_cost_monitor(
            spark, str(tmp_path / "billing_export.parquet"), table(spark, str(tmp_path), "project_budgets"), str(tmp_path / "state")
        )
        newest = max(row[2] for row in rows if row[2])
        want = checks.project_cost_check(spark, str(tmp_path), newest, warehouse=str(tmp_path / f"batch-{batch}"))
        assert got.count() and not oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want))
    kept = monitor.rollup_log(str(tmp_path / "state")).read(spark, 1).select("usage_start_time").distinct().collect()
    assert {row[0] for row in kept} == {datetime(2026, 3, 9), datetime(2026, 3, 10), at(12), at(13), at(15), None}


def test_rollup_deltas_add_up_to_the_one_scan_rollup(spark, medium):
    from spendlens.operators import monitor as checks_ops
    from spendlens.plans.common import default_as_of

    lines = billing_lines(spark, medium)
    as_of = default_as_of(lines)
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    deltas = checks_ops.alert_deltas(halves[0]).unionByName(checks_ops.alert_deltas(halves[1]))
    from_deltas = checks_ops.parts_from_deltas(deltas, as_of)
    one_scan = checks_ops.split_alert_rollup(checks_ops.check_and_alert_rollup(lines, as_of))
    for a, b in zip(from_deltas, one_scan):
        if "daily" in a.columns:
            a = a.groupBy("project_id", "date").agg(F.sum("daily").alias("d"), F.sum("mtd").alias("m"))
            b = b.groupBy("project_id", "date").agg(F.sum("daily").alias("d"), F.sum("mtd").alias("m"))
        assert not oracle.diff(oracle.rows_of_spark(a), oracle.rows_of_spark(b))


def test_a_replayed_batch_supersedes_its_earlier_attempt(spark, tmp_path):
    """A batch written twice (as after a failure mid-batch) reads as its newest attempt only;
    other batches are untouched and the earlier attempt stays stored."""
    from spendlens.streaming.common import read_batches, write_batch

    schema = "project_id string, amount long"
    log = str(tmp_path / "log")
    write_batch(spark.createDataFrame([("p1", 1), ("p2", 2)], schema), log, 0)
    write_batch(spark.createDataFrame([("p1", 10)], schema), log, 1)
    write_batch(spark.createDataFrame([("p1", 11), ("p3", 3)], schema), log, 1)
    got = sorted(tuple(r) for r in read_batches(spark, log, spark.createDataFrame([], schema).schema).collect())
    assert got == [("p1", 1, 0), ("p1", 11, 1), ("p2", 2, 0), ("p3", 3, 1)]
    assert spark.read.parquet(log).count() == 5


def test_a_batch_log_reads_few_parts_and_loses_nothing(spark, tmp_path):
    """Parts are merged level by level; a replayed batch counts once, and later batches don't show before they are asked for."""
    schema = spark.createDataFrame([], "day string, n long").schema
    log = BatchLog(str(tmp_path), schema, lambda rows: rows.groupBy("day").agg(F.sum("n").alias("n")), "day", fan=3)
    for batch in range(11):
        rows = [(f"d{batch % 2}", 10**batch)] if batch != 4 else []
        log.append(spark.createDataFrame(rows, schema), batch)
        if batch == 8:
            log.append(spark.createDataFrame(rows, schema), batch)
        for through in {batch, batch // 2}:
            got = dict(log.read(spark, through).collect())
            wanted = {f"d{k}": sum(10**b for b in range(k, through + 1, 2) if b != 4) for k in range(2)}
            assert got == {day: n for day, n in wanted.items() if n}
    assert log.parts(11) == [(0, 9), (0, 10), (2, 0)]
    assert all(len(log.parts(n)) <= 2 * 8 for n in range(3**8))
    assert log.read(spark, None).count() == 0


def test_current_spend_opens_few_files_of_a_long_stream(spark, small, tmp_path):
    parts = stage(f"{small}/billing_export.parquet", str(tmp_path), 9)
    arrive(parts, str(tmp_path))
    got = spend.run_hourly_spend(spark, str(tmp_path / "source"), str(tmp_path / "state"), max_files=1)
    assert {p.split("/level=")[1][:9] for p in got.inputFiles()} == {"0/part=8/", "1/part=0/"}
    assert got.count() == got.dropDuplicates(["project_id", "window_start"]).count() > 0


def test_cost_monitor_keeps_no_billing_lines_in_memory(spark, small, tmp_path, monkeypatch):
    budgets, held = table(spark, small, "project_budgets"), []
    monkeypatch.setattr(type(budgets), "persist", lambda df, *level: held.append(df.columns) or df)
    got = monitor.run_cost_monitor(spark, f"{small}/billing_export.parquet*", budgets, str(tmp_path / "state"))
    assert got.count() and not held
