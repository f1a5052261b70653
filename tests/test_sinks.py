"""Stored state and outputs: round trips, corrupt state and idempotent reruns."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import oracle
from spendlens.operators import reports as report_ops
from spendlens.plans import checks, remediation, reports
from spendlens.plans.common import billing_lines, default_as_of
from spendlens.sources.billing import read_billing
from spendlens.schemas import OUTBOX
from spendlens.settings import Settings
from spendlens.sources.sinks import append_audit, load_baseline, read_newest, save_baseline, write_alerts, write_partitioned


def test_baseline_round_trip(spark, small, tmp_path):
    lines = billing_lines(spark, small)
    as_of = default_as_of(lines)
    daily = report_ops.daily_spend(lines, as_of, ("project_id",))
    save_baseline(daily, str(tmp_path / "b"), as_of)
    back = load_baseline(spark, str(tmp_path / "b"))
    assert not oracle.diff(oracle.rows_of_spark(back.drop("last_updated")), oracle.rows_of_spark(daily))
    assert {r.last_updated for r in back.select("last_updated").distinct().collect()} == {as_of.at}


def test_missing_or_corrupt_baseline_loads_empty(spark, tmp_path):
    assert load_baseline(spark, str(tmp_path / "nothing")).count() == 0
    folder = tmp_path / "corrupt"
    folder.mkdir()
    # Deliberately corrupted state file, made up for the test.
    (folder / "part-00000.parquet").write_bytes(b"not a parquet file")
    assert load_baseline(spark, str(folder)).count() == 0


def test_outbox_rerun_replaces_its_hour(spark, small, tmp_path):
    """A rerun supersedes the hour for readers; the earlier run stays stored, nothing is deleted."""
    warehouse = str(tmp_path / "w")
    as_of = datetime(2026, 3, 30, 22, 59, 59)
    first = checks.cost_alert_outbox(spark, small, as_of, warehouse).count()
    second = checks.cost_alert_outbox(spark, small, as_of, warehouse).count()
    assert first == second
    assert read_newest(spark, f"{warehouse}/outbox", OUTBOX, "check_hour").count() == first
    assert spark.read.parquet(f"{warehouse}/outbox").count() == 2 * first


def test_newest_baseline_snapshot_wins(spark, small, tmp_path):
    lines = billing_lines(spark, small)
    as_of = default_as_of(lines)
    daily = report_ops.daily_spend(lines, as_of, ("project_id",))
    path = str(tmp_path / "b")
    save_baseline(daily, path, as_of)
    save_baseline(daily.limit(3), path, as_of)
    assert load_baseline(spark, path).count() == 3


def test_audit_append_is_idempotent(spark, small, tmp_path):
    audit = str(tmp_path / "audit")
    spark.read.parquet(f"{small}/action_audit.parquet").write.parquet(audit)
    before = spark.read.parquet(audit).count()
    added = remediation.audit_trail_append(spark, small, audit_table=audit).count()
    again = remediation.audit_trail_append(spark, small, audit_table=audit).count()
    assert added > 0 and again == 0
    assert spark.read.parquet(audit).count() == before + added


def test_ingest_lands_each_line_once_per_run(spark, small, tmp_path):
    target = str(tmp_path / "landed")
    reports.billing_shard_ingest(spark, small, target)
    out = reports.billing_shard_ingest(spark, small, target)
    assert out.count() == billing_lines(spark, small).count()
    assert any(name.startswith("shard_date=") for name in os.listdir(target))


def test_relanding_a_shard_supersedes_only_it(spark, small, tmp_path):
    """Landing one shard again replaces its lines for readers; every other shard keeps its
    first landing, and the shard's first landing stays stored."""
    from spendlens.sources.billing import read_flat_billing, write_flat_billing

    target = str(tmp_path / "landed")
    lines = billing_lines(spark, small)
    write_flat_billing(lines, target)
    shard = lines.agg(F.min("shard_date")).first()[0]
    write_flat_billing(lines.where(F.col("shard_date") == shard).limit(5), target)
    landed = read_flat_billing(spark, target)
    assert landed.where(F.col("shard_date") == shard).count() == 5
    rest = lines.where(F.col("shard_date") != shard).count()
    assert landed.where(F.col("shard_date") != shard).count() == rest
    assert spark.read.parquet(target).count() == lines.count() + 5


def test_shard_date_from_table_suffix(spark, small, tmp_path):
    data = pq.read_table(f"{small}/billing_export.parquet").drop(["shard_date"])
    for suffix in ("20260301", "20260302"):
        folder = tmp_path / f"gcp_billing_export_v1_{suffix}"
        folder.mkdir()
        pq.write_table(data.slice(0, 10), str(folder / "part-0.parquet"))
    df = read_billing(spark, str(tmp_path / "gcp_billing_export_v1_*"), shard_from="suffix")
    dates = sorted(r.shard_date.isoformat() for r in df.select("shard_date").distinct().collect())
    assert dates == ["2026-03-01", "2026-03-02"]
    assert df.where(F.col("shard_date") == "2026-03-02").count() == 10


def test_an_empty_or_damaged_newest_snapshot_loads_empty(spark, small, tmp_path):
    lines = billing_lines(spark, small)
    as_of = default_as_of(lines)
    daily = report_ops.daily_spend(lines, as_of, ("project_id",))
    emptied, damaged = str(tmp_path / "emptied"), tmp_path / "damaged"
    save_baseline(daily, emptied, as_of)
    save_baseline(load_baseline(spark, emptied).limit(0), emptied, as_of)
    assert load_baseline(spark, emptied).count() == 0
    save_baseline(daily, str(damaged), as_of)
    save_baseline(daily.repartition(4), str(damaged), as_of)
    newest = max(p for p in damaged.iterdir() if p.name.startswith("run_id="))
    # Deliberately corrupted state file, made up for the test.
    part = next(newest.glob("part-*"))
    part.write_bytes(b"not a parquet file")
    (newest / f".{part.name}.crc").unlink(missing_ok=True)
    assert load_baseline(spark, str(damaged)).count() == 0


def test_an_hour_rerun_without_alerts_reads_empty(spark, small, tmp_path):
    hour = datetime(2026, 3, 30, 22)
    checks.cost_alert_outbox(spark, small, datetime(2026, 3, 30, 22, 59, 59), str(tmp_path))
    path = f"{tmp_path}/outbox"
    stored = spark.read.schema(OUTBOX).parquet(path)
    assert stored.count() > 0
    write_alerts(stored.limit(0), path, hour)
    assert read_newest(spark, path, OUTBOX, "check_hour").count() == 0


def test_rows_without_a_partition_value_are_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "a")], "n int, part string")
    write_partitioned(rows, str(tmp_path), "part")
    write_partitioned(rows.where("part is null").selectExpr("n + 10 as n", "part"), str(tmp_path), "part")
    assert {tuple(r) for r in read_newest(spark, str(tmp_path), rows.schema, "part").collect()} == {(11, None), (2, "a")}


AUDIT_ROWS = "request_id long, timestamp timestamp, project_id string, resource_id string, action string, estimated_savings double, user_email string, token_issued_at timestamp, result_status string"


def audit_row(request_id: int, status: str = "pending") -> tuple:
    at = datetime(2026, 3, 1, 12)
    return (request_id, at, "p", "vm", "stop", 1.0, "a@corp.example", at, status)


def test_audit_lists_each_request_once(spark, tmp_path):
    """Equal requests are both kept; one whose outcome is known by now is not appended again."""
    table = str(tmp_path / "audit")
    assert append_audit(spark.createDataFrame([audit_row(1), audit_row(2)], AUDIT_ROWS), table).count() == 2
    assert append_audit(spark.createDataFrame([audit_row(1, "success"), audit_row(3)], AUDIT_ROWS), table).count() == 1
    assert spark.read.parquet(table).count() == 3


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("failing", [1, 2, 3, 4])
def test_an_append_that_failed_is_completed(spark, tmp_path, monkeypatch, failing, after):
    """Whichever of an append's four writes fails, before or after it is done, a rerun leaves every request once."""
    table = str(tmp_path / "audit")
    append_audit(spark.createDataFrame([audit_row(1)], AUDIT_ROWS), table)
    rows = spark.createDataFrame([audit_row(2), audit_row(3), audit_row(4)], AUDIT_ROWS).repartition(3)
    write, writes = DataFrameWriter.parquet, []

    def parquet(self, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == failing and not after:
            raise OSError("lost")
        write(self, path, *args, **kwargs)
        if len(writes) == failing:
            raise OSError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", parquet)
        with pytest.raises(OSError):
            append_audit(rows, table)
    append_audit(rows, table)
    append_audit(rows, table)
    assert spark.read.parquet(table).count() == 4


def test_an_append_that_added_some_files_adds_only_the_others(spark, tmp_path):
    table = tmp_path / "audit"
    rows = spark.createDataFrame([audit_row(i, f"s{i}") for i in range(6)], AUDIT_ROWS).repartition(3)
    append_audit(rows, str(table))
    record = next(p for p in (table / "_appends").glob("*.parquet") if pq.read_table(p)["committed"].to_pylist() == [True])
    record.unlink()
    sorted(table.glob("audit-*.parquet"))[0].unlink()
    append_audit(rows, str(table))
    assert sorted(r["result_status"] for r in spark.read.parquet(str(table)).collect()) == [f"s{i}" for i in range(6)]


def test_month_total_does_not_depend_on_the_baseline_window(spark, small):
    at = datetime(2026, 3, 30, 22, 59, 59)
    full, short = (checks.account_cost_check(spark, small, at, Settings(baseline_days=d)).first() for d in (30, 7))
    assert full["month_total"] == short["month_total"] > 0


def test_account_check_has_one_row_before_all_data(spark, small):
    rows = checks.account_cost_check(spark, small, datetime(2020, 1, 1)).collect()
    assert [(r["month_total"], r["severity"]) for r in rows] == [(0.0, "unknown")]
