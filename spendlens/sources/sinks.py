"""Stored state and outputs: the baseline snapshot, the alert outbox, check
tables and the append-only audit trail.

Writes only ever add files. Each write is a new run, a ``run_id=`` folder
whose id sorts by write time, and a small record beside the data (``_runs``)
notes what the run covers and how many rows it wrote, also where that is none.
Readers choose the newest run for each check hour, each shard or the whole
snapshot from that record. So a rerun replaces what an earlier run wrote for the
same hour or shard as far as every reader is concerned, while nothing stored is
deleted or rewritten in place.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spendlens.functions.clock import as_of_from
from spendlens.functions.columns import ts_lit
from spendlens.schemas import AUDIT, BASELINE
from spendlens.session import shuffled

RUN = "run_id"
#: Folder of the record of runs within a table's folder; the underscore hides it from readers of the table.
RECORD = "_runs"


def new_run_id() -> str:
    """An id that sorts by write time: nanoseconds since the epoch, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_run(df: DataFrame, path: str, partition: str | None = None, covers: DataFrame | None = None) -> None:
    """Add ``df`` to the table at ``path`` as one new run; nothing there is removed.

    ``covers`` has one column with every value of ``partition`` that the run replaces,
    those without rows included. The run counts once it is in the record.
    """
    spark, run = df.sparkSession, new_run_id()
    df.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(*([partition] if partition else []), RUN).parquet(path)
    value = (F.col(partition) if partition else F.lit(None)).cast("string").alias("value")
    written = spark.read.schema(_with_run(df.schema)).parquet(path).where(F.col(RUN) == run).select(value, F.lit(1).alias("n"))
    if partition is None:
        covers = spark.range(1).select(F.lit(None).cast("string"))
    if covers is not None:
        written = written.union(covers.select(F.col(covers.columns[0]).cast("string"), F.lit(0)))
    counts = written.groupBy("value").agg(F.sum("n").alias("rows"))
    counts.select(F.lit(run).alias(RUN), "value", "rows").coalesce(1).write.mode("append").parquet(f"{path}/{RECORD}")


def _with_run(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add(RUN, StringType())


def newest_runs(spark: SparkSession, path: str) -> DataFrame | None:
    """(value, run_id, rows) of the newest run for each value of the partition; None if never written."""
    try:
        runs = spark.read.schema(f"{RUN} string, value string, rows long").parquet(f"{path}/{RECORD}")
    except AnalysisException:
        return None
    newest = runs.groupBy("value").agg(F.max(F.struct(RUN, "rows")).alias("newest"))
    return newest.select("value", "newest.*")


def read_newest(spark: SparkSession, path: str, schema: StructType, partition: str) -> DataFrame:
    """The rows of the newest run for each value of ``partition``; empty if never written."""
    runs = newest_runs(spark, path)
    if runs is None:
        return spark.createDataFrame([], schema)
    stored, runs = spark.read.schema(_with_run(schema)).parquet(path), runs.where("rows > 0").withColumnRenamed(RUN, "newest")
    same = (F.col(RUN) == F.col("newest")) & F.col(partition).cast("string").eqNullSafe(F.col("value"))
    return stored.join(runs, same, "left_semi").select(*schema.fieldNames())


def keep_newest(stored: DataFrame, partition: str) -> DataFrame:
    """The rows of the newest ``run_id`` for each value of ``partition``."""
    newest = stored.groupBy(partition).agg(F.max(RUN).alias(RUN))
    return stored.join(newest, [partition, RUN], "left_semi")


def save_baseline(daily: DataFrame, path: str, as_of) -> None:
    """Store ``daily`` stamped ``last_updated = as_of`` as the newest snapshot.

    The snapshot replaces the stored series for every reader; nothing is
    merged with older state, and older snapshots stay as earlier runs.
    """
    as_of = as_of_from(as_of)
    out = daily.select(
        *[c for c in daily.columns if c not in {"date", "day_of_week", "daily_spend", "last_updated"}],
        "date",
        F.col("day_of_week").cast("int"),
        F.col("daily_spend").cast("double"),
        ts_lit(as_of.at).alias("last_updated"),
    )
    append_run(out, path)


def empty_baseline(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BASELINE)


def load_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest stored snapshot; a missing one loads as empty, and so does one with missing or corrupt files."""
    runs = newest_runs(spark, path)
    newest = runs.first() if runs is not None else None
    if newest is None or not newest["rows"]:
        return empty_baseline(spark)
    stored = spark.read.schema(_with_run(BASELINE)).option("ignoreCorruptFiles", "true").parquet(path)
    stored = stored.where(F.col(RUN) == newest[RUN]).select(*BASELINE.fieldNames())
    whole = stored.agg(F.count("date")).first()[0] == newest["rows"]
    return stored if whole else empty_baseline(spark)


def write_partitioned(df: DataFrame, path: str, partition: str, covers: DataFrame | None = None) -> None:
    """Add ``df`` as a new run partitioned by ``partition``; read it with :func:`read_newest`,
    so a rerun supersedes the values it covers and never duplicates them."""
    append_run(df, path, partition, covers)


def write_alerts(alerts: DataFrame, path: str, start: datetime, end: datetime | None = None) -> None:
    """Hand the alerts of the check hours from ``start`` to ``end`` to delivery as an outbox table.

    Rerunning an hour supersedes that hour's rows for readers of the outbox, also if it has no alerts now.
    """
    hours = F.explode(F.sequence(ts_lit(start), ts_lit(end or start), F.expr("interval 1 hour")))
    write_partitioned(alerts, path, "check_hour", alerts.sparkSession.range(1).select(hours))


def append_audit(rows: DataFrame, table_path: str) -> DataFrame:
    """Append audit rows to the append-only table and return the rows appended.

    Each ``request_id`` is appended once, whatever its outcome is by now. An append is a run in two phases.
    Its rows are staged in a hidden folder of the table (``_requests``), which lists the requests of every
    run, and the run is recorded as prepared. Then the rows are added to the table, in files that
    carry the run's name, and the run is recorded as committed. Where a call finds a run that was prepared and not
    committed, it first adds the rows that the run's files lack. So a failure at any point neither
    loses a row nor doubles one. The table takes one writer at a time.
    """
    spark, staging, record = rows.sparkSession, f"{table_path}/_requests", f"{table_path}/_appends"
    day = F.to_date("timestamp").alias("day")
    rows = rows.select("request_id", *[F.col(f.name).cast(f.dataType) for f in AUDIT.fields], day)
    schema, runs = _with_run(rows.schema), None
    try:
        runs = spark.read.schema(f"{RUN} string, committed boolean").parquet(record)
        staged = spark.read.schema(schema).parquet(staging)
    except AnalysisException:
        runs = None  # nothing appended yet
    unfinished = []
    if runs is not None:
        state = runs.groupBy(RUN).agg(F.max("committed").alias("committed"))
        unfinished = [r[RUN] for r in state.where("not committed").collect()]
        known = staged.join(state, RUN, "left_semi").select("request_id", "day")
        rows = rows.join(shuffled(known), ["request_id", "day"], "left_anti")
    for run in unfinished:
        own = staged.where(F.col(RUN) == run).select(*AUDIT.fieldNames())
        _append_run_files(own.exceptAll(_run_files(spark, table_path, run)), table_path, run)
        _record_append(spark, record, run, committed=True)
    run = new_run_id()
    rows.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy("day", RUN).parquet(staging)
    _record_append(spark, record, run, committed=False)
    staged = spark.read.schema(schema).parquet(staging)
    _append_run_files(staged.where(F.col(RUN) == run).select(*AUDIT.fieldNames()), table_path, run)
    _record_append(spark, record, run, committed=True)
    return staged.where(F.col(RUN).isin([*unfinished, run])).select(*AUDIT.fieldNames())


def _record_append(spark: SparkSession, record: str, run: str, committed: bool) -> None:
    entry = spark.range(1).select(F.lit(run).alias(RUN), F.lit(committed).alias("committed"))
    entry.coalesce(1).write.mode("append").parquet(record)


def _append_run_files(rows: DataFrame, table_path: str, run: str) -> None:
    rows.write.mode("append").option("mapreduce.output.basename", f"audit-{run}").parquet(table_path)


def _run_files(spark: SparkSession, table_path: str, run: str) -> DataFrame:
    """The rows in the files that a run has added so far."""
    try:
        table = spark.read.schema(AUDIT).parquet(table_path)
    except AnalysisException:
        return spark.createDataFrame([], AUDIT)
    return table.where(F.col("_metadata.file_name").startswith(f"audit-{run}")).select(*AUDIT.fieldNames())
