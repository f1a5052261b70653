"""The hourly project check kept current from the billing stream.

Each micro-batch lands its lines in a billing table partitioned by shard date,
advances the check time to the newest export time landed so far, adds an
additive rollup of them (per shard and usage day) to a delta table, and reruns
the check over everything landed (late lines always count; there is no
watermark). The check aggregates the deltas of the trailing thirty days of
shards, not the landed lines, so a batch costs in proportion to its own lines
and the rollup. Deltas of older batches are merged again and again, so a check
opens few files for each shard however long the stream has run. Every write is keyed by
batch or by check hour, so a batch replayed after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendlens.functions.clock import AsOf, from_micros
from spendlens.functions.columns import ts_lit
from spendlens.operators import monitor
from spendlens.plans.checks import CHECK_OUTPUT
from spendlens.plans.common import table
from spendlens.schemas import ALERT_DELTAS, BILLING, CHECKS
from spendlens.session import run_dir
from spendlens.settings import Settings
from spendlens.sources.billing import flatten_billing
from spendlens.sources.sinks import (
    load_baseline,
    read_newest,
    save_baseline,
    write_alerts,
    write_partitioned,
)
from spendlens.streaming.batch_log import BatchLog, last_batch
from spendlens.streaming.common import read_stream, run_stream, stream_source, write_batch

_PROGRESS = StructType([StructField("newest_export_us", LongType())])


def rollup_log(state_dir: str) -> BatchLog:
    """The stream's additive rollup, merged by adding up."""
    return BatchLog(f"{state_dir}/rollup", ALERT_DELTAS, monitor.merge_deltas, "shard_date")


def progress_log(state_dir: str) -> BatchLog:
    """The newest export time of each batch, merged to the newest of all."""
    return BatchLog(f"{state_dir}/progress", _PROGRESS, lambda times: times.agg(F.max("newest_export_us").alias("newest_export_us")))


def _by_day(lines: DataFrame, as_of: AsOf | None) -> DataFrame:
    """``lines`` with usage that started by ``as_of`` moved to the start of its day, so that far fewer rows sum it up.

    The check time never goes back: every later check sees this usage whole and asks only for its day. Usage
    that starts after ``as_of`` keeps its time, as the next checks may still be too early for it.
    """
    if as_of is None:
        return lines
    start = F.col("usage_start_time")
    return lines.withColumn("usage_start_time", F.when(start <= ts_lit(as_of.at), F.date_trunc("day", start)).otherwise(start))


def _check_batch(spark: SparkSession, state_dir: str, budgets: DataFrame, settings: Settings):
    deltas, progress = rollup_log(state_dir), progress_log(state_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        # Later steps read the columns they need from the landed files, so no task holds whole lines of a large file in memory.
        landed = spark.read.schema(batch.schema).parquet(write_batch(batch, f"{state_dir}/billing", batch_id, "shard_date"))
        progress.append(landed.select(F.unix_micros(F.max("export_time")).alias("newest_export_us")), batch_id)
        newest = progress.read(spark, batch_id).first()[0]
        as_of = None if newest is None else AsOf(from_micros(newest))
        deltas.append(monitor.alert_deltas(_by_day(landed, as_of), settings.resource_label_key), batch_id)
        if as_of is None:
            return
        parts = monitor.parts_from_deltas(deltas.read(spark, batch_id), as_of, settings.baseline_days)
        save_baseline(monitor.daily_from_rollup(parts[0], ("project_id",)), f"{state_dir}/baseline", as_of)
        stored = load_baseline(spark, f"{state_dir}/baseline")
        checks, alerts = monitor.check_with_alerts(None, as_of, budgets, settings, stored, parts=parts)
        hour = ts_lit(as_of.hour)
        write_partitioned(checks.select(*CHECK_OUTPUT).withColumn("check_hour", hour), f"{state_dir}/checks", "check_hour")
        write_alerts(alerts, f"{state_dir}/outbox", as_of.hour)

    return run


def current_as_of_micros(spark: SparkSession, state_dir: str) -> int | None:
    return progress_log(state_dir).read(spark, last_batch(spark, f"{state_dir}/checkpoint")).first()[0]


def run_cost_monitor(
    spark: SparkSession,
    source: str,
    budgets: DataFrame,
    state_dir: str,
    settings: Settings = Settings(),
    max_files: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Process what has arrived at ``source``; return the check at the newest export time.

    ``state_dir`` holds the checkpoint, the landed billing table, the rollup
    deltas, the baseline snapshot, the check table and the alert outbox;
    rerunning resumes. With a ``trigger`` such as ``{"processingTime": "1 hour"}``
    the monitor keeps running as the hourly check and its StreamingQuery is
    returned instead.
    """
    flat = flatten_billing(read_stream(spark, source, BILLING, max_files))
    writer = flat.writeStream.foreachBatch(_check_batch(spark, state_dir, budgets, settings))
    query = run_stream(writer, spark, f"{state_dir}/checkpoint", trigger)
    if query is not None:
        return query
    newest = current_as_of_micros(spark, state_dir)
    if newest is None:
        return spark.createDataFrame([], StructType([f for f in CHECKS.fields if f.name in CHECK_OUTPUT]))
    hour = AsOf(from_micros(newest)).hour
    checks = read_newest(spark, f"{state_dir}/checks", CHECKS, "check_hour")
    return checks.where(F.col("check_hour") == ts_lit(hour)).select(*CHECK_OUTPUT)


def stream_cost_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly project check run continuously over the billing stream, replayed over the whole table."""
    return run_cost_monitor(
        spark,
        stream_source(data_dir, "billing_export"),
        table(spark, data_dir, "project_budgets"),
        run_dir(spark, "stream_cost_monitor"),
    )
