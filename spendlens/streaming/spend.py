"""Hourly and daily spend kept current from the billing stream.

Charges are summed in tumbling event-time windows of usage start. Every line counts
however late it arrives, so there is no watermark: the state keeps one row per project
and window, on disk and in the checkpoint (RocksDB). Each micro-batch emits the windows
it revised (update mode). The sink keeps them as a log, in which older revisions are merged to
the newest of each window, so current spend is read from few files and not from the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from spendlens.functions.columns import money
from spendlens.operators.filters import charges_only
from spendlens.schemas import BILLING
from spendlens.session import run_dir
from spendlens.sources.billing import flatten_billing
from spendlens.streaming.batch_log import BatchLog, last_batch
from spendlens.streaming.common import read_stream, run_stream, stream_source

def stream_spend(
    billing_stream: DataFrame, by: Sequence[str] = ("project_id",), grain: str = "1 hour"
) -> DataFrame:
    """Charges per series and tumbling window of usage start, revised as late lines arrive."""
    lines = charges_only(flatten_billing(billing_stream))
    return lines.groupBy(F.window("usage_start_time", grain).alias("w"), *by).agg(
        money(F.sum("cost")).alias("spend")
    )


def spend_log(state_dir: str, schema: StructType, keys: Sequence[str]) -> BatchLog:
    """The revisions of a stream, merged to the newest one of each window."""
    others = [f.name for f in schema.fields if f.name not in keys]

    def newest(revisions: DataFrame) -> DataFrame:
        latest = revisions.groupBy(*keys).agg(F.max_by(F.struct("batch_id", *others), "batch_id").alias("latest"))
        return latest.select(*keys, "latest.*")

    return BatchLog(f"{state_dir}/log", StructType([*schema.fields, StructField("batch_id", LongType())]), newest)


def _run(spend: DataFrame, state_dir: str, schema: StructType, keys: Sequence[str], trigger: dict | None):
    """Run the stream; return its query if it goes on, else current spend."""
    spark, log = spend.sparkSession, spend_log(state_dir, schema, keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch.withColumn("batch_id", F.lit(batch_id)), batch_id)

    writer = spend.writeStream.outputMode("update").foreachBatch(write)
    query = run_stream(writer, spark, f"{state_dir}/checkpoint", trigger)
    return query or current_spend(spark, state_dir, schema, keys)


def current_spend(spark: SparkSession, state_dir: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The newest revision of every window up to the last batch that the stream committed."""
    stored = spend_log(state_dir, schema, keys).read(spark, last_batch(spark, f"{state_dir}/checkpoint"))
    return stored.select(*schema.fieldNames())


HOURLY_LOG = StructType(
    [
        StructField("project_id", StringType()),
        StructField("window_start", TimestampType()),
        StructField("hourly_spend", DoubleType()),
    ]
)

DAILY_LOG = StructType(
    [
        StructField("project_id", StringType()),
        StructField("date", DateType()),
        StructField("day_of_week", IntegerType()),
        StructField("daily_spend", DoubleType()),
    ]
)


def run_hourly_spend(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Process what has arrived at ``source`` and return current hourly spend per project.

    ``state_dir`` holds the checkpoint and the revision log; running again with
    the same folder resumes where the last run stopped. With a ``trigger``
    such as ``{"processingTime": "1 hour"}`` the stream keeps running and its
    StreamingQuery is returned instead; :func:`current_spend` reads the current
    rows meanwhile.
    """
    stream = read_stream(spark, source, BILLING, max_files)
    spend = stream_spend(stream, ("project_id",), "1 hour").select(
        "project_id", F.col("w.start").alias("window_start"), F.col("spend").alias("hourly_spend")
    )
    return _run(spend, state_dir, HOURLY_LOG, ["project_id", "window_start"], trigger)


def run_daily_spend(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Process what has arrived at ``source`` and return current daily spend per project."""
    stream = read_stream(spark, source, BILLING, max_files)
    spend = stream_spend(stream, ("project_id",), "1 day").select(
        "project_id",
        F.to_date(F.col("w.start")).alias("date"),
        F.dayofweek(F.col("w.start")).alias("day_of_week"),
        F.col("spend").alias("daily_spend"),
    )
    return _run(spend, state_dir, DAILY_LOG, ["project_id", "date"], trigger)


def stream_hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spend per project kept current from the billing stream, late lines revising their hour."""
    return run_hourly_spend(spark, stream_source(data_dir, "billing_export"), run_dir(spark, "stream_hourly_spend"))


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend per project kept current from the billing stream, late lines revising their day."""
    return run_daily_spend(spark, stream_source(data_dir, "billing_export"), run_dir(spark, "stream_daily_spend"))
