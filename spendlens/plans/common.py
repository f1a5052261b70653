"""Shared plumbing of the jobs: loading tables and choosing the check time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf, as_of_from, end_of_hour, from_micros
from spendlens.session import use_utc
from spendlens.sources.billing import flatten_billing, read_billing
from spendlens.sources.tables import read_table, table_path


def billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat billing lines of ``<data_dir>/billing_export.parquet``."""
    use_utc(spark)
    return flatten_billing(read_billing(spark, table_path(data_dir, "billing_export")))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def latest_usage_hour(lines: DataFrame) -> datetime | None:
    """Start of the newest usage hour in the export (one small aggregate job)."""
    micros = lines.agg(F.unix_micros(F.max(F.date_trunc("hour", "usage_start_time")))).first()[0]
    return None if micros is None else from_micros(micros)


def default_as_of(lines: DataFrame) -> AsOf:
    """The check at the end of the newest usage hour, as the hourly run would see it."""
    hour = latest_usage_hour(lines)
    if hour is None:
        raise ValueError("the billing export is empty; pass as_of explicitly")
    return AsOf(end_of_hour(hour))


def resolve_as_of(lines: DataFrame, as_of) -> AsOf:
    return default_as_of(lines) if as_of is None else as_of_from(as_of)
