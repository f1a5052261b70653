"""The billing export: reading its daily shards and flattening its nested fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.schemas import BILLING, BILLING_WITHOUT_SHARD, FLAT_BILLING
from spendlens.settings import RESOURCE_LABEL_KEY
from spendlens.sources.sinks import append_run, read_newest

# Shard suffix of a table or folder name, such as ``gcp_billing_export_20260301``.
_SUFFIX_PATTERN = r"_(\d{8})(?:\.[A-Za-z0-9]+)?(?:/[^/]+)?$"


def read_billing(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", shard_from: str = "column"
) -> DataFrame:
    """Read every shard of a billing export as one table with a ``shard_date`` column.

    ``shard_from="column"`` reads ``shard_date`` from the data or from
    ``shard_date=YYYY-MM-DD`` partition folders, so a date filter prunes whole
    shards. ``shard_from="suffix"`` parses it from a ``_YYYYMMDD`` suffix of each
    file's folder or name. Shards are appended as they are: repeated lines stay.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if shard_from == "column":
        return spark.read.schema(BILLING).format(fmt).load(paths)
    if shard_from != "suffix":
        raise ValueError(f"shard_from must be 'column' or 'suffix', not {shard_from!r}")
    raw = spark.read.schema(BILLING_WITHOUT_SHARD).format(fmt).load(paths)
    suffix = F.regexp_extract(F.col("_metadata.file_path"), _SUFFIX_PATTERN, 1)
    return raw.withColumn("shard_date", F.try_to_date(suffix, "yyyyMMdd"))


def first_label_value(labels: Column, key: str) -> Column:
    """Value of the first label whose key equals ``key`` exactly, else null."""
    return F.get(F.filter(labels, lambda l: l["key"] == F.lit(key)), 0)["value"]


def flatten_billing(billing: DataFrame, label_key: str = RESOURCE_LABEL_KEY) -> DataFrame:
    """Project the nested export to flat named columns; text stays as stored.

    ``labels`` is kept for operators that unnest it; unused columns are pruned
    from the scan by the optimizer.
    """
    return billing.select(
        "billing_account_id",
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        F.col("service.description").alias("service_name"),
        F.col("sku.description").alias("sku_name"),
        F.col("location.region").alias("region"),
        F.col("location.zone").alias("zone"),
        "labels",
        first_label_value(F.col("labels"), label_key).alias("resource_name"),
        "usage_start_time",
        "usage_end_time",
        "export_time",
        "cost",
        "cost_type",
        "shard_date",
    )


def flat_columns(lines: DataFrame) -> DataFrame:
    """The landed flat schema, in its declared order."""
    return lines.select(*[F.col(f.name).cast(f.dataType) for f in FLAT_BILLING.fields])


def write_flat_billing(lines: DataFrame, path: str) -> None:
    """Land flat lines as a new run of a table partitioned by ``shard_date``.

    Readers take each shard's newest run, so landing a shard again replaces it
    instead of doubling it, and other shards stay untouched; nothing stored is
    deleted. Lines are not shuffled by date first: one day of a large export is
    far too big for one task.
    """
    append_run(flat_columns(lines), path, "shard_date")


def read_flat_billing(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines: the newest run of every shard."""
    return read_newest(spark, path, FLAT_BILLING, "shard_date")
