"""Small hand-built inputs for operator tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spendlens.schemas import GRANTS, INVENTORY, REQUESTS, STEP_RESULTS, AUDIT, BUDGETS

LABEL = StructType([StructField("key", StringType()), StructField("value", StringType())])

LINES = StructType(
    [
        StructField("project_id", StringType()),
        StructField("service_name", StringType()),
        StructField("sku_name", StringType()),
        StructField("region", StringType()),
        StructField("zone", StringType()),
        StructField("labels", ArrayType(LABEL)),
        StructField("resource_name", StringType()),
        StructField("usage_start_time", TimestampType()),
        StructField("usage_end_time", TimestampType()),
        StructField("export_time", TimestampType()),
        StructField("cost", DecimalType(18, 6)),
        StructField("cost_type", StringType()),
        StructField("shard_date", DateType()),
    ]
)


def line(
    start: datetime,
    cost,
    project: str | None = "p1",
    service: str | None = "svc",
    sku: str | None = "sku",
    shard: date | None = None,
    labels=None,
    region: str | None = "r1",
    zone: str | None = "z1",
    hours: float = 1.0,
) -> tuple:
    return (
        project,
        service,
        sku,
        region,
        zone,
        labels,
        None,
        start,
        start + timedelta(hours=hours),
        start + timedelta(hours=2),
        None if cost is None else Decimal(str(cost)),
        "regular",
        shard or start.date(),
    )


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LINES)


def daily(spark: SparkSession, values: list[float], end: date, project: str = "p1") -> DataFrame:
    """A daily series ending the day before ``end``, newest last."""
    from spendlens.schemas import BASELINE

    rows = []
    for i, v in enumerate(values):
        d = end - timedelta(days=len(values) - i)
        rows.append((project, d, (d.isoweekday() % 7) + 1, float(v), None))
    return spark.createDataFrame(rows, BASELINE)


def frame(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)


__all__ = ["AUDIT", "BUDGETS", "GRANTS", "INVENTORY", "REQUESTS", "STEP_RESULTS", "daily", "frame", "line", "lines"]
