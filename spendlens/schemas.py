"""Declared schemas of every table the jobs read or write; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 6)

_ID_DESC = StructType(
    [StructField("id", StringType()), StructField("description", StringType())]
)

BILLING = StructType(
    [
        StructField("billing_account_id", StringType()),
        StructField("service", _ID_DESC),
        StructField("sku", _ID_DESC),
        StructField("usage_start_time", TimestampType()),
        StructField("usage_end_time", TimestampType()),
        StructField(
            "project",
            StructType([StructField("id", StringType()), StructField("name", StringType())]),
        ),
        StructField(
            "labels",
            ArrayType(
                StructType(
                    [StructField("key", StringType()), StructField("value", StringType())]
                )
            ),
        ),
        StructField(
            "location",
            StructType(
                [
                    StructField("location", StringType()),
                    StructField("region", StringType()),
                    StructField("zone", StringType()),
                ]
            ),
        ),
        StructField("export_time", TimestampType()),
        StructField("cost", MONEY),
        StructField("currency", StringType()),
        StructField(
            "usage",
            StructType([StructField("amount", DoubleType()), StructField("unit", StringType())]),
        ),
        StructField(
            "credits",
            ArrayType(
                StructType(
                    [StructField("name", StringType()), StructField("amount", DoubleType())]
                )
            ),
        ),
        StructField("cost_type", StringType()),
        StructField("shard_date", DateType()),
    ]
)

# The export without its shard column, for shards named by a table suffix.
BILLING_WITHOUT_SHARD = StructType([f for f in BILLING.fields if f.name != "shard_date"])

# One flat row per billed line, as landed by the ingest job.
FLAT_BILLING = StructType(
    [
        StructField("billing_account_id", StringType()),
        StructField("project_id", StringType()),
        StructField("project_name", StringType()),
        StructField("service_name", StringType()),
        StructField("sku_name", StringType()),
        StructField("region", StringType()),
        StructField("zone", StringType()),
        StructField("resource_name", StringType()),
        StructField("usage_start_time", TimestampType()),
        StructField("usage_end_time", TimestampType()),
        StructField("cost", MONEY),
        StructField("cost_type", StringType()),
        StructField("shard_date", DateType()),
    ]
)

BUDGETS = StructType(
    [
        StructField("project_id", StringType()),
        StructField("budget_limit", DoubleType()),
        StructField("alert_fraction", DoubleType()),
        StructField("alert_email", StringType()),
        StructField("currency", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

INVENTORY = StructType(
    [
        StructField("instance_id", LongType()),
        StructField("project_id", StringType()),
        StructField("zone", StringType()),
        StructField("instance_name", StringType()),
        StructField("status", StringType()),
        StructField("machine_type", StringType()),
        StructField("labels", MapType(StringType(), StringType())),
        StructField("disks", ArrayType(StringType())),
        StructField("created_at", TimestampType()),
        StructField("listed_at", TimestampType()),
    ]
)

GRANTS = StructType(
    [
        StructField("grant_id", StringType()),
        StructField("project_id", StringType()),
        StructField("resource_id", StringType()),
        StructField("resource_type", StringType()),
        StructField("action", StringType()),
        StructField("estimated_savings", DoubleType()),
        StructField("user_email", StringType()),
        StructField("issued_at", TimestampType()),
        StructField("expires_at", TimestampType()),
    ]
)

REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("request_ts", TimestampType()),
        StructField("grant_id", StringType()),
        StructField("action", StringType()),
        StructField("confirm", BooleanType()),
        StructField("received_at", TimestampType()),
    ]
)

STEP_RESULTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("step_no", IntegerType()),
        StructField("step", StringType()),
        StructField("target", StringType()),
        StructField("success", BooleanType()),
        StructField("message", StringType()),
        StructField("reported_at", TimestampType()),
    ]
)

AUDIT = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("project_id", StringType()),
        StructField("resource_id", StringType()),
        StructField("action", StringType()),
        StructField("estimated_savings", DoubleType()),
        StructField("result_status", StringType()),
        StructField("user_email", StringType()),
        StructField("token_issued_at", TimestampType()),
    ]
)

# Stored baseline: one row per series and usage day.
BASELINE = StructType(
    [
        StructField("project_id", StringType()),
        StructField("date", DateType()),
        StructField("day_of_week", IntegerType()),
        StructField("daily_spend", DoubleType()),
        StructField("last_updated", TimestampType()),
    ]
)

CONTRIBUTORS = ArrayType(
    StructType(
        [StructField("service_name", StringType()), StructField("total_cost", DoubleType())]
    )
)

OUTBOX = StructType(
    [
        StructField("check_hour", TimestampType()),
        StructField("project_id", StringType()),
        StructField("recipient", StringType()),
        StructField("badge", StringType()),
        StructField("severity", StringType()),
        StructField("month_total", DoubleType()),
        StructField("budget_percent", DoubleType()),
        StructField("contributors", CONTRIBUTORS),
        StructField("target_resource", StringType()),
        StructField("estimated_savings", DoubleType()),
    ]
)

CHECKS = StructType(
    [
        StructField("project_id", StringType()),
        StructField("month_total", DoubleType()),
        StructField("today_spend", DoubleType()),
        StructField("baseline", DoubleType()),
        StructField("z_score", DoubleType()),
        StructField("deviation_percent", DoubleType()),
        StructField("is_anomaly", BooleanType()),
        StructField("severity", StringType()),
        StructField("budget_limit", DoubleType()),
        StructField("budget_exceeded", BooleanType()),
        StructField("budget_percent", DoubleType()),
        StructField("check_hour", TimestampType()),
    ]
)

TABLES = {
    "billing_export": BILLING,
    "project_budgets": BUDGETS,
    "vm_inventory": INVENTORY,
    "action_grants": GRANTS,
    "action_requests": REQUESTS,
    "step_results": STEP_RESULTS,
    "action_audit": AUDIT,
}

# An additive rollup of billing lines: sums for each project, service or named VM by shard and usage start.
ALERT_DELTAS = StructType(
    [
        StructField("set_id", IntegerType()),
        StructField("project_id", StringType()),
        StructField("service_name", StringType()),
        StructField("resource_name", StringType()),
        StructField("shard_date", DateType()),
        StructField("usage_start_time", TimestampType()),
        StructField("pos", DecimalType(38, 6)),
        StructField("n", LongType()),
        StructField("vm_cost", DecimalType(38, 6)),
        StructField("named", BooleanType()),
    ]
)
