"""Spend reports over flat billing lines: totals, SKU costs, hourly and daily
series, resource costs, service shares, rolling velocity and top-k cuts.

Every operator takes ``by``, the series keys (``("project_id",)`` checks every
project in one pass; ``()`` gives one series for the whole export). Money is
summed as exact decimals and leaves as doubles, so results do not depend on
partitioning or the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import as_of_from
from spendlens.functions.columns import (
    date_lit,
    drop_series_key,
    hours_between,
    money,
    positive_cost,
    series_keys,
    ts_lit,
    usage_date,
)
from spendlens.operators.filters import charges_only, month_to_date, trailing_days, with_label
from spendlens.settings import RESOURCE_LABEL_KEY

SKU = ("service_name", "sku_name")
RESOURCE_KEYS = ("project_id", "service_name", "sku_name", "resource_name", "region")


def month_total(lines: DataFrame, as_of, by: Sequence[str] = ()) -> DataFrame:
    """Month-to-date charges per series; with ``by=()`` one row, 0.0 when empty."""
    mtd = charges_only(month_to_date(lines, as_of))
    total = F.coalesce(money(F.sum("cost")), F.lit(0.0)).alias("month_total")
    if not by:
        return mtd.agg(total)
    return mtd.groupBy(*by).agg(total)


def sku_spend(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",)) -> DataFrame:
    """Month-to-date cost per series, service and SKU, today's part and first/last usage."""
    as_of = as_of_from(as_of)
    mtd = charges_only(month_to_date(lines, as_of))
    today = usage_date() == date_lit(as_of.day)
    return mtd.groupBy(*by, *SKU).agg(
        money(F.sum("cost")).alias("total_cost"),
        money(F.coalesce(F.sum(F.when(today, F.col("cost"))), F.lit(0))).alias("today_cost"),
        F.min("usage_start_time").alias("first_seen"),
        F.max("usage_end_time").alias("last_seen"),
    )


def burn_rate(skus: DataFrame, as_of) -> DataFrame:
    """Whole hours since first seen (to ``as_of``, not to last seen) and cost per hour."""
    as_of = as_of_from(as_of)
    hours = hours_between(F.col("first_seen"), ts_lit(as_of.at))
    return skus.withColumn("hours_running", hours).withColumn(
        "cost_per_hour",
        F.when(F.col("hours_running") != 0, F.col("total_cost") / F.col("hours_running")),
    )


def hourly_spend(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), days: int = 7) -> DataFrame:
    """Charges per series and usage-start hour; cost is not spread over the usage window."""
    recent = charges_only(trailing_days(lines, as_of, days))
    return recent.groupBy(*by, F.date_trunc("hour", "usage_start_time").alias("hour")).agg(
        money(F.sum("cost")).alias("hourly_spend")
    )


def daily_rollup(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Charges per series and UTC usage date, with the weekday (1 = Sunday)."""
    return (
        charges_only(lines)
        .groupBy(*by, usage_date().alias("date"))
        .agg(money(F.sum("cost")).alias("daily_spend"))
        .withColumn("day_of_week", F.dayofweek("date"))
        .select(*by, "date", "day_of_week", "daily_spend")
    )


def daily_spend(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), days: int = 30) -> DataFrame:
    """Daily charges over the trailing shard window; days without charges have no row."""
    return daily_rollup(trailing_days(lines, as_of, days), by)


def resource_spend(lines: DataFrame, as_of, label_key: str = RESOURCE_LABEL_KEY) -> DataFrame:
    """Month-to-date cost and distinct active days per named VM resource row.

    Days are counted by first summing per usage date and then counting rows,
    which keeps both steps plain partial aggregations.
    """
    named = with_label(charges_only(month_to_date(lines, as_of)), label_key)
    per_day = named.groupBy(*RESOURCE_KEYS, usage_date().alias("day")).agg(F.sum("cost").alias("cost"))
    return per_day.groupBy(*RESOURCE_KEYS).agg(
        money(F.sum("cost")).alias("total_cost"), F.count(F.lit(1)).alias("days_active")
    )


def service_share(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",)) -> DataFrame:
    """Positive month-to-date cost per service as a percentage of the series' net cost.

    One scan yields both the charges and the net (negatives included, nulls
    ignored) per service; the net per series is a window over that small result.
    The share may exceed 100 and is null when the net is 0.
    """
    mtd = month_to_date(lines, as_of)
    mtd, keys = series_keys(mtd, by)
    per_service = mtd.groupBy(*keys, "service_name").agg(
        F.sum(positive_cost()).alias("gross"), F.sum("cost").alias("net_part")
    )
    net = F.sum("net_part").over(Window.partitionBy(*keys))
    pct = F.round(money(F.col("gross")) / F.nullif(money(net), F.lit(0.0)) * 100, 2)
    out = (
        per_service.withColumn("percentage_of_total", pct)
        .where(F.col("gross").isNotNull())
        .select(*keys, "service_name", money("gross").alias("total_cost"), "percentage_of_total")
    )
    return drop_series_key(out, by)


def today_spend(skus: DataFrame, by: Sequence[str] = ("project_id",), top_n: int | None = None) -> DataFrame:
    """Sum of today's cost per series over all SKUs, or over its ``top_n`` costliest."""
    rows = skus if top_n is None else top_k(skus, by, top_n, [F.desc("total_cost"), *_asc(SKU)])
    if not by:
        return rows.agg(F.coalesce(F.sum("today_cost"), F.lit(0.0)).alias("today_spend"))
    return rows.groupBy(*by).agg(F.sum("today_cost").alias("today_spend"))


def cost_velocity(hourly: DataFrame, by: Sequence[str] = ("project_id",), preceding: int = 24) -> DataFrame:
    """Rolling mean and sample deviation over the current and ``preceding`` earlier rows.

    Rows, not clock hours: missing hours widen the span. Runs after aggregation,
    so a series holds at most one row per hour of the window.
    """
    hourly, keys = series_keys(hourly, by)
    w = Window.partitionBy(*keys).orderBy("hour").rowsBetween(-preceding, 0)
    out = hourly.withColumn("rolling_24h_avg", F.avg("hourly_spend").over(w)).withColumn(
        "rolling_24h_stddev", F.stddev_samp("hourly_spend").over(w)
    )
    return drop_series_key(out, by)


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(c) for c in cols]


def top_k(
    df: DataFrame,
    by: Sequence[str],
    k: int,
    order: Sequence[Column],
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows per series in ``order``.

    With keys this is ``row_number() <= k``, which Spark plans with a partial
    per-partition limit before the shuffle; without keys it is a global top-k
    that merges per-partition top-k lists.
    """
    if not by:
        out = df.orderBy(*order).limit(k)
        if rank_col:
            out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
        return out
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def top_skus(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), k: int = 10) -> DataFrame:
    """The ``k`` costliest service/SKU pairs per series with burn rate; null rates show as 0."""
    rated = burn_rate(sku_spend(lines, as_of, by), as_of).withColumn(
        "hours_running", F.coalesce("hours_running", F.lit(0).cast("bigint"))
    ).withColumn("cost_per_hour", F.coalesce("cost_per_hour", F.lit(0.0)))
    return top_k(rated, by, k, [F.desc("total_cost"), *_asc(SKU)], rank_col="rank" if by else None)


def latest_velocity(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), k: int = 168) -> DataFrame:
    """The newest ``k`` hourly rows per series; rolling values are computed before the cut."""
    velocity = cost_velocity(hourly_spend(lines, as_of, by), by)
    return top_k(velocity, by, k, [F.desc("hour")])


def top_resources(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), k: int = 20) -> DataFrame:
    """The ``k`` costliest named VM resource rows per series."""
    rest = [c for c in RESOURCE_KEYS if c not in by]
    return top_k(
        resource_spend(lines, as_of), by, k, [F.desc("total_cost"), *_asc(rest)], rank_col="rank" if by else None
    )


def top_contributors(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), k: int = 5) -> DataFrame:
    """The ``k`` services with the largest charges per series, with their share."""
    return top_k(
        service_share(lines, as_of, by),
        by,
        k,
        [F.desc("total_cost"), F.asc_nulls_last("service_name")],
        rank_col="rank" if by else None,
    )


def remediation_target(lines: DataFrame, as_of, by: Sequence[str] = ("project_id",), label_key: str = RESOURCE_LABEL_KEY) -> DataFrame:
    """Per series with charges this month, its costliest named VM, or ``unknown`` with cost 0.

    One pass: lines keep one row per VM label (or one unnamed row), sums per
    resource, then a rank per series puts the costliest named resource first.
    """
    mtd = charges_only(month_to_date(lines, as_of))
    mtd, keys = series_keys(mtd, by)
    vms = F.transform(F.filter("labels", lambda l: l["key"] == F.lit(label_key)), lambda l: l["value"])
    rows = mtd.select(*keys, "cost", F.posexplode_outer(vms).alias("vm_pos", "resource_name"))
    per = rows.groupBy(*keys, "resource_name", F.col("vm_pos").isNotNull().alias("named")).agg(
        F.sum("cost").alias("cost")
    )
    order = [F.desc("named"), F.desc("cost"), F.asc_nulls_last("resource_name")]
    best = top_k(per, keys, 1, order)
    out = best.select(
        *keys,
        F.when(F.col("named"), F.coalesce("resource_name", F.lit("unknown"))).otherwise(F.lit("unknown")).alias(
            "target_resource"
        ),
        F.when(F.col("named"), money("cost")).otherwise(F.lit(0.0)).alias("target_cost"),
    )
    return drop_series_key(out, by)
