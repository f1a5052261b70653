"""Anomaly scoring of daily spend against a rolling baseline.

A series' baseline is its newest daily rows (rows, not calendar days: gaps are
not zero-filled). Today's spend is scored with a one-sided z-score, so drops
never alert. By default today is left out of its own baseline; with
``include_current=True`` it is inside it, which caps z at (n-1)/sqrt(n), about
2.27 for seven rows, so a 2.5 threshold can then only fire on a flat baseline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.clock import as_of_from
from spendlens.functions.columns import date_lit, drop_series_key, null_safe_join, series_keys

# Messages of the verdict, by case; an anomaly's message names the rounded deviation and a band.
NO_BASELINE = "Insufficient baseline data"
SHORT_BASELINE = "Need at least 3 days of data"
WITHIN_RANGE = "Spending is within normal range"
ABOVE_NORMAL = "Spending is %.0f%% above normal - %s"

# Bands of an anomaly's message: deviation percent above which each applies, else the last.
BANDS = ((200, "investigate immediately"), (100, "significant anomaly"), (50, "moderate anomaly"))
LAST_BAND = "minor anomaly"

# Severity of an anomaly: z-score above which each applies, else the last.
SEVERITIES = ((3.0, "critical"), (2.5, "high"), (2.0, "medium"))
LAST_SEVERITY = "low"


def _ladder(value: Column, steps, last: str) -> Column:
    """The label of the first step ``value`` exceeds, else ``last``."""
    out = None
    for bound, label in steps:
        out = F.when(value > bound, F.lit(label)) if out is None else out.when(value > bound, F.lit(label))
    return out.otherwise(F.lit(last))


def recent_baseline(
    daily: DataFrame,
    as_of,
    by: Sequence[str] = ("project_id",),
    n: int = 7,
    include_current: bool = False,
) -> DataFrame:
    """Statistics of each series' newest ``n`` daily rows before ``as_of``'s day.

    Gives ``baseline_days``, ``mean_spend``, ``stddev_spend`` (sample; null for
    one row), ``min_spend`` and ``max_spend``. Spark applies the per-series
    limit before the shuffle of the window.
    """
    as_of = as_of_from(as_of)
    day = date_lit(as_of.day)
    rows = daily.where(F.col("date") <= day if include_current else F.col("date") < day)
    rows, keys = series_keys(rows, by)
    w = Window.partitionBy(*keys).orderBy(F.desc("date"))
    newest = rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    out = newest.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("baseline_days"),
        F.avg("daily_spend").alias("mean_spend"),
        F.stddev_samp("daily_spend").alias("stddev_spend"),
        F.min("daily_spend").alias("min_spend"),
        F.max("daily_spend").alias("max_spend"),
    )
    return drop_series_key(out, by)


def weekday_baseline(daily: DataFrame, by: Sequence[str] = ("project_id",), min_samples: int = 2) -> DataFrame:
    """Mean daily spend per series and weekday; null below ``min_samples`` rows."""
    return daily.groupBy(*by, "day_of_week").agg(
        F.count(F.lit(1)).cast("int").alias("samples"),
        F.when(F.count(F.lit(1)) >= min_samples, F.avg("daily_spend")).alias("mean_spend"),
    )


def verdict(
    current: Column,
    count: Column,
    mean: Column,
    stddev: Column,
    flat: Column,
    threshold: float = 2.5,
    min_rows: int = 3,
) -> dict[str, Column]:
    """Unrounded z-score, deviation, flag and severity of ``current``.

    ``flat`` says the baseline's values are all equal; it is tested on the exact
    values rather than by comparing a floating deviation with 0.
    """
    n = F.coalesce(count, F.lit(0))
    enough = n >= min_rows
    z = (
        F.when(~enough, F.lit(0.0))
        .when(flat, F.when(current > mean, F.lit(5.0)).otherwise(F.lit(0.0)))
        .otherwise((current - mean) / stddev)
    )
    deviation = F.when(enough & (mean > 0), (current - mean) / mean * 100).otherwise(F.lit(0.0))
    anomalous = enough & (z > threshold)
    severity = (
        F.when(~enough, F.lit("unknown"))
        .when(~anomalous, F.lit("normal"))
        .otherwise(_ladder(z, SEVERITIES, LAST_SEVERITY))
    )
    band = _ladder(deviation, BANDS, LAST_BAND)
    message = (
        F.when(n == 0, F.lit(NO_BASELINE))
        .when(~enough, F.lit(SHORT_BASELINE))
        .when(~anomalous, F.lit(WITHIN_RANGE))
        .otherwise(F.format_string(ABOVE_NORMAL, F.bround(deviation, 0), band))
    )
    return {
        "enough": enough,
        "z": z,
        "deviation": deviation,
        "is_anomaly": anomalous,
        "severity": severity,
        "message": message,
    }


def rounded_verdict_columns(current: Column, mean: Column, v: dict[str, Column]) -> list[Column]:
    """Output columns: comparisons used the unrounded values, output rounds half to even."""
    return [
        F.bround(current, 2).alias("current"),
        F.when(v["enough"], F.bround(mean, 2)).otherwise(F.lit(0.0)).alias("baseline"),
        F.bround(v["z"], 2).alias("z_score"),
        F.bround(v["deviation"], 1).alias("deviation_percent"),
        v["is_anomaly"].alias("is_anomaly"),
        v["severity"].alias("severity"),
    ]


def score_anomalies(
    current: DataFrame,
    baseline: DataFrame,
    by: Sequence[str] = ("project_id",),
    threshold: float = 2.5,
    min_rows: int = 3,
) -> DataFrame:
    """Score each series' ``current`` against its :func:`recent_baseline` row.

    ``current`` holds every series to score (``by`` plus ``current``); a series
    without baseline rows gets severity ``unknown``. Adds ``threshold`` (null
    when the baseline is short) and the alert ``message``.
    """
    current, keys = series_keys(current, by)
    baseline, _ = series_keys(baseline, by)
    joined = null_safe_join(current, baseline, keys, "left")
    v = verdict(
        F.col("current"),
        F.col("baseline_days"),
        F.col("mean_spend"),
        F.col("stddev_spend"),
        F.col("min_spend") == F.col("max_spend"),
        threshold,
        min_rows,
    )
    out = joined.select(
        *keys,
        *rounded_verdict_columns(F.col("current"), F.col("mean_spend"), v),
        F.when(v["enough"], F.lit(float(threshold))).alias("threshold"),
        v["message"].alias("message"),
        F.coalesce(F.col("baseline_days"), F.lit(0)).alias("baseline_days"),
    )
    return drop_series_key(out, by)


def score_daily(
    rollup: DataFrame,
    as_of,
    by: Sequence[str] = ("project_id",),
    n: int = 7,
    threshold: float = 2.5,
    min_rows: int = 3,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Score today's spend of every series from its daily rollup in one aggregation.

    ``rollup`` has one row per series and date with ``daily`` charges (null
    when the series had lines but no charge that day). Every series in it is
    scored: ``current`` is its charges dated ``as_of``'s day (0 if none) and
    its baseline the newest ``n`` days with charges before that day. A rank
    over each series' days picks the baseline rows, so one groupBy yields
    current, baseline statistics and any ``extra`` aggregates together.
    """
    as_of = as_of_from(as_of)
    day = date_lit(as_of.day)
    rollup, keys = series_keys(rollup, by)
    eligible = (F.col("date") < day) & F.col("daily").isNotNull()
    w = Window.partitionBy(*keys).orderBy(F.desc(eligible), F.desc("date"))
    ranked = rollup.withColumn("__in", eligible & (F.row_number().over(w) <= n))
    value = F.when(F.col("__in"), F.col("daily").cast("double"))
    stats = ranked.groupBy(*(keys if by else ())).agg(
        F.coalesce(F.sum(F.when(F.col("date") == day, F.col("daily"))).cast("double"), F.lit(0.0)).alias("current"),
        F.count(value).cast("int").alias("baseline_days"),
        F.avg(value).alias("mean_spend"),
        F.stddev_samp(value).alias("stddev_spend"),
        (F.min(value) == F.max(value)).alias("__flat"),
        *extra,
    )
    if not by:  # one series has a row even without any line
        stats, keys = series_keys(stats, by)
    v = verdict(
        F.col("current"), F.col("baseline_days"), F.col("mean_spend"), F.col("stddev_spend"), F.col("__flat"),
        threshold, min_rows,
    )
    out = stats.select(
        *keys,
        *[c for c in stats.columns if c not in keys and not c.startswith("__")
          and c not in ("current", "baseline_days", "mean_spend", "stddev_spend")],
        *rounded_verdict_columns(F.col("current"), F.col("mean_spend"), v),
        F.when(v["enough"], F.lit(float(threshold))).alias("threshold"),
        v["message"].alias("message"),
        F.col("baseline_days"),
    )
    return drop_series_key(out, by)


def anomaly_history(
    daily: DataFrame,
    by: Sequence[str] = ("project_id",),
    n: int = 7,
    include_current: bool = False,
    max_age_days: int = 30,
    threshold: float = 2.5,
    min_rows: int = 3,
) -> DataFrame:
    """The end-of-day verdict for every series and day in one pass.

    Each day's baseline is the newest ``n`` rows of its series dated within
    ``max_age_days`` before it (the day itself too with ``include_current``).
    A bounded frame collects those rows; array functions filter them by age and
    compute the statistics, all inside one window stage per series.
    """
    daily, keys = series_keys(daily, by)
    frame = (-(n - 1), 0) if include_current else (-n, -1)
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(*frame)
    oldest = F.date_sub(F.col("date"), max_age_days)
    hist = F.filter(
        F.collect_list(F.struct(F.col("date").alias("d"), F.col("daily_spend").alias("v"))).over(w),
        lambda r: r["d"] >= oldest,
    )
    values = F.transform(hist, lambda r: r["v"])
    with_hist = daily.withColumn("__vals", values).withColumn("__n", F.size("__vals"))
    total = F.aggregate("__vals", F.lit(0.0), lambda acc, x: acc + x)
    with_mean = with_hist.withColumn("__mean", F.when(F.col("__n") > 0, total / F.col("__n")))
    squares = F.aggregate("__vals", F.lit(0.0), lambda acc, x: acc + (x - F.col("__mean")) * (x - F.col("__mean")))
    stats = with_mean.withColumn(
        "__sd", F.when(F.col("__n") > 1, F.sqrt(squares / (F.col("__n") - 1)))
    ).withColumn("__flat", F.array_min("__vals") == F.array_max("__vals"))
    v = verdict(
        F.col("daily_spend"), F.col("__n"), F.col("__mean"), F.col("__sd"), F.col("__flat"), threshold, min_rows
    )
    out = stats.select(
        *keys,
        "date",
        F.bround("daily_spend", 2).alias("current"),
        F.col("__n").cast("int").alias("baseline_days"),
        *rounded_verdict_columns(F.col("daily_spend"), F.col("__mean"), v)[1:],
    )
    return drop_series_key(out, by)
