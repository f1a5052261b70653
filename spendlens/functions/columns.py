"""Small column helpers: literals, money, dates and null-safe keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def ts_lit(value: datetime) -> Column:
    """A UTC timestamp literal, folded to a constant so filters reach the scan."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def usage_date(col: str | Column = "usage_start_time") -> Column:
    """UTC date of a usage time (the session zone is UTC)."""
    return F.to_date(col)


def positive_cost(col: str | Column = "cost") -> Column:
    """The cost when it is a charge (> 0), else null; sums skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, c)


def money(col: str | Column) -> Column:
    """Exact decimal sums leave as doubles."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)).cast(
        "bigint"
    )


def round_half_even(col: Column, places: int) -> Column:
    return F.bround(col, places)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping one copy of each key.

    Series keys such as ``project_id`` may be null (account-level charges), and
    a null key is its own series. Spark plans ``<=>`` as a hash-partitioned
    equi-join, so this shuffles like a plain join.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    right = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], right[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])


ALL_KEY = "__all"


def series_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Key columns for per-series work; ``by=()`` becomes one constant series key.

    Operators then handle one series and many alike, and :func:`drop_series_key`
    removes the constant again.
    """
    if by:
        return df, list(by)
    return df.withColumn(ALL_KEY, F.lit(True)), [ALL_KEY]


def drop_series_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Undo :func:`series_keys`: drop the constant key if ``by`` was empty."""
    return df.drop(ALL_KEY) if not by and ALL_KEY in df.columns else df
