"""Row filters and unnesting over flat billing lines.

Period filters compare the typed shard date with literals, so they prune whole
shard partitions (or Parquet row groups) at the scan. They also drop usage after
``as_of``, so a replay of an earlier hour sees only what had happened by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.clock import AsOf, as_of_from
from spendlens.functions.columns import date_lit, ts_lit
from spendlens.settings import RESOURCE_LABEL_KEY


def up_to(lines: DataFrame, as_of: AsOf) -> DataFrame:
    """Lines in shards dated up to ``as_of``'s day whose usage started by ``as_of``."""
    as_of = as_of_from(as_of)
    return lines.where(
        (F.col("shard_date") <= date_lit(as_of.day)) & (F.col("usage_start_time") <= ts_lit(as_of.at))
    )


def month_to_date(lines: DataFrame, as_of) -> DataFrame:
    """Shards from the first of ``as_of``'s month to its day.

    Shards follow the export date, so last month's usage landing in this month's
    shard counts as this month.
    """
    as_of = as_of_from(as_of)
    return up_to(lines, as_of).where(F.col("shard_date") >= date_lit(as_of.month_start))


def trailing_days(lines: DataFrame, as_of, days: int) -> DataFrame:
    """Shards from ``days`` days before ``as_of``'s day to that day (``days + 1`` dates)."""
    as_of = as_of_from(as_of)
    return up_to(lines, as_of).where(F.col("shard_date") >= date_lit(as_of.days_back(days)))


def charges_only(lines: DataFrame) -> DataFrame:
    """Keep charges: zero, negative and null costs are dropped."""
    return lines.where(F.col("cost") > 0)


def with_label(lines: DataFrame, key: str = RESOURCE_LABEL_KEY, alias: str = "resource_name") -> DataFrame:
    """One row per label entry whose key equals ``key`` exactly.

    Lines without such a label vanish and a key present twice repeats the line.
    The array is filtered before it is exploded, so only matching entries leave
    the scan's task.
    """
    matches = F.filter("labels", lambda l: l["key"] == F.lit(key))
    return lines.withColumn(alias, F.explode(F.transform(matches, lambda l: l["value"])))


def with_label_or_null(lines: DataFrame, key: str, alias: str) -> DataFrame:
    """Like :func:`with_label`, but a line without the key stays once with null."""
    matches = F.filter("labels", lambda l: l["key"] == F.lit(key))
    return lines.withColumn(alias, F.explode_outer(F.transform(matches, lambda l: l["value"])))
