"""Column expressions shared by the operators."""

from spendlens.functions.columns import (
    date_lit,
    hours_between,
    null_safe_join,
    positive_cost,
    round_half_even,
    ts_lit,
    usage_date,
)
from spendlens.functions.clock import AsOf, as_of_from

__all__ = [
    "AsOf",
    "as_of_from",
    "date_lit",
    "hours_between",
    "null_safe_join",
    "positive_cost",
    "round_half_even",
    "ts_lit",
    "usage_date",
]
