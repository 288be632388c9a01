"""Column expressions shared by the operators."""

from vitrine.functions.missing import MISSING_TOKENS, is_missing_text, null_if_missing
from vitrine.functions.money import exact_mean, exact_sum
from vitrine.functions.numeric import coerce_numeric
from vitrine.functions.time import (
    day_start,
    hours_between,
    micros_between,
    month_start,
    ntz,
    parse_purchase_lenient,
    parse_purchase_strict,
    purchase_text_is_valid,
    recency_days,
    sum_hours_mean,
)

__all__ = [
    "MISSING_TOKENS", "is_missing_text", "null_if_missing", "exact_mean", "exact_sum", "coerce_numeric",
    "day_start", "hours_between", "micros_between", "month_start", "ntz",
    "parse_purchase_lenient", "parse_purchase_strict", "purchase_text_is_valid",
    "recency_days", "sum_hours_mean",
]
