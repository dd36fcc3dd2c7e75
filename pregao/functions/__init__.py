"""Column-level building blocks, all built-in Spark expressions (no Python UDFs)."""

from pregao.functions.columns import (
    annualize,
    finite_or_null,
    normalize_ticker,
    parse_dmy_date,
    parse_plain_decimal,
    pct,
    rate_category,
    round_half_up,
    safe_ratio,
    to_price,
)
from pregao.functions.stats import pearson, rolling_pearson

__all__ = [
    "annualize",
    "finite_or_null",
    "normalize_ticker",
    "parse_dmy_date",
    "parse_plain_decimal",
    "pct",
    "pearson",
    "rolling_pearson",
    "rate_category",
    "round_half_up",
    "safe_ratio",
    "to_price",
]
