"""Staging layer: date bounds, sanity filters and standard names.

The raw layer keeps what the vendors sent; staging decides what analysis may
use.  All steps are row-local filters and projections, so Catalyst pushes the
date bounds into the Parquet scan of the raw tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2015, 1, 1)
MAX_CLOSE = 1_000_000

# Standard indicator names by series code, as the staging layer publishes them.
INDICATOR_NAMES = {
    "432": "SELIC",
    "433": "IPCA",
    "1": "USD_BRL",
    "4389": "CDI",
    "24363": "Unemployment",
    "189": "IGP_M",
    "4380": "SELIC_Target",
}

# Trailing named periods in calendar months; an unknown token means one year.
PERIOD_MONTHS = {"1M": 1, "3M": 3, "6M": 6, "1Y": 12, "2Y": 24, "3Y": 36, "5Y": 60,
                 "10Y": 120, "MAX": 600}
DEFAULT_PERIOD_MONTHS = 12


def _positive_or_null(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def clean_prices(raw_prices: DataFrame, as_of: dt.date, start_date: dt.date = DEFAULT_START) -> DataFrame:
    """Staged prices with the suspicious-move flag and intraday range.

    Keeps dates in ``[start_date, as_of]`` and rows whose raw high is not below
    the raw low (either NULL passes).  Non-positive open, high or low become
    NULL, negative volume becomes 0, and rows whose close is NULL, <= 0 or above
    one million are dropped.  ``adj_close`` is untouched.
    """
    bounded = raw_prices.filter(
        F.col("date").between(F.lit(start_date), F.lit(as_of))
        & (F.col("high_price").isNull() | F.col("low_price").isNull()
           | (F.col("high_price") >= F.col("low_price")))
        & (F.col("close_price") > 0) & (F.col("close_price") <= MAX_CLOSE))
    cleaned = bounded.select(
        "ticker", "date",
        _positive_or_null("open_price").alias("open_price"),
        _positive_or_null("high_price").alias("high_price"),
        _positive_or_null("low_price").alias("low_price"),
        "close_price",
        F.when(F.col("volume") < 0, F.lit(0).cast("bigint")).otherwise(F.col("volume")).alias("volume"),
        "adj_close", "loaded_at", "source")
    return flag_suspicious(intraday_range(cleaned))


def flag_suspicious(prices: DataFrame) -> DataFrame:
    """True when the close moved more than 50% from the open; false without an open."""
    o, c = F.col("open_price"), F.col("close_price")
    flag = F.when(o.isNull(), F.lit(False)).otherwise(
        (c > o * F.lit(Decimal("1.5"))) | (c < o * F.lit(Decimal("0.5"))))
    return prices.withColumn("is_suspicious", flag)


def intraday_range(prices: DataFrame) -> DataFrame:
    """High minus low, absolute and in percent of the low; NULL without both."""
    hi, lo = F.col("high_price").cast("double"), F.col("low_price").cast("double")
    return (prices.withColumn("intraday_range", hi - lo)
            .withColumn("intraday_range_pct", F.try_divide(hi - lo, lo) * 100.0))


def clean_indicators(raw_indicators: DataFrame, as_of: dt.date,
                     start_date: dt.date = DEFAULT_START,
                     names: dict[str, str] | None = None) -> DataFrame:
    """Staged indicators: date bounds, NULL values dropped, standard names by code."""
    names = INDICATOR_NAMES if names is None else names
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    name = F.coalesce(F.try_element_at(lookup, F.col("indicator_code")),
                      F.col("indicator_name"), F.lit("Unknown"))
    return (raw_indicators
            .filter(F.col("date").between(F.lit(start_date), F.lit(as_of))
                    & F.col("value").isNotNull())
            .select("indicator_code", name.alias("indicator_name"), "date", "value", "unit",
                    "frequency", "loaded_at", "source"))


def period_start(period: str, as_of: dt.date) -> Column:
    """First date of a trailing named period ending at ``as_of`` (month end clamped)."""
    months = PERIOD_MONTHS.get(period, DEFAULT_PERIOD_MONTHS)
    return F.add_months(F.lit(as_of), -months)


def period_slice(df: DataFrame, period: str, as_of: dt.date, date_col: str = "date") -> DataFrame:
    """Rows whose date lies in the trailing named period, both ends inclusive.

    When ``df`` has a ``year`` column, a folded year bound also prunes year
    partitions.
    """
    start = period_start(period, as_of)
    cond = F.col(date_col).between(start, F.lit(as_of))
    if "year" in df.columns and date_col == "date":
        cond = F.col("year").between(F.year(start), F.lit(as_of.year)) & cond
    return df.filter(cond)
