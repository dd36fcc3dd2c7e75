"""Market analytics over the analysis base ``m`` (the fact with stock and calendar columns).

Every query is a lazy DataFrame over all tickers at once.  Patterns used:

* "latest date" is a one-row aggregate joined back as a broadcast side, so
  the filter runs on every partition without collecting anything;
* per-ticker first/last/extreme values are grouped ``min_by``/``max_by``
  aggregates, which combine map-side before the shuffle;
* backward as-of lookups (the close on or before a cutoff) are conditional
  ``max_by`` aggregates, one pass for all horizons;
* running and sliding measures are windows partitioned by ticker, whose size
  is bounded by the length of a ticker's history;
* top-k lists are ``orderBy().limit()`` (global) or ``row_number() <= k``
  (per group), which Spark turns into partial top-k before the shuffle.

Percent columns are fractions times 100.  Rounded columns use half away
from zero.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.columns import pct, round_half_up, safe_ratio
from pregao.functions.stats import pearson, rolling_pearson

HORIZON_YEARS = (1, 3, 5, 10)

# Policy-rate regimes of the regime study: below 7%, 7-12%, from 12%.
REGIME_LOW = "Low (<7%)"
REGIME_MEDIUM = "Medium (7-12%)"
REGIME_HIGH = "High (>=12%)"


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _years_back(d: Column, years: int) -> Column:
    """Calendar years back; 29 February maps to 28 February."""
    return F.add_months(d, -12 * years)


def default_range(as_of: dt.date, start: dt.date | None, end: dt.date | None,
                  years: int) -> tuple[Column, Column]:
    """``[start, end]`` with ``end`` defaulting to ``as_of`` and ``start`` to ``years`` before it."""
    end_col = F.lit(end or as_of)
    start_col = F.lit(start) if start is not None else _years_back(end_col, years)
    return start_col, end_col


def in_range(m: DataFrame, start: Column, end: Column) -> DataFrame:
    """Rows dated in ``[start, end]``.

    The bounds are constant expressions; the redundant ``year`` bound folds to
    literals and prunes year partitions of the fact.
    """
    return m.filter(F.col("year").between(F.year(start), F.year(end))
                    & F.col("date").between(start, end))


def select_tickers(m: DataFrame, tickers: Sequence[str] | DataFrame | str | None) -> DataFrame:
    """Rows of the given tickers: a list, a single ticker, a one-column DataFrame, or all."""
    if tickers is None:
        return m
    if isinstance(tickers, str):
        return m.filter(F.col("ticker") == tickers)
    if isinstance(tickers, DataFrame):
        return m.join(tickers.select("ticker").distinct(), "ticker", "left_semi")
    return m.filter(F.col("ticker").isin(list(tickers)))


def latest_date(m: DataFrame):
    """The global maximum date of ``m``: one tiny aggregate, returned as a value."""
    return m.agg(F.max("date")).first()[0]


def latest_rows(m: DataFrame, latest: dt.date | None = None) -> DataFrame:
    """Rows dated on the global maximum date of ``m``, which is looked up unless given.

    The date is fetched first, so the filter is a literal that prunes the
    fact to one year partition.
    """
    latest = latest or latest_date(m)
    if latest is None:
        return m.limit(0)
    return m.filter((F.col("year") == latest.year) & (F.col("date") == F.lit(latest)))


# ---------------------------------------------------------------- overview


def date_range_info(m: DataFrame) -> DataFrame:
    """Coverage: first and last date, distinct days and stocks, years of data."""
    return m.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.countDistinct("date").alias("total_days"),
        F.countDistinct("ticker").alias("total_stocks"),
    ).withColumn("years_of_data", F.datediff("max_date", "min_date") / F.lit(365.25))


def market_summary(m: DataFrame, latest: dt.date | None = None) -> DataFrame:
    """Snapshot of the latest date, which has one row per stock; NULL means become 0."""
    return latest_rows(m, latest).agg(
        F.count("ticker").alias("total_stocks"),
        F.coalesce(F.avg("daily_return") * 100.0, F.lit(0.0)).alias("avg_daily_return"),
        F.coalesce(F.avg("volatility_30d") * 100.0, F.lit(0.0)).alias("avg_volatility"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.coalesce(F.avg("selic_rate"), F.lit(0.0)).alias("avg_selic"),
        F.coalesce(F.avg("usd_brl"), F.lit(0.0)).alias("avg_usd_brl"),
    )


def top_movers(m: DataFrame, n: int = 10, direction: str = "gainers", latest: dt.date | None = None) -> DataFrame:
    """The n largest (gainers) or smallest (losers) daily returns on the latest date."""
    ret = F.col("daily_return")
    order = ret.asc() if direction == "losers" else ret.desc()
    return (latest_rows(m, latest).filter(ret.isNotNull())
            .orderBy(order, F.col("ticker").asc())
            .limit(n)
            .select("ticker", "company_name", "sector", "close_price",
                    pct("daily_return").alias("daily_return_pct"), "volume"))


def sector_performance(m: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per sector since ``as_of - days``: mean monthly return and volatility, their ratio."""
    since = F.date_sub(F.lit(as_of), days)
    recent = m.filter((F.col("year") >= F.year(since)) & (F.col("date") >= since)
                      & F.col("sector").isNotNull())
    out = recent.groupBy("sector").agg(
        (F.avg("monthly_return") * 100.0).alias("avg_return"),
        (F.avg("volatility_30d") * 100.0).alias("avg_volatility"),
        F.countDistinct("ticker").alias("stock_count"))
    return (out.withColumn("sharpe_ratio", F.try_divide("avg_return", "avg_volatility"))
            .orderBy(F.col("avg_return").desc_nulls_last(), "sector"))


def stock_history(m: DataFrame, ticker: str, as_of: dt.date, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Daily history of one ticker; the default range is the 365 days to ``as_of``."""
    end_col = F.lit(end or as_of)
    start_col = F.lit(start) if start is not None else F.date_sub(end_col, 365)
    return (in_range(m.filter(F.col("ticker") == ticker), start_col, end_col)
            .select("date", "open_price", "high_price", "low_price", "close_price", "volume",
                    pct("daily_return").alias("daily_return_pct"),
                    pct("volatility_30d").alias("volatility_pct"),
                    "selic_rate", "usd_brl")
            .orderBy("date"))


def stock_list(stocks: DataFrame) -> DataFrame:
    """Active stocks with name, sector, subsector and cap category, by ticker."""
    return (stocks.filter(F.col("is_active"))
            .select("ticker", "company_name", "sector", "subsector", "market_cap_category")
            .orderBy("ticker"))


def sector_macro_correlation(m: DataFrame, as_of: dt.date, days: int = 252) -> DataFrame:
    """Per sector over recent calendar days: mean return and macro levels, return-macro correlations."""
    since = F.date_sub(F.lit(as_of), days)
    recent = m.filter((F.col("year") >= F.year(since)) & (F.col("date") >= since)
                      & F.col("sector").isNotNull())
    return recent.groupBy("sector").agg(
        F.avg("daily_return").alias("avg_return"),
        F.avg("selic_rate").alias("avg_selic"),
        F.avg("usd_brl").alias("avg_usd_brl"),
        F.avg("inflation_rate").alias("avg_inflation"),
        pearson("daily_return", "selic_rate").alias("corr_selic"),
        pearson("daily_return", "usd_brl").alias("corr_usd"))


# ---------------------------------------------------------------- multi-year and as-of


def _horizon_snapshot(m: DataFrame, horizons: Sequence[int], latest: dt.date | None) -> DataFrame:
    """Per ticker with a bar on the latest date: current close and the as-of close per horizon.

    One grouped pass: for each horizon the as-of date and price are
    ``max``/``max_by`` over the rows dated on or before the cutoff.
    """
    latest = latest or latest_date(m)
    with_latest = m.withColumn("_latest", F.lit(latest).cast("date"))
    aggs = [F.max("date").alias("_last_date"),
            F.max_by("close_price", "date").alias("current_price"),
            F.max("company_name").alias("company_name"),
            F.max("sector").alias("sector"),
            F.first("_latest").alias("_latest")]
    for k in horizons:
        cutoff = _years_back(F.col("_latest"), k)
        on_or_before = F.when(F.col("date") <= cutoff, F.col("date"))
        aggs += [F.max(on_or_before).alias(f"_asof_date_{k}"),
                 F.max_by("close_price", on_or_before).alias(f"_asof_price_{k}")]
    snap = with_latest.groupBy("ticker").agg(*aggs)
    return snap.filter(F.col("_last_date") == F.col("_latest"))


def _horizon_return(current: Column, past: Column) -> Column:
    return round_half_up(F.try_divide(_dbl(current) - _dbl(past), _dbl(past)) * 100.0, 2)


def multi_year_returns(m: DataFrame, horizons: Sequence[int] = HORIZON_YEARS, latest: dt.date | None = None) -> DataFrame:
    """Latest close against the last close on or before 1, 3, 5 and 10 years earlier."""
    snap = _horizon_snapshot(m, horizons, latest)
    return snap.select(
        "ticker", "company_name", "sector", "current_price",
        *[_horizon_return(F.col("current_price"), F.col(f"_asof_price_{k}")).alias(f"return_{k}y")
          for k in horizons])


def horizon_price_audit(m: DataFrame, horizons: Sequence[int] = HORIZON_YEARS, latest: dt.date | None = None) -> DataFrame:
    """The cutoff, as-of date and as-of price behind each multi-year return."""
    snap = _horizon_snapshot(m, horizons, latest)
    rows = F.array(*[F.struct(
        F.lit(k).alias("horizon_years"),
        _years_back(F.col("_latest"), k).alias("cutoff_date"),
        F.col(f"_asof_date_{k}").alias("asof_date"),
        F.col(f"_asof_price_{k}").alias("asof_price"),
        _horizon_return(F.col("current_price"), F.col(f"_asof_price_{k}")).alias("return_pct"),
    ) for k in horizons])
    return (snap.select("ticker", "current_price", F.inline(rows))
            .select("ticker", "horizon_years", "cutoff_date", "asof_date", "asof_price",
                    "current_price", "return_pct"))


# ---------------------------------------------------------------- ranges of one or many tickers


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_returns(m: DataFrame, as_of: dt.date, tickers=None, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    """Cumulative return since each ticker's first close in the range (default ten years)."""
    s, e = default_range(as_of, start, end, 10)
    rows = in_range(select_tickers(m, tickers), s, e)
    first = F.first("close_price").over(_running(_by_ticker()))
    return rows.select(
        "ticker", "date", "close_price", pct("daily_return").alias("daily_return_pct"),
        ((safe_ratio("close_price", first) - 1.0) * 100.0).alias("cumulative_return_pct"))


def _with_drawdown(rows: DataFrame) -> DataFrame:
    peak = F.max("close_price").over(_running(_by_ticker()))
    return (rows.withColumn("peak_price", peak)
            .withColumn("drawdown_pct",
                        F.try_divide(_dbl("close_price") - _dbl("peak_price"), _dbl("peak_price"))
                        * 100.0))


def drawdown_analysis(m: DataFrame, as_of: dt.date, tickers=None, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Running peak close within the range and the drawdown from it (default ten years)."""
    s, e = default_range(as_of, start, end, 10)
    rows = in_range(select_tickers(m, tickers), s, e).select("ticker", "date", "close_price")
    return _with_drawdown(rows).select("ticker", "date", "close_price", "peak_price",
                                       "drawdown_pct")


def max_drawdowns(m: DataFrame) -> DataFrame:
    """Deepest drawdown over each ticker's whole history and the earliest date reaching it."""
    dd = _with_drawdown(m.select("ticker", "date", "close_price", "company_name", "sector"))
    return (dd.groupBy("ticker").agg(
        F.max("company_name").alias("company_name"),
        F.max("sector").alias("sector"),
        F.min("drawdown_pct").alias("max_drawdown_pct"),
        F.min_by("date", F.struct("drawdown_pct", "date")).alias("max_drawdown_date"))
        .orderBy("max_drawdown_pct", "ticker"))


def rolling_correlations(m: DataFrame, as_of: dt.date, tickers=None, window: int = 60,
                         start: dt.date | None = None, end: dt.date | None = None,
                         min_pairs: int = 30) -> DataFrame:
    """Sliding correlations of daily return with policy rate, FX and inflation (default five years)."""
    s, e = default_range(as_of, start, end, 5)
    rows = in_range(select_tickers(m, tickers), s, e)
    return rolling_pearson(rows, "ticker", "date", "daily_return",
                           {"corr_selic": "selic_rate", "corr_usd": "usd_brl", "corr_inflation": "inflation_rate"},
                           window, min_pairs)


def historical_volatility(m: DataFrame, as_of: dt.date, tickers=None,
                          start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """30-row and annualized volatility with price and volume (default ten years)."""
    s, e = default_range(as_of, start, end, 10)
    return in_range(select_tickers(m, tickers), s, e).select(
        "ticker", "date", "year", "month",
        pct("volatility_30d").alias("volatility_30d_pct"),
        pct("annualized_volatility").alias("annualized_volatility_pct"),
        "close_price", "volume")


def comparative_performance(m: DataFrame, tickers, as_of: dt.date, start: dt.date | None = None,
                            end: dt.date | None = None) -> DataFrame:
    """Close normalized to 100 at each ticker's first close on or after the start (default five years)."""
    s, e = default_range(as_of, start, end, 5)
    rows = in_range(select_tickers(m, tickers), s, e)
    base = F.first("close_price").over(_running(_by_ticker()))
    return rows.select("ticker", "date", "close_price",
                       (safe_ratio("close_price", base) * 100.0).alias("normalized_price"))


def compare_cumulative_returns(m: DataFrame, tickers, period: str, as_of: dt.date) -> DataFrame:
    """Cumulative returns of several tickers over a trailing named period, stacked."""
    from pregao.operators.staging import period_slice

    rows = period_slice(select_tickers(m, tickers), period, as_of)
    first = F.first("close_price").over(_running(_by_ticker()))
    return rows.select(
        "ticker", "date", "close_price",
        ((safe_ratio("close_price", first) - 1.0) * 100.0).alias("cumulative_return_pct"))


# ---------------------------------------------------------------- grouped studies


def selic_regime(rate: str | Column) -> Column:
    rate = F.col(rate) if isinstance(rate, str) else rate
    return (F.when(rate < 7, REGIME_LOW).when(rate < 12, REGIME_MEDIUM).otherwise(REGIME_HIGH))


def selic_regime_performance(m: DataFrame) -> DataFrame:
    """Per sector and policy-rate regime: stock-days, annualized return and volatility, mean rate."""
    rows = m.filter(F.col("sector").isNotNull() & F.col("selic_rate").isNotNull())
    return (rows.withColumn("selic_regime", selic_regime("selic_rate"))
            .groupBy("sector", "selic_regime").agg(
                F.count(F.lit(1)).alias("trading_days"),
                (F.avg("daily_return") * 252 * 100.0).alias("annualized_return_pct"),
                (F.stddev_samp("daily_return") * math.sqrt(252) * 100.0)
                .alias("annualized_volatility_pct"),
                F.avg("selic_rate").alias("avg_selic_rate")))


def _first_last(order: str = "date") -> list[Column]:
    return [F.min_by("close_price", order).alias("_first_close"),
            F.max_by("close_price", order).alias("_last_close")]


def _change_pct(last: str, first: str) -> Column:
    return (safe_ratio(last, first) - 1.0) * 100.0


def yearly_comparison(m: DataFrame) -> DataFrame:
    """Per ticker and calendar year: first-to-last close return, mean volatility, total volume."""
    g = m.groupBy("ticker", "year").agg(
        *_first_last(),
        F.avg("volatility_30d").alias("_vol"),
        F.sum("volume").cast("bigint").alias("total_volume"))
    return g.select(
        "ticker", "year",
        round_half_up(_change_pct("_last_close", "_first_close"), 2).alias("yearly_return_pct"),
        round_half_up(F.col("_vol") * 100.0, 2).alias("avg_volatility_pct"),
        "total_volume")


def crisis_periods_performance(m: DataFrame, periods: DataFrame) -> DataFrame:
    """Per ticker and named period: return, deepest fall and highest gain against the first close.

    The periods table is small and fixed; it is broadcast and matched by a
    range condition, so each row is compared with a handful of periods.
    """
    p = F.broadcast(periods.select("period_name", "start_date", "end_date"))
    rows = m.join(p, F.col("date").between(F.col("start_date"), F.col("end_date")), "inner")
    g = rows.groupBy("ticker", "period_name").agg(
        F.max("sector").alias("sector"), *_first_last(),
        F.min("close_price").alias("_low"), F.max("close_price").alias("_high"))
    return g.select(
        "ticker", "period_name", "sector",
        round_half_up(_change_pct("_last_close", "_first_close"), 2).alias("period_return_pct"),
        round_half_up(_change_pct("_low", "_first_close"), 2).alias("max_drawdown_pct"),
        round_half_up(_change_pct("_high", "_first_close"), 2).alias("max_gain_pct"))


def period_bucket(frequency: str) -> Column:
    """Start of the calendar bucket a date falls in: day, ISO week (Monday), month or year."""
    d = F.col("date")
    if frequency == "daily":
        return d
    if frequency == "weekly":
        return F.to_date(F.date_trunc("week", d))
    if frequency == "monthly":
        return F.trunc(d, "month")
    return F.trunc(d, "year")


def sector_performance_history(m: DataFrame, as_of: dt.date, frequency: str = "monthly",
                               start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per sector and calendar bucket: mean return and volatility, volume, stocks traded."""
    s, e = default_range(as_of, start, end, 10)
    return (in_range(m, s, e).withColumn("period", period_bucket(frequency))
            .groupBy("sector", "period").agg(
                (F.avg("daily_return") * 100.0).alias("avg_daily_return_pct"),
                (F.avg("volatility_30d") * 100.0).alias("avg_volatility_pct"),
                F.sum("volume").cast("bigint").alias("total_volume"),
                F.countDistinct("ticker").alias("stock_count")))


def market_trends(m: DataFrame, as_of: dt.date, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Per date: market-wide mean price, volume, return, volatility and macro levels.

    ``m`` has one row per ticker and date, so a date's rows are its stocks.
    """
    s, e = default_range(as_of, start, end, 10)
    return in_range(m, s, e).groupBy("date").agg(
        F.avg(_dbl("close_price")).alias("avg_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        (F.avg("daily_return") * 100.0).alias("avg_daily_return_pct"),
        (F.avg("volatility_30d") * 100.0).alias("avg_volatility_pct"),
        F.avg("selic_rate").alias("selic_rate"),
        F.avg("usd_brl").alias("usd_brl"),
        F.avg("inflation_rate").alias("inflation_rate"),
        F.count("ticker").alias("stocks_traded"))


def best_worst_periods(m: DataFrame, tickers=None, period_days: int = 30, n: int = 5) -> DataFrame:
    """Per ticker, the n best and n worst returns over ``period_days``-row spans.

    Spans may overlap.  ``start_date`` is the end date minus ``period_days``
    calendar days; ``start_price_date`` is the date the start price is from.
    Ranking uses the return rounded to 2 places, ties by end date.
    """
    w = _by_ticker()
    spans = (select_tickers(m, tickers)
             .select("ticker", "date", "close_price",
                     F.lag("close_price", period_days).over(w).alias("start_price"),
                     F.lag("date", period_days).over(w).alias("start_price_date"))
             .filter(F.col("start_price_date").isNotNull())
             .select("ticker",
                     F.date_sub("date", period_days).alias("start_date"),
                     "start_price_date",
                     F.col("date").alias("end_date"),
                     "start_price",
                     F.col("close_price").alias("end_price"),
                     round_half_up(_change_pct("close_price", "start_price"), 2)
                     .alias("return_pct")))
    best = Window.partitionBy("ticker").orderBy(F.col("return_pct").desc_nulls_last(), "end_date")
    worst = Window.partitionBy("ticker").orderBy(F.col("return_pct").asc_nulls_last(), "end_date")
    cols = ["ticker", "side", "rank", "start_date", "start_price_date", "end_date",
            "start_price", "end_price", "return_pct"]
    top = (spans.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
           .withColumn("side", F.lit("best")).select(*cols))
    bottom = (spans.withColumn("rank", F.row_number().over(worst)).filter(F.col("rank") <= n)
              .withColumn("side", F.lit("worst")).select(*cols))
    return top.unionByName(bottom)


def monthly_returns_heatmap(m: DataFrame, tickers=None) -> DataFrame:
    """Per ticker and year: first-to-last close return within each month, columns m1..m12.

    Columns are by calendar month number, so a month with no bars in any
    year still has its own (NULL) column.
    """
    monthly = (select_tickers(m, tickers).groupBy("ticker", "year", "month").agg(*_first_last())
               .withColumn("_ret", round_half_up(_change_pct("_last_close", "_first_close"), 2)))
    return monthly.groupBy("ticker", "year").agg(
        *[F.max(F.when(F.col("month") == k, F.col("_ret"))).alias(f"m{k}") for k in range(1, 13)])


def stock_screener(m: DataFrame, sectors: Sequence[str] | None = None, min_return: float = -50,
                   max_volatility: float = 100, market_caps: Sequence[str] | None = None,
                   latest: dt.date | None = None) -> DataFrame:
    """Latest-date snapshot filtered by sector, monthly return, volatility and cap category.

    A numeric filter at its default value is off, so NULLs pass it.  Sorted by
    monthly return descending with NULLs first, then ticker.
    """
    rows = latest_rows(m, latest).select(
        "ticker", "company_name", "sector", "market_cap_category", "close_price",
        pct("monthly_return").alias("monthly_return_pct"),
        pct("volatility_30d").alias("volatility_pct"))
    if sectors:
        rows = rows.filter(F.col("sector").isin(list(sectors)))
    if min_return != -50:
        rows = rows.filter(F.col("monthly_return_pct") >= min_return)
    if max_volatility != 100:
        rows = rows.filter(F.col("volatility_pct") <= max_volatility)
    if market_caps:
        rows = rows.filter(F.col("market_cap_category").isin(list(market_caps)))
    return rows.orderBy(F.col("monthly_return_pct").desc_nulls_first(), "ticker")


def rate_sensitive_stocks(m: DataFrame, min_corr: float = 0.1) -> DataFrame:
    """Stocks whose daily return correlates with the policy rate above ``min_corr``."""
    return (m.groupBy("ticker", "sector").agg(
        F.avg("daily_return").alias("avg_return"),
        pearson("daily_return", "selic_rate").alias("selic_correlation"))
        .filter(F.col("selic_correlation") > min_corr)
        .orderBy(F.col("selic_correlation").desc(), "ticker"))


def sector_by_rate_category(m: DataFrame) -> DataFrame:
    """Per sector and policy-rate category: mean monthly return and volatility."""
    return m.groupBy("sector", "selic_category").agg(
        (F.avg("monthly_return") * 100.0).alias("avg_monthly_return"),
        (F.avg("volatility_30d") * 100.0).alias("avg_volatility"))


__all__ = [
    "best_worst_periods", "compare_cumulative_returns", "comparative_performance",
    "crisis_periods_performance", "cumulative_returns", "date_range_info", "drawdown_analysis",
    "historical_volatility", "horizon_price_audit", "latest_rows", "market_summary",
    "market_trends", "max_drawdowns", "monthly_returns_heatmap", "multi_year_returns",
    "rate_sensitive_stocks", "rolling_correlations", "sector_by_rate_category",
    "sector_macro_correlation", "sector_performance", "sector_performance_history",
    "selic_regime_performance", "stock_history", "stock_list", "stock_screener", "top_movers",
    "yearly_comparison",
]
