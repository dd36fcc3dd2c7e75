"""Statistics the market screens show, computed for every ticker at once.

Each function takes the analysis base or the output of an analytics query
and returns a small grouped DataFrame; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.columns import safe_ratio
from pregao.functions.stats import pearson
from pregao.operators.analytics import REGIME_HIGH, REGIME_LOW, REGIME_MEDIUM
from pregao.operators.staging import period_slice


def _one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, equi-join on a constant)."""
    return (df.withColumn("_k", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k"))


def period_stats(m: DataFrame, as_of: dt.date, period: str = "1Y") -> DataFrame:
    """Per ticker over a trailing period: return, last, highest and lowest close, last volatility, mean volume."""
    rows = period_slice(m, period, as_of)
    g = rows.groupBy("ticker").agg(
        F.min_by("close_price", "date").alias("_first"),
        F.max_by("close_price", "date").alias("last_price"),
        F.max("close_price").alias("high_price"),
        F.min("close_price").alias("low_price"),
        F.max_by("volatility_30d", "date").alias("_last_vol"),
        F.avg("volume").alias("avg_volume"))
    return g.select(
        "ticker",
        ((safe_ratio("last_price", "_first") - 1.0) * 100.0).alias("period_return_pct"),
        "last_price", "high_price", "low_price",
        (F.col("_last_vol") * 100.0).alias("last_volatility_pct"),
        "avg_volume")


def recent_volume(m: DataFrame, n: int = 60) -> DataFrame:
    """Each ticker's n latest bars: volume and up/down direction (close >= open)."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (m.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .select("ticker", "date", "volume",
                    F.when(F.col("close_price") >= F.col("open_price"), F.lit("up"))
                    .otherwise(F.lit("down")).alias("direction")))


def risk_return_quadrants(sector_perf: DataFrame) -> DataFrame:
    """Each sector against the unweighted mean return and volatility of all sectors."""
    means = sector_perf.agg(F.avg("avg_return").alias("_mr"), F.avg("avg_volatility").alias("_mv"))
    return _one_row_join(sector_perf, means).select(
        "sector", "avg_return", "avg_volatility",
        (F.col("avg_return") > F.col("_mr")).alias("above_return"),
        (F.col("avg_volatility") > F.col("_mv")).alias("above_volatility"))


def regime_leaders(regime_perf: DataFrame) -> DataFrame:
    """Best and worst sector by annualized return in each regime; ties go to the first sector name."""
    rows = regime_perf.filter(F.col("annualized_return_pct").isNotNull())
    ret = F.col("annualized_return_pct")
    g = rows.groupBy("selic_regime").agg(
        F.min_by(F.struct("sector", ret.alias("r")), F.struct((-ret).alias("k"), "sector")).alias("_b"),
        F.min_by(F.struct("sector", ret.alias("r")), F.struct(ret.alias("k"), "sector")).alias("_w"))
    return g.select("selic_regime",
                    F.col("_b.sector").alias("best_sector"), F.col("_b.r").alias("best_return_pct"),
                    F.col("_w.sector").alias("worst_sector"), F.col("_w.r").alias("worst_return_pct"))


def regime_matrix(regime_perf: DataFrame) -> DataFrame:
    """Sector x regime matrix of annualized return."""
    cell = {"low": REGIME_LOW, "medium": REGIME_MEDIUM, "high": REGIME_HIGH}
    return regime_perf.groupBy("sector").agg(*[
        F.max(F.when(F.col("selic_regime") == label, F.col("annualized_return_pct"))).alias(name)
        for name, label in cell.items()])


def price_macro_correlation(m: DataFrame, as_of: dt.date, period: str = "1Y") -> DataFrame:
    """Per ticker over a trailing period: correlation of close price with policy rate and FX."""
    rows = period_slice(m, period, as_of)
    return rows.groupBy("ticker").agg(
        pearson("close_price", "selic_rate").alias("corr_price_selic"),
        pearson("close_price", "usd_brl").alias("corr_price_usd"))


def rolling_correlation_stats(rolling: DataFrame) -> DataFrame:
    """Per ticker: mean and sample standard deviation of its rolling correlations."""
    return rolling.groupBy("ticker").agg(
        F.avg("corr_selic").alias("mean_corr_selic"),
        F.stddev_samp("corr_selic").alias("std_corr_selic"),
        F.avg("corr_usd").alias("mean_corr_usd"),
        F.stddev_samp("corr_usd").alias("std_corr_usd"))


def macro_period_stats(trends: DataFrame,
                       indicators: Sequence[str] = ("selic_rate", "usd_brl", "inflation_rate")) -> DataFrame:
    """Last (even if NULL), mean, highest and lowest value of each macro column of the trend series."""
    aggs = []
    for c in indicators:
        aggs += [F.max_by(c, "date").alias(f"{c}__last"), F.avg(c).alias(f"{c}__mean"),
                 F.max(c).alias(f"{c}__max"), F.min(c).alias(f"{c}__min")]
    one = trends.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("indicator"),
                              F.col(f"{c}__last").cast("double").alias("last_value"),
                              F.col(f"{c}__mean").cast("double").alias("mean_value"),
                              F.col(f"{c}__max").cast("double").alias("max_value"),
                              F.col(f"{c}__min").cast("double").alias("min_value"))
                     for c in indicators])
    return one.select(F.inline(rows))


def _ranked(df: DataFrame, value: Column, n: int, side: str, descending: bool,
            partition: Sequence[str] = ()) -> DataFrame:
    order = value.desc() if descending else value.asc()
    w = (Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(1)))
    if partition:
        return (df.withColumn("rank", F.row_number().over(w.orderBy(order, F.col("ticker").asc())))
                .filter(F.col("rank") <= n).withColumn("side", F.lit(side)))
    top = df.orderBy(order, F.col("ticker").asc()).limit(n)
    return (top.withColumn("rank", F.row_number().over(w.orderBy(order, F.col("ticker").asc())))
            .withColumn("side", F.lit(side)))


def rank_by_horizon(multi_year: DataFrame, horizon: str = "return_1y", n: int = 10) -> DataFrame:
    """Top and bottom n stocks by one multi-year horizon; NULLs dropped, ties by ticker."""
    rows = multi_year.filter(F.col(horizon).isNotNull()).select(
        "ticker", "sector", F.col(horizon).alias("return_value"))
    v = F.col("return_value")
    cols = ["side", "rank", "ticker", "sector", "return_value"]
    return (_ranked(rows, v, n, "top", True).select(*cols)
            .unionByName(_ranked(rows, v, n, "bottom", False).select(*cols)))


def drawdown_stats(drawdowns: DataFrame) -> DataFrame:
    """Per ticker: deepest drawdown, its earliest date, mean drawdown (zeros included)."""
    return drawdowns.groupBy("ticker").agg(
        F.min("drawdown_pct").alias("deepest_drawdown_pct"),
        F.min_by("date", F.struct("drawdown_pct", "date")).alias("deepest_date"),
        F.avg("drawdown_pct").alias("mean_drawdown_pct"))


def worst_drawdowns(max_dd: DataFrame, n: int = 15) -> DataFrame:
    """The n deepest all-history drawdowns, ties by ticker."""
    return max_dd.orderBy(F.col("max_drawdown_pct").asc(), F.col("ticker").asc()).limit(n)


def monthly_seasonality(heatmap: DataFrame) -> DataFrame:
    """Per ticker and calendar month: mean rounded monthly return, win rate and years observed."""
    months = F.array(*[F.struct(F.lit(k).alias("month"), F.col(f"m{k}").alias("value"))
                       for k in range(1, 13)])
    long = (heatmap.select("ticker", F.inline(months))
            .filter(F.col("value").isNotNull()))
    return long.groupBy("ticker", "month").agg(
        F.avg("value").alias("avg_return_pct"),
        (F.count_if(F.col("value") > 0) / F.count("value") * 100.0).alias("win_rate"),
        F.count("value").alias("years"))


def crisis_summary(crisis_perf: DataFrame) -> DataFrame:
    """Per named period: mean return and mean drawdown across stocks."""
    return crisis_perf.groupBy("period_name").agg(
        F.avg("period_return_pct").alias("avg_return_pct"),
        F.avg("max_drawdown_pct").alias("avg_drawdown_pct"),
        F.count(F.lit(1)).alias("stocks"))


def crisis_leaders(crisis_perf: DataFrame, n: int = 5) -> DataFrame:
    """The n best and n worst stocks by period return in each named period."""
    rows = crisis_perf.filter(F.col("period_return_pct").isNotNull())
    v = F.col("period_return_pct")
    cols = ["period_name", "side", "rank", "ticker", "period_return_pct"]
    return (_ranked(rows, v, n, "best", True, ["period_name"]).select(*cols)
            .unionByName(_ranked(rows, v, n, "worst", False, ["period_name"]).select(*cols)))


def crisis_sector_matrix(crisis_perf: DataFrame) -> DataFrame:
    """Mean period return by sector and named period (long form)."""
    return crisis_perf.groupBy("sector", "period_name").agg(
        F.avg("period_return_pct").alias("avg_return_pct"))
