"""Time-series features: returns, rolling volatility and the wide macro table.

Every price feature is a column of **one** frame over one window spec,
``partitionBy(ticker).orderBy(date)``: Spark shuffles the staged prices once by
ticker, sorts once, and evaluates all lags and sliding frames in a single
Window operator.  A ticker holds at most one row per calendar day, so a window
partition is bounded by the length of the history, not by the data volume.
The cross-sectional volatility percentile shuffles only keys and volatility by date, and returns
to the frame by ticker.  Where a date has very many tickers, it goes by date and level of volatility.

Horizons count rows, not days, and bars on exchange holidays still count:
features are computed before non-trading days are dropped from the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.columns import annualize, rate_category

RETURN_LAGS = {"daily_return": 1, "weekly_return": 5, "monthly_return": 21, "yearly_return": 252}
VOLATILITY_WINDOWS = {"volatility_7d": 7, "volatility_30d": 30, "volatility_90d": 90}
MEAN_RETURN_WINDOWS = {"avg_return_7d": 7, "avg_return_30d": 30}
# The longest window is put together from windows of this many rows, a third of its length.
PART_ROWS = 30

# Pivot of the macro series: series code -> column of the wide table.
MACRO_COLUMNS = {
    "432": "selic_rate",
    "433": "ipca",
    "1": "usd_brl",
    "4389": "cdi",
    "24363": "unemployment",
    "189": "igp_m",
    "4380": "selic_target",
}
# Monthly series carried forward over the daily rows.
FORWARD_FILLED = ("ipca", "unemployment", "igp_m")

RETURN_COLUMNS = ["daily_return", "weekly_return", "monthly_return", "yearly_return", "ytd_return"]
VOLATILITY_COLUMNS = ["volatility_7d", "volatility_30d", "volatility_90d", "annualized_volatility",
                      "avg_return_7d", "avg_return_30d", "volatility_percentile"]


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def _k_row_return(close: Column, k: int, w) -> Column:
    prev = F.lag(close, k).over(w)
    return F.when(prev > 0, (close - prev) / prev)


def _with_longest_volatility(features: DataFrame, w) -> DataFrame:
    """Adds the volatility over the longest window, put together from the windows of PART_ROWS rows that it consists of.

    A sliding window costs its length for every row, so the longest one is not run over single returns again.
    """
    name, rows = max(VOLATILITY_WINDOWS.items(), key=lambda x: x[1])
    part = F.struct("_n", *[F.coalesce(c, F.lit(0.0)).alias(x) for c, x in (("avg_return_30d", "mean"), ("volatility_30d", "deviation"))])
    parts = [F.col(f"_part{k}") for k in range(rows // PART_ROWS)]
    lagged = features.withColumn("_part0", part)
    lagged = lagged.select("*", *[F.lag("_part0", k * PART_ROWS).over(w).alias(f"_part{k}") for k in range(1, len(parts))])

    def total(of) -> Column:
        return sum((F.coalesce(of(p), F.lit(0.0)) for p in parts), F.lit(0.0))

    n, mean = F.col("_all"), F.col("_mean")
    squares = total(lambda p: p["deviation"] * p["deviation"] * (p["_n"] - 1) + p["_n"] * (p["mean"] - mean) * (p["mean"] - mean))
    return (lagged.withColumn("_all", total(lambda p: p["_n"].cast("double")))
            .withColumn("_mean", F.try_divide(total(lambda p: p["_n"] * p["mean"]), n))
            .withColumn(name, F.when(n > 1, F.sqrt(squares / (n - 1))))
            .drop("_n", "_all", "_mean", *[f"_part{k}" for k in range(len(parts))]))


def price_features(prices: DataFrame) -> DataFrame:
    """Staged prices plus every return and volatility feature, one row per (ticker, date)."""
    return volatility_percentile(bar_features(prices))


def bar_features(prices: DataFrame, after: dt.date | None = None) -> DataFrame:
    """The features that need only the ticker's own bars: all but the volatility percentile.

    ``is_first_bar`` marks each ticker's first row, which has no volatility
    row and takes no part in the percentile ranking.  With ``after`` only later rows
    are returned, and the rolling windows run only over the rows that these need.
    """
    w = _by_ticker()
    close = F.col("close_price").cast("double")
    with_returns = prices.select(
        "*",
        *[_k_row_return(close, k, w).alias(name) for name, k in RETURN_LAGS.items()],
        (F.year(F.lag("date", 1).over(w)).eqNullSafe(F.year("date"))).alias("_same_year"),
        (F.row_number().over(w) == 1).alias("is_first_bar"),
    )
    # Same window spec again: Spark reuses the ordering and adds no sort.
    ret = F.col("daily_return")
    year_open = F.last(F.when(~F.col("_same_year"), close), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_returns = with_returns.withColumn("ytd_return", close / year_open - 1.0)
    if after is not None:
        # A row counts for later ones as long as the longest window reaches back to it.
        reached = F.lead("date", max(VOLATILITY_WINDOWS.values()) - 1).over(w)
        with_returns = with_returns.withColumn("_reached", reached).filter(
            F.col("_reached").isNull() | (F.col("_reached") > F.lit(after))).drop("_reached")
    longest = max(VOLATILITY_WINDOWS.values())
    features = _with_longest_volatility(with_returns.select(
        "*",
        *[F.stddev_samp(ret).over(w.rowsBetween(1 - n, 0)).alias(name)
          for name, n in VOLATILITY_WINDOWS.items() if n < longest],
        *[F.avg(ret).over(w.rowsBetween(1 - n, 0)).alias(name)
          for name, n in MEAN_RETURN_WINDOWS.items()],
        F.count(ret).over(w.rowsBetween(1 - PART_ROWS, 0)).alias("_n"),
    ).drop("_same_year"), w)
    if after is not None:
        features = features.filter(F.col("date") > F.lit(after))
    features = features.withColumn("annualized_volatility", annualize(F.col("volatility_30d")))
    return features.withColumns({c: F.when(~F.col("is_first_bar"), F.col(c)) for c in VOLATILITY_COLUMNS[:-1]})


def volatility_percentile(features: DataFrame) -> DataFrame:
    """Percent rank of 30-row volatility among the tickers of each date.

    NULL volatility ranks first and counts in the denominator.  A ticker's first
    row is outside the ranked population: ranking within ``(date,
    is_first_bar)`` and blanking the first rows gives the same values as
    filtering them out first.

    Only the ranked columns are shuffled by date.  The ranks return as one list per ticker, in the order of
    its bars and no longer than the calendar, so the wide rows stay where the windows over the ticker left them.
    """
    w = Window.partitionBy("date", "is_first_bar").orderBy(F.col("volatility_30d").asc_nulls_first())
    ranks = features.select("ticker", "date", F.percent_rank().over(w).alias("_rank")).groupBy("ticker").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("date", "_rank"))), lambda r: r["_rank"]).alias("_ranks"))
    placed = features.withColumn("_place", F.row_number().over(_by_ticker()))
    return placed.join(ranks, "ticker", "left").select(
        *features.columns, F.when(~F.col("is_first_bar"), F.element_at("_ranks", F.col("_place"))).alias("volatility_percentile"))


def spread_volatility_percentile(features: DataFrame) -> DataFrame:
    """The same percentile where a date has more tickers than one task should rank.

    Volatility falls into levels a twentieth of a percent wide.  A row's rank is its rank in its level plus
    the rows in all levels below, which are counted first.  Missing and zero volatility are ties however many
    rows have them, so those rows are dealt out by ticker.  ``features`` is read twice and should be a written table.
    """
    volatility = F.col("volatility_30d")
    tied = volatility.isNull() | (volatility <= 0)
    level = F.when(volatility.isNull(), -(1 << 30)).when(volatility <= 0, 1 - (1 << 30)).otherwise(F.floor(F.log(volatility) * 2000))
    rows = features.withColumns({"_level": F.when(~F.col("is_first_bar"), level.cast("int")),
                                 "_share": F.when(tied, F.pmod(F.hash("ticker"), F.lit(256))).otherwise(0)})
    place = ["date", "_level", "_share"]
    by_date = Window.partitionBy("date")
    counts = rows.filter("_level IS NOT NULL").groupBy(*place).agg(F.count(F.lit(1)).alias("_rows")).select(
        *place, F.sum("_rows").over(by_date).alias("_all"),
        F.coalesce(F.sum("_rows").over(by_date.orderBy("_level").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_below"))
    rank = F.rank().over(Window.partitionBy(*place).orderBy(volatility)) - 1 + F.col("_below")
    percentile = F.when(F.col("_all") > 1, rank / (F.col("_all") - 1)).when(F.col("_all") == 1, 0.0)
    return rows.join(counts, place, "left").withColumn("volatility_percentile", percentile).select(
        *features.columns, "volatility_percentile")


def stock_returns(features: DataFrame) -> DataFrame:
    """Close returns per ticker and date over 1, 5, 21 and 252 rows, and year to date."""
    return features.select("ticker", "date", "close_price", *RETURN_COLUMNS)


def stock_volatility(features: DataFrame) -> DataFrame:
    """Rolling volatility, mean return and volatility percentile; first bars excluded."""
    return (features.filter(~F.col("is_first_bar"))
            .select("ticker", "date", "daily_return", *VOLATILITY_COLUMNS[:3],
                    "annualized_volatility", "avg_return_7d", "avg_return_30d",
                    "volatility_percentile"))


def market_indicators(indicators: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Wide daily macro table from the staged indicator series.

    One row per date on which any pivoted series has a value.  Monthly series
    carry their last value forward without limit; spreads are plain
    differences; the FX change is against the previous row.

    The pivot is a grouped aggregate by date, and the fill and change run over
    date order in one task: the table holds at most one row per calendar day,
    so it stays small and is broadcast wherever it is joined.
    """
    columns = MACRO_COLUMNS if columns is None else columns
    wide = (indicators.filter(F.col("indicator_code").isin(list(columns)))
            .groupBy("date")
            .agg(*[F.max(F.when(F.col("indicator_code") == code, F.col("value")))
                   .cast("double").alias(name) for code, name in columns.items()]))
    by_date = Window.orderBy("date")
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = wide.select(
        "date",
        *[(F.last(name, ignorenulls=True).over(running) if name in FORWARD_FILLED else F.col(name))
          .alias(name) for name in columns.values()],
        (F.col("usd_brl") - F.lag("usd_brl", 1).over(by_date)).alias("usd_brl_change"),
    )
    return filled.select(
        "date", *columns.values(),
        (F.col("selic_rate") - F.col("ipca")).alias("real_interest_rate"),
        (F.col("selic_rate") - F.col("cdi")).alias("selic_cdi_spread"),
        "usd_brl_change",
        rate_category("selic_rate").alias("selic_category"),
    )
