"""Star schema: calendar, stock and indicator dimensions and the daily market fact.

Dimension sizes and how they are joined:

* ``dim_date`` is one row per calendar day of a fixed range (5,844 rows for
  2015-2030) and the macro table one row per day: both are broadcast.
* holidays, prefix rules and the series catalogue are fixed small tables:
  broadcast.
* ``dim_stock`` grows with the number of tickers.  It is joined without a
  hint, so Spark broadcasts it only when its measured size is under
  ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks at run time) and
  falls back to a shuffle join on ticker otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.columns import normalize_ticker

CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
LISTING_SEGMENT = "Novo Mercado"
OTHER = "Other"
# First letters of a ticker by which stocks are grouped for numbering.
NUMBERING_LETTERS = 2
LARGE_CAP = "Large Cap"
MID_CAP = "Mid Cap"
DEFAULT_INDICATOR_DESCRIPTION = "Economic indicator from BCB"
INDICATOR_SOURCE = "bcb_api"

FACT_COLUMNS = [
    "date_id", "stock_id", "open_price", "high_price", "low_price", "close_price", "volume",
    "adj_close", "intraday_range", "intraday_range_pct", "daily_return", "weekly_return",
    "monthly_return", "yearly_return", "ytd_return", "volatility_7d", "volatility_30d",
    "volatility_90d", "annualized_volatility", "volatility_percentile", "selic_rate",
    "inflation_rate", "usd_brl", "cdi", "unemployment", "real_interest_rate", "selic_category",
    "created_at",
]

MARKET_VIEW_COLUMNS = [
    "ticker", "company_name", "sector", "subsector", "market_cap_category", "date", "year",
    "month", "open_price", "high_price", "low_price", "close_price", "volume", "daily_return",
    "monthly_return", "volatility_30d", "annualized_volatility", "selic_rate", "usd_brl",
    "inflation_rate", "selic_category",
]


def _run_time(run_ts: dt.datetime | None) -> Column:
    return F.lit(run_ts) if run_ts is not None else F.current_timestamp()


def date_id(date: str | Column) -> Column:
    """``yyyymmdd`` integer key of a date."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_date(holidays: DataFrame, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension with date parts, English names and fixed-date exchange holidays.

    Month and day names are right-padded to nine characters.  Weeks and their
    years follow ISO 8601; ``day_of_week`` counts from Sunday = 0.
    """
    spark = holidays.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    cal = days.select(
        date_id(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("iso_year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.weekofyear(d).alias("week_of_year"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
    )
    return trading_calendar(cal, holidays)


def trading_calendar(cal: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds holiday_name, is_holiday and is_trading_day from fixed month-day holidays."""
    hol = F.broadcast(holidays.groupBy("month", "day")
                      .agg(F.min("holiday_name").alias("holiday_name"))
                      .withColumnRenamed("month", "_h_month"))
    joined = cal.join(hol, (cal["month"] == hol["_h_month"]) & (cal["day_of_month"] == hol["day"]),
                      "left")
    return joined.select(
        *cal.columns,
        "holiday_name",
        F.col("holiday_name").isNotNull().alias("is_holiday"),
        (~F.col("is_weekend") & F.col("holiday_name").isNull()).alias("is_trading_day"),
    )


def classify_by_prefix(tickers: DataFrame, prefix_rules: DataFrame) -> DataFrame:
    """Sector and subsector from the lowest-ordered rule whose prefix starts the ticker.

    The rule table is small and fixed, so it is broadcast and matched with a
    nested-loop join; the best rule per ticker is a grouped ``min_by``.
    Unmatched tickers get ``Other``.
    """
    rules = F.broadcast(prefix_rules.select("rule_order", "prefix", F.struct("sector", "subsector").alias("_found")))
    best = (tickers.join(rules, F.col("ticker").startswith(F.col("prefix")), "left")
            .groupBy(*tickers.columns)
            .agg(F.min_by("_found", F.when(F.col("_found").isNotNull(), F.struct("rule_order", "prefix"))).alias("_rule")))
    return best.select(*tickers.columns, *[F.coalesce(F.col(f"_rule.{c}"), F.lit(OTHER)).alias(c)
                                           for c in ("sector", "subsector")])


def large_cap_tickers(stock_meta: DataFrame) -> DataFrame:
    """Tickers the stock metadata seed lists as large caps (case and spaces ignored)."""
    cap = F.lower(F.regexp_replace(F.col("market_cap_category"), r"^\s+|\s+$", ""))
    return (stock_meta.filter(cap == "large cap")
            .select(normalize_ticker("ticker").alias("ticker")).distinct()
            .withColumn("_large", F.lit(True)))


def number_tickers(tickers: DataFrame) -> DataFrame:
    """``stock_id`` from 1 in ascending byte order of ticker.

    Tickers are numbered within groups that share their first letters, and each group starts
    after those before it.  Only the group sizes, of which the alphabet sets a bound, pass through one task.
    """
    start = F.substring("ticker", 1, NUMBERING_LETTERS)
    before = Window.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    groups = (tickers.groupBy(start.alias("_start")).agg(F.count(F.lit(1)).alias("_size"))
              .select("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_start").orderBy("ticker"))
    return (tickers.withColumn("_start", start).join(F.broadcast(groups), "_start")
            .withColumn("stock_id", (place + F.col("_before")).cast("bigint"))
            .select(*tickers.columns, "stock_id"))


def traded_tickers(prices: DataFrame) -> DataFrame:
    """One row per ticker with its first traded date."""
    return prices.groupBy("ticker").agg(F.min("date").alias("first_traded_date"))


def dim_stock(prices: DataFrame | None, prefix_rules: DataFrame, stock_meta: DataFrame,
              run_ts: dt.datetime | None = None, ids: DataFrame | None = None,
              tickers: DataFrame | None = None) -> DataFrame:
    """Stock dimension: one row per traded ticker.

    Without ``ids`` every ticker is numbered from 1 in byte order.  With
    ``ids`` (ticker, stock_id) from an earlier run, known tickers keep their id
    and new ones are numbered after the earlier maximum, in ticker order.
    ``tickers`` (ticker, first_traded_date) replaces the scan of ``prices``.
    """
    tickers = traded_tickers(prices) if tickers is None else tickers
    if ids is None:
        numbered = number_tickers(tickers)
    else:
        known = tickers.join(ids.select("ticker", "stock_id"), "ticker", "inner")
        new = tickers.join(ids.select("ticker"), "ticker", "left_anti")
        top = ids.agg(F.coalesce(F.max("stock_id"), F.lit(0)).alias("_top"), F.lit(1).alias("_k"))
        new_ids = (number_tickers(new).withColumn("_k", F.lit(1)).join(F.broadcast(top), "_k").drop("_k")
                   .withColumn("stock_id", F.col("stock_id") + F.col("_top")).drop("_top"))
        numbered = known.unionByName(new_ids)
    classified = classify_by_prefix(numbered, prefix_rules)
    caps = large_cap_tickers(stock_meta)
    now = _run_time(run_ts)
    company = F.concat(F.replace(F.replace(F.col("ticker"), F.lit(".SA"), F.lit("")),
                                 F.lit("4"), F.lit("")), F.lit(" S.A."))
    return (classified.join(caps, "ticker", "left")
            .select(
                "stock_id", "ticker",
                company.alias("company_name"),
                "sector", "subsector",
                F.when(F.col("_large"), F.lit(LARGE_CAP)).otherwise(F.lit(MID_CAP))
                .alias("market_cap_category"),
                F.lit(LISTING_SEGMENT).alias("listing_segment"),
                "first_traded_date",
                F.lit(True).alias("is_active"),
                now.alias("created_at"),
                now.alias("updated_at")))


def dim_indicator(indicators: DataFrame, series_catalog: DataFrame,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Indicator dimension: distinct cleaned series, numbered by code in string order."""
    distinct = indicators.select("indicator_code", "indicator_name", "unit", "frequency").distinct()
    desc = F.broadcast(series_catalog.select(F.col("series_code").alias("indicator_code"),
                                             F.col("description").alias("_desc"))
                       .dropDuplicates(["indicator_code"]))
    order = Window.orderBy("indicator_code", "indicator_name", "unit", "frequency")
    return (distinct.join(desc, "indicator_code", "left")
            .select(F.row_number().over(order).cast("bigint").alias("indicator_id"),
                    "indicator_code", "indicator_name",
                    F.coalesce("_desc", F.lit(DEFAULT_INDICATOR_DESCRIPTION)).alias("description"),
                    "unit", "frequency",
                    F.lit(INDICATOR_SOURCE).alias("source"),
                    _run_time(run_ts).alias("created_at")))


def daily_market_fact(features: DataFrame, macro: DataFrame, calendar: DataFrame,
                      stocks: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The daily market fact: staged prices with features and macro levels, trading days only.

    ``features`` is the one-frame output of :func:`price_features`.  Bars on
    weekends, holidays or outside the calendar are dropped here, after the
    features were computed over them.  Macro columns join on equal date and
    are NULL for a date without a macro row.
    """
    trading = F.broadcast(calendar.filter(F.col("is_trading_day")).select("date", "date_id"))
    macro_cols = F.broadcast(macro.select(
        "date", "selic_rate", F.col("ipca").alias("inflation_rate"), "usd_brl", "cdi",
        "unemployment", "real_interest_rate", "selic_category"))
    ids = stocks.select("ticker", "stock_id")
    joined = (features.join(trading, "date", "inner")
              .join(macro_cols, "date", "left")
              .join(ids, "ticker", "inner"))
    return joined.withColumn("created_at", _run_time(run_ts)).select(*FACT_COLUMNS)


def market_view(fact: DataFrame, stocks: DataFrame, calendar: DataFrame) -> DataFrame:
    """The analysis base: fact rows with ticker, names, sector and calendar parts.

    When the fact carries its ``year`` partition column, ``year`` is taken from
    it, so a filter on ``year`` prunes fact partitions before any join.
    """
    stock_cols = stocks.select("stock_id", "ticker", "company_name", "sector", "subsector",
                               "market_cap_category")
    cal_cols = ["date_id", "date", "month"] + ([] if "year" in fact.columns else ["year"])
    cal = F.broadcast(calendar.select(*cal_cols))
    return (fact.join(cal, "date_id", "inner")
            .join(stock_cols, "stock_id", "inner")
            .select(*MARKET_VIEW_COLUMNS))
