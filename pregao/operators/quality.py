"""Data-quality checks, load gates, layer reports and coverage diagnostics.

Row checks return the violating rows, so an empty result passes.  Gates and
reports return one small verdict table; the caller decides whether to stop.
Checks that look at many columns of one table do so in a single pass
(``count_if`` per rule, or one ``explode`` of the failing rule names).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.columns import normalize_ticker
from pregao.operators.ingest import accepted_price_lines, price_lines


class GateFailed(RuntimeError):
    """A load gate or the quality suite found a failing check."""


# ---------------------------------------------------------------- generic row checks


def check_not_null(df: DataFrame, columns: Sequence[str],
                   id_columns: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """One row per (row, column) where a declared not-null column is NULL."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (df.select(*id_columns, F.explode(names).alias("column_name"))
            .select("column_name", *id_columns))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value combinations (no NULL part) that occur more than once, with counts."""
    complete = df.dropna(subset=list(columns))
    return (complete.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the accepted list, with counts."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(fact: DataFrame, stocks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL stock_id or date_id has no dimension row."""
    orphans_stock = (fact.filter(F.col("stock_id").isNotNull())
                     .join(stocks.select("stock_id"), "stock_id", "left_anti")
                     .select(F.lit("stock").alias("relation"), "date_id", "stock_id"))
    orphans_date = (fact.filter(F.col("date_id").isNotNull())
                    .join(F.broadcast(calendar.select("date_id")), "date_id", "left_anti")
                    .select(F.lit("date").alias("relation"), "date_id", "stock_id"))
    return orphans_stock.unionByName(orphans_date)


def check_positive(df: DataFrame, column: str,
                   id_columns: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """Rows whose value is <= 0; NULL passes."""
    return df.filter(F.col(column) <= 0).select(*id_columns, column)


def check_no_future_dates(fact: DataFrame, today: dt.date) -> DataFrame:
    """Fact dates after ``today``, with row counts."""
    today_id = today.year * 10000 + today.month * 100 + today.day
    return (fact.filter(F.col("date_id") > today_id)
            .groupBy("date_id").agg(F.count(F.lit(1)).alias("row_count")))


def check_positive_prices(fact: DataFrame) -> DataFrame:
    """Fact rows whose close is NULL or not positive."""
    close = F.col("close_price")
    return fact.filter(close.isNull() | (close <= 0)).select("date_id", "stock_id", "close_price")


def check_valid_returns(fact: DataFrame, bound: float = 1.0) -> DataFrame:
    """Fact rows whose daily return lies strictly outside +-bound."""
    r = F.col("daily_return")
    return fact.filter(r.isNotNull() & (F.abs(r) > bound)).select("date_id", "stock_id",
                                                                   "daily_return")


# ---------------------------------------------------------------- gates and reports


def _loaded_within(df: DataFrame, now: dt.datetime, hours: int) -> DataFrame:
    ts = F.lit(now)
    return df.filter((F.col("loaded_at") > ts - F.expr(f"INTERVAL {hours} HOURS"))
                     & (F.col("loaded_at") <= ts))


def fresh_load_gate(raw_prices: DataFrame, raw_indicators: DataFrame, now: dt.datetime,
                    hours: int = 24) -> DataFrame:
    """Verdict over the rows loaded in the last ``hours``: FAIL, WARN or PASS.

    Fails on no price rows or any non-positive close, warns on NULL closes;
    indicator counts are reported and never fail.
    """
    prices = _loaded_within(raw_prices, now, hours).agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count_if(F.col("close_price") <= 0).alias("bad_close"),
        F.count_if(F.col("close_price").isNull()).alias("null_close"))
    indicators = _loaded_within(raw_indicators, now, hours).agg(
        F.count(F.lit(1)).alias("indicator_rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    joined = (prices.withColumn("_k", F.lit(1))
              .join(indicators.withColumn("_k", F.lit(1)), "_k").drop("_k"))
    status = (F.when((F.col("price_rows") == 0) | (F.col("bad_close") > 0), F.lit("FAIL"))
              .when(F.col("null_close") > 0, F.lit("WARN")).otherwise(F.lit("PASS")))
    return joined.select("price_rows", "bad_close", "null_close", "indicator_rows", "null_values",
                         status.alias("status"))


BACKFILL_THRESHOLDS = {"price_rows": 50_000, "indicator_rows": 20_000, "tickers": 15,
                       "indicators": 5}


def backfill_gate(raw_prices: DataFrame, raw_indicators: DataFrame,
                  thresholds: dict[str, int] | None = None) -> DataFrame:
    """Minimum row, ticker and series counts of a historical load, one row per check."""
    th = {**BACKFILL_THRESHOLDS, **(thresholds or {})}
    p = raw_prices.agg(F.count(F.lit(1)).alias("price_rows"),
                       F.countDistinct("ticker").alias("tickers"))
    i = raw_indicators.agg(F.count(F.lit(1)).alias("indicator_rows"),
                           F.countDistinct("indicator_code").alias("indicators"))
    both = p.withColumn("_k", F.lit(1)).join(i.withColumn("_k", F.lit(1)), "_k")
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"),
                              F.col(name).cast("bigint").alias("value"),
                              F.lit(th[name]).cast("bigint").alias("threshold"))
                     for name in ("price_rows", "indicator_rows", "tickers", "indicators")])
    return (both.select(F.inline(rows))
            .withColumn("passed", F.col("value") >= F.col("threshold")))


def require_gate(verdict: DataFrame, gate: str) -> DataFrame:
    """Collect a (tiny) verdict table and raise when it fails; returns the verdict rows as a DataFrame."""
    rows = verdict.collect()
    if "status" in verdict.columns:
        failed = any(r["status"] == "FAIL" for r in rows)
    else:
        failed = any(not r["passed"] for r in rows)
    if failed:
        raise GateFailed(f"{gate} failed: {[r.asDict() for r in rows]}")
    return verdict.sparkSession.createDataFrame(rows, verdict.schema)


def layer_quality_report(raw_prices: DataFrame | None, raw_indicators: DataFrame | None,
                         fact: DataFrame | None, spark=None) -> DataFrame:
    """Counts and PASS, FAIL or NOT FOUND per table; a missing table does not fail."""
    parts: list[DataFrame] = []

    def verdict(failures: Column) -> Column:
        return F.when(failures > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))

    if raw_prices is not None:
        close = F.col("close_price")
        failures = (F.count_if(close.isNull()) + F.count_if(close <= 0)
                    + F.count_if(F.col("high_price") < F.col("low_price")))
        parts.append(raw_prices.agg(F.count(F.lit(1)).alias("total_rows"),
                                    failures.alias("failures"))
                     .select(F.lit("raw_stocks").alias("table_name"), "total_rows", "failures",
                             F.lit(None).cast("bigint").alias("extreme_returns"),
                             verdict(F.col("failures")).alias("status")))
    if raw_indicators is not None:
        parts.append(raw_indicators.agg(F.count(F.lit(1)).alias("total_rows"),
                                        F.count_if(F.col("value").isNull()).alias("failures"))
                     .select(F.lit("raw_indicators").alias("table_name"), "total_rows", "failures",
                             F.lit(None).cast("bigint").alias("extreme_returns"),
                             verdict(F.col("failures")).alias("status")))
    if fact is not None:
        close = F.col("close_price")
        r = F.col("daily_return")
        parts.append(fact.agg(F.count(F.lit(1)).alias("total_rows"),
                              (F.count_if(close.isNull()) + F.count_if(close <= 0)).alias("failures"),
                              F.count_if((r > 1) | (r < -1)).alias("extreme_returns"))
                     .select(F.lit("fact").alias("table_name"), "total_rows", "failures",
                             "extreme_returns", verdict(F.col("failures")).alias("status")))
    present = {"raw_stocks": raw_prices, "raw_indicators": raw_indicators, "fact": fact}
    session = spark or next(df.sparkSession for df in present.values() if df is not None)
    missing = [name for name, df in present.items() if df is None]
    if missing:
        parts.append(session.createDataFrame(
            [(name, None, None, None, "NOT FOUND") for name in missing],
            "table_name string, total_rows bigint, failures bigint, extreme_returns bigint, "
            "status string"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count (repeated rows included) and column list of each table, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_partitions(fact: DataFrame) -> DataFrame:
    """Per ``year`` partition of the fact: rows, stocks, first and last date, and rows of another year."""
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("stock_id").alias("tickers"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        F.count_if(F.year(day) != F.col("year")).alias("misplaced_rows"))


def fact_partition_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Where an append landed: :func:`fact_partitions` after it, with the rows each partition held before."""
    return (after.join(before.select("year", F.col("row_count").alias("rows_before")), "year", "left")
            .withColumn("rows_before", F.coalesce("rows_before", F.lit(0)))
            .select("year", "rows_before", (F.col("row_count") - F.col("rows_before")).alias("rows_appended"),
                    "row_count", "tickers", "first_date", "last_date", "misplaced_rows"))


def coverage_by_year(m: DataFrame) -> DataFrame:
    """Rows, distinct stocks and date span per calendar year of the analysis base."""
    return m.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("ticker").alias("stocks"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def coverage_by_ticker(prices: DataFrame) -> DataFrame:
    """First and last date, years of data and rows per ticker."""
    return (prices.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"))
        .select("ticker", "first_date", "last_date",
                (F.datediff("last_date", "first_date") / F.lit(365.25)).alias("years_of_data"),
                "row_count"))


# ---------------------------------------------------------------- landing diagnostics


def non_trading_bars(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Staged bars dated on weekends, holidays or outside the calendar."""
    cal = F.broadcast(calendar.select("date", "is_weekend", "is_trading_day",
                                      F.col("holiday_name").alias("_holiday")))
    joined = prices.select("ticker", "date").join(cal, "date", "left")
    reason = (F.when(F.col("is_trading_day").isNull(), F.lit("outside_calendar"))
              .when(F.col("is_weekend"), F.lit("weekend"))
              .otherwise(F.lit("holiday")))
    return (joined.filter(F.col("is_trading_day").isNull() | ~F.col("is_trading_day"))
            .withColumn("reason", reason)
            .select("ticker", "date", "reason",
                    F.when(F.col("reason") == "holiday", F.col("_holiday")).alias("holiday_name")))


def duplicate_responses(bar_landings: DataFrame) -> DataFrame:
    """Vendor responses with at least one line landed more than once."""
    per_line = bar_landings.groupBy("fetch_id", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("symbol").alias("_symbol"))
    return (per_line.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_copies").alias("landed_rows"),
        F.max(normalize_ticker("_symbol")).alias("ticker"))
        .filter(F.col("landed_rows") > F.col("lines"))
        .select("fetch_id", "ticker", "lines", "landed_rows",
                (F.col("landed_rows") - F.col("lines")).alias("extra_rows")))


def symbol_spellings(bar_landings: DataFrame) -> DataFrame:
    """Canonical tickers that arrive under more than one raw symbol spelling."""
    per_symbol = bar_landings.groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_symbol.withColumn("ticker", normalize_ticker("symbol"))
            .groupBy("ticker").agg(F.count(F.lit(1)).alias("spellings"),
                                   F.sum("_rows").alias("rows"))
            .filter(F.col("spellings") > 1))


def price_restatements(bar_landings: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Accepted landed bars whose rounded close or adjusted close differ from the stored bar.

    The landed lines are reduced to distinct (ticker, date, fetch, prices)
    before the join, so copies of a hot ticker's lines collapse map-side.
    """
    landed = (accepted_price_lines(price_lines(bar_landings))
              .select("ticker", "date", "fetch_id", F.col("close_price").alias("new_close"),
                      F.col("adj_close").alias("new_adj_close"))
              .dropDuplicates())
    stored = raw_prices.select("ticker", "date", F.col("close_price").alias("stored_close"),
                               F.col("adj_close").alias("stored_adj_close"))
    return (landed.join(stored, ["ticker", "date"], "inner")
            .filter(~F.col("new_close").eqNullSafe(F.col("stored_close"))
                    | ~F.col("new_adj_close").eqNullSafe(F.col("stored_adj_close")))
            .select("ticker", "date", "fetch_id", "stored_close", "new_close",
                    "stored_adj_close", "new_adj_close"))


def indicator_revisions(records: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Parsed landed values that differ from the value stored for the same code and date."""
    landed = (records.select(F.col("series_code").alias("indicator_code"), "date", "fetch_id",
                             "fetched_at", F.col("value").alias("new_value"))
              .dropDuplicates(["indicator_code", "date", "fetch_id", "new_value"]))
    stored = raw_indicators.select("indicator_code", "date", F.col("value").alias("stored_value"))
    return (landed.join(stored, ["indicator_code", "date"], "inner")
            .filter(F.col("new_value") != F.col("stored_value"))
            .select("indicator_code", "date", "fetch_id", "fetched_at", "stored_value",
                    "new_value"))


# ---------------------------------------------------------------- declared data tests

# Columns each layer declares NOT NULL, by table.
NOT_NULL_TESTS = {
    "raw_stocks": ("ticker", "date", "close_price"),
    "raw_indicators": ("indicator_code", "date"),
    "stg_stocks": ("ticker", "date", "close_price"),
    "stg_indicators": ("indicator_code", "indicator_name", "date", "value"),
    "int_stock_returns": ("ticker", "date"),
    "int_stock_volatility": ("ticker", "date"),
    "int_market_indicators": ("date",),
    "dim_date": ("date_id", "date"),
    "dim_stock": ("stock_id", "ticker"),
    "dim_indicator": ("indicator_id", "indicator_code"),
    "fact_daily_market": ("date_id", "stock_id", "close_price"),
}
# Columns each layer declares UNIQUE, by table.
UNIQUE_TESTS = {
    "int_market_indicators": ("date",),
    "dim_date": ("date_id", "date"),
    "dim_stock": ("stock_id", "ticker"),
    "dim_indicator": ("indicator_id", "indicator_code"),
}
# Indicator codes the staging layer accepts.
ACCEPTED_INDICATOR_CODES = ("432", "433", "1", "12", "4389", "24363", "24369", "189", "4380",
                            "7832")


def quality_suite(tables: dict[str, DataFrame], today: dt.date,
                  return_bound: float = 1.0) -> DataFrame:
    """Run every declared data test and report a failure count for each.

    ``tables`` maps the layer table names above to DataFrames; tests of a
    missing table are skipped.  Each table is scanned once: one aggregate
    holds its not-null counts, its uniqueness counts (rows beyond the first
    per value, ``count - count(DISTINCT)``), the accepted-values count and the
    fact's singular tests; the two relationship tests are anti-joins.
    Columns: test_name, table_name, failures, status.
    """
    today_id = today.year * 10000 + today.month * 100 + today.day
    parts: list[DataFrame] = []
    for table in dict.fromkeys([*NOT_NULL_TESTS, *UNIQUE_TESTS]):
        df = tables.get(table)
        if df is None:
            continue
        tests: list[tuple[str, Column]] = []
        tests += [(f"not_null_{table}_{c}", F.count_if(F.col(c).isNull()))
                  for c in NOT_NULL_TESTS.get(table, ())]
        tests += [(f"unique_{table}_{c}", F.count(c) - F.countDistinct(c))
                  for c in UNIQUE_TESTS.get(table, ())]
        if table == "stg_indicators":
            code = F.col("indicator_code")
            tests.append(("accepted_values_stg_indicators_indicator_code",
                          F.count_if(code.isNotNull()
                                     & ~code.isin(list(ACCEPTED_INDICATOR_CODES)))))
        if table == "fact_daily_market":
            close, ret = F.col("close_price"), F.col("daily_return")
            tests += [
                ("assert_no_future_dates", F.count_if(F.col("date_id") > today_id)),
                ("assert_positive_prices", F.count_if(close.isNull() | (close <= 0))),
                ("assert_valid_returns", F.count_if(ret.isNotNull()
                                                    & (F.abs(ret) > return_bound))),
            ]
        counts = df.agg(*[agg.alias(f"t{i}") for i, (_, agg) in enumerate(tests)])
        rows = F.array(*[F.struct(F.lit(name).alias("test_name"), F.lit(table).alias("table_name"),
                                  F.col(f"t{i}").cast("bigint").alias("failures"))
                         for i, (name, _) in enumerate(tests)])
        parts.append(counts.select(F.inline(rows)))
    fact = tables.get("fact_daily_market")
    stocks, calendar = tables.get("dim_stock"), tables.get("dim_date")
    if fact is not None and stocks is not None and calendar is not None:
        orphans = check_relationships(fact, stocks, calendar).groupBy("relation").count()
        rel = {"date": "date_id", "stock": "stock_id"}
        expected = fact.sparkSession.createDataFrame(
            [(r, f"relationships_fact_daily_market_{c}") for r, c in rel.items()],
            "relation string, test_name string")
        parts.append(F.broadcast(expected).join(orphans, "relation", "left").select(
            "test_name", F.lit("fact_daily_market").alias("table_name"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") > 0, F.lit("FAIL"))
                          .otherwise(F.lit("PASS")))


# ---------------------------------------------------------------- missing series


def _stored_series(feed: str, stored: DataFrame, series: str) -> DataFrame:
    return stored.select(F.lit(feed).alias("feed"), F.col(series).alias("series"), "date")


def feed_series(raw_prices: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """``feed, series, date`` of every stored row that is expected daily: all tickers, and the daily macro series."""
    return _stored_series("prices", raw_prices, "ticker").unionByName(
        _stored_series("indicators", raw_indicators.filter("frequency = 'daily'"), "indicator_code"))


def missing_data_alerts(stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per feed and trading day: series expected, series missing, and an alert where over half are missing.

    A series is expected from its first to its last stored date.  The expected number is a running sum
    of starts less ends, so no day is compared with every series.
    """
    spans = stored.groupBy("feed", "series").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    changes = spans.select("feed", F.explode(F.array(
        F.struct(F.col("_first").alias("date"), F.lit(1).alias("_change")),
        F.struct(F.date_add("_last", 1).alias("date"), F.lit(-1).alias("_change")))).alias("_at")) \
        .groupBy("feed", "_at.date").agg(F.sum("_at._change").alias("_change"))
    bounds = spans.groupBy("feed").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    days = bounds.withColumn("date", F.explode(F.sequence("_first", "_last"))).select("feed", "date")
    present = stored.groupBy("feed", "date").agg(F.count(F.lit(1)).alias("_present"))
    so_far = Window.partitionBy("feed").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (days.join(changes, ["feed", "date"], "left").join(present, ["feed", "date"], "left")
               .select("feed", "date", F.sum(F.coalesce("_change", F.lit(0))).over(so_far).alias("expected"),
                       F.coalesce("_present", F.lit(0)).alias("_present"))
               .withColumn("missing", F.col("expected") - F.col("_present")))
    return counted.join(F.broadcast(calendar.filter("is_trading_day").select("date")), "date").select(
        "feed", "date", "expected", "missing", (F.try_divide("missing", "expected") * 100.0).alias("missing_pct"),
        (F.col("missing") * 2 > F.col("expected")).alias("alert"))


def missing_series(stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """``feed, date, series``: the series missing on each day with an alert."""
    spans = stored.groupBy("feed", "series").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    alarmed = F.broadcast(alerts.filter("alert").groupBy("feed").agg(F.collect_list("date").alias("_days")))
    expected = spans.join(alarmed, "feed").select("feed", "series", F.explode(
        F.filter("_days", lambda d: d.between(F.col("_first"), F.col("_last")))).alias("date"))
    return expected.join(stored, ["feed", "series", "date"], "left_anti").select("feed", "date", "series")
