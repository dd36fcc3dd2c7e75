"""Studies of risk and return: dividends, a benchmark, rate decisions, and macro values as they were known.

Macro tables, rate changes and market days hold at most one row a calendar day and series, so
they are broadcast.  Price rows move by ticker and date only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pregao.functions.columns import safe_ratio
from pregao.operators import ingest

TRADING_DAYS_PER_YEAR = 252


def _compounded_pct(returns: Column) -> Column:
    """Aggregate: returns compounded, in percent; NULL without any."""
    return (F.product(returns + 1.0) - 1.0) * 100.0


# ---------------------------------------------------------------- dividends


def adjusted_returns(bar_landings: DataFrame, steps: DataFrame) -> DataFrame:
    """``ticker, date, total_return`` for the rows of ``steps`` (``ticker, date, previous_date``) that a response covers.

    A response adjusts all its closes for the dividends known when it was sent, so both closes of a
    return come from one response: the latest that has a usable line for both dates.
    """
    lines = ingest.accepted_price_lines(ingest.price_lines(bar_landings)).filter("adj_close > 0") \
        .select("ticker", "date", "fetch_id", "fetched_at", "line_no", "adj_close")
    # Spread by ticker and date first: the grouping and the join below then need no shuffle of their own.
    sent = (lines.repartition("ticker", "date").groupBy("ticker", "date", "fetch_id")
            .agg(F.min(F.struct("line_no", "adj_close")).alias("_line"), F.max("fetched_at").alias("fetched_at"))
            .join(steps, ["ticker", "date"]))
    # Only dates with a price row are left, so the line before is that of the previous row if the response has it.
    response = Window.partitionBy("ticker", "fetch_id").orderBy("date")
    close = F.col("_line.adj_close").cast("double")
    both = sent.select("ticker", "date", "fetched_at", "fetch_id", "previous_date", F.lag("date").over(response).alias("_before"),
                       (close / F.lag(close).over(response) - 1.0).alias("total_return"))
    return (both.filter("_before = previous_date").groupBy("ticker", "date")
            .agg(F.max_by("total_return", F.struct("fetched_at", "fetch_id")).alias("total_return")))


def total_returns(prices: DataFrame, bar_landings: DataFrame) -> DataFrame:
    """Every staged price with its plain return, its return with dividends reinvested, and the growth of 100.

    Where no response covers both a row and the one before it, the plain return stands in.
    """
    history = Window.partitionBy("ticker").orderBy("date")
    steps = prices.select("ticker", "date", "close_price", F.lag("date").over(history).alias("previous_date"),
                          safe_ratio("close_price", F.lag("close_price").over(history)).alias("_ratio"))
    adjusted = adjusted_returns(bar_landings, steps.select("ticker", "date", "previous_date"))
    rows = steps.join(adjusted, ["ticker", "date"], "left").select(
        "ticker", "date", "close_price", (F.col("_ratio") - 1.0).alias("price_return"),
        F.coalesce("total_return", F.col("_ratio") - 1.0).alias("total_return"))
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("total_return_index", F.product(F.coalesce("total_return", F.lit(0.0)) + 1.0).over(so_far) * 100.0)


# ---------------------------------------------------------------- benchmark


def benchmark_risk(m: DataFrame, benchmark: str, start: dt.date, end: dt.date, min_days: int = 30) -> DataFrame:
    """Beta, tracking error and excess return of every other ticker against ``benchmark``, over the days they share."""
    rows = m.filter(F.col("date").between(F.lit(start), F.lit(end)) & F.col("daily_return").isNotNull())
    index = F.broadcast(rows.filter(F.col("ticker") == benchmark).select("date", F.col("daily_return").alias("_index")))
    own, base = F.col("daily_return"), F.col("_index")
    found = rows.filter(F.col("ticker") != benchmark).join(index, "date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("shared_days"), (F.min(base) < F.max(base)).alias("_varies"),
        F.covar_samp(own, base).alias("_shared"), F.var_samp(base).alias("_spread"),
        (F.stddev_samp(own - base) * F.sqrt(F.lit(float(TRADING_DAYS_PER_YEAR))) * 100.0).alias("tracking_error_pct"),
        (_compounded_pct(own) - _compounded_pct(base)).alias("excess_return_pct"))
    return found.filter((F.col("shared_days") >= min_days) & F.col("_varies")).select(
        "ticker", "shared_days", F.try_divide("_shared", "_spread").alias("beta"), "tracking_error_pct", "excess_return_pct")


# ---------------------------------------------------------------- rate decisions


def rate_changes(macro: DataFrame) -> DataFrame:
    """``change_date, rate_before, rate_after``: dates whose policy rate differs from the last one known before."""
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (macro.select(F.col("date").alias("change_date"), F.last("selic_rate", ignorenulls=True).over(earlier).alias("rate_before"),
                         F.col("selic_rate").alias("rate_after"))
            .filter("rate_before <> rate_after"))


def rate_decision_study(m: DataFrame, macro: DataFrame, days: int = 5) -> DataFrame:
    """How each sector and the market moved in the ``days`` market days before a rate change, and from it on.

    Day 0 is the first market day on or after the change.  Changes without enough market days on either side are left out.
    """
    in_order = Window.orderBy("date")
    market_days = m.groupBy("date").agg(F.avg("daily_return").alias("_market")) \
        .withColumns({"_day": F.row_number().over(in_order), "_days": F.count(F.lit(1)).over(Window.partitionBy())})
    changes = rate_changes(macro)
    placed = (changes.join(market_days, F.col("date") >= F.col("change_date"))
              .groupBy(*changes.columns).agg(F.min("_day").alias("_zero"), F.max("_days").alias("_days"))
              .filter((F.col("_zero") > days) & (F.col("_zero") + days - 1 <= F.col("_days"))))
    spans = placed.select(*changes.columns, F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("_offset"), "_zero") \
        .join(market_days, F.col("_day") == F.col("_zero") + F.col("_offset")).drop("_day", "_days", "_zero")
    # A sector without a return on a day still has its row: each day carries a map of the sectors' means.
    sector_days = m.groupBy("sector", "date").agg(F.avg("daily_return").alias("_sector"))
    means = sector_days.groupBy("date").agg(F.map_from_entries(F.collect_list(F.struct("sector", "_sector"))).alias("_means"))
    sectors = m.select("sector").distinct().agg(F.collect_list("sector").alias("_sectors"))
    rows = spans.join(means, "date").join(F.broadcast(sectors)).withColumn("sector", F.explode("_sectors"))
    before, own = F.col("_offset") < 0, F.try_element_at("_means", F.col("sector"))
    return rows.groupBy("change_date", "sector", "rate_before", "rate_after").agg(
        _compounded_pct(F.when(before, own)).alias("sector_before_pct"),
        _compounded_pct(F.when(~before, own)).alias("sector_after_pct"),
        _compounded_pct(F.when(before, F.col("_market"))).alias("market_before_pct"),
        _compounded_pct(F.when(~before, F.col("_market"))).alias("market_after_pct"),
    ).select("change_date", "sector", "rate_before", "rate_after", "sector_before_pct", "sector_after_pct",
             "market_before_pct", "market_after_pct")


# ---------------------------------------------------------------- macro values without look-ahead


def macro_as_known(series_payloads: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each series' latest observation as it was known at the start (UTC) of every trading day.

    A record counts from the day after it arrived.  Of the records known, the latest observation date
    decides, then the last report of it, so what a day saw is a running maximum over arrivals.
    """
    records = ingest.parse_indicator_records(series_payloads)
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    rank = F.struct(F.col("date").alias("observation_date"), "fetched_at", "fetch_id", "position", "value")
    arrived = records.groupBy("series_code", F.date_add(arrival_day, 1).alias("_from")).agg(F.max(rank).alias("_best"))
    by_series = Window.partitionBy("series_code").orderBy("_from")
    known = arrived.select(
        "series_code", F.greatest("_from", F.lit(start)).alias("_from"),
        F.least(F.date_sub(F.lead("_from").over(by_series), 1), F.lit(end)).alias("_to"),
        F.max("_best").over(by_series.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_best"))
    trading = F.broadcast(calendar.filter("is_trading_day").select("date"))
    return (known.filter("_from <= _to").withColumn("date", F.explode(F.sequence("_from", "_to"))).join(trading, "date")
            .select("date", "series_code", "_best.observation_date", "_best.value", F.col("_best.fetched_at").alias("known_since")))
