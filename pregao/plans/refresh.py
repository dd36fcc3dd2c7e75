"""Warehouse builds: full refresh, incremental fact and the daily run.

Each layer is written and read back before the next one is planned.  The
written table cuts the lineage (a lost executor re-reads Parquet instead of
recomputing the landing deduplication) and gives the next plan real file
statistics, so Spark's size checks decide which dimension joins broadcast.

Layout of a warehouse folder::

    raw/stocks, raw/indicators              first arrivals, partitioned by year
    quarantine/stocks                       lines rejected by raw constraints
    seeds/stock_metadata, seeds/indicator_metadata
    staging/stg_stocks, staging/stg_indicators
    features/price_features                 all price features in one frame
    features/int_stock_returns, features/int_stock_volatility,
    features/int_market_indicators
    features/recent_prices                  staged prices that coming features need, kept by daily runs
    marts/dim_date, marts/dim_stock, marts/dim_indicator
    marts/fact_daily_market                 partitioned by year
    quality/backfill_gate, quality/quality_suite, quality/runs
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregao.operators import features as feat
from pregao.operators import ingest, marts, quality, staging
from pregao.sources.landings import Landings
from pregao.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Rows of history a new bar needs: the longest lag, or the longest window of returns and the row before it.
HISTORY_ROWS = max(*feat.RETURN_LAGS.values(), *(n + 1 for n in feat.VOLATILITY_WINDOWS.values()),
                   *(n + 1 for n in feat.MEAN_RETURN_WINDOWS.values()))
EMPTY_FACT_HIGH_WATER = dt.date(1900, 1, 1)
# The staged prices that the features of coming dates depend on.
RECENT_PRICES = ("features", "recent_prices")


@dataclass
class RefreshResult:
    warehouse: Warehouse
    prices_inserted: int
    indicators_inserted: int

    def fact(self) -> DataFrame:
        return self.warehouse.read("marts", "fact_daily_market")

    def market_view(self) -> DataFrame:
        return market_view_of(self.warehouse)


def market_view_of(wh: Warehouse) -> DataFrame:
    """The analysis base over a built warehouse: fact joined to stock and date dimensions."""
    return marts.market_view(wh.read("marts", "fact_daily_market", keep_partition=True),
                             wh.read("marts", "dim_stock"), wh.read("marts", "dim_date"))


def _handle_gate(verdict: DataFrame, gate: str, on_failure: str) -> None:
    if on_failure == "raise":
        quality.require_gate(verdict, gate)
        return
    rows = verdict.collect()
    failed = [d for d in (r.asDict() for r in rows)
              if d.get("status") == "FAIL" or d.get("passed") is False]
    if failed:
        log.warning("%s failed, continuing as requested: %s", gate, failed)


def concurrently(*steps):
    """Run independent table builds as concurrent Spark jobs; results in order.

    Each step is a separate job over its own inputs, so running them side by
    side keeps the executors busy while small stages of one table finish.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


FEEDS = ("prices", "indicators")
#: Tickers that one task may rank on a date.
RANKED_TOGETHER = 1_000_000
#: Calendar days that every daily response covers again, so the next run makes up for one that stopped.
LOOKBACK_DAYS = 5


def load_prices(wh: Warehouse, bars: DataFrame, mode: str = "overwrite") -> int:
    """Full raw load of the price feed with its quarantine; returns rows written."""
    return concurrently(
        lambda: wh.write_counted(ingest.land_price_bars(bars), wh.path("raw", "stocks"), mode, "date"),
        lambda: wh.write_counted(ingest.quarantined_price_lines(bars), wh.path("quarantine", "stocks"), mode))[0]


def load_indicators(wh: Warehouse, payloads: DataFrame, series_catalog: DataFrame, fx_bars: DataFrame,
                    start: dt.date | None = None, end: dt.date | None = None, mode: str = "overwrite") -> int:
    """Full raw load of the macro feed between two dates, with the FX fallback; returns rows written."""
    inside = F.lit(True)
    if start is not None:
        inside &= F.col("date") >= F.lit(start)
    if end is not None:
        inside &= F.col("date") <= F.lit(end)
    rows = ingest.land_indicator_payloads(payloads, series_catalog).filter(inside)
    n = wh.write_counted(rows, wh.path("raw", "indicators"), mode, "date")
    fx = ingest.fx_fallback(wh.read("raw", "indicators"), fx_bars).filter(inside)
    return n + wh.insert_if_absent(fx, "raw", "indicators", ingest.RAW_INDICATOR_KEY, partition_year_of="date")


def load_raw(wh: Warehouse, landings: Landings, mode: str = "overwrite",
             feeds: tuple[str, ...] = FEEDS) -> tuple[int, int]:
    """Full raw load of the named feeds; returns rows written of prices and of indicators."""
    loads = {"prices": lambda: load_prices(wh, landings.bar_landings, mode),
             "indicators": lambda: load_indicators(wh, landings.series_payloads, landings.series_catalog,
                                                   landings.fx_bars, mode=mode)}
    unknown = set(feeds) - set(loads)
    if unknown or not feeds:
        raise ValueError(f"feeds must be among {FEEDS}, got {feeds}")
    written = dict(zip(feeds, concurrently(*(loads[f] for f in feeds))))
    return written.get("prices", 0), written.get("indicators", 0)


def load_seeds(wh: Warehouse, landings: Landings) -> tuple[int, int]:
    """Insert absent keys of both seeds; returns rows inserted."""
    return tuple(concurrently(
        lambda: wh.insert_if_absent(ingest.stock_metadata(landings.listings), "seeds",
                                    "stock_metadata", ["ticker"]),
        lambda: wh.insert_if_absent(ingest.indicator_metadata(landings.series_catalog), "seeds",
                                    "indicator_metadata", ["indicator_code"])))


def many_tickers(prices: DataFrame) -> bool:
    """Whether a date may have more tickers than one task should rank."""
    return (prices.agg(F.approx_count_distinct("ticker")).first()[0] or 0) > RANKED_TOGETHER


@contextmanager
def ranked_features(wh: Warehouse, features: DataFrame, stocks: DataFrame) -> Iterator[DataFrame]:
    """Bar features of some of the ``stocks`` with their volatility percentile, written for the duration of a block."""
    if many_tickers(stocks):
        with (wh.set_aside(features, "bar-features") as features,
              wh.set_aside(feat.spread_volatility_percentile(features), "ranked-features") as ranked):
            yield ranked
    else:
        with wh.set_aside(feat.volatility_percentile(features), "ranked-features") as ranked:
            yield ranked


def write_price_features(wh: Warehouse, prices: DataFrame) -> DataFrame:
    """The table of all price features."""
    if not many_tickers(prices):
        return wh.write(feat.price_features(prices), "features", "price_features", partition_year_of="date")
    with ranked_features(wh, feat.bar_features(prices), prices) as features:
        return wh.write(features, "features", "price_features", partition_year_of="date")


def build_models(wh: Warehouse, landings: Landings, as_of: dt.date,
                 start_date: dt.date = staging.DEFAULT_START,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Staging, features, dimensions and the fact from the raw tables (overwrite).

    Three waves of independent writes: staging and calendar; features, macro
    table and dimensions; then the published feature tables and the fact.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    forget_recent_prices(wh)
    stg, stg_ind, cal = concurrently(
        lambda: wh.write(staging.clean_prices(wh.read("raw", "stocks"), as_of, start_date),
                         "staging", "stg_stocks", partition_year_of="date"),
        lambda: wh.write(staging.clean_indicators(wh.read("raw", "indicators"), as_of,
                                                  start_date), "staging", "stg_indicators"),
        lambda: wh.write(marts.dim_date(landings.holidays), "marts", "dim_date"))
    pf, macro, stocks, _ = concurrently(
        lambda: write_price_features(wh, stg),
        lambda: wh.write(feat.market_indicators(stg_ind), "features", "int_market_indicators"),
        lambda: wh.write(marts.dim_stock(stg, landings.prefix_rules,
                                         wh.read("seeds", "stock_metadata"), run_ts),
                         "marts", "dim_stock"),
        lambda: wh.write(marts.dim_indicator(stg_ind, landings.series_catalog, run_ts), "marts",
                         "dim_indicator"))
    _, _, fact = concurrently(
        lambda: wh.write(feat.stock_returns(pf), "features", "int_stock_returns",
                         partition_year_of="date"),
        lambda: wh.write(feat.stock_volatility(pf), "features", "int_stock_volatility",
                         partition_year_of="date"),
        lambda: wh.write(marts.daily_market_fact(pf, macro, cal, stocks, run_ts), "marts",
                         "fact_daily_market", partition_year_of="date_id"))
    return fact


# Where each table of the warehouse's layers is kept, by the name that tests and SQL use.
LAYER_TABLES = {
    "raw_stocks": ("raw", "stocks"), "raw_indicators": ("raw", "indicators"),
    "stg_stocks": ("staging", "stg_stocks"), "stg_indicators": ("staging", "stg_indicators"),
    "int_stock_returns": ("features", "int_stock_returns"),
    "int_stock_volatility": ("features", "int_stock_volatility"),
    "int_market_indicators": ("features", "int_market_indicators"),
    "dim_date": ("marts", "dim_date"), "dim_stock": ("marts", "dim_stock"),
    "dim_indicator": ("marts", "dim_indicator"),
    "fact_daily_market": ("marts", "fact_daily_market"),
}


def suite_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {k: wh.read(*v) for k, v in LAYER_TABLES.items() if wh.exists(*v)}


def run_quality_suite(wh: Warehouse, today: dt.date) -> DataFrame:
    """Run the declared data tests over every layer and store the results."""
    results = quality.quality_suite(suite_tables(wh), today)
    return wh.write(results, "quality", "quality_suite")


def full_refresh(spark: SparkSession, landing_root: str, warehouse_root: str, as_of: dt.date,
                 start_date: dt.date = staging.DEFAULT_START, run_ts: dt.datetime | None = None,
                 on_gate_failure: str = "raise", feeds: tuple[str, ...] = FEEDS,
                 source: type[Landings] = Landings) -> RefreshResult:
    """Rebuild the whole warehouse from all landings, overwriting every table.

    ``feeds`` limits the raw load to one feed; the other keeps the raw table it has.  ``source`` says how the
    folder is read: as parsed tables, or as text responses (:class:`pregao.sources.responses.TextLandings`).

    Raw loads, seeds, the backfill gate, staging, features, dimensions, the
    fact partitioned by year, and the quality suite.  ``on_gate_failure`` is
    ``"raise"`` (stop the run) or ``"warn"`` (log, keep the verdict, go on).
    """
    wh = Warehouse(spark, warehouse_root)
    landings = source(spark, landing_root)
    (n_prices, n_ind), _ = concurrently(lambda: load_raw(wh, landings, feeds=feeds),
                                        lambda: load_seeds(wh, landings))
    gate = wh.write(quality.backfill_gate(wh.read("raw", "stocks"), wh.read("raw", "indicators")),
                    "quality", "backfill_gate")
    _handle_gate(gate, "backfill gate", on_gate_failure)
    build_models(wh, landings, as_of, start_date, run_ts)
    run_quality_suite(wh, as_of)
    return RefreshResult(wh, n_prices, n_ind)


# ---------------------------------------------------------------- incremental


def fact_high_water(fact: DataFrame) -> dt.date:
    """The fact's global maximum date (1900-01-01 when empty): one tiny aggregate."""
    top = fact.agg(F.max("date_id")).first()[0]
    if top is None:
        return EMPTY_FACT_HIGH_WATER
    return _date_of(top)


def high_water(wh: Warehouse) -> dt.date | None:
    """The stored fact's last date, from the bounds its writes noted; None where the fact is empty."""
    noted = wh.bounds("marts", "fact_daily_market")
    mark = _date_of(noted[1]) if noted else fact_high_water(wh.read("marts", "fact_daily_market"))
    return None if mark == EMPTY_FACT_HIGH_WATER else mark


def _date_of(date_id: int) -> dt.date:
    return dt.date(date_id // 10000, date_id // 100 % 100, date_id % 100)


def feature_history(stg: DataFrame, high_water: dt.date) -> DataFrame:
    """The staged rows the features of bars after ``high_water`` depend on.

    Per ticker: the last ``HISTORY_ROWS`` rows on or before the mark (the
    longest lag and every rolling window), every row of the mark's year (the
    year-to-date base) and every row after the mark.  Only keys are shuffled, to find
    each ticker's oldest row to keep; one short row per ticker is then broadcast.
    """
    hw = F.lit(high_water)
    recent_w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    oldest = (stg.filter(F.col("date") <= hw).select("ticker", "date")
              .withColumn("_rn", F.row_number().over(recent_w)).filter(F.col("_rn") <= HISTORY_ROWS)
              .groupBy("ticker").agg(F.min("date").alias("_oldest")))
    return (stg.join(F.broadcast(oldest), "ticker", "left")
            .filter((F.col("date") >= F.trunc(hw, "year")) | (F.col("date") >= F.col("_oldest")))
            .select(*stg.columns))


@contextmanager
def unstaged_prices(wh: Warehouse, as_of: dt.date, start_date: dt.date = staging.DEFAULT_START,
                    since: dt.date | None = None) -> Iterator[DataFrame]:
    """The cleaned raw rows, dated ``since`` or later, whose key staging lacks.

    Which run loaded a row does not matter, so late bars arrive and a run that stopped
    after its raw load is made up for.  Only the key columns are compared, in the years from ``since`` on,
    and written before whole rows are read, so that few missing keys are joined without a shuffle.
    The rows last as long as the block.
    """
    def recent(layer: str, name: str) -> DataFrame:
        rows = wh.read(layer, name, keep_partition=True)
        if since is not None and "year" in rows.columns:
            rows = rows.filter((F.col("year") >= since.year) & (F.col("date") >= F.lit(since)))
        return rows.drop("year")

    key = ingest.RAW_PRICE_KEY
    raw = recent("raw", "stocks")
    missing = raw.select(*key).join(recent("staging", "stg_stocks").select(*key), key, "left_anti")
    with (wh.set_aside(missing, "missing-keys") as missing,
          wh.set_aside(staging.clean_prices(raw.join(missing, key, "left_semi"), as_of, start_date), "new-prices") as new):
        yield new


def recent_prices(wh: Warehouse, mark: dt.date, as_of: dt.date) -> DataFrame:
    """The table of recent prices, which holds what :func:`feature_history` gives for the staged prices, or more.

    Runs add their new bars to it, and the first run after the fact's month has ended drops what is no longer
    needed.  Without such a table (after a rebuild or a repair) the staged history is read once.
    """
    if wh.exists(*RECENT_PRICES) and (kept := wh.read(*RECENT_PRICES)).take(1):
        if (mark.year, mark.month) == (as_of.year, as_of.month):
            return kept
        with wh.set_aside(feature_history(kept, mark), "recent-prices") as kept:
            return wh.write(kept, *RECENT_PRICES)
    return wh.write(feature_history(wh.read("staging", "stg_stocks"), mark), *RECENT_PRICES)


def forget_recent_prices(wh: Warehouse) -> None:
    """Empty the table of recent prices, so that the next run reads the staged history again."""
    if wh.exists(*RECENT_PRICES):
        wh.truncate(*RECENT_PRICES)


def fact_incremental(wh: Warehouse, landings: Landings, as_of: dt.date,
                     start_date: dt.date = staging.DEFAULT_START,
                     run_ts: dt.datetime | None = None, since: dt.date | None = None) -> DataFrame:
    """Extend the fact past its high-water mark (see :func:`extend_fact`); returns the appended rows."""
    return extend_fact(wh, landings, as_of, start_date, run_ts, since)[1]


def extend_dim_stock(wh: Warehouse, landings: Landings, new: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rebuild the stock dimension with the tickers of ``new`` prices; known tickers keep their id."""
    known = wh.read("marts", "dim_stock")
    dates = known.select("ticker", F.col("first_traded_date").alias("date")).unionByName(new.select("ticker", "date"))
    stocks = marts.dim_stock(None, landings.prefix_rules, wh.read("seeds", "stock_metadata"), run_ts,
                             ids=known.select("ticker", "stock_id"), tickers=marts.traded_tickers(dates))
    with wh.set_aside(stocks, "dim_stock") as stocks:
        return wh.write(stocks, "marts", "dim_stock")


def extend_fact(wh: Warehouse, landings: Landings, as_of: dt.date,
                start_date: dt.date = staging.DEFAULT_START,
                run_ts: dt.datetime | None = None, since: dt.date | None = None) -> tuple[int, DataFrame]:
    """Extend the fact with dates after its global high-water mark.

    Returns the number of rows appended and the appended rows.  ``since`` is the earliest date of the bars
    that came since the last run, where that is known.

    Rows dated on or before the mark are never added, even if new.  Known
    tickers keep their ``stock_id``; new ones are numbered after the earlier
    maximum.  Nothing is rewritten in proportion to history:

    * staging receives only the cleaned raw rows whose key it lacks, and only years from ``since`` on are compared;
    * the feature windows read the table of recent prices, to which each run adds its bars, and no older staging;
    * the stock dimension keeps earlier ids and gains the tickers of new rows;
    * the feature tables receive the new dates' rows;
    * the macro table, bounded by calendar days, is rebuilt.

    Every step can be repeated: a run that stopped half-way is completed when it runs again.  New rows reach
    staging last, so until then they count as new.  The stock dimension is written before the fact, so no fact
    row has an id without a stock.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    hw = high_water(wh) or EMPTY_FACT_HIGH_WATER
    with unstaged_prices(wh, as_of, start_date, since) as new:
        stocks = extend_dim_stock(wh, landings, new, run_ts)
        recent_prices(wh, hw, as_of)
        wh.insert_if_absent(new, *RECENT_PRICES, ingest.RAW_PRICE_KEY)
        wh.insert_if_absent(new, "staging", "stg_stocks", ingest.RAW_PRICE_KEY, partition_year_of="date")
    stg_ind = wh.write(staging.clean_indicators(wh.read("raw", "indicators"), as_of, start_date),
                       "staging", "stg_indicators")
    macro = wh.write(feat.market_indicators(stg_ind), "features", "int_market_indicators")
    cal = wh.read("marts", "dim_date")
    recent = wh.read(*RECENT_PRICES)
    traded = recent.filter(F.col("date") > F.lit(hw)).select("ticker").distinct()
    with ranked_features(wh, feat.bar_features(recent.join(traded, "ticker", "left_semi"), after=hw), stocks) as new_features:
        concurrently(*(
            lambda name=name, rows=rows: wh.insert_if_absent(rows, "features", name, ingest.RAW_PRICE_KEY,
                                                             partition_year_of="date")
            for name, rows in (("price_features", new_features), ("int_stock_returns", feat.stock_returns(new_features)),
                               ("int_stock_volatility", feat.stock_volatility(new_features)))))
        appended = marts.daily_market_fact(new_features, macro, cal, stocks, run_ts)
        n = wh.write_counted(appended, wh.path("marts", "fact_daily_market"), "append", "date_id")
    wh.write(marts.dim_indicator(stg_ind, landings.series_catalog, run_ts), "marts", "dim_indicator")
    log.info("fact_incremental: high-water %s, %d rows appended", hw, n)
    return n, (wh.read("marts", "fact_daily_market", keep_partition=True)
               .filter((F.col("year") >= hw.year)
                       & (F.col("date_id") > hw.year * 10000 + hw.month * 100 + hw.day))
               .drop("year"))


def changed_rows(new: DataFrame, old: DataFrame, keys: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has otherwise, with ``change``: inserted or updated.

    NULL equals NULL, and doubles within 1e-9 are equal.
    """
    before = old.select(*keys, F.struct(*new.columns).alias("_old"))
    same = F.lit(True)
    for name, kind in new.dtypes:
        if name not in (*keys, *ignored):
            a, b = F.col(name), F.col(f"_old.{name}")
            same &= a.eqNullSafe(b) | (F.coalesce(F.abs(a - b) <= 1e-9, F.lit(False)) if kind == "double" else F.lit(False))
    change = F.when(F.col("_old").isNull(), "inserted").when(~same, "updated")
    return new.join(before, keys, "left").select(*new.columns, change.alias("change")).filter("change IS NOT NULL")


def repair_fact(wh: Warehouse, landings: Landings, as_of: dt.date,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """Correct the fact up to its high-water mark for bars and macro values that arrived late.

    Late bars name the tickers whose features are computed again.  Where these or the macro values differ from
    the stored ones, all tickers of the date are ranked again and its fact rows compared.  Everything else stays
    unread but for the year partitions concerned, and equal rows and stock ids stay as they are.  Returns the
    corrected rows with ``change`` (inserted or updated).

    New rows reach staging last, so a run that stopped is completed by the next; after that one finds nothing to change.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    mark = F.lit(high_water(wh) or EMPTY_FACT_HIGH_WATER)
    key = ingest.RAW_PRICE_KEY
    wh.insert_if_absent(ingest.land_price_bars(landings.bar_landings), "raw", "stocks", key, partition_year_of="date")
    wh.insert_if_absent(ingest.land_indicator_payloads(landings.series_payloads, landings.series_catalog),
                        "raw", "indicators", ingest.RAW_INDICATOR_KEY, partition_year_of="date")
    stg_ind = wh.write(staging.clean_indicators(wh.read("raw", "indicators"), as_of), "staging", "stg_indicators")
    stored = wh.read("features", "price_features")
    own = [c for c in stored.columns if c != "volatility_percentile"]

    with (unstaged_prices(wh, as_of) as new,
          wh.set_aside(feat.market_indicators(stg_ind), "macro") as macro):
        stocks = extend_dim_stock(wh, landings, new, run_ts)
        tickers = new.filter(F.col("date") <= mark).select("ticker").distinct()
        history = wh.read("staging", "stg_stocks").unionByName(new).dropDuplicates(key).filter(F.col("date") <= mark)
        with wh.set_aside(feat.bar_features(history.join(tickers, "ticker", "left_semi")).select(*own), "late-features") as fresh:
            moved = changed_rows(fresh, stored, key).select("date").unionByName(
                changed_rows(macro, wh.read("features", "int_market_indicators"), ["date"]).select("date"))
            # No more dates than the calendar has.
            dates = [r.date for r in moved.filter(F.col("date") <= mark).distinct().collect()]
            on_dates = F.col("date").isin(dates)
            others = wh.read("features", "price_features", keep_partition=True).filter(
                F.col("year").isin(sorted({d.year for d in dates})) & on_dates).join(tickers, "ticker", "left_anti").select(*own)
            with ranked_features(wh, others.unionByName(fresh.filter(on_dates)), stocks) as features:
                right = marts.daily_market_fact(features, macro, wh.read("marts", "dim_date"), stocks, run_ts)
                fact = wh.read("marts", "fact_daily_market", keep_partition=True).filter(F.col("year").isin(sorted({d.year for d in dates})))
                corrected = wh.write(changed_rows(right, fact, ["date_id", "stock_id"], ("created_at",)), "marts", "fact_corrections")
                wh.replace_rows(corrected.drop("change"), "marts", "fact_daily_market", ["date_id", "stock_id"], "date_id")
                for name, rows in (("int_stock_returns", feat.stock_returns(features)),
                                   ("int_stock_volatility", feat.stock_volatility(features)), ("price_features", features)):
                    wh.replace_rows(rows, "features", name, key, "date", whole=dates)
        wh.write(macro, "features", "int_market_indicators")
        forget_recent_prices(wh)
        wh.insert_if_absent(new, "staging", "stg_stocks", key, partition_year_of="date")
    return corrected.join(stocks.select("stock_id", "ticker"), "stock_id").withColumn(
        "date", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))


# ---------------------------------------------------------------- daily run

RUN_LOG = ("run_date date, kind string, price_rows bigint, indicator_rows bigint, lines_quarantined bigint, "
           "gate_status string, fact_rows_appended bigint, suite_failures bigint")


def _log_run(wh: Warehouse, record: dict) -> None:
    wh.write(wh.spark.createDataFrame([record], RUN_LOG), "quality", "runs", mode="append")


def _suite_failures(wh: Warehouse, today: dt.date) -> int:
    return run_quality_suite(wh, today).filter("status = 'FAIL'").count()


def _fetched_on(df: DataFrame, day: dt.date) -> DataFrame:
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return df.filter((F.col("fetched_at") >= F.lit(start))
                     & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1))))


def daily_refresh(wh: Warehouse, landings: Landings, run_day: dt.date,
                  run_ts: dt.datetime | None = None) -> dict:
    """One daily run over the responses received on ``run_day``.

    Lookback load of both feeds (insert-if-absent, first arrival wins), the
    freshness gate at the end of the day, and, unless the gate fails, staging,
    dimension rebuild, incremental fact and the quality suite.  A day can be run again.  Returns the
    run's log record, which is also appended to ``quality/runs``.
    """
    end_of_day = dt.datetime.combine(run_day + dt.timedelta(days=1), dt.time(),
                                     dt.timezone.utc) - dt.timedelta(microseconds=1)
    run_ts = run_ts or end_of_day
    bars = _fetched_on(landings.bar_landings, run_day)
    prices = ingest.land_price_bars(bars)
    n_prices, earliest = wh.insert_batch(prices, "raw", "stocks", ingest.RAW_PRICE_KEY, partition_year_of="date")
    n_held = wh.insert_if_absent(ingest.quarantined_price_lines(bars), "quarantine", "stocks", ["fetch_id", "line_no"])
    payloads = _fetched_on(landings.series_payloads, run_day)
    indicators = ingest.land_indicator_payloads(payloads, landings.series_catalog)
    n_ind = wh.insert_if_absent(indicators, "raw", "indicators", ingest.RAW_INDICATOR_KEY,
                                partition_year_of="date")
    verdict = quality.fresh_load_gate(wh.read("raw", "stocks"), wh.read("raw", "indicators"),
                                      end_of_day).first()
    record = {"run_date": run_day, "kind": "daily", "price_rows": n_prices, "indicator_rows": n_ind,
              "lines_quarantined": n_held, "gate_status": verdict["status"], "fact_rows_appended": 0,
              "suite_failures": None}
    if verdict["status"] != "FAIL":
        since = min(run_day - dt.timedelta(days=LOOKBACK_DAYS), earliest or run_day)
        record["fact_rows_appended"] = extend_fact(wh, landings, run_day, run_ts=run_ts, since=since)[0]
        record["suite_failures"] = _suite_failures(wh, run_day)
    _log_run(wh, record)
    return record


def build_before(spark: SparkSession, landing_root: str, warehouse_root: str, first_day: dt.date,
                 on_gate_failure: str = "raise") -> Warehouse:
    """A warehouse built from the responses received before ``first_day``, logged as a historical run."""
    landings = Landings(spark, landing_root)
    wh = Warehouse(spark, warehouse_root)
    before = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)

    class _Before(Landings):
        @property
        def bar_landings(self):
            return landings.bar_landings.filter(F.col("fetched_at") < F.lit(before))

        @property
        def series_payloads(self):
            return landings.series_payloads.filter(F.col("fetched_at") < F.lit(before))

    prior = _Before(spark, landing_root)
    n_prices, n_ind = load_raw(wh, prior)
    load_seeds(wh, prior)
    gate = wh.write(quality.backfill_gate(wh.read("raw", "stocks"), wh.read("raw", "indicators")),
                    "quality", "backfill_gate")
    _handle_gate(gate, "backfill gate", on_gate_failure)
    last_day = first_day - dt.timedelta(days=1)
    fact = build_models(wh, prior, last_day)
    _log_run(wh, {"run_date": last_day, "kind": "historical", "price_rows": n_prices, "indicator_rows": n_ind,
                  "lines_quarantined": wh.read("quarantine", "stocks").count(),
                  "gate_status": "FAIL" if gate.filter("NOT passed").count() else "PASS",
                  "fact_rows_appended": fact.count(), "suite_failures": _suite_failures(wh, last_day)})
    return wh


def replay_daily_runs(spark: SparkSession, landing_root: str, warehouse_root: str,
                      first_day: dt.date, last_day: dt.date,
                      on_gate_failure: str = "raise") -> DataFrame:
    """Backfill from responses received before ``first_day``, then run each day up to ``last_day``.

    Returns the run log, one row per run day.
    """
    wh = build_before(spark, landing_root, warehouse_root, first_day, on_gate_failure)
    day = first_day
    while day <= last_day:
        daily_refresh(wh, Landings(spark, landing_root), day)
        day += dt.timedelta(days=1)
    return wh.read("quality", "runs")
