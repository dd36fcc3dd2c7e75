"""Published jobs: one function per report or load, each taking ``(spark, landing_root)``.

``landing_root`` is the folder holding the landed tables (``bar_landings``,
``series_payloads``, ``fx_bars``, ``listings``, ``series_catalog``,
``holidays``, ``market_periods``, ``prefix_rules``).  Keyword parameters carry
the defaults of the published reports: the run date, report windows, tickers
and thresholds.

Three kinds of job:

* layer jobs (ingest, staging, features, dimensions) are lazy plans straight
  from the landings;
* load jobs write into a fresh warehouse folder below the cluster's shared
  folder (``spark.checkpoint.dir``) and return the table they wrote;
* analytics and checks read a warehouse built once per Spark application and
  landing folder by :func:`warehouse_for`, the way reports read a warehouse
  that the nightly refresh keeps current.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.operators import analytics as an
from pregao.operators import dashboard as db
from pregao.operators import features as feat
from pregao.operators import ingest, marts, portfolio, quality, staging, studies
from pregao.plans import refresh, text_loads
from pregao.sources.landings import LANDED_TABLES, Landings
from pregao.sources.warehouse import Warehouse, new_run_dir

log = logging.getLogger(__name__)

# Run date of the published reports and the instants the gates and checks use.
AS_OF = dt.date(2026, 1, 9)
FRESH_GATE_NOW = dt.datetime(2025, 12, 10, 12, 0, 0, tzinfo=dt.timezone.utc)
FUTURE_CHECK_DAY = dt.date(2026, 1, 6)
INCREMENTAL_PRIOR_END = dt.date(2025, 12, 31)
DAILY_FIRST_RUN_DAY = dt.date(2026, 1, 1)
REPAIR_KNOWN_UNTIL = dt.date(2025, 12, 1)
FORECAST_SINCE = dt.date(2025, 1, 1)
HISTORY_TICKER = "BXIX11.SA"
SCREENER_SECTORS = ("Financials", "Energy")
COMPARED_SECTOR = "Financials"

_built: dict[tuple, str] = {}
_lock = threading.Lock()


# ---------------------------------------------------------------- shared inputs


def _landings(spark: SparkSession, root: str) -> Landings:
    return Landings(spark, root)


def _raw_prices(spark: SparkSession, root: str) -> DataFrame:
    return ingest.land_price_bars(_landings(spark, root).bar_landings)


def _raw_indicators(spark: SparkSession, root: str) -> DataFrame:
    land = _landings(spark, root)
    return ingest.land_indicator_payloads(land.series_payloads, land.series_catalog)


def _clean_prices(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return staging.clean_prices(_raw_prices(spark, root), as_of)


def _clean_indicators(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return staging.clean_indicators(_raw_indicators(spark, root), as_of)


def warehouse_for(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> Warehouse:
    """The warehouse built from ``root`` by a full refresh, once per application.

    The build writes every layer to a fresh folder below the shared folder;
    later calls in the same application reuse it.  Landing snapshots smaller
    than a production backfill fail the backfill gate's volume thresholds, so
    this build records the gate verdict and continues.
    """
    key = (spark.sparkContext.applicationId, root, as_of)
    with _lock:
        path = _built.get(key)
        if path is None:
            path = new_run_dir(spark, "warehouse")
            refresh.full_refresh(spark, root, path, as_of, on_gate_failure="warn")
            _built[key] = path
    return Warehouse(spark, path)


def lazy_market_view(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The analysis base as one lazy plan straight from the landings, nothing written."""
    land = _landings(spark, root)
    prices = _clean_prices(spark, root, as_of)
    cal = marts.dim_date(land.holidays)
    stocks = marts.dim_stock(prices, land.prefix_rules, ingest.stock_metadata(land.listings))
    macro = feat.market_indicators(_clean_indicators(spark, root, as_of))
    fact = marts.daily_market_fact(feat.price_features(prices), macro, cal, stocks)
    return marts.market_view(fact, stocks, cal)


def _m(spark: SparkSession, root: str) -> DataFrame:
    return refresh.market_view_of(warehouse_for(spark, root))


def _latest(spark: SparkSession, root: str) -> dt.date | None:
    """The fact's last date, from the bounds its writes noted."""
    return refresh.high_water(warehouse_for(spark, root))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_for(spark, root).read("marts", "fact_daily_market")


def _dim(spark: SparkSession, root: str, name: str) -> DataFrame:
    return warehouse_for(spark, root).read("marts", name)


# ---------------------------------------------------------------- ingest and raw loads


def normalize_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every landed symbol spelling with its canonical ticker."""
    return ingest.normalize_tickers(_landings(spark, root).bar_landings)


def parse_indicator_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed macro observations exploded from every payload."""
    return ingest.parse_indicator_records(_landings(spark, root).series_payloads)


def tag_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Name, unit and frequency of every landed series code."""
    land = _landings(spark, root)
    return ingest.tag_indicators(land.series_payloads, land.series_catalog)


def land_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed bars into a raw price table and quarantine bad lines; a rerun inserts nothing."""
    wh = Warehouse(spark, new_run_dir(spark, "land-prices"))
    bars = _landings(spark, root).bar_landings
    lines = ingest.price_lines(bars)
    batch = ingest.first_price_arrivals(ingest.accepted_price_lines(lines))
    inserted = wh.insert_if_absent(batch, "raw", "stocks", ingest.RAW_PRICE_KEY,
                                   required=ingest.RAW_PRICE_COLUMNS, partition_year_of="date")
    quarantined = wh.insert_if_absent(ingest.quarantined_price_lines(bars), "quarantine",
                                      "stocks", ["fetch_id", "line_no"])
    log.info("raw prices: %d inserted, %d quarantined", inserted, quarantined)
    return wh.read("raw", "stocks").select(*ingest.RAW_PRICE_COLUMNS)


def land_indicator_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed macro payloads into a raw indicator table; a rerun inserts nothing."""
    wh = Warehouse(spark, new_run_dir(spark, "land-indicators"))
    batch = _raw_indicators(spark, root)
    inserted = wh.insert_if_absent(batch, "raw", "indicators", ingest.RAW_INDICATOR_KEY,
                                   required=ingest.RAW_INDICATOR_COLUMNS, partition_year_of="date")
    log.info("raw indicators: %d inserted", inserted)
    return wh.read("raw", "indicators").select(*ingest.RAW_INDICATOR_COLUMNS)


def price_text_load(spark: SparkSession, root: str) -> DataFrame:
    """Load price responses that arrived as CSV text into a raw price table, with a report of each day's arrivals."""
    wh = Warehouse(spark, new_run_dir(spark, "price-texts"))
    text_loads.load_price_texts(wh, _landings(spark, root).price_texts)
    return wh.read("raw", "stocks").select(*ingest.RAW_PRICE_COLUMNS)


def indicator_text_load(spark: SparkSession, root: str) -> DataFrame:
    """Load macro responses that arrived as JSON text into a raw indicator table."""
    land = _landings(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "macro-texts"))
    text_loads.load_macro_texts(wh, land.macro_texts, land.series_catalog)
    return wh.read("raw", "indicators").select(*ingest.RAW_INDICATOR_COLUMNS)


def unreadable_records(spark: SparkSession, root: str) -> DataFrame:
    """Every response, line or record that the text loads could not read, as they list them."""
    land = _landings(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "unreadable"))
    text_loads.load_price_texts(wh, land.price_texts)
    text_loads.load_macro_texts(wh, land.macro_texts, land.series_catalog)
    return wh.read("quarantine", "unreadable")


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Expected tickers and series with no loaded rows; fails only if a feed is empty."""
    land = _landings(spark, root)
    prices, indicators = _raw_prices(spark, root), _raw_indicators(spark, root)
    ingest.require_rows(prices, "prices")
    ingest.require_rows(indicators, "indicators")
    return ingest.feed_gaps(land.listings, prices, land.series_catalog, indicators)


def lookback_slice(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                   lookback_days: int = 5) -> DataFrame:
    """Raw price rows a daily run re-reads."""
    return ingest.lookback_slice(_raw_prices(spark, root), as_of, lookback_days)


def backfill_series(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Full history of each catalogued series from its own backfill start."""
    return ingest.backfill_series(_raw_indicators(spark, root),
                                  _landings(spark, root).series_catalog, as_of)


def fx_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Vendor FX closes as an indicator series when series '1' is absent, appended where keys are free."""
    land = _landings(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "fx-fallback"))
    wh.insert_if_absent(_raw_indicators(spark, root), "raw", "indicators",
                        ingest.RAW_INDICATOR_KEY, partition_year_of="date")
    rows = ingest.fx_fallback(wh.read("raw", "indicators"), land.fx_bars)
    staged = wh.write(rows, "staging", "fx_fallback")
    wh.insert_if_absent(staged, "raw", "indicators", ingest.RAW_INDICATOR_KEY,
                        partition_year_of="date")
    return staged.select("indicator_code", "indicator_name", "date", "value", "unit",
                         "frequency")


def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed price lines that the raw load holds back: written to the quarantine table, with the rule each broke."""
    wh = Warehouse(spark, new_run_dir(spark, "quarantine"))
    held = ingest.quarantined_price_lines(_landings(spark, root).bar_landings)
    wh.insert_if_absent(held, "quarantine", "stocks", ["fetch_id", "line_no"])
    return wh.read("quarantine", "stocks")


def raw_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that break raw-table constraints."""
    return ingest.raw_constraint_violations(_landings(spark, root).bar_landings)


def load_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Load both metadata seeds, inserting absent keys only; a reload inserts nothing."""
    land = _landings(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "seeds"))
    first = refresh.load_seeds(wh, land)
    again = refresh.load_seeds(wh, land)
    log.info("seeds inserted %s, reload inserted %s", first, again)
    if any(again):
        raise RuntimeError(f"reloading the seeds inserted {again} rows")
    return wh.read("seeds", "stock_metadata")


def price_extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.price_extraction_summary(_raw_prices(spark, root))


def indicator_extraction_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.indicator_extraction_summary(_raw_indicators(spark, root))


def duplicate_responses(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_responses(_landings(spark, root).bar_landings)


def symbol_spellings(spark: SparkSession, root: str) -> DataFrame:
    return quality.symbol_spellings(_landings(spark, root).bar_landings)


def price_restatements(spark: SparkSession, root: str) -> DataFrame:
    bars = _landings(spark, root).bar_landings
    return quality.price_restatements(bars, ingest.land_price_bars(bars))


def indicator_revisions(spark: SparkSession, root: str) -> DataFrame:
    land = _landings(spark, root)
    records = ingest.parse_indicator_records(land.series_payloads)
    stored = ingest.first_indicator_arrivals(records, land.series_catalog)
    return quality.indicator_revisions(records, stored)


def run_sql(spark: SparkSession, root: str,
            query: str = ("SELECT s.sector, count(DISTINCT r.ticker) AS tickers, count(*) AS bars, "
                          "min(r.date) AS first_date, max(r.date) AS last_date, "
                          "avg(CAST(r.close_price AS DOUBLE)) AS avg_close "
                          "FROM raw_stocks r JOIN dim_stock s ON s.ticker = r.ticker "
                          "WHERE r.date >= :start GROUP BY s.sector"),
            params: dict | None = None) -> DataFrame:
    """Ad-hoc SQL with named parameters over the tables of every warehouse layer (``refresh.LAYER_TABLES``)."""
    return warehouse_for(spark, root).run_sql(query, params or {"start": dt.date(2020, 1, 1)}, refresh.LAYER_TABLES)


# ---------------------------------------------------------------- staging, features, dimensions


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    return _clean_prices(spark, root)


def clean_indicators(spark: SparkSession, root: str) -> DataFrame:
    return _clean_indicators(spark, root)


def stock_returns(spark: SparkSession, root: str) -> DataFrame:
    return feat.stock_returns(feat.price_features(_clean_prices(spark, root)))


def stock_volatility(spark: SparkSession, root: str) -> DataFrame:
    return feat.stock_volatility(feat.price_features(_clean_prices(spark, root)))


def market_indicators(spark: SparkSession, root: str) -> DataFrame:
    return feat.market_indicators(_clean_indicators(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_date(_landings(spark, root).holidays)


def dim_stock(spark: SparkSession, root: str) -> DataFrame:
    land = _landings(spark, root)
    return marts.dim_stock(_clean_prices(spark, root), land.prefix_rules,
                           ingest.stock_metadata(land.listings))


def dim_indicator(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_indicator(_clean_indicators(spark, root),
                               _landings(spark, root).series_catalog)


def non_trading_bars(spark: SparkSession, root: str) -> DataFrame:
    return quality.non_trading_bars(_clean_prices(spark, root),
                                    marts.dim_date(_landings(spark, root).holidays))


# ---------------------------------------------------------------- warehouse builds


def full_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rebuild a warehouse from all landings in a fresh folder and return its fact."""
    result = refresh.full_refresh(spark, root, new_run_dir(spark, "full-refresh"), as_of,
                                  on_gate_failure="warn")
    return result.fact().select(*marts.FACT_COLUMNS)


def fact_incremental(spark: SparkSession, root: str, prior_end: dt.date = INCREMENTAL_PRIOR_END,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Build the warehouse as of ``prior_end``, then extend its fact to ``as_of``; returns appended rows."""
    path = new_run_dir(spark, "incremental")
    refresh.full_refresh(spark, root, path, prior_end, on_gate_failure="warn")
    wh = Warehouse(spark, path)
    appended = refresh.fact_incremental(wh, _landings(spark, root), as_of, since=prior_end + dt.timedelta(days=1))
    return appended.select("date_id", "stock_id", "close_price", "volume", "daily_return",
                           "monthly_return", "volatility_30d", "volatility_percentile",
                           "selic_rate", "selic_category")


def fact_partition_audit(spark: SparkSession, root: str, prior_end: dt.date = INCREMENTAL_PRIOR_END,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """Extend a fact built as of ``prior_end`` and report where in its year partitions the rows landed."""
    path = new_run_dir(spark, "partition-audit")
    refresh.full_refresh(spark, root, path, prior_end, on_gate_failure="warn")
    wh = Warehouse(spark, path)

    def partitions() -> DataFrame:
        return quality.fact_partitions(wh.read("marts", "fact_daily_market", keep_partition=True))

    before = wh.write(partitions(), "quality", "fact_partitions_before")
    refresh.fact_incremental(wh, _landings(spark, root), as_of, since=prior_end + dt.timedelta(days=1))
    return quality.fact_partition_audit(before, partitions())


def late_bar_repair(spark: SparkSession, root: str, known_until: dt.date = REPAIR_KNOWN_UNTIL,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Correct a fact built from the responses before ``known_until`` for all that arrived since."""
    wh = refresh.build_before(spark, root, new_run_dir(spark, "repair"), known_until, on_gate_failure="warn")
    return refresh.repair_fact(wh, _landings(spark, root), as_of).select(
        "ticker", "date", "change", "close_price", "daily_return", "monthly_return", "yearly_return", "ytd_return",
        "volatility_30d", "volatility_percentile", "selic_rate", "inflation_rate", "usd_brl")


def indicator_backfill(spark: SparkSession, root: str, start: dt.date = staging.DEFAULT_START,
                       end: dt.date = AS_OF) -> DataFrame:
    """Historical load of the macro feed alone, from the collector without exchange rates."""
    land = _landings(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "indicator-backfill"))
    refresh.load_indicators(wh, land.outage_payloads, land.series_catalog, land.fx_bars, start, end)
    loaded = wh.read("raw", "indicators")
    wh.write(ingest.indicator_extraction_summary(loaded), "quality", "indicator_summary")
    return loaded.select("indicator_code", "indicator_name", "date", "value", "unit", "frequency")


def _last_response_day(spark: SparkSession, root: str) -> dt.date:
    land = _landings(spark, root)
    tops = (land.bar_landings.select("fetched_at").unionByName(land.series_payloads.select("fetched_at"))
            .agg(F.to_date(F.max("fetched_at"))).first())
    return tops[0] or DAILY_FIRST_RUN_DAY


def daily_refresh(spark: SparkSession, root: str, first_day: dt.date = DAILY_FIRST_RUN_DAY,
                  last_day: dt.date | None = None) -> DataFrame:
    """Backfill from responses received before ``first_day``, then replay each daily run; returns the run log.

    The replay runs once per application and landing folder, as a day's run does.
    """
    last_day = last_day or _last_response_day(spark, root)
    key = (spark.sparkContext.applicationId, root, first_day, last_day)
    with _lock:
        if key not in _built:
            path = new_run_dir(spark, "daily")
            refresh.replay_daily_runs(spark, root, path, first_day, last_day, on_gate_failure="warn")
            _built[key] = path
    return Warehouse(spark, _built[key]).read("quality", "runs")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Load record: rows inserted, lines quarantined, gate verdict and suite failures of every run."""
    return daily_refresh(spark, root).drop("fact_rows_appended")


def market_view(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root)


def period_slice(spark: SparkSession, root: str, period: str = "6M",
                 as_of: dt.date = AS_OF) -> DataFrame:
    return staging.period_slice(_m(spark, root), period, as_of).select(
        "ticker", "date", "close_price", "daily_return")


# ---------------------------------------------------------------- analytics


def date_range_info(spark, root):
    return an.date_range_info(_m(spark, root))


def market_summary(spark, root):
    return an.market_summary(_m(spark, root), _latest(spark, root))


def top_movers(spark, root, n: int = 10, direction: str = "gainers"):
    return an.top_movers(_m(spark, root), n, direction, _latest(spark, root))


def sector_performance(spark, root, days: int = 30, as_of: dt.date = AS_OF):
    return an.sector_performance(_m(spark, root), as_of, days)


def stock_history(spark, root, ticker: str = HISTORY_TICKER, as_of: dt.date = AS_OF):
    return an.stock_history(_m(spark, root), ticker, as_of)


def stock_list(spark, root):
    return an.stock_list(_dim(spark, root, "dim_stock"))


def sector_macro_correlation(spark, root, days: int = 252, as_of: dt.date = AS_OF):
    return an.sector_macro_correlation(_m(spark, root), as_of, days)


def multi_year_returns(spark, root):
    return an.multi_year_returns(_m(spark, root), latest=_latest(spark, root))


def cumulative_returns(spark, root, as_of: dt.date = AS_OF):
    return an.cumulative_returns(_m(spark, root), as_of)


def drawdown_analysis(spark, root, as_of: dt.date = AS_OF):
    return an.drawdown_analysis(_m(spark, root), as_of)


def max_drawdowns(spark, root):
    return an.max_drawdowns(_m(spark, root))


def rolling_correlations(spark, root, window: int = 60, as_of: dt.date = AS_OF):
    return an.rolling_correlations(_m(spark, root), as_of, window=window)


def selic_regime_performance(spark, root):
    return an.selic_regime_performance(_m(spark, root))


def yearly_comparison(spark, root):
    return an.yearly_comparison(_m(spark, root))


def crisis_periods_performance(spark, root):
    return an.crisis_periods_performance(_m(spark, root), _landings(spark, root).market_periods)


def historical_volatility(spark, root, as_of: dt.date = AS_OF):
    return an.historical_volatility(_m(spark, root), as_of)


def sector_performance_history(spark, root, frequency: str = "monthly", as_of: dt.date = AS_OF):
    return an.sector_performance_history(_m(spark, root), as_of, frequency)


def market_trends(spark, root, as_of: dt.date = AS_OF):
    return an.market_trends(_m(spark, root), as_of)


def best_worst_periods(spark, root, period_days: int = 30, n: int = 5):
    return an.best_worst_periods(_m(spark, root), None, period_days, n)


def monthly_returns_heatmap(spark, root):
    return an.monthly_returns_heatmap(_m(spark, root))


def comparative_performance(spark, root, sector: str = COMPARED_SECTOR, as_of: dt.date = AS_OF):
    tickers = _dim(spark, root, "dim_stock").filter(F.col("sector") == sector).select("ticker")
    return an.comparative_performance(_m(spark, root), tickers, as_of)


def stock_screener(spark, root, sectors=SCREENER_SECTORS, min_return: float = -5,
                   max_volatility: float = 100, market_caps=None):
    return an.stock_screener(_m(spark, root), list(sectors), min_return, max_volatility,
                             market_caps, _latest(spark, root))


def rate_sensitive_stocks(spark, root, min_corr: float = 0.1):
    return an.rate_sensitive_stocks(_m(spark, root), min_corr)


def sector_by_rate_category(spark, root):
    return an.sector_by_rate_category(_m(spark, root))


# ---------------------------------------------------------------- portfolio studies


def sector_rotation(spark, root):
    """Back-test of holding last month's three best sectors."""
    return portfolio.sector_rotation(_m(spark, root))


def sector_allocation(spark, root):
    """Long-only sector weights with the least risk."""
    return portfolio.sector_allocation(_m(spark, root))


def closest_peers(spark, root, as_of: dt.date = AS_OF):
    """Ten most correlated other stocks of each stock over the year to ``as_of``."""
    return portfolio.closest_peers(_m(spark, root), as_of.replace(year=as_of.year - 1), as_of)


def next_day_direction(spark, root, since: dt.date = FORECAST_SINCE):
    """Forecast of each next close from ``since`` on; keeps the fitted model and its quality."""
    wh = warehouse_for(spark, root)
    # Training and forecasts pass over the rows several times, so the next closes are looked up once.
    with wh.set_aside(portfolio.with_next_close(refresh.market_view_of(wh)), "next-closes") as rows:
        model = portfolio.fit_direction(rows.filter(F.col("next_date") < F.lit(since)))
        wh.write(spark.createDataFrame(
            [("base", None, None, model.base), *((c, *x) for c, x in model.inputs.items())],
            "input string, mean double, spread double, weight double"), "models", "next_day_direction")
        forecasts = wh.write(portfolio.forecast_direction(rows.filter(F.col("date") >= F.lit(since)), model),
                             "marts", "next_day_direction")
    wh.write(portfolio.forecast_quality(forecasts), "quality", "next_day_direction")
    return forecasts


# ---------------------------------------------------------------- risk and return studies


def total_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns with dividends reinvested next to plain ones, and the growth of 100 invested."""
    return studies.total_returns(_clean_prices(spark, root), _landings(spark, root).bar_landings)


def benchmark_risk(spark: SparkSession, root: str, benchmark: str = HISTORY_TICKER, as_of: dt.date = AS_OF) -> DataFrame:
    """Beta, tracking error and excess return of every stock against the index fund over the year to ``as_of``."""
    return studies.benchmark_risk(_m(spark, root), benchmark, as_of.replace(year=as_of.year - 1), as_of)


def rate_decision_study(spark: SparkSession, root: str) -> DataFrame:
    """How each sector and the market moved in the week before and after every change of the policy rate."""
    macro = warehouse_for(spark, root).read("features", "int_market_indicators")
    return studies.rate_decision_study(_m(spark, root), macro)


def macro_as_known(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Macro values as every trading day knew them, for back-tests that must not look ahead."""
    land = _landings(spark, root)
    return studies.macro_as_known(land.series_payloads, marts.dim_date(land.holidays), staging.DEFAULT_START, as_of)


def missing_data_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Missing series per feed and trading day; the series behind each alert are written beside the report."""
    wh = Warehouse(spark, new_run_dir(spark, "missing-data"))
    stored = wh.write(quality.feed_series(_raw_prices(spark, root), _raw_indicators(spark, root)), "staging", "feed_series")
    calendar = marts.dim_date(_landings(spark, root).holidays)
    alerts = wh.write(quality.missing_data_alerts(stored, calendar), "quality", "missing_data_alerts")
    wh.write(quality.missing_series(stored, alerts), "quality", "missing_series")
    return alerts


# ---------------------------------------------------------------- screen statistics


def period_stats(spark, root, period: str = "1Y", as_of: dt.date = AS_OF):
    return db.period_stats(_m(spark, root), as_of, period)


def recent_volume(spark, root, n: int = 60):
    return db.recent_volume(_m(spark, root), n)


def risk_return_quadrants(spark, root, as_of: dt.date = AS_OF):
    return db.risk_return_quadrants(sector_performance(spark, root, as_of=as_of))


def regime_leaders(spark, root):
    return db.regime_leaders(selic_regime_performance(spark, root))


def regime_matrix(spark, root):
    return db.regime_matrix(selic_regime_performance(spark, root))


def price_macro_correlation(spark, root, period: str = "1Y", as_of: dt.date = AS_OF):
    return db.price_macro_correlation(_m(spark, root), as_of, period)


def rolling_correlation_stats(spark, root):
    return db.rolling_correlation_stats(rolling_correlations(spark, root))


def macro_period_stats(spark, root):
    return db.macro_period_stats(market_trends(spark, root))


def rank_by_horizon(spark, root, horizon: str = "return_1y", n: int = 10):
    return db.rank_by_horizon(multi_year_returns(spark, root), horizon, n)


def drawdown_stats(spark, root):
    return db.drawdown_stats(drawdown_analysis(spark, root))


def worst_drawdowns(spark, root, n: int = 15):
    return db.worst_drawdowns(max_drawdowns(spark, root), n)


def monthly_seasonality(spark, root):
    return db.monthly_seasonality(monthly_returns_heatmap(spark, root))


def crisis_summary(spark, root):
    return db.crisis_summary(crisis_periods_performance(spark, root))


def crisis_leaders(spark, root, n: int = 5):
    return db.crisis_leaders(crisis_periods_performance(spark, root), n)


def crisis_sector_matrix(spark, root):
    return db.crisis_sector_matrix(crisis_periods_performance(spark, root))


def compare_cumulative_returns(spark, root, period: str = "1Y", as_of: dt.date = AS_OF):
    large = (_dim(spark, root, "dim_stock").filter(F.col("market_cap_category") == marts.LARGE_CAP)
             .select("ticker"))
    return an.compare_cumulative_returns(_m(spark, root), large, period, as_of)


def _sections(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack several result tables as (section, place, JSON row); places rise in the order of each table's rows."""
    out = None
    for name, df in parts.items():
        rows = df.select(F.lit(name).alias("section"), F.monotonically_increasing_id().alias("place"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def market_overview_page(spark, root, as_of: dt.date = AS_OF):
    """The overview screen in one plan: summary, top gainers and losers, per-stock year statistics."""
    m, latest = _m(spark, root), _latest(spark, root)
    return _sections({
        "market_summary": an.market_summary(m, latest),
        "top_gainers": an.top_movers(m, 10, "gainers", latest),
        "top_losers": an.top_movers(m, 10, "losers", latest),
        "period_stats": db.period_stats(m, as_of, "1Y"),
    })


def historical_analysis_page(spark, root, as_of: dt.date = AS_OF):
    """The history screen in one plan: horizon rankings, seasonality, drawdowns, regimes, crises."""
    m = _m(spark, root)
    crisis = an.crisis_periods_performance(m, _landings(spark, root).market_periods)
    regimes = an.selic_regime_performance(m)
    return _sections({
        "rank_by_horizon": db.rank_by_horizon(an.multi_year_returns(m, latest=_latest(spark, root)), "return_1y", 10),
        "monthly_seasonality": db.monthly_seasonality(an.monthly_returns_heatmap(m)),
        "worst_drawdowns": db.worst_drawdowns(an.max_drawdowns(m), 15),
        "regime_matrix": db.regime_matrix(regimes),
        "regime_leaders": db.regime_leaders(regimes),
        "crisis_summary": db.crisis_summary(crisis),
        "crisis_leaders": db.crisis_leaders(crisis, 5),
    })


# ---------------------------------------------------------------- checks and diagnostics


def check_not_null(spark, root, columns=("ticker", "date", "close_price", "volume")):
    return quality.check_not_null(_raw_prices(spark, root), list(columns))


def check_unique(spark, root, columns=("fetch_id", "line_no")):
    return quality.check_unique(_landings(spark, root).bar_landings, list(columns))


def check_accepted_values(spark, root):
    return quality.check_accepted_values(_clean_indicators(spark, root), "indicator_code",
                                         quality.ACCEPTED_INDICATOR_CODES)


def check_relationships(spark, root):
    return quality.check_relationships(_fact(spark, root), _dim(spark, root, "dim_stock"),
                                       _dim(spark, root, "dim_date"))


def check_positive(spark, root, column: str = "open_price"):
    return quality.check_positive(_raw_prices(spark, root), column)


def check_no_future_dates(spark, root, today: dt.date = FUTURE_CHECK_DAY):
    return quality.check_no_future_dates(_fact(spark, root), today)


def check_positive_prices(spark, root):
    return quality.check_positive_prices(_fact(spark, root))


def check_valid_returns(spark, root, bound: float = 1.0):
    return quality.check_valid_returns(_fact(spark, root), bound)


def fresh_load_gate(spark, root, now: dt.datetime = FRESH_GATE_NOW):
    """The gate's verdict; a failed one stops the run."""
    return quality.require_gate(
        quality.fresh_load_gate(_raw_prices(spark, root), _raw_indicators(spark, root), now), "fresh load gate")


def backfill_gate(spark, root):
    return quality.backfill_gate(_raw_prices(spark, root), _raw_indicators(spark, root))


def layer_quality_report(spark, root):
    wh = warehouse_for(spark, root)
    return quality.layer_quality_report(wh.read("raw", "stocks"), _raw_indicators(spark, root),
                                        wh.read("marts", "fact_daily_market"))


def quality_suite(spark, root, today: dt.date = AS_OF):
    return quality.quality_suite(refresh.suite_tables(warehouse_for(spark, root)), today)


def table_profile(spark, root):
    land = _landings(spark, root)
    return quality.table_profile({name: land.table(name) for name in LANDED_TABLES})


def coverage_by_year(spark, root):
    return quality.coverage_by_year(_m(spark, root))


def coverage_by_ticker(spark, root):
    return quality.coverage_by_ticker(_raw_prices(spark, root))


def horizon_price_audit(spark, root):
    return an.horizon_price_audit(_m(spark, root), latest=_latest(spark, root))
