"""From landed vendor responses to the raw layer.

Price bars arrive as one row per line of a vendor response; macro series
arrive as one row per response with an array of ``{data, valor}`` records.
Both feeds re-read recent days on every run, so a key lands many times.  The
raw layer keeps the **first arrival** of each key, in order of ``fetched_at``,
then ``fetch_id``, then line or record position, and never replaces it.

Deduplication is one grouped aggregate on the business key.  Spark combines
the copies of a key map-side before the shuffle, so a hot ticker that is
fetched many times a day costs one row per key in the exchange, and the key
(ticker, date) spreads that ticker over all reducers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.columns import (
    VALUE_TYPE,
    finite_or_null,
    normalize_ticker,
    parse_dmy_date,
    parse_plain_decimal,
    to_price,
)

PRICE_SOURCE = "yahoo_finance"
INDICATOR_SOURCE = "bcb_api"

RAW_PRICE_COLUMNS = ["ticker", "date", "open_price", "high_price", "low_price", "close_price",
                     "volume", "adj_close", "loaded_at", "source"]
RAW_PRICE_KEY = ["ticker", "date"]
RAW_INDICATOR_COLUMNS = ["indicator_code", "indicator_name", "date", "value", "unit",
                         "frequency", "loaded_at", "source"]
RAW_INDICATOR_KEY = ["indicator_code", "date"]

# Exchange-rate fallback: series written when the FX series is wholly absent.
FX_SERIES_CODE = "1"
FX_FALLBACK_CODE = "USDBRL"
FX_FALLBACK_NAME = "USD_BRL"
FX_FALLBACK_UNIT = "BRL/USD"


def _first_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the row that sorts first on ``order``.

    ``min`` over a struct led by the order columns is a plain aggregate, so
    Spark pre-aggregates it map-side and shuffles one row per key and task.
    """
    best = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload]))


# ---------------------------------------------------------------- prices

def normalize_tickers(bar_landings: DataFrame) -> DataFrame:
    """Every distinct landed symbol spelling with its canonical ticker."""
    return (bar_landings.select("symbol").distinct()
            .select("symbol", normalize_ticker("symbol").alias("ticker")))


def price_lines(bar_landings: DataFrame) -> DataFrame:
    """Landed bar lines with canonical ticker and prices fixed to 4 places (half to even)."""
    return bar_landings.select(
        "fetch_id", "line_no", "fetched_at",
        normalize_ticker("symbol").alias("ticker"),
        F.col("bar_date").alias("date"),
        to_price("open").alias("open_price"),
        to_price("high").alias("high_price"),
        to_price("low").alias("low_price"),
        to_price("close").alias("close_price"),
        F.col("volume"),
        to_price("adj_close").alias("adj_close"),
    )


def _high_below_low(high: Column, low: Column) -> Column:
    return high.isNotNull() & low.isNotNull() & (high < low)


def accepted_price_lines(lines: DataFrame) -> DataFrame:
    """Lines a raw load accepts: a positive close and no high below low."""
    return lines.filter((F.col("close_price") > 0)
                        & ~_high_below_low(F.col("high_price"), F.col("low_price")))


def quarantined_price_lines(bar_landings: DataFrame) -> DataFrame:
    """Landed lines that a raw load holds back, as they landed, each once and with the first rule it breaks."""
    high, low, close = to_price("high"), to_price("low"), to_price("close")
    rule = (F.when(close.isNull(), "close_missing").when(close <= 0, "close_not_positive")
            .when(_high_below_low(high, low), "high_below_low"))
    return bar_landings.select(
        "fetch_id", "line_no", rule.alias("rule"), "fetched_at", "symbol", normalize_ticker("symbol").alias("ticker"),
        F.col("bar_date").alias("date"), "high", "low", "close",
    ).filter("rule IS NOT NULL").dropDuplicates(["fetch_id", "line_no"])


def first_price_arrivals(accepted: DataFrame) -> DataFrame:
    """Raw price rows: the first accepted line of each (ticker, date)."""
    first = _first_per_key(
        accepted, RAW_PRICE_KEY, ["fetched_at", "fetch_id", "line_no"],
        ["open_price", "high_price", "low_price", "close_price", "volume", "adj_close"])
    return first.select(
        *RAW_PRICE_KEY, "open_price", "high_price", "low_price", "close_price", "volume",
        "adj_close", F.col("fetched_at").alias("loaded_at"),
        F.lit(PRICE_SOURCE).alias("source"))


def land_price_bars(bar_landings: DataFrame) -> DataFrame:
    """The raw price table a full load of ``bar_landings`` produces."""
    return first_price_arrivals(accepted_price_lines(price_lines(bar_landings)))


def raw_constraint_violations(bar_landings: DataFrame) -> DataFrame:
    """Landed lines that break a raw-table constraint, one row per line and rule.

    ``close_not_positive``: a close that is present, not NaN and <= 0.
    ``high_below_low``: high and low both present and high < low.  Repeated
    copies of a line count once.
    """
    close, high, low = (finite_or_null(c) for c in ("close", "high", "low"))
    rules = F.array_compact(F.array(
        F.when(close <= 0, F.lit("close_not_positive")),
        F.when(_high_below_low(high, low), F.lit("high_below_low"))))
    return (bar_landings.select("fetch_id", "line_no", F.explode(rules).alias("rule"),
                                normalize_ticker("symbol").alias("ticker"), F.col("bar_date").alias("date"))
            .dropDuplicates(["fetch_id", "line_no", "rule"]))


def lookback_slice(raw_prices: DataFrame, as_of: dt.date, lookback_days: int = 5) -> DataFrame:
    """Rows a daily run re-reads: dates in ``[as_of - lookback_days, as_of]``."""
    as_of_col = F.lit(as_of)
    return raw_prices.filter(F.col("date").between(F.date_sub(as_of_col, lookback_days), as_of_col))


# ---------------------------------------------------------------- macro series

def parse_indicator_records(series_payloads: DataFrame) -> DataFrame:
    """Typed observations of every payload; records that do not parse are skipped.

    A date must be ``d/m/yyyy`` (one- or two-digit day and month) and exist in
    the calendar; a value must be a plain decimal number, surrounding white
    space allowed.  ``position`` is the 1-based index in ``records``.
    """
    exploded = series_payloads.select(
        "fetch_id", "series_code", "fetched_at",
        F.posexplode("records").alias("_pos", "_rec"))
    return (exploded.select(
        "fetch_id", "series_code",
        (F.col("_pos") + 1).cast("int").alias("position"),
        parse_dmy_date("_rec.data").alias("date"),
        parse_plain_decimal("_rec.valor", VALUE_TYPE).alias("value"),
        "fetched_at")
        .filter(F.col("date").isNotNull() & F.col("value").isNotNull()))


def tag_indicators(series_payloads: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Name, unit and frequency of every landed series code; defaults for unknown codes.

    The catalogue is a fixed small table and is broadcast.
    """
    codes = series_payloads.select("series_code").distinct()
    return tag_codes(codes, series_catalog)


def tag_codes(codes: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Rows with a ``series_code``, their other columns kept, with name, unit and frequency."""
    catalog = F.broadcast(series_catalog.select(
        "series_code", F.col("series_name").alias("_name"), F.col("unit").alias("_unit"),
        F.col("frequency").alias("_freq")).dropDuplicates(["series_code"]))
    return (codes.join(catalog, "series_code", "left")
            .select("series_code", *[c for c in codes.columns if c != "series_code"],
                    F.coalesce("_name", F.lit("Unknown")).alias("indicator_name"),
                    F.coalesce("_unit", F.lit("")).alias("unit"),
                    F.coalesce("_freq", F.lit("unknown")).alias("frequency")))


def first_indicator_arrivals(records: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Raw indicator rows: the first parsed record of each (code, date), tagged."""
    first = _first_per_key(
        records.withColumnRenamed("series_code", "indicator_code"), RAW_INDICATOR_KEY,
        ["fetched_at", "fetch_id", "position"], ["value"])
    tagged = tag_codes(first.withColumnRenamed("indicator_code", "series_code"), series_catalog)
    return tagged.select(F.col("series_code").alias("indicator_code"), "indicator_name", "date", "value",
                         "unit", "frequency", F.col("fetched_at").alias("loaded_at"),
                         F.lit(INDICATOR_SOURCE).alias("source"))


def land_indicator_payloads(series_payloads: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """The raw indicator table a full load of ``series_payloads`` produces."""
    return first_indicator_arrivals(parse_indicator_records(series_payloads), series_catalog)


def fx_fallback(raw_indicators: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Vendor FX closes as an indicator series, only when series ``'1'`` is wholly absent.

    Stays lazy: the presence test is a one-row side of a left anti-join, so
    nothing is collected to the driver.
    """
    present = (raw_indicators.filter(F.col("indicator_code") == FX_SERIES_CODE)
               .select(F.lit(1).alias("_k")).limit(1))
    close = finite_or_null("close")
    bars = fx_bars.filter(close > 0).select(
        "bar_date", "fetched_at", "fetch_id", "line_no",
        F.bround(close, 6).try_cast(VALUE_TYPE).alias("value"))
    first = _first_per_key(bars, ["bar_date"], ["line_no", "fetch_id", "fetched_at"], ["value"])
    return (first.withColumn("_k", F.lit(1))
            .join(F.broadcast(present), "_k", "left_anti")
            .select(F.lit(FX_FALLBACK_CODE).alias("indicator_code"),
                    F.lit(FX_FALLBACK_NAME).alias("indicator_name"),
                    F.col("bar_date").alias("date"), "value",
                    F.lit(FX_FALLBACK_UNIT).alias("unit"), F.lit("daily").alias("frequency"),
                    F.col("fetched_at").alias("loaded_at"),
                    F.lit(INDICATOR_SOURCE).alias("source")))


def backfill_series(raw_indicators: DataFrame, series_catalog: DataFrame, as_of: dt.date,
                    code: str | None = None) -> DataFrame:
    """Full history of each catalogued series from its own backfill start date.

    Series without a start date are skipped; naming one of them with ``code`` is an error.
    """
    if code is not None and backfill_start_missing(series_catalog, code):
        raise ValueError(f"series {code!r} has no backfill start date")
    starts = series_catalog.filter(F.col("first_date").isNotNull()).select(
        F.col("series_code").alias("indicator_code"), "first_date")
    if code is not None:
        starts = starts.filter(F.col("indicator_code") == code)
    return (raw_indicators.join(F.broadcast(starts), "indicator_code")
            .filter(F.col("date").between(F.col("first_date"), F.lit(as_of)))
            .select(*raw_indicators.columns))


def backfill_start_missing(series_catalog: DataFrame, code: str) -> bool:
    """True when ``code`` has no backfill start date in the catalogue."""
    return (series_catalog.filter((F.col("series_code") == code)
                                  & F.col("first_date").isNotNull()).limit(1).count() == 0)


# ---------------------------------------------------------------- feed coverage and seeds

def feed_gaps(listings: DataFrame, raw_prices: DataFrame, series_catalog: DataFrame,
              raw_indicators: DataFrame) -> DataFrame:
    """Expected series that yielded no loaded rows: tickers from the listings, codes from the catalogue."""
    expected_tickers = listings.select(normalize_ticker("ticker").alias("series")).distinct()
    loaded_tickers = raw_prices.select(F.col("ticker").alias("series")).distinct()
    expected_codes = series_catalog.select(F.col("series_code").alias("series")).distinct()
    loaded_codes = raw_indicators.select(F.col("indicator_code").alias("series")).distinct()
    price_gaps = (expected_tickers.join(loaded_tickers, "series", "left_anti")
                  .select(F.lit("prices").alias("feed"), "series"))
    indicator_gaps = (expected_codes.join(loaded_codes, "series", "left_anti")
                      .select(F.lit("indicators").alias("feed"), "series"))
    return price_gaps.unionByName(indicator_gaps)


class EmptyFeedError(RuntimeError):
    """A feed loaded no rows at all."""


def require_rows(df: DataFrame, feed: str) -> None:
    """Fail when ``df`` holds no row at all (reads at most one row)."""
    if not df.take(1):
        raise EmptyFeedError(f"feed {feed!r} loaded no rows")


def stock_metadata(listings: DataFrame) -> DataFrame:
    """Stock metadata seed: listings with canonical tickers.

    When spellings collide, the row whose landed ticker sorts first is kept;
    all other columns stay exactly as landed.
    """
    cols = ["company_name", "sector", "subsector", "market_cap_category", "listing_segment"]
    keyed = listings.select(normalize_ticker("ticker").alias("_canon"), "ticker", *cols)
    first = _first_per_key(keyed, ["_canon"], ["ticker"], cols)
    return first.select(F.col("_canon").alias("ticker"), *cols)


def indicator_metadata(series_catalog: DataFrame) -> DataFrame:
    """Indicator metadata seed from the series catalogue."""
    return series_catalog.select(
        F.col("series_code").alias("indicator_code"),
        F.col("series_name").alias("indicator_name"),
        "description", "unit", "frequency")


# ---------------------------------------------------------------- extraction summaries

def price_extraction_summary(raw_prices: DataFrame) -> DataFrame:
    """One row: rows, date span and distinct tickers of the raw price table."""
    return raw_prices.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.countDistinct("ticker").alias("tickers"))


def indicator_extraction_summary(raw_indicators: DataFrame) -> DataFrame:
    """Rows and date span per series of the raw indicator table."""
    return (raw_indicators.groupBy("indicator_code")
            .agg(F.max("indicator_name").alias("indicator_name"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.min("date").alias("earliest_date"),
                 F.max("date").alias("latest_date")))
