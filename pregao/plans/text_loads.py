"""Raw loads of vendor responses that were stored as text.

What can be read is loaded by the rules of the parsed feeds; what cannot is listed in
``quarantine/unreadable``, once for each broken response, line or record.  Every step inserts only keys
its table lacks, so loading a response again changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.operators import ingest
from pregao.sources import responses
from pregao.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def arrivals_by_day(texts: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Per UTC day with responses: how many came, and the stored bars that they brought first.

    ``brought_nothing`` names the days whose responses held no new bar.
    """
    came = texts.groupBy(_utc_day("fetched_at").alias("day")).agg(F.countDistinct("fetch_id").alias("responses"))
    stored = raw_prices.groupBy(_utc_day("loaded_at").alias("day")).agg(F.count(F.lit(1)).alias("new_bars"))
    return came.join(stored, "day", "left").select(
        "day", "responses", F.coalesce("new_bars", F.lit(0).cast("long")).alias("new_bars"),
        F.col("new_bars").isNull().alias("brought_nothing"))


def load_price_texts(wh: Warehouse, texts: DataFrame) -> int:
    """Load CSV price responses into the raw price table; returns the rows inserted."""
    with wh.set_aside(responses.price_lines(texts), "price-lines") as lines:
        bars = responses.readable_bars(lines)
        inserted = wh.insert_if_absent(ingest.land_price_bars(bars), "raw", "stocks", ingest.RAW_PRICE_KEY,
                                       partition_year_of="date")
        held = wh.insert_if_absent(ingest.quarantined_price_lines(bars), "quarantine", "stocks", ["fetch_id", "line_no"])
        broken = wh.insert_if_absent(responses.unreadable_price_lines(lines), "quarantine", "unreadable", responses.FAULT_KEY)
    days = wh.write(arrivals_by_day(texts, wh.read("raw", "stocks")), "quality", "price_arrivals")
    empty = [r.day.isoformat() for r in days.filter("brought_nothing").orderBy("day").collect()]
    log.info("price texts: %d bars inserted, %d quarantined, %d unreadable; no new bar on %s", inserted, held, broken, empty or "no day")
    return inserted


def load_macro_texts(wh: Warehouse, texts: DataFrame, series_catalog: DataFrame) -> int:
    """Load JSON macro responses into the raw indicator table; returns the rows inserted."""
    with wh.set_aside(responses.macro_payloads(texts), "macro-payloads") as payloads:
        inserted = wh.insert_if_absent(ingest.land_indicator_payloads(payloads, series_catalog), "raw", "indicators",
                                       ingest.RAW_INDICATOR_KEY, partition_year_of="date")
        broken = wh.insert_if_absent(responses.unreadable_macro_records(payloads), "quarantine", "unreadable", responses.FAULT_KEY)
    log.info("macro texts: %d values inserted, %d unreadable", inserted, broken)
    return inserted
