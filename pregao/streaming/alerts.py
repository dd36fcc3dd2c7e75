"""Price-move alerts while bars stream in.

Every fresh bar is compared with the ticker's latest earlier bar among those that had arrived by
then.  The comparison depends only on the raw table up to the bar's own arrival, so later arrivals
never change it, and a batch that runs again after a failure writes the same rows.  Responses must
land in the order in which they were fetched; those of one instant may fall into different batches.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pregao.operators import staging
from pregao.sources.landings import BAR_LANDINGS_SCHEMA
from pregao.sources.warehouse import Warehouse
from pregao.streaming.ingest import landing_stream, price_batch_loader

log = logging.getLogger(__name__)

KEY = ["ticker", "date"]
#: Most days between a bar's date and its arrival for it to count as fresh.
FRESH_DAYS = 5
#: Nearly every previous bar lies within so many days; the few others are sought in all history.
NEAR_DAYS = 31


def _arrival_day(arrived: str) -> Column:
    """Date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(arrived)) / 86400).cast("int"))


def fresh_bars(prices: DataFrame, fresh_days: int = FRESH_DAYS) -> DataFrame:
    """Bars that arrived within ``fresh_days`` of their date."""
    return prices.filter(F.date_diff(_arrival_day("loaded_at"), F.col("date")) <= fresh_days).select(
        *KEY, "close_price", "loaded_at")


def close_moves(bars: DataFrame, prices: DataFrame, within_days: int | None = None) -> DataFrame:
    """``bars`` with the previous close known when each arrived, and the move from it in percent.

    A bar without an earlier one (in the ``within_days`` before it, if given) has no row.
    """
    known = prices.select(F.col("ticker").alias("_ticker"), F.col("date").alias("previous_date"),
                          F.col("close_price").alias("previous_close"), F.col("loaded_at").alias("_known"))
    earlier = (F.col("ticker") == F.col("_ticker")) & (F.col("previous_date") < F.col("date")) \
        & (F.col("_known") <= F.col("loaded_at"))
    if within_days is not None:
        earlier &= F.col("previous_date") >= F.date_sub("date", within_days)
    latest = bars.join(known, earlier).groupBy(*KEY, "close_price", "loaded_at").agg(
        F.max(F.struct("previous_date", "previous_close")).alias("_previous"))
    move = (F.col("close_price").cast("double") / F.col("previous_close").cast("double") - 1) * 100
    return latest.select(*KEY, "_previous.*", "close_price", "loaded_at").select(
        *KEY, "previous_date", "previous_close", "close_price", move.alias("move_pct"), "loaded_at")


def record_moves(wh: Warehouse, first: int, last: int, as_of: dt.date) -> int:
    """Store the moves of fresh bars that arrived from ``first`` to ``last`` (microseconds since 1970)."""
    since = dt.date(1970, 1, 1) + dt.timedelta(days=first // 86_400_000_000 - FRESH_DAYS)
    raw = wh.read("raw", "stocks", keep_partition=True)

    def bars_since(day: dt.date) -> DataFrame:
        return staging.clean_prices(raw.filter((F.col("year") >= day.year) & (F.col("date") >= F.lit(day))), as_of)

    arrived = F.unix_micros("loaded_at")
    with wh.set_aside(fresh_bars(bars_since(since).filter(arrived.between(first, last))), "fresh-bars") as fresh:
        near = close_moves(fresh, bars_since(since - dt.timedelta(days=NEAR_DAYS)), NEAR_DAYS)
        with wh.set_aside(near, "near-moves") as moves:
            others = fresh.join(moves, KEY, "left_anti")
            if others.take(1):
                moves = moves.unionByName(close_moves(others, staging.clean_prices(raw, as_of)))
            if wh.exists("alerts", "moves"):
                # Only bars of the first instant can have been compared before some of its responses were read.
                stored = wh.read("alerts", "moves").select(*KEY, F.col("previous_date").alias("_seen"))
                wh.replace_rows(moves.filter(arrived == first).join(stored, KEY).filter("_seen <> previous_date").drop("_seen"),
                                "alerts", "moves", KEY, "date")
            return wh.insert_if_absent(moves, "alerts", "moves", KEY, partition_year_of="date")


def move_alerts(wh: Warehouse, least_pct: Decimal = Decimal(5)) -> DataFrame:
    """Recorded moves of at least ``least_pct`` percent up or down, tested on the exact decimal prices."""
    change = F.abs(F.col("close_price") - F.col("previous_close"))
    return wh.read("alerts", "moves").filter(change * F.lit(Decimal(100)) >= F.col("previous_close") * F.lit(least_pct))


def start_move_alerts(spark: SparkSession, landing_dir: str, warehouse_root: str, checkpoint_dir: str,
                      as_of: dt.date | None = None, files_per_batch: int | None = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Load bar landing files as the price ingest does, and record the moves of fresh bars.

    ``as_of`` is the last date a bar may have, by default the day on which a batch runs.
    """
    wh = Warehouse(spark, warehouse_root)
    load_prices = price_batch_loader(wh)

    def load(batch: DataFrame, epoch_id: int) -> None:
        load_prices(batch, epoch_id)
        arrived = F.unix_micros("fetched_at")
        first, last = batch.agg(F.min(arrived), F.max(arrived)).first()
        if first is not None:
            n = record_moves(wh, first, last, as_of or dt.datetime.now(dt.timezone.utc).date())
            log.info("price batch %d: %d fresh bars compared", epoch_id, n)

    writer = (landing_stream(spark, landing_dir, BAR_LANDINGS_SCHEMA, files_per_batch)
              .writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
