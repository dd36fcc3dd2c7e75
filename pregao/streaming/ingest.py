"""Streaming loads: landed response files in, first arrivals appended to the raw tables.

A landing folder receives vendor responses as Parquet files, oldest first.
Each micro-batch is deduplicated on the business key (first arrival by
``fetched_at``, ``fetch_id``, line or record position) and appended to the raw
table only where the key is absent.  The only state is the stream's file
checkpoint: restarting resumes after the last committed batch, and a batch
replayed after a failure, or a response landed twice, inserts nothing
because the write is insert-if-absent.  A late response fills only keys that
are still absent.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pregao.operators import ingest
from pregao.sources.landings import BAR_LANDINGS_SCHEMA, SERIES_PAYLOADS_SCHEMA
from pregao.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def landing_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    """Landed files as a stream; without ``files_per_batch`` a batch takes all that has landed since the last."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def price_batch_loader(wh: Warehouse):
    """The ``foreachBatch`` function that loads one micro-batch of bar lines."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        lines = ingest.price_lines(batch)
        first = ingest.first_price_arrivals(ingest.accepted_price_lines(lines))
        n = wh.insert_if_absent(first, "raw", "stocks", ingest.RAW_PRICE_KEY,
                                required=ingest.RAW_PRICE_COLUMNS, partition_year_of="date")
        q = wh.insert_if_absent(ingest.quarantined_price_lines(batch), "quarantine", "stocks",
                                ["fetch_id", "line_no"])
        log.info("price batch %d: %d rows inserted, %d lines quarantined", epoch_id, n, q)

    return load


def indicator_batch_loader(wh: Warehouse, series_catalog: DataFrame):
    """The ``foreachBatch`` function that loads one micro-batch of macro payloads."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        rows = ingest.land_indicator_payloads(batch, series_catalog)
        n = wh.insert_if_absent(rows, "raw", "indicators", ingest.RAW_INDICATOR_KEY,
                                required=ingest.RAW_INDICATOR_COLUMNS, partition_year_of="date")
        log.info("indicator batch %d: %d rows inserted", epoch_id, n)

    return load


def start_price_ingest(spark: SparkSession, landing_dir: str, warehouse_root: str,
                       checkpoint_dir: str, files_per_batch: int | None = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start loading bar landing files into ``raw/stocks`` of the warehouse.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps polling the folder.
    """
    wh = Warehouse(spark, warehouse_root)
    writer = (landing_stream(spark, landing_dir, BAR_LANDINGS_SCHEMA, files_per_batch)
              .writeStream.foreachBatch(price_batch_loader(wh))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_indicator_ingest(spark: SparkSession, landing_dir: str, warehouse_root: str,
                           checkpoint_dir: str, series_catalog: DataFrame,
                           files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start loading macro payload files into ``raw/indicators`` of the warehouse."""
    wh = Warehouse(spark, warehouse_root)
    writer = (landing_stream(spark, landing_dir, SERIES_PAYLOADS_SCHEMA, files_per_batch)
              .writeStream.foreachBatch(indicator_batch_loader(wh, series_catalog))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
