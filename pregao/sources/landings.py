"""Landed input tables: names, declared schemas and readers.

Every landed table is read with a declared schema, never inferred, so a
vendor adding or reordering columns cannot change the plan.  Readers are lazy:
filters and projections applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_LANDINGS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_close", T.DoubleType()),
])

FX_BARS_SCHEMA = T.StructType([f for f in BAR_LANDINGS_SCHEMA.fields if f.name != "symbol"])

RECORD_TYPE = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("valor", T.StringType()),
])

SERIES_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("series_code", T.StringType()),
    T.StructField("requested_from", T.DateType()),
    T.StructField("requested_to", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("records", T.ArrayType(RECORD_TYPE)),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("subsector", T.StringType()),
    T.StructField("market_cap_category", T.StringType()),
    T.StructField("listing_segment", T.StringType()),
])

SERIES_CATALOG_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("first_date", T.DateType()),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("holiday_name", T.StringType()),
])

MARKET_PERIODS_SCHEMA = T.StructType([
    T.StructField("period_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

PREFIX_RULES_SCHEMA = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("subsector", T.StringType()),
])

PRICE_TEXTS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MACRO_TEXTS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("series_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "bar_landings": BAR_LANDINGS_SCHEMA,
    "series_payloads": SERIES_PAYLOADS_SCHEMA,
    "fx_bars": FX_BARS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "series_catalog": SERIES_CATALOG_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "market_periods": MARKET_PERIODS_SCHEMA,
    "prefix_rules": PREFIX_RULES_SCHEMA,
}

LANDED_TABLES = tuple(SCHEMAS)


def landing_path(root: str, name: str) -> str:
    """Path of one landed table below ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(landing_path(root, name))


class Landings:
    """Lazy accessors for the landed tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.root, name)

    @property
    def bar_landings(self) -> DataFrame:
        return self.table("bar_landings")

    @property
    def series_payloads(self) -> DataFrame:
        return self.table("series_payloads")

    @property
    def outage_payloads(self) -> DataFrame:
        """Responses of a collector that the exchange-rate service never answered."""
        return self.spark.read.schema(SERIES_PAYLOADS_SCHEMA).parquet(landing_path(self.root, "outage_payloads"))

    @property
    def price_texts(self) -> DataFrame:
        """Price responses as the CSV text that was sent."""
        return self.spark.read.schema(PRICE_TEXTS_SCHEMA).parquet(landing_path(self.root, "price_texts"))

    @property
    def macro_texts(self) -> DataFrame:
        """Macro-series responses as the JSON text that was sent."""
        return self.spark.read.schema(MACRO_TEXTS_SCHEMA).parquet(landing_path(self.root, "macro_texts"))

    @property
    def fx_bars(self) -> DataFrame:
        return self.table("fx_bars")

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def series_catalog(self) -> DataFrame:
        return self.table("series_catalog")

    @property
    def holidays(self) -> DataFrame:
        return self.table("holidays")

    @property
    def market_periods(self) -> DataFrame:
        return self.table("market_periods")

    @property
    def prefix_rules(self) -> DataFrame:
        return self.table("prefix_rules")
