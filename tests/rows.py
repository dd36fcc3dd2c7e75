"""Builders of small landed tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pregao.sources.landings import (
    BAR_LANDINGS_SCHEMA,
    FX_BARS_SCHEMA,
    HOLIDAYS_SCHEMA,
    LISTINGS_SCHEMA,
    PREFIX_RULES_SCHEMA,
    SERIES_CATALOG_SCHEMA,
    SERIES_PAYLOADS_SCHEMA,
)

T0 = dt.datetime(2024, 1, 10, 9, 0, tzinfo=dt.timezone.utc)


def bar(fetch_id, line_no, symbol, day, close, open_=None, high=None, low=None, volume=1000,
        adj=None, fetched=T0):
    """One landed vendor line; open, high and low default to the close."""
    o = close if open_ is None else open_
    h = close if high is None else high
    lo = close if low is None else low
    return (fetch_id, line_no, fetched, symbol, day, o, h, lo, close, volume,
            close if adj is None else adj)


def bars(spark, rows):
    return spark.createDataFrame(rows, BAR_LANDINGS_SCHEMA)


def fx_bars(spark, rows):
    return spark.createDataFrame(rows, FX_BARS_SCHEMA)


def payloads(spark, rows):
    return spark.createDataFrame(rows, SERIES_PAYLOADS_SCHEMA)


def catalog(spark):
    rows = [
        ("432", "SELIC", "Policy rate", "% per year", "daily", dt.date(2014, 1, 2)),
        ("433", "IPCA", "Inflation", "% per month", "monthly", dt.date(2014, 1, 1)),
        ("1", "USD_BRL", "Exchange rate", "BRL/USD", "daily", dt.date(2014, 1, 2)),
        ("7832", "USD_BRL_PTAX", "Fixing", "BRL/USD", "daily", None),
    ]
    return spark.createDataFrame(rows, SERIES_CATALOG_SCHEMA)


def holidays(spark):
    rows = [(1, 1, "New Year's Day"), (4, 21, "Founders' Day"), (12, 25, "Christmas Day")]
    return spark.createDataFrame(rows, HOLIDAYS_SCHEMA)


def prefix_rules(spark):
    rows = [(1, "BN", "Financials", "Banks"), (2, "BNK", "Financials", "Insurance"),
            (3, "OL", "Energy", "Oil & Gas")]
    return spark.createDataFrame(rows, PREFIX_RULES_SCHEMA)


def listings(spark):
    rows = [("BNAA3.SA", "Bank A", "Financials", "Banks", " large CAP ", "Novo Mercado"),
            ("olaa3", "Oil A", "Energy", "", "Mid Cap", "Level 1"),
            ("OLAA3.SA", "Oil A dup", "Energy", "", "Large Cap", "Level 1")]
    return spark.createDataFrame(rows, LISTINGS_SCHEMA)


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out
