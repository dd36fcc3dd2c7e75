"""Landing to raw: ticker spelling, first arrival, parsing, tagging, FX fallback."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pregao.functions.columns import normalize_ticker
from pregao.operators import ingest
from tests.rows import T0, bar, bars, catalog, fx_bars, payloads

D1, D2, D3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)


def test_normalize_ticker_spellings_and_idempotence(spark):
    df = spark.createDataFrame([("PETR4",), ("vale3",), ("  ITUB4.sa  ",), ("\tBNAA3.SA\n",),
                                ("PETR4.SA",)], "symbol string")
    out = [r[0] for r in df.select(normalize_ticker("symbol")).collect()]
    assert out == ["PETR4.SA", "VALE3.SA", "ITUB4.SA", "BNAA3.SA", "PETR4.SA"]
    twice = df.select(normalize_ticker(normalize_ticker("symbol"))).collect()
    assert [r[0] for r in twice] == out


def test_non_positive_and_nan_closes_are_dropped(spark):
    rows = [bar(1, 1, "PETR4", D1, 10.5), bar(1, 2, "PETR4", D2, 0.0),
            bar(1, 3, "PETR4", D3, 11.0), bar(1, 4, "PETR4", dt.date(2024, 1, 5), math.nan)]
    raw = ingest.land_price_bars(bars(spark, rows))
    assert sorted(r.date for r in raw.collect()) == [D1, D3]


def test_empty_landing_gives_no_rows(spark):
    assert ingest.land_price_bars(bars(spark, [])).count() == 0


def test_first_arrival_wins_and_later_revisions_are_ignored(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        bar(7, 1, "BNAA3", D1, 20.0, adj=19.0, fetched=later),
        bar(5, 2, "bnaa3.sa", D1, 21.0, adj=20.5, fetched=T0),
        bar(4, 9, " BNAA3 ", D1, 22.0, fetched=T0),   # same instant, lower fetch id wins
        bar(4, 9, " BNAA3 ", D1, 22.0, fetched=T0),   # a repeated copy of that line
    ]
    raw = ingest.land_price_bars(bars(spark, rows)).collect()
    assert len(raw) == 1
    assert raw[0].ticker == "BNAA3.SA" and float(raw[0].close_price) == 22.0
    assert raw[0].loaded_at is not None and raw[0].source == "yahoo_finance"


def test_prices_round_half_even_to_four_places(spark):
    rows = [bar(1, 1, "X", D1, 10.123449999, open_=-5.0, volume=-1)]
    r = ingest.land_price_bars(bars(spark, rows)).first()
    assert str(r.close_price) == "10.1234"
    assert float(r.open_price) == -5.0 and r.volume == -1   # raw keeps them as landed


def test_high_below_low_is_quarantined_not_loaded(spark):
    rows = [bar(1, 1, "X", D1, 10.0, high=9.0, low=11.0), bar(1, 2, "X", D2, 10.0)]
    lines = ingest.price_lines(bars(spark, rows))
    assert [r.date for r in ingest.first_price_arrivals(
        ingest.accepted_price_lines(lines)).collect()] == [D2]
    q = ingest.quarantined_price_lines(bars(spark, rows)).collect()
    assert [(r.line_no, r.rule) for r in q] == [(1, "high_below_low")]


def test_each_line_is_accepted_or_quarantined_with_its_first_rule(spark):
    rows = [bar(1, 1, " x", D1, math.nan, high=1.0, low=2.0), bar(1, 2, "X", D1, 0.00004), bar(1, 3, "X", D1, 5.0, high=4.0, low=6.0),
            bar(1, 3, "X", D1, 5.0, high=4.0, low=6.0), bar(1, 4, "X", D1, 5.0, high=math.nan, low=6.0), bar(1, 5, "X", D1, -1.0)]
    landed = bars(spark, rows)
    held = {r.line_no: r.rule for r in ingest.quarantined_price_lines(landed).collect()}
    assert held == {1: "close_missing", 2: "close_not_positive", 3: "high_below_low", 5: "close_not_positive"}
    accepted = {r.line_no for r in ingest.accepted_price_lines(ingest.price_lines(landed)).collect()}
    assert accepted == {4}


def test_raw_constraint_violations_count_copies_once(spark):
    rows = [bar(1, 1, "x", D1, -1.0), bar(1, 1, "x", D1, -1.0),
            bar(1, 2, "x", D2, math.nan), bar(1, 3, "x", D3, 5.0, high=4.0, low=6.0)]
    out = sorted((r.line_no, r.rule, r.ticker) for r in
                 ingest.raw_constraint_violations(bars(spark, rows)).collect())
    assert out == [(1, "close_not_positive", "X.SA"), (3, "high_below_low", "X.SA")]


def _payload(fetch_id, code, records, fetched=T0):
    return (fetch_id, code, dt.date(2024, 1, 1), dt.date(2024, 1, 31), fetched,
            [{"data": d, "valor": v} for d, v in records])


def test_parse_indicator_records_skips_what_does_not_parse(spark):
    recs = [("02/01/2024", "11.75"), ("15/01/2024", " 11.80 "), ("invalid-date", "1"),
            ("2024-01-16", "1"), ("1/2/2024", "-0.5"), ("31/02/2024", "1"), ("17/01/2024", "1,5"),
            ("18/01/2024", ""), (None, "1"), ("19/01/2024", None), ("02/01/2024", "11.75")]
    df = ingest.parse_indicator_records(payloads(spark, [_payload(1, "432", recs),
                                                         _payload(2, "433", [])]))
    got = sorted((r.position, r.date, str(r.value)) for r in df.collect())
    assert got == [(1, dt.date(2024, 1, 2), "11.750000"), (2, dt.date(2024, 1, 15), "11.800000"),
                   (5, dt.date(2024, 2, 1), "-0.500000"), (11, dt.date(2024, 1, 2), "11.750000")]


def test_tag_indicators_defaults_for_unknown_codes(spark):
    df = payloads(spark, [_payload(1, "432", []), _payload(2, "433", []), _payload(3, "1", []),
                          _payload(4, "0432", [])])
    tags = {r.series_code: (r.indicator_name, r.unit, r.frequency)
            for r in ingest.tag_indicators(df, catalog(spark)).collect()}
    assert tags["432"][2] == "daily" and tags["433"][2] == "monthly"
    assert tags["1"][1] == "BRL/USD"
    assert tags["0432"] == ("Unknown", "", "unknown")


def test_land_indicator_payloads_keeps_first_arrival(spark):
    later = T0 + dt.timedelta(days=3)
    df = payloads(spark, [_payload(9, "432", [("02/01/2024", "12.00")], fetched=later),
                          _payload(3, "432", [("02/01/2024", "11.75"), ("02/01/2024", "11.50")]),
                          _payload(4, "11", [("02/01/2024", "1")])])
    rows = {(r.indicator_code, r.date): r for r in
            ingest.land_indicator_payloads(df, catalog(spark)).collect()}
    assert str(rows[("432", dt.date(2024, 1, 2))].value) == "11.750000"
    assert rows[("11", dt.date(2024, 1, 2))].indicator_name == "Unknown"


def test_fx_fallback_only_when_series_one_is_absent(spark):
    fx = fx_bars(spark, [(1, 1, T0, D1, 5.0, 5.0, 5.0, 4.951234567, 0, 4.95),
                         (1, 2, T0, D1, 5.0, 5.0, 5.0, 9.9, 0, 9.9),
                         (1, 3, T0, D2, 5.0, 5.0, 5.0, math.nan, 0, 1.0)])
    without = ingest.land_indicator_payloads(
        payloads(spark, [_payload(1, "432", [("02/01/2024", "11.75")])]), catalog(spark))
    rows = ingest.fx_fallback(without, fx).collect()
    assert [(r.indicator_code, r.date, str(r.value), r.unit) for r in rows] == [
        ("USDBRL", D1, "4.951235", "BRL/USD")]
    with_fx = ingest.land_indicator_payloads(
        payloads(spark, [_payload(1, "1", [("02/01/2024", "4.95")])]), catalog(spark))
    assert ingest.fx_fallback(with_fx, fx).count() == 0


def test_feed_gaps_and_seed_collisions(spark):
    from tests.rows import listings

    raw = ingest.land_price_bars(bars(spark, [bar(1, 1, "BNAA3", D1, 10.0)]))
    ind = ingest.land_indicator_payloads(
        payloads(spark, [_payload(1, "432", [("02/01/2024", "11.75")])]), catalog(spark))
    gaps = sorted(tuple(r) for r in
                  ingest.feed_gaps(listings(spark), raw, catalog(spark), ind).collect())
    assert gaps == [("indicators", "1"), ("indicators", "433"), ("indicators", "7832"),
                    ("prices", "OLAA3.SA")]
    meta = {r.ticker: r for r in ingest.stock_metadata(listings(spark)).collect()}
    assert meta["OLAA3.SA"].company_name == "Oil A dup"    # "OLAA3.SA" sorts before "olaa3"
    assert meta["BNAA3.SA"].market_cap_category == " large CAP "


def test_lookback_slice_bounds_are_inclusive(spark):
    days = [dt.date(2026, 1, d) for d in (3, 4, 9, 10)]
    raw = ingest.land_price_bars(bars(spark, [bar(1, i, "X", d, 10.0)
                                               for i, d in enumerate(days)]))
    got = sorted(r.date for r in ingest.lookback_slice(raw, dt.date(2026, 1, 9)).collect())
    assert got == [dt.date(2026, 1, 4), dt.date(2026, 1, 9)]
    assert raw.filter(F.col("date") > dt.date(2026, 1, 9)).count() == 1
