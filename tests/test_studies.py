"""Risk and return studies and missing-series alerts on small made-up tables, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import prod

import numpy as np
import pytest

from pregao.operators import ingest, marts, quality, staging, studies
from tests.rows import bar, bars, holidays, payloads, weekdays

UTC = dt.timezone.utc
DAYS = weekdays(dt.date(2024, 1, 2), 60)


def view(spark, returns):
    """Analysis base of ``{(ticker, sector): returns by day}``."""
    return spark.createDataFrame([(t, s, d, r) for (t, s), rs in returns.items() for d, r in zip(DAYS, rs)],
                                 "ticker string, sector string, date date, daily_return double")


def test_dividends_come_from_one_response(spark):
    at = lambda day, hour=9: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    d1, d2, d3, d4 = (dt.date(2024, 1, d) for d in (2, 3, 4, 5))
    rows = [
        bar(1, 1, "A.SA", d1, 100.0, fetched=at(3)), bar(1, 2, "A.SA", d2, 100.0, fetched=at(3)),
        # A dividend of 10 went ex on the 4th: this response lowers the earlier closes.
        bar(2, 1, "a", d2, 100.0, adj=90.0, fetched=at(5)), bar(2, 2, "a", d3, 90.0, fetched=at(5)),
        bar(2, 3, "a", d3, 90.0, adj=1.0, fetched=at(5)), bar(2, 2, "a", d3, 90.0, fetched=at(5)),
        # Later, but without a usable line for the day before.
        bar(3, 1, "A.SA", d2, 100.0, adj=float("nan"), fetched=at(6)), bar(3, 2, "A.SA", d3, 90.0, adj=45.0, fetched=at(6)),
        bar(4, 1, "A.SA", d4, 99.0, adj=20.0, fetched=at(7)),  # alone: the plain return stands in
        bar(5, 1, "B.SA", d1, 5.0, fetched=at(3)),
    ]
    landed = bars(spark, rows)
    prices = staging.clean_prices(ingest.land_price_bars(landed), dt.date(2024, 12, 31))
    got = {(r.ticker, r.date): r for r in studies.total_returns(prices, landed).collect()}
    a = [got["A.SA", d] for d in (d1, d2, d3, d4)]
    assert [r.total_return for r in a] == [None, pytest.approx(0), pytest.approx(0), pytest.approx(0.1)]
    assert [r.price_return for r in a] == [None, pytest.approx(0), pytest.approx(-0.1), pytest.approx(0.1)]
    assert [r.total_return_index for r in a] == pytest.approx([100, 100, 100, 110])
    assert got["B.SA", d1].total_return_index == 100 and len(got) == 5


def test_risk_against_the_benchmark(spark):
    rng = np.random.default_rng(3)
    index, own = rng.normal(0, 0.01, 60), rng.normal(0, 0.02, 60)
    gaps = [None if i % 3 == 0 else float(x) for i, x in enumerate(own)]
    m = view(spark, {("IDX", "S"): index.tolist(), ("A", "S"): gaps, ("SHORT", "S"): own[:29].tolist()})
    got = studies.benchmark_risk(m, "IDX", DAYS[0], DAYS[-1]).collect()
    keep = np.array([x is not None for x in gaps])
    x, y = own[keep], index[keep]
    assert [tuple(r) for r in got] == [("A", 40, pytest.approx(np.cov(x, y)[0, 1] / np.var(y, ddof=1)), pytest.approx(
        np.std(x - y, ddof=1) * 252 ** 0.5 * 100), pytest.approx((np.prod(1 + x) - np.prod(1 + y)) * 100))]
    assert studies.benchmark_risk(m, "NONE", DAYS[0], DAYS[-1]).count() == 0
    flat = view(spark, {("IDX", "S"): [0.01] * 60, ("A", "S"): own.tolist()})
    assert studies.benchmark_risk(flat, "IDX", DAYS[0], DAYS[-1]).count() == 0


def test_moves_around_rate_changes(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 0.01, (2, 20)).tolist()
    b[:12] = [None] * 12
    m = view(spark, {("A1", "A"): a, ("B1", "B"): b})
    rates = {0: 10.0, 3: 11.0, 6: 11.0, 7: None, 8: 12.0, 17: 9.0}  # too early, none, a gap, a change, too late
    macro = spark.createDataFrame([(DAYS[i] - dt.timedelta(days=0), r) for i, r in rates.items()], "date date, selic_rate double")
    got = {r.sector: r for r in studies.rate_decision_study(m, macro).collect()}
    grown = lambda rs: (prod(1 + r for r in rs) - 1) * 100
    market = [np.mean([r for r in day if r is not None]) for day in zip(a, b)]
    assert set(got) == {"A", "B"} and {(r.change_date, r.rate_before, r.rate_after) for r in got.values()} == {(DAYS[8], 11.0, 12.0)}
    assert got["A"].sector_before_pct == pytest.approx(grown(a[3:8])) and got["A"].sector_after_pct == pytest.approx(grown(a[8:13]))
    assert got["B"].sector_before_pct is None and got["B"].sector_after_pct == pytest.approx(b[12] * 100)
    assert {round(r.market_after_pct, 9) for r in got.values()} == {round(grown(market[8:13]), 9)}
    assert got["B"].market_before_pct == pytest.approx(grown(market[3:8]))


def test_macro_values_never_look_ahead(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    sent = [(1, "432", at(2, 9), [("01/01/2024", "10"), ("02/01/2024", "11"), ("02/01/2024", "11.5")]),
            (2, "432", at(4, 0), [("02/01/2024", "12")]),  # midnight: known from the 5th on
            (3, "432", at(5, 9), [("01/01/2024", "99"), ("bad", "1")]),  # an older date changes nothing
            (4, "432", at(5, 8), [("04/01/2024", "13")]), (5, "X", at(8, 9), [("01/01/2024", "7")])]
    day = dt.date(2024, 1, 1)
    rows = payloads(spark, [(i, c, day, day, t, records) for i, c, t, records in sent])
    end = dt.date(2024, 1, 10)
    got = {(r.date.day, r.series_code): (r.observation_date.day, r.value) for r in studies.macro_as_known(
        rows, marts.dim_date(holidays(spark)), dt.date(2024, 1, 1), end).collect()}
    want = {3: (2, "11.5"), 4: (2, "11.5"), 5: (2, "12"), 8: (4, "13"), 9: (4, "13"), 10: (4, "13")}
    assert got == {(d, "432"): (o, Decimal(v)) for d, (o, v) in want.items()} | {(d, "X"): (1, Decimal(7)) for d in (9, 10)}


def test_alerts_name_their_missing_series(spark):
    rows = [("prices", t, d) for t, at in {"A": (0, 1, 2, 4), "B": (0, 2, 4), "C": (0, 4), "D": (2,)}.items() for d in (DAYS[i] for i in at)]
    rows += [("indicators", "432", DAYS[0]), ("indicators", "432", DAYS[5])]
    stored = spark.createDataFrame(rows, "feed string, series string, date date")
    alerts = quality.missing_data_alerts(stored, marts.dim_date(holidays(spark)))
    got = {(r.feed, r.date): (r.expected, r.missing, r.alert) for r in alerts.collect()}
    prices = [(3, 0, False), (3, 2, True), (4, 1, False), (3, 3, True), (3, 0, False)]
    macro = [(1, i not in (0, 5), i not in (0, 5)) for i in range(6)]
    assert got == {("prices", DAYS[i]): x for i, x in enumerate(prices)} | {("indicators", DAYS[i]): x for i, x in enumerate(macro)}
    named = sorted((r.date, r.series) for r in quality.missing_series(stored, alerts).filter("feed = 'prices'").collect())
    assert named == [(DAYS[1], "B"), (DAYS[1], "C"), (DAYS[3], "A"), (DAYS[3], "B"), (DAYS[3], "C")]
    half = stored.filter("feed = 'prices' AND series IN ('A', 'B')")
    assert quality.missing_data_alerts(half, marts.dim_date(holidays(spark))).filter(
        "date = '%s' AND missing_pct = 50 AND NOT alert" % DAYS[1]).count() == 1
