"""Portfolio studies on small made-up price series, with results worked out by hand or by plain numpy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from pregao.operators import portfolio

VIEW = ("ticker string, sector string, date date, year int, close_price decimal(12,4), daily_return double, "
        "selic_rate double, usd_brl double")


def view(spark, rows):
    return spark.createDataFrame(
        [(t, s, d, d.year, Decimal(str(c)), r, 10.0, None)
         for t, s, d, c, r in rows], VIEW)


def test_rotation_holds_last_months_best_sectors(spark):
    gains = {"A": (1.10, 1.20), "B": (1.10, 1.00), "C": (1.30, None), "D": (0.90, 2.00)}  # January, February
    rows = []
    for sector, months in gains.items():
        for month, gain in enumerate(months, 1):
            if gain:
                rows += [(sector, sector, dt.date(2024, month, 2), 100, None),
                         (sector, sector, dt.date(2024, month, 20), 100 * gain, None)]
    rows += [("A", "A", dt.date(2024, 5, 2), 100, None)]  # no April: May is left out
    got = portfolio.sector_rotation(view(spark, rows)).collect()
    assert [(r.month, r.held_sectors) for r in got] == [(dt.date(2024, 2, 1), ["C", "A", "B"])]
    assert got[0].rotation_return_pct == pytest.approx(10.0)  # C has no rows in February
    assert got[0].market_return_pct == pytest.approx(40.0)
    assert got[0].cumulative_rotation_pct == pytest.approx(10.0)


def test_least_variance_weights():
    # Two independent sectors share in inverse proportion to their variance; the third only adds risk.
    cov = np.array([[1.0, 0.0, 2.0], [0.0, 3.0, 2.0], [2.0, 2.0, 9.0]])
    assert portfolio.least_variance_weights(cov) == pytest.approx([0.75, 0.25, 0.0], abs=1e-3)
    assert portfolio.least_variance_weights(np.array([[0.0]])) == pytest.approx([1.0])


def test_allocation_uses_shared_dates_only(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    a, b = [0.01, -0.01, 0.01, -0.01, 0.5], [0.02, 0.02, -0.02, -0.02, None]
    rows = [("A1", "A", d, 1, r) for d, r in zip(days, a)] + [("B1", "B", d, 1, r) for d, r in zip(days, b)]
    got = {r.sector: r for r in portfolio.sector_allocation(view(spark, rows)).collect()}
    assert got["A"].weight == pytest.approx(0.8, abs=1e-3) and got["B"].weight == pytest.approx(0.2, abs=1e-3)
    assert got["A"].annualized_return_pct == pytest.approx(0.0, abs=1e-9)
    assert portfolio.sector_allocation(view(spark, rows[:1])).count() == 0


@pytest.mark.parametrize("block", [1000, 3])
def test_peers_match_a_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(portfolio, "PEER_BLOCK", block)
    rng = np.random.default_rng(5)
    start, n = dt.date(2024, 1, 1), 60
    common = rng.normal(size=n)
    series = {f"T{i}": common * rng.uniform(-1, 1) + rng.normal(size=n) for i in range(8)}
    series["T8"] = series["T1"].copy()  # a twin: equal correlations with all others
    series["FLAT"], series["SHORT"] = np.zeros(n), np.r_[common[:29], [np.nan] * (n - 29)]
    series["T2"][::7] = np.nan
    rows = [(t, "S", start + dt.timedelta(days=i), 1, None if np.isnan(x) else float(x))
            for t, xs in series.items() for i, x in enumerate(xs)]
    got = portfolio.closest_peers(view(spark, rows), start, dt.date(2024, 12, 31), k=4).collect()
    want = {}
    for t in series:
        others = []
        for u in series:
            both = ~np.isnan(series[t]) & ~np.isnan(series[u])
            if t != u and both.sum() >= 30 and "FLAT" not in (t, u):
                others.append((-round(np.corrcoef(series[t][both], series[u][both])[0, 1], 9), u, both.sum()))
        want |= {(t, k): o for k, o in enumerate(sorted(others)[:4], 1)}
    assert {(r.ticker, r.peer_rank): (-round(r.correlation, 9), r.peer_ticker, r.shared_days) for r in got} == want


def test_direction_is_learned_and_never_missing(spark):
    start, rows, close = dt.date(2024, 1, 1), [], 100.0
    for i in range(200):  # closes rise and fall in turn
        new = 110.0 if i % 2 else 100.0
        rows.append(("X", "S", start + dt.timedelta(days=i), new, None if i == 0 else new / close - 1))
        close = new
    m = portfolio.with_next_close(view(spark, rows))
    model = portfolio.fit_direction(m.filter("next_date < '2024-05-01'"))
    got = portfolio.forecast_direction(m, model)
    assert got.filter("probability_up IS NULL").count() == 0 and got.count() == 200
    assert got.filter("actual_up IS NULL").count() == 1
    quality = portfolio.forecast_quality(got.filter("date >= '2024-05-01'")).first()
    assert quality.hit_rate == 1.0 and quality.log_loss < 0.3
    none = portfolio.fit_direction(m.limit(0))
    assert {r.probability_up for r in portfolio.forecast_direction(m, none).collect()} == {0.5}
