"""Analytics over a small hand-made analysis base."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from pregao.functions.stats import pearson, rolling_pearson
from pregao.operators import analytics as an
from pregao.operators import dashboard as db

MV = ("ticker string, company_name string, sector string, market_cap_category string, "
      "date date, year int, month int, open_price decimal(12,4), close_price decimal(12,4), "
      "volume bigint, daily_return double, monthly_return double, volatility_30d double, "
      "annualized_volatility double, selic_rate double, usd_brl double, inflation_rate double, "
      "selic_category string")


def base(spark, series):
    """series: {ticker: [(date, close, selic)]} -> analysis base with returns."""
    from decimal import Decimal

    rows = []
    for ticker, points in series.items():
        prev = None
        for d, close, selic in points:
            ret = None if prev is None else close / prev - 1
            rows.append((ticker, ticker[:4], "Financials" if ticker < "M" else "Energy", "Mid Cap",
                         d, d.year, d.month, Decimal(str(close)), Decimal(str(close)), 100, ret,
                         None, 0.01, 0.16, selic, 5.0, 0.4, "High"))
            prev = close
    return spark.createDataFrame(rows, MV)


def test_drawdowns_running_peak_and_crisis_first_close(spark):
    days = [dt.date(2020, 2, 3), dt.date(2020, 2, 4), dt.date(2020, 2, 5), dt.date(2020, 2, 6)]
    m = base(spark, {"AAA": [(d, c, 10.0) for d, c in zip(days, [100, 120, 90, 110])]})
    mdd = an.max_drawdowns(m).first()
    assert mdd.max_drawdown_pct == pytest.approx(-25.0)
    assert mdd.max_drawdown_date == days[2]
    periods = spark.createDataFrame([("Crash", dt.date(2020, 2, 1), dt.date(2020, 4, 30))],
                                    "period_name string, start_date date, end_date date")
    c = an.crisis_periods_performance(m, periods).first()
    assert (c.period_return_pct, c.max_drawdown_pct, c.max_gain_pct) == (10.0, -10.0, 20.0)
    dd = an.drawdown_analysis(m, dt.date(2020, 12, 31)).collect()
    assert max(r.drawdown_pct for r in dd) == 0.0


def test_heatmap_places_months_by_number(spark):
    pts = [(dt.date(2023, mth, day), close, 10.0)
           for mth, days in ((3, (1, 31)), (4, (3, 28)), (5, (2, 2)))
           for day, close in zip(days, (100.0, 110.0))][:5]
    m = base(spark, {"AAA": pts})
    row = an.monthly_returns_heatmap(m).first()
    assert row.m1 is None and row.m2 is None and row.m6 is None
    assert row.m3 == 10.0 and row.m4 == 10.0 and row.m5 == 0.0
    season = {r.month: r for r in db.monthly_seasonality(an.monthly_returns_heatmap(m)).collect()}
    assert sorted(season) == [3, 4, 5] and season[5].win_rate == 0.0 and season[3].years == 1


def test_correlation_is_null_for_constant_rates_and_few_pairs(spark):
    rows = [(i, float(i % 7), 11.75, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "i int, r double, flat double, lin double")
    got = df.agg(pearson("r", "flat").alias("c1"), pearson("lin", "lin").alias("c2")).first()
    assert got.c1 is None and got.c2 == pytest.approx(1.0)


def test_rolling_correlation_equals_a_plain_one_over_each_frame(spark):
    rng = random.Random(4)
    rows = []
    for key in ("a", "b"):
        for i in range(120):
            rate = 11.75 if i < 50 else 12.25 if i < 55 else 13.0   # flat for longer than a frame, then two steps
            rows.append((key, i, rng.choice([None, rng.gauss(0, 0.02), 0.01]), rate, rng.choice([None, rng.gauss(5, 1)])))
    frame = spark.createDataFrame(rows, "k string, i int, r double, rate double, fx double")
    got = {(x.k, x.i): x for x in rolling_pearson(frame, "k", "i", "r", {"a": "rate", "b": "fx"}, 20, 5).collect()}
    assert len(got) == 240
    for key, i, *_ in rows:
        inside = [x for x in rows if x[0] == key and i - 20 < x[1] <= i]
        for name, at in (("a", 3), ("b", 4)):
            pairs = [(x[2], x[at]) for x in inside if x[2] is not None and x[at] is not None]
            known = len(pairs) >= 5 and all(len(set(side)) > 1 for side in zip(*pairs))
            value = got[key, i][name]
            assert (value is not None) == known
            if known:
                assert value == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], abs=1e-9)


def test_multi_year_returns_leap_day_cutoff(spark):
    pts = [(dt.date(2023, 2, 27), 50.0, 10.0), (dt.date(2023, 2, 28), 80.0, 10.0),
           (dt.date(2024, 2, 29), 100.0, 10.0)]
    m = base(spark, {"AAA": pts})
    r = an.multi_year_returns(m).first()
    assert r.return_1y == 25.0 and r.return_3y is None
    audit = {a.horizon_years: a for a in an.horizon_price_audit(m).collect()}
    assert audit[1].cutoff_date == dt.date(2023, 2, 28) and audit[1].asof_date == dt.date(2023, 2, 28)


def test_top_movers_ties_by_ticker_and_no_sign_filter(spark):
    d0, d1 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    m = base(spark, {"BBB": [(d0, 10.0, 10.0), (d1, 9.0, 10.0)],
                     "AAA": [(d0, 10.0, 10.0), (d1, 9.0, 10.0)],
                     "CCC": [(d0, 10.0, 10.0)]})
    out = [r.ticker for r in an.top_movers(m, 2).collect()]
    assert out == ["AAA", "BBB"]


def test_screener_default_filters_let_nulls_pass(spark):
    d0 = dt.date(2024, 1, 2)
    m = base(spark, {"AAA": [(d0, 10.0, 10.0)], "ZZZ": [(d0, 10.0, 10.0)]})
    assert an.stock_screener(m).count() == 2
    assert an.stock_screener(m, min_return=-5).count() == 0     # NULL monthly return fails
    assert an.stock_screener(m, sectors=["Energy"]).count() == 1


def test_regime_leaders_and_matrix(spark):
    perf = spark.createDataFrame(
        [("A", "Low (<7%)", 5.0), ("B", "Low (<7%)", 5.0), ("C", "Low (<7%)", -1.0),
         ("A", "High (>=12%)", None)],
        "sector string, selic_regime string, annualized_return_pct double")
    lead = {r.selic_regime: r for r in db.regime_leaders(perf).collect()}
    assert (lead["Low (<7%)"].best_sector, lead["Low (<7%)"].worst_sector) == ("A", "C")
    assert "High (>=12%)" not in lead
    mat = {r.sector: r for r in db.regime_matrix(perf).collect()}
    assert mat["A"].low == 5.0 and mat["A"].high is None and mat["C"].medium is None


def test_best_worst_periods_rank_on_rounded_return(spark):
    pts = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 100.0 + i, 10.0) for i in range(40)]
    m = base(spark, {"AAA": pts})
    out = an.best_worst_periods(m, period_days=30, n=2).collect()
    best = [r for r in out if r.side == "best"]
    assert [r.rank for r in best] == [1, 2]
    assert best[0].start_price_date == best[0].end_date - dt.timedelta(days=30)
    assert best[0].return_pct == round((best[0].end_price / best[0].start_price - 1) * 100, 2)
