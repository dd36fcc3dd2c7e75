"""Screen statistics on small hand-made tables, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pregao.operators import analytics as an
from pregao.operators import dashboard as db
from tests.test_analytics import base

AS_OF = dt.date(2024, 6, 28)
DAYS = [dt.date(2024, 6, 24) + dt.timedelta(days=i) for i in range(5)]


def rows(frame, *columns):
    return [tuple(r[c] for c in columns or frame.columns) for r in frame.collect()]


@pytest.fixture(scope="module")
def market(spark):
    return base(spark, {
        "AAA": [(dt.date(2022, 1, 3), 500.0, 9.0), *((d, c, s) for d, c, s in zip(DAYS, (10, 12, 8, 9, 11), (1.0, 2.0, 3.0, 4.0, 5.0)))],
        "ZZZ": [(d, c, 10.0) for d, c in zip(DAYS, (20, 20, 30, 40, 10))]})


def test_period_stats_see_the_period_only(market):
    got = {r.ticker: r for r in db.period_stats(market, AS_OF, "1Y").collect()}
    a = got["AAA"]
    assert (float(a.last_price), float(a.high_price), float(a.low_price), a.avg_volume) == (11, 12, 8, 100)
    assert a.period_return_pct == pytest.approx(10.0) and a.last_volatility_pct == pytest.approx(1.0)
    assert got["ZZZ"].period_return_pct == pytest.approx(-50.0)


def test_recent_volume_takes_each_tickers_last_bars(spark):
    frame = spark.sql("SELECT t AS ticker, DATE'2024-01-01' + d AS date, d AS volume, o AS open_price, c AS close_price "
                      "FROM VALUES ('A', 1, 5, 6), ('A', 2, 5, 5), ('A', 3, 5, 4), ('B', 1, NULL, 4) AS v(t, d, o, c)")
    assert sorted(rows(db.recent_volume(frame, 2), "ticker", "volume", "direction")) == [
        ("A", 2, "up"), ("A", 3, "down"), ("B", 1, "down")]


def test_quadrants_compare_with_the_unweighted_mean(spark):
    sectors = spark.createDataFrame([("a", 1.0, 3.0), ("b", 3.0, 1.0), ("c", 2.0, 2.0), ("d", None, 2.0)],
                                    "sector string, avg_return double, avg_volatility double")
    assert sorted(rows(db.risk_return_quadrants(sectors), "sector", "above_return", "above_volatility")) == [
        ("a", False, True), ("b", True, False), ("c", False, False), ("d", None, False)]


def test_price_correlates_with_a_moving_rate_only(market):
    got = {r.ticker: r for r in db.price_macro_correlation(market, AS_OF, "1Y").collect()}
    # Closes 10 12 8 9 11 against rates 1 to 5: covariance -0.25, deviations sqrt(2.5) each.
    assert got["AAA"].corr_price_selic == pytest.approx(-0.1)
    assert got["ZZZ"].corr_price_selic is None and got["AAA"].corr_price_usd is None


def test_rolling_correlation_stats_skip_missing_values(spark):
    frame = spark.createDataFrame([("A", 0.2, None), ("A", 0.4, 1.0), ("A", None, None)],
                                  "ticker string, corr_selic double, corr_usd double")
    r = db.rolling_correlation_stats(frame).first()
    assert (r.mean_corr_selic, r.std_corr_selic) == (pytest.approx(0.3), pytest.approx(0.02 ** 0.5))
    assert (r.mean_corr_usd, r.std_corr_usd) == (1.0, None)


def test_macro_period_stats_keep_a_missing_last_value(spark):
    frame = spark.createDataFrame([(DAYS[0], 10.0, 5.0, 0.1), (DAYS[2], None, 7.0, 0.3), (DAYS[1], 12.0, 6.0, 0.2)],
                                  "date date, selic_rate double, usd_brl double, inflation_rate double")
    got = {r[0]: tuple(r)[1:] for r in db.macro_period_stats(frame).collect()}
    assert got["selic_rate"] == (None, 11.0, 12.0, 10.0) and got["usd_brl"] == (7.0, 6.0, 7.0, 5.0)


def test_horizon_ranks_drop_nulls_and_break_ties_by_ticker(spark):
    frame = spark.createDataFrame([("C", "s", 5.0), ("B", "s", 5.0), ("A", "s", None), ("D", "s", -1.0)],
                                  "ticker string, sector string, return_1y double")
    assert sorted(rows(db.rank_by_horizon(frame, "return_1y", 2), "side", "rank", "ticker")) == [
        ("bottom", 1, "D"), ("bottom", 2, "B"), ("top", 1, "B"), ("top", 2, "C")]


def test_drawdown_stats_and_worst_drawdowns(market, spark):
    got = {r.ticker: r for r in db.drawdown_stats(an.drawdown_analysis(market.filter("date > '2024-01-01'"), AS_OF)).collect()}
    # ZZZ peaks at 40 and falls to 10; its other four days are at the peak.
    assert (got["ZZZ"].deepest_drawdown_pct, got["ZZZ"].deepest_date, got["ZZZ"].mean_drawdown_pct) == (-75.0, DAYS[4], -15.0)
    frame = spark.createDataFrame([("B", -5.0), ("A", -5.0), ("C", -9.0)], "ticker string, max_drawdown_pct double")
    assert rows(db.worst_drawdowns(frame, 2), "ticker") == [("C",), ("A",)]


def test_crisis_reports(spark):
    frame = spark.createDataFrame(
        [("Crash", "A", "x", -10.0, -20.0), ("Crash", "B", "x", -30.0, -40.0), ("Crash", "C", "y", -10.0, -30.0),
         ("Crash", "D", "y", None, None)],
        "period_name string, ticker string, sector string, period_return_pct double, max_drawdown_pct double")
    summary = db.crisis_summary(frame).first()
    assert (summary.avg_return_pct, summary.avg_drawdown_pct, summary.stocks) == (pytest.approx(-50 / 3), -30.0, 4)
    assert sorted(rows(db.crisis_leaders(frame, 1), "side", "rank", "ticker")) == [("best", 1, "A"), ("worst", 1, "B")]
    assert sorted(rows(db.crisis_sector_matrix(frame), "sector", "avg_return_pct")) == [("x", -20.0), ("y", -10.0)]


def test_compared_returns_start_at_the_periods_first_close(market, spark):
    chosen = spark.createDataFrame([("AAA",), ("AAA",)], "ticker string")
    got = rows(an.compare_cumulative_returns(market, chosen, "1Y", AS_OF).orderBy("date"), "ticker", "cumulative_return_pct")
    assert got == [("AAA", pytest.approx(x)) for x in (0.0, 20.0, -20.0, -10.0, 10.0)]
