"""Staging, features, dimensions and the fact on small hand-made panels."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pregao.operators import features, ingest, marts, staging
from tests.rows import bar, bars, catalog, holidays, listings, payloads, prefix_rules, weekdays

AS_OF = dt.date(2024, 12, 31)


def _staged(spark, rows, as_of=AS_OF):
    return staging.clean_prices(ingest.land_price_bars(bars(spark, rows)), as_of)


def test_clean_prices_filters_and_nulls(spark):
    d = weekdays(dt.date(2024, 3, 4), 8)
    rows = [
        bar(1, 1, "X", d[0], 1_000_001.0),                 # close above one million: dropped
        bar(1, 2, "X", d[1], 10.0, open_=-5.0, volume=-1),  # open nulled, volume 0
        bar(1, 3, "X", d[2], 15.0, open_=10.0, high=15.0, low=10.0),   # +50%: not suspicious
        bar(1, 4, "X", d[3], 15.01, open_=10.0, high=15.01, low=10.0),  # suspicious
        bar(1, 5, "X", dt.date(2025, 1, 2), 10.0),         # after as_of: dropped
        bar(1, 6, "X", d[4], 10.0, high=12.0, low=0.0),    # low 0 becomes NULL
    ]
    out = {r.date: r for r in _staged(spark, rows).collect()}
    assert sorted(out) == [d[1], d[2], d[3], d[4]]
    assert out[d[1]].open_price is None and out[d[1]].volume == 0
    assert out[d[1]].is_suspicious is False
    assert out[d[2]].is_suspicious is False and out[d[3]].is_suspicious is True
    assert out[d[2]].intraday_range == pytest.approx(5.0)
    assert out[d[2]].intraday_range_pct == pytest.approx(50.0)
    assert out[d[4]].low_price is None and out[d[4]].intraday_range_pct is None


def test_returns_count_rows_and_holiday_bars_feed_the_next_return(spark):
    days = [dt.date(2024, 4, 19), dt.date(2024, 4, 21), dt.date(2024, 4, 22)]   # 21 April: holiday
    closes = [100.0, 110.0, 121.0]
    prices = _staged(spark, [bar(1, i, "BNAA3", d, c) for i, (d, c) in
                             enumerate(zip(days, closes))])
    feats = features.price_features(prices)
    ret = {r.date: r for r in features.stock_returns(feats).collect()}
    assert ret[days[0]].daily_return is None
    assert ret[days[2]].daily_return == pytest.approx(0.1)     # against the holiday bar
    assert ret[days[0]].ytd_return == 0.0
    assert ret[days[2]].ytd_return == pytest.approx(0.21)
    vol = {r.date: r for r in features.stock_volatility(feats).collect()}
    assert days[0] not in vol                                    # first bar has no row
    assert vol[days[1]].volatility_7d is None                    # one return: NULL
    assert vol[days[2]].volatility_7d == pytest.approx(0.0, abs=1e-12)
    cal = marts.dim_date(holidays(spark))
    meta = ingest.stock_metadata(listings(spark))
    stocks = marts.dim_stock(prices, prefix_rules(spark), meta)
    macro = features.market_indicators(staging.clean_indicators(
        ingest.land_indicator_payloads(payloads(spark, []), catalog(spark)), AS_OF))
    fact = marts.daily_market_fact(feats, macro, cal, stocks)
    ids = sorted(r.date_id for r in fact.collect())
    assert ids == [20240419, 20240422]
    r = fact.filter(F.col("date_id") == 20240422).first()
    assert r.daily_return == pytest.approx(0.1) and r.selic_category is None


def test_volatility_percentile_ranks_nulls_first_and_excludes_first_bars(spark):
    d = weekdays(dt.date(2024, 5, 6), 3)
    rows = ([bar(1, i, "AAA", x, c) for i, (x, c) in enumerate(zip(d, [10.0, 11.0, 10.0]))]
            + [bar(2, i, "BBB", x, c) for i, (x, c) in enumerate(zip(d, [10.0, 10.5, 10.0]))]
            + [bar(3, 1, "CCC", d[2], 10.0)])
    vol = {(r.ticker, r.date): r for r in features.stock_volatility(
        features.price_features(_staged(spark, rows))).collect()}
    assert ("CCC.SA", d[2]) not in vol
    assert vol[("AAA.SA", d[1])].volatility_percentile == 0.0     # ties of NULL volatility
    assert vol[("BBB.SA", d[2])].volatility_percentile == 0.0
    assert vol[("AAA.SA", d[2])].volatility_percentile == 1.0


def test_percentile_is_the_same_in_one_task_and_in_many(spark):
    rng = random.Random(3)
    values = [None] * 30 + [0.0] * 30 + [rng.choice([0.01, 0.0100001, 0.02, rng.random()]) for _ in range(200)]
    rows = [(f"T{i}", dt.date(2024, 1, 1 + d), v, i % 40 == 39) for d in range(3) for i, v in enumerate(values)]
    rows += [("ALONE", dt.date(2024, 2, 1), 0.5, False), ("FIRST", dt.date(2024, 2, 2), None, True)]
    frame = spark.createDataFrame(rows, "ticker string, date date, volatility_30d double, is_first_bar boolean")
    together, spread = (sorted(map(str, f(frame).collect()))
                        for f in (features.volatility_percentile, features.spread_volatility_percentile))
    assert together == spread


def _payload(fetch_id, code, records):
    return (fetch_id, code, dt.date(2024, 1, 1), dt.date(2024, 12, 31),
            dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc),
            [{"data": d, "valor": v} for d, v in records])


def test_market_indicators_fill_spreads_and_categories(spark):
    df = payloads(spark, [
        _payload(1, "432", [("02/01/2024", "11.75"), ("03/01/2024", "11.75")]),
        _payload(2, "1", [("02/01/2024", "4.95"), ("03/01/2024", "4.97"), ("05/01/2024", "5.00")]),
        _payload(3, "433", [("01/01/2024", "0.42")]),
    ])
    ind = staging.clean_indicators(ingest.land_indicator_payloads(df, catalog(spark)), AS_OF)
    m = {r.date: r for r in features.market_indicators(ind).collect()}
    assert sorted(m) == [dt.date(2024, 1, d) for d in (1, 2, 3, 5)]
    assert m[dt.date(2024, 1, 1)].selic_category == "Very High"     # NULL rate falls through
    assert m[dt.date(2024, 1, 2)].selic_category == "High"
    assert m[dt.date(2024, 1, 3)].ipca == pytest.approx(0.42)        # carried forward
    assert m[dt.date(2024, 1, 2)].real_interest_rate == pytest.approx(11.33)
    assert m[dt.date(2024, 1, 2)].usd_brl_change is None             # previous row has no quote
    assert m[dt.date(2024, 1, 3)].usd_brl_change == pytest.approx(0.02)
    assert m[dt.date(2024, 1, 5)].selic_category == "Very High"      # FX only
    assert m[dt.date(2024, 1, 5)].selic_cdi_spread is None


def test_clean_indicators_standard_names(spark):
    df = payloads(spark, [_payload(1, "1", [("02/01/2024", "4.95")]),
                          _payload(2, "7832", [("02/01/2024", "4.9")]),
                          _payload(3, "99", [("02/01/2024", "1")])])
    names = {r.indicator_code: r.indicator_name for r in staging.clean_indicators(
        ingest.land_indicator_payloads(df, catalog(spark)), AS_OF).collect()}
    assert names == {"1": "USD_BRL", "7832": "USD_BRL_PTAX", "99": "Unknown"}


def test_dim_date_calendar(spark):
    cal = marts.dim_date(holidays(spark))
    assert cal.count() == 5844
    r = cal.filter(F.col("date") == dt.date(2024, 4, 21)).first()
    assert (r.date_id, r.day_of_week, r.day_name, r.month_name) == (
        20240421, 0, "Sunday   ", "April    ")
    assert r.is_weekend and r.is_holiday and not r.is_trading_day
    r = cal.filter(F.col("date") == dt.date(2021, 1, 1)).first()
    assert (r.iso_year, r.week_of_year, r.quarter_name, r.holiday_name) == (
        2020, 53, "Q1", "New Year's Day")
    assert cal.filter(F.col("date") == dt.date(2024, 2, 29)).first().is_month_end


def test_dim_stock_classification_and_stable_ids(spark):
    d = dt.date(2024, 3, 4)
    prices = _staged(spark, [bar(1, 1, "BNAA3", d, 1.0), bar(1, 2, "BNKA4", d, 1.0),
                             bar(1, 3, "OLAA3", d, 1.0), bar(1, 4, "ZZZZ3", d, 1.0)])
    meta = ingest.stock_metadata(listings(spark))
    dim = {r.ticker: r for r in marts.dim_stock(prices, prefix_rules(spark), meta).collect()}
    assert [dim[t].stock_id for t in sorted(dim)] == [1, 2, 3, 4]
    assert (dim["BNKA4.SA"].sector, dim["BNKA4.SA"].subsector) == ("Financials", "Banks")
    assert dim["BNKA4.SA"].company_name == "BNKA S.A."
    assert dim["ZZZZ3.SA"].sector == "Other" and dim["ZZZZ3.SA"].subsector == "Other"
    assert dim["BNAA3.SA"].market_cap_category == "Large Cap"
    assert dim["OLAA3.SA"].market_cap_category == "Large Cap"
    assert dim["ZZZZ3.SA"].market_cap_category == "Mid Cap"
    prior = spark.createDataFrame([("BNAA3.SA", 1), ("OLAA3.SA", 2)], "ticker string, stock_id long")
    more = prices.unionByName(_staged(spark, [bar(2, 1, "AAAA3", d, 1.0)]))
    again = {r.ticker: r.stock_id for r in
             marts.dim_stock(more, prefix_rules(spark), meta, ids=prior).collect()}
    assert again["BNAA3.SA"] == 1 and again["OLAA3.SA"] == 2
    assert sorted(again[t] for t in ("AAAA3.SA", "BNKA4.SA", "ZZZZ3.SA")) == [3, 4, 5]
    assert again["AAAA3.SA"] == 3


def test_nan_prices_never_reach_staging(spark):
    d = weekdays(dt.date(2024, 3, 4), 2)
    prices = _staged(spark, [bar(1, 1, "X", d[0], 10.0, high=math.nan),
                             bar(1, 2, "X", d[1], math.nan)])
    rows = prices.collect()
    assert len(rows) == 1 and rows[0].high_price is None


def test_volatility_is_ranked_by_date_without_moving_the_prices(spark, capsys):
    days = weekdays(dt.date(2024, 1, 1), 12)
    closes = random.Random(5)
    rows = [bar(1, i, t, d, closes.uniform(5, 9)) for t in ("AAAA3", "BBBB3", "CCCC3") for i, d in enumerate(days)]
    feats = features.price_features(_staged(spark, rows))
    feats.explain("formatted")
    by_date = [part for part in capsys.readouterr().out.split("\n\n") if "Exchange" in part and "hashpartitioning(date#" in part]
    assert by_date and not any("close_price#" in part or "volume#" in part for part in by_date)
    for day in {r.date: None for r in feats.filter("NOT is_first_bar").collect()}:
        on_day = sorted(feats.filter(F.col("date") == F.lit(day)).collect(), key=lambda r: r.volatility_30d or 0)
        ranks = [sum((o.volatility_30d or -1) < (r.volatility_30d or -1) for o in on_day) / 2 for r in on_day]
        assert [r.volatility_percentile for r in on_day] == ranks


def test_features_after_a_date_equal_those_of_the_whole_history(spark):
    days = weekdays(dt.date(2024, 1, 1), 120)
    closes = random.Random(6)
    rows = [bar(1, i, t, d, closes.uniform(5, 9)) for t, n in (("AAAA3", 120), ("BBBB3", 40), ("CCCC3", 118))
            for i, d in enumerate(days[:n] if t != "BBBB3" else days[-n:])]
    prices, mark = _staged(spark, rows), days[116]
    key = ["ticker", "date"]
    want = features.bar_features(prices).filter(F.col("date") > F.lit(mark)).orderBy(*key).collect()
    assert features.bar_features(prices, after=mark).orderBy(*key).collect() == want and len(want) == 7


def test_longest_volatility_equals_one_window_over_all_its_rows(spark):
    days = [dt.date(2023, 1, 2) + dt.timedelta(days=i) for i in range(130)]
    closes = [100 + 7 * ((i * 37) % 11) / 10 for i in range(130)]
    feats = features.bar_features(_staged(spark, [bar(1, i, "A", d, c) for i, (d, c) in enumerate(zip(days, closes))]))
    got = [r.volatility_90d for r in feats.orderBy("date").collect()]
    returns = [None] + [b / a - 1 for a, b in zip(closes, closes[1:])]
    for i, value in enumerate(got):
        seen = [r for r in returns[max(0, i - 89):i + 1] if r is not None]
        assert value == (pytest.approx(statistics.stdev(seen), rel=1e-9) if len(seen) > 1 else None)
    # No frame of 90 rows is left, which would cost 90 steps for every bar.
    assert "-89" not in feats._jdf.queryExecution().optimizedPlan().toString()
