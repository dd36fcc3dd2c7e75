"""The daily run can be repeated, makes up for stopped runs and keeps feature tables current."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pregao.operators import ingest, quality, staging
from pregao.plans import refresh
from pregao.sources.landings import Landings
from pregao.sources.warehouse import new_run_dir
from tests.rows import bar, bars

DAY = dt.date(2026, 1, 8)


def fact_rows(wh):
    return {(r.date_id, r.stock_id, r.close_price, r.daily_return)
            for r in wh.read("marts", "fact_daily_market").collect()}


def test_a_stopped_run_is_made_up_for_and_a_second_run_changes_nothing(spark, small_root):
    land = Landings(spark, small_root)
    wh = refresh.build_before(spark, small_root, new_run_dir(spark, "test-daily"), DAY, "warn")
    before = len(fact_rows(wh))
    # As a run leaves the tables that stops right after its raw load.
    arrived = ingest.land_price_bars(refresh._fetched_on(land.bar_landings, DAY))
    assert wh.insert_if_absent(arrived, "raw", "stocks", ingest.RAW_PRICE_KEY, partition_year_of="date") > 0
    first = refresh.daily_refresh(wh, land, DAY)
    after = fact_rows(wh)
    assert first["fact_rows_appended"] == len(after) - before > 0
    again = refresh.daily_refresh(wh, land, DAY)
    assert again["fact_rows_appended"] == 0 and fact_rows(wh) == after
    newest = wh.read("staging", "stg_stocks").agg(F.max("date")).first()[0]
    for name in ("int_stock_returns", "int_stock_volatility"):
        assert wh.read("features", name).agg(F.max("date")).first()[0] == newest


def test_daily_runs_need_no_older_staging_and_equal_a_rebuild(spark, small_root):
    land, last = Landings(spark, small_root), DAY + dt.timedelta(days=1)
    wh = refresh.build_before(spark, small_root, new_run_dir(spark, "test-recent"), DAY, "warn")
    refresh.daily_refresh(wh, land, DAY)
    with wh.set_aside(wh.read("staging", "stg_stocks").filter("date >= '2026-01-01'"), "stg") as this_year:
        wh.write(this_year, "staging", "stg_stocks", partition_year_of="date")
    kept = set(wh.read(*refresh.RECENT_PRICES).inputFiles())
    refresh.daily_refresh(wh, land, last)
    assert kept < set(wh.read(*refresh.RECENT_PRICES).inputFiles())  # bars were added and none written again
    rebuilt = refresh.build_before(spark, small_root, new_run_dir(spark, "test-rebuilt"), last + dt.timedelta(days=1), "warn")
    recent = lambda w: sorted((r.ticker, r.date_id, r.close_price, *(x and round(x, 9) for x in (
        r.yearly_return, r.ytd_return, r.volatility_30d, r.volatility_percentile)))
        for r in w.read("marts", "fact_daily_market").join(w.read("marts", "dim_stock").select("stock_id", "ticker"), "stock_id")
        .filter("date_id >= 20260106").collect())
    assert recent(wh) == recent(rebuilt) != []


def test_suspicious_move_is_exact_at_the_boundary(spark):
    rows = spark.sql("SELECT CAST(1.16 AS DECIMAL(12,4)) AS open_price, CAST(c AS DECIMAL(12,4)) AS close_price "
                     "FROM VALUES (1.74), (1.7401), (0.58), (0.5799) AS t(c)")
    got = {float(r.close_price): r.is_suspicious for r in staging.flag_suspicious(rows).collect()}
    assert got == {1.74: False, 1.7401: True, 0.58: False, 0.5799: True}


def test_failed_gates_raise(spark):
    raw = ingest.land_price_bars(bars(spark, [bar(1, 1, "X", DAY, 10.0)]))
    indicators = spark.createDataFrame([], "loaded_at timestamp, value double, indicator_code string")
    later = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    with pytest.raises(quality.GateFailed):
        quality.require_gate(quality.fresh_load_gate(raw, indicators, later), "fresh load gate")
    with pytest.raises(quality.GateFailed):
        quality.require_gate(quality.backfill_gate(raw, indicators), "backfill gate")


def test_late_responses_bring_the_fact_to_that_of_a_full_refresh(spark, medium_root):
    land = Landings(spark, medium_root)
    known_until, today = dt.date(2025, 12, 1), dt.date(2026, 1, 9)
    wh = refresh.build_before(spark, medium_root, new_run_dir(spark, "test-repair"), known_until, "warn")
    corrected = refresh.repair_fact(wh, land, today)
    assert corrected.count() > 0
    full = refresh.full_refresh(spark, medium_root, new_run_dir(spark, "test-full"), today, on_gate_failure="warn")
    mark = refresh.fact_high_water(wh.read("marts", "fact_daily_market"))

    def rows(view):
        return {(r.ticker, r.date): (r.close_price, round(r.daily_return or 0, 9), r.selic_rate, r.inflation_rate, r.usd_brl)
                for r in view.filter(F.col("date") <= F.lit(mark)).collect()}

    assert rows(refresh.market_view_of(wh)) == rows(full.market_view())
    assert refresh.repair_fact(wh, land, today).count() == 0
