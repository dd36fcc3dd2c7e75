"""Warehouse behaviour: idempotent loads, incremental equals full refresh, plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pregao.operators import ingest
from pregao.plans import jobs, refresh
from pregao.sources.landings import Landings
from pregao.sources.warehouse import Warehouse, new_run_dir
from tests.conftest import data_dir
from tests.rows import bar, bars

D1, D2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def test_insert_if_absent_keeps_stored_rows_and_counts(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-insert"))
    first = ingest.land_price_bars(bars(spark, [bar(1, 1, "X", D1, 10.0)]))
    assert wh.insert_if_absent(first, "raw", "stocks", ["ticker", "date"],
                               partition_year_of="date") == 1
    # A reload of the same key with a new price inserts nothing and keeps the old price.
    revised = ingest.land_price_bars(bars(spark, [bar(2, 1, "X", D1, 99.0),
                                                  bar(2, 2, "X", D2, 11.0)]))
    assert wh.insert_if_absent(revised, "raw", "stocks", ["ticker", "date"],
                               partition_year_of="date") == 1
    assert wh.insert_if_absent(revised, "raw", "stocks", ["ticker", "date"],
                               partition_year_of="date") == 0
    stored = {r.date: float(r.close_price) for r in wh.read("raw", "stocks").collect()}
    assert stored == {D1: 10.0, D2: 11.0}
    assert "year" not in wh.read("raw", "stocks").columns


def test_bounds_are_noted_and_rows_replaced_by_year(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = lambda *x: spark.createDataFrame([(t, dt.date(y, 1, 2), v) for t, y, v in x], "ticker string, date date, v int")
    wh.write(rows(("A", 2020, 1), ("A", 2022, 1)), "x", "t", partition_year_of="date")
    assert wh.bounds("x", "t") == (dt.date(2020, 1, 2), dt.date(2022, 1, 2)) and wh.bounds("x", "none") is None
    wh.replace_rows(rows(("A", 2022, 5), ("B", 2023, 6)), "x", "t", ["ticker", "date"], "date")
    assert {(r.ticker, r.date.year, r.v) for r in wh.read("x", "t").collect()} == {("A", 2020, 1), ("A", 2022, 5), ("B", 2023, 6)}
    assert Warehouse(spark, wh.root).bounds("x", "t")[1] == dt.date(2023, 1, 2)
    wh.write(rows(("A", 2021, 1)), "x", "t", partition_year_of="date")
    assert wh.bounds("x", "t") == (dt.date(2021, 1, 2),) * 2
    wh.truncate("x", "t")
    assert wh.read("x", "t").count() == 0 and wh.bounds("x", "t") is None
    assert wh.read("x", "t").columns == ["ticker", "date", "v"]
    assert not os.path.exists(f"{wh.root}/_staging") or not os.listdir(f"{wh.root}/_staging")


def test_tables_are_packed_with_zstd(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write(spark.range(3), "x", "t")
    with wh.set_aside(spark.range(3), "copy") as copy:
        files = [*wh.read("x", "t").inputFiles(), *copy.inputFiles()]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_whole_days_are_replaced_without_comparing_keys(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = lambda *x: spark.createDataFrame([(t, d, v) for t, d, v in x], "ticker string, date date, v int")
    wh.write(rows(("A", D1, 1), ("B", D1, 1), ("A", D2, 1)), "x", "t", partition_year_of="date")
    wh.replace_rows(rows(("A", D1, 5), ("C", D1, 6)), "x", "t", ["ticker", "date"], "date", whole=[D1])
    assert {tuple(r) for r in wh.read("x", "t").collect()} == {("A", D1, 5), ("C", D1, 6), ("A", D2, 1)}


def test_layer_report_reads_the_stored_raw_prices(spark, small_root):
    plan = jobs.layer_quality_report(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "raw/stocks" in plan and "bar_landings" not in plan


def test_empty_batches_leave_a_readable_table(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test-empty"))
    empty = ingest.land_price_bars(bars(spark, []))
    assert wh.insert_if_absent(empty, "raw", "stocks", ["ticker", "date"],
                               partition_year_of="date") == 0
    fresh = Warehouse(spark, wh.root)
    assert fresh.read("raw", "stocks").count() == 0
    assert fresh.read("raw", "stocks").columns == empty.columns


def test_incremental_fact_equals_full_refresh_after_the_mark(spark, small_root):
    full = jobs.full_refresh(spark, small_root)
    appended = jobs.fact_incremental(spark, small_root)
    cols = ["date_id", "close_price", "volume", "daily_return", "monthly_return",
            "volatility_30d", "volatility_percentile", "selic_rate", "selic_category"]
    ids = jobs.dim_stock(spark, small_root).select("stock_id", "ticker")
    expect = (full.filter(F.col("date_id") > 20251231).join(ids, "stock_id")
              .select("ticker", *cols).collect())
    prior_path = new_run_dir(spark, "test-prior")
    refresh.full_refresh(spark, small_root, prior_path, dt.date(2025, 12, 31),
                         on_gate_failure="warn")
    got = (appended.join(Warehouse(spark, prior_path).read("marts", "dim_stock")
                         .select("stock_id", "ticker"), "stock_id", "left")
           .select("ticker", *cols).collect())

    def key(r):
        return (r.ticker or "", r.date_id)

    assert len(got) == len(expect) > 0
    for a, b in zip(sorted(got, key=key), sorted(expect, key=key)):
        for c in cols:
            x, y = a[c], b[c]
            if isinstance(x, float) and y is not None:
                assert x == pytest.approx(y, rel=1e-9, abs=1e-12), c
            elif c != "ticker":
                assert x == y, c


def test_fact_plan_has_no_python_udf_cartesian_or_global_price_window(spark, small_root):
    land = Landings(spark, small_root)
    raw = ingest.land_price_bars(land.bar_landings)
    from pregao.operators import features, marts, staging

    prices = staging.clean_prices(raw, jobs.AS_OF)
    macro = features.market_indicators(staging.clean_indicators(
        ingest.land_indicator_payloads(land.series_payloads, land.series_catalog), jobs.AS_OF))
    fact = marts.daily_market_fact(features.price_features(prices), macro,
                                   marts.dim_date(land.holidays),
                                   marts.dim_stock(prices, land.prefix_rules,
                                                   ingest.stock_metadata(land.listings)))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert banned not in plan
    # The staging date bounds reach the landing scan through the deduplication.
    assert "GreaterThanOrEqual(bar_date,2015-01-01)" in plan


def test_every_job_runs_on_odd_rows(spark):
    odd = os.path.join(os.path.dirname(data_dir("sf0.001")), "odd")
    for name in ("land_price_bars", "clean_prices", "stock_volatility", "market_indicators",
                 "raw_constraint_violations", "duplicate_responses", "symbol_spellings",
                 "price_restatements", "indicator_revisions", "load_seeds", "feed_gaps"):
        getattr(jobs, name)(spark, odd).write.format("noop").mode("overwrite").save()


def test_loading_in_fetch_ordered_splits_equals_one_load(spark):
    import random

    rng = random.Random(7)
    base = dt.datetime(2024, 1, 10, 9, 0, tzinfo=dt.timezone.utc)
    rows = []
    for fetch in range(12):
        fetched = base + dt.timedelta(hours=rng.randrange(0, 48))
        for line in range(1, 6):
            day = D1 + dt.timedelta(days=rng.randrange(0, 4))
            close = rng.choice([10.0, 10.5, 11.25, 0.0, 12.0])
            rows.append(bar(fetch, line, rng.choice(["x", " X ", "X.SA"]), day, close,
                            fetched=fetched))
    rows.append(rows[3])   # a line landed twice
    whole = {tuple(r) for r in ingest.land_price_bars(bars(spark, rows)).collect()}
    wh = Warehouse(spark, new_run_dir(spark, "test-splits"))
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    for chunk in (ordered[:20], ordered[20:41], ordered[41:]):
        wh.insert_if_absent(ingest.land_price_bars(bars(spark, chunk)), "raw", "stocks",
                            ["ticker", "date"], partition_year_of="date")
    split = {tuple(r) for r in wh.read("raw", "stocks").collect()}
    assert split == whole
