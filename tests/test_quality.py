"""Every data check on tables with at least one violation of its rule."""

from __future__ import annotations

import datetime as dt

import pytest

from pregao.operators import quality
from pregao.plans import refresh

TODAY = dt.date(2024, 1, 5)


@pytest.fixture(scope="module")
def fact(spark):
    return spark.sql("""SELECT CAST(d AS INT) AS date_id, CAST(s AS BIGINT) AS stock_id,
        CAST(c AS DECIMAL(12,4)) AS close_price, CAST(r AS DOUBLE) AS daily_return
        FROM VALUES (20240102, 1, 10, 0.1), (20240103, 1, 0, -1.0), (20240104, 9, 5, 1.0),
                    (20240108, 2, NULL, -1.5), (20991231, 2, 3, NULL), (NULL, NULL, 1, 0) AS v(d, s, c, r)""")


@pytest.fixture(scope="module")
def stocks(spark):
    return spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "stock_id long, ticker string")


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([(20240102 + i, dt.date(2024, 1, 2 + i)) for i in range(7)], "date_id int, date date")


def found(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_row_checks_return_the_violations(spark, fact, stocks, calendar):
    assert found(quality.check_relationships(fact, stocks, calendar)) == [("date", 20991231, 2), ("stock", 20240104, 9)]
    assert found(quality.check_no_future_dates(fact, TODAY)) == [(20240108, 1), (20991231, 1)]
    assert {r.date_id for r in quality.check_positive_prices(fact).collect()} == {20240103, 20240108}
    assert [r.date_id for r in quality.check_valid_returns(fact).collect()] == [20240108]
    rows = spark.createDataFrame([("A", 1, None), ("A", 1, 0.0), (None, 2, -1.0), (None, 2, 3.0)], "ticker string, date int, x double")
    assert sorted(map(str, map(tuple, quality.check_not_null(rows, ["ticker", "x"]).collect()))) == [
        "('ticker', None, 2)", "('ticker', None, 2)", "('x', 'A', 1)"]
    assert found(quality.check_unique(rows, ["ticker", "date"])) == [("A", 1, 2)]
    assert {r.x for r in quality.check_positive(rows, "x").collect()} == {0.0, -1.0}
    assert found(quality.check_accepted_values(rows, "ticker", ["B"])) == [("A", 2)]


def test_suite_counts_the_failures_of_each_test(fact, stocks, calendar):
    tables = {"fact_daily_market": fact, "dim_stock": stocks, "dim_date": calendar}
    got = {r.test_name: (r.failures, r.status) for r in quality.quality_suite(tables, TODAY).collect()}
    failed = {name: n for name, (n, status) in got.items() if status == "FAIL"}
    assert failed == {
        "not_null_fact_daily_market_date_id": 1, "not_null_fact_daily_market_stock_id": 1,
        "not_null_fact_daily_market_close_price": 1, "unique_dim_stock_ticker": 1, "assert_no_future_dates": 2,
        "assert_positive_prices": 2, "assert_valid_returns": 1, "relationships_fact_daily_market_date_id": 1,
        "relationships_fact_daily_market_stock_id": 1}
    assert got["unique_dim_date_date"] == (0, "PASS")


def test_layer_report_names_missing_tables(spark, fact):
    prices = spark.sql("SELECT CAST(c AS DECIMAL(12,4)) AS close_price, h AS high_price, l AS low_price "
                       "FROM VALUES (1, 2, 1), (-1, 2, 1), (1, 1, 2), (NULL, 1, 1) AS v(c, h, l)")
    got = {r.table_name: tuple(r)[1:] for r in quality.layer_quality_report(prices, None, fact).collect()}
    assert got == {"raw_stocks": (4, 3, None, "FAIL"), "raw_indicators": (None, None, None, "NOT FOUND"),
                   "fact": (6, 2, 1, "FAIL")}


def test_profile_counts_repeated_rows(spark, stocks):
    got = quality.table_profile({"stocks": stocks.unionAll(stocks), "none": stocks.limit(0)}).collect()
    assert {r.table_name: (r.row_count, r.column_names) for r in got} == {
        "stocks": (6, ["stock_id", "ticker"]), "none": (0, ["stock_id", "ticker"])}


def test_gates_tell_pass_warn_and_fail(spark):
    now = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)
    indicators = spark.createDataFrame([(now, None, "1")], "loaded_at timestamp, value double, indicator_code string")

    def status(*closes, age=1):
        rows = [(now - dt.timedelta(hours=age), c, "A") for c in closes]
        return quality.fresh_load_gate(spark.createDataFrame(rows, "loaded_at timestamp, close_price double, ticker string"),
                                       indicators, now).first().status

    assert [status(1.0), status(1.0, None), status(1.0, 0.0), status(), status(1.0, age=24)] == [
        "PASS", "WARN", "FAIL", "FAIL", "FAIL"]
    prices = spark.createDataFrame([("A",), ("B",)], "ticker string")
    low = {"price_rows": 2, "tickers": 2, "indicator_rows": 1, "indicators": 2}
    assert {r.check_name for r in quality.backfill_gate(prices, indicators, low).filter("NOT passed").collect()} == {"indicators"}


def test_revisions_and_restatements_differ_from_the_stored_value(spark):
    records = spark.sql("SELECT '1' AS series_code, DATE'2024-01-02' AS date, f AS fetch_id, timestamp'2024-01-03' AS fetched_at, "
                        "CAST(v AS DECIMAL(18,6)) AS value FROM VALUES (1, 5.0), (2, 5.5), (2, 5.5), (3, 5.0) AS t(f, v)")
    stored = spark.sql("SELECT '1' AS indicator_code, DATE'2024-01-02' AS date, CAST(5 AS DECIMAL(18,6)) AS value")
    assert [(r.fetch_id, float(r.new_value)) for r in quality.indicator_revisions(records, stored).collect()] == [(2, 5.5)]

    from pregao.operators import ingest
    from tests.rows import bar, bars

    landed = bars(spark, [bar(1, 1, "X", TODAY, 10.0), bar(2, 1, "X", TODAY, 10.00001), bar(3, 1, "X", TODAY, 10.0, adj=9.0)])
    got = quality.price_restatements(landed, ingest.land_price_bars(landed)).collect()
    assert [(r.fetch_id, float(r.new_adj_close)) for r in got] == [(3, 9.0)]


def test_every_layer_can_be_queried(spark, small_root):
    from pregao.plans import jobs

    assert jobs.run_sql(spark, small_root).count() > 0
    query = " UNION ALL ".join(f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in refresh.LAYER_TABLES)
    assert all(r.n > 0 for r in jobs.run_sql(spark, small_root, query).collect())
