"""Text responses: what is read, what is listed as broken, and that they load like parsed ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pregao.operators import ingest
from pregao.plans import text_loads
from pregao.sources import responses
from pregao.sources.landings import MACRO_TEXTS_SCHEMA, PRICE_TEXTS_SCHEMA, Landings
from pregao.sources.warehouse import Warehouse
from tests.rows import T0, catalog

HEAD = "Date,Open,High,Low,Close,Adj Close,Volume"


def price_texts(spark, bodies, fetched=T0):
    return spark.createDataFrame([(i, "bnaa3", fetched, b) for i, b in enumerate(bodies, 1)], PRICE_TEXTS_SCHEMA)


def macro_texts(spark, bodies):
    return spark.createDataFrame([(i, "432", T0, b) for i, b in enumerate(bodies, 1)], MACRO_TEXTS_SCHEMA)


def test_price_lines_are_read_whatever_the_layout(spark):
    # Made-up responses: other column order, extra columns, quotes, CRLF, blank lines, NULL spellings.
    bodies = [f"{HEAD}\n2024-01-02,1,2,0.5,1.5,1.4,100\n",
              'Extra, "Volume" ,Close,"Adj Close",Open,High,Low,Date\r\n\r\n x, "100","1.5",1.4,1,2,0.5, 2024-01-02 00:00:00-03:00\r\n',
              f"\n{HEAD}\n2024-01-02,null,,,1.5,null,\n"]
    rows = {r.fetch_id: r for r in responses.readable_bars(responses.price_lines(price_texts(spark, bodies))).collect()}
    for i in (1, 2):
        assert rows[i][1:] == (1, rows[i].fetched_at, "bnaa3", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100, 1.4)
    assert (rows[3].open, rows[3].low, rows[3].close, rows[3].volume, rows[3].adj_close) == (None, None, 1.5, None, None)


def test_broken_price_lines_cost_only_themselves(spark):
    bad = ["2024-02-30,1,1,1,1,1,1", "2024-01-03,1,1", "2024-01-03,1,N/A,1,1,1,1", '2024-01-03,"1,035.42",1,1,1,1,1',
           "2024-01-03,1,1,1,1,1,1.5", "03/01/2024,1,1,1,1,1,1", "2024-01-03,1,1,1,1,1,1,9", '"2024-01-03,1,1,1,1,1,1']
    bodies = ["\n".join([HEAD, *bad, "", "2024-01-04,1,1,1,1,1,1"]), None, "", "<html>busy</html>", HEAD.replace("Low,", ""), HEAD]
    lines = responses.price_lines(price_texts(spark, bodies).union(price_texts(spark, bodies)))
    got = {(r.fetch_id, r.position): (r.series, r.content) for r in responses.unreadable_price_lines(lines).collect()}
    assert got == {**{(1, i): ("BNAA3.SA", x) for i, x in enumerate(bad, 1)}, **{(i, 0): ("BNAA3.SA", bodies[i - 1]) for i in (2, 3, 4, 5)}}
    assert {(r.fetch_id, r.line_no) for r in responses.readable_bars(lines).collect()} == {(1, len(bad) + 1)}


def test_macro_records_are_read_from_whole_arrays_only(spark):
    good = '{"valor": 4.50, "more": [1], "data": "02/01/2024"}'
    bodies = [f'[{good},\n {{"data":"3/1/2024","valor":" 5 "}}, null, 7, "x", {{"data":"04/01/2024"}}, {{"data":4,"valor":"1"}}, '
              '{"data":"05/01/2024","valor":true}, {"data":"06/01/2024","valor":"1,5"}, {"data":"31/02/2024","valor":"1"}]',
              None, "", "[]", good, f"[{good}", f"[{good}] x", f"[{good}],[{good}]", "<html>busy</html>"]
    payloads = responses.macro_payloads(macro_texts(spark, bodies))
    records = ingest.parse_indicator_records(payloads).collect()
    assert {(r.fetch_id, r.position, r.date.day, float(r.value)) for r in records} == {(1, 1, 2, 4.5), (1, 2, 3, 5.0)}
    broken = {(r.fetch_id, r.position): r.content for r in responses.unreadable_macro_records(payloads).collect()}
    assert set(broken) == {(1, i) for i in range(3, 11)} | {(i, 0) for i in (2, 3, 5, 6, 7, 8, 9)}
    assert broken[1, 3] == "null" and json.loads(broken[1, 9]) == {"data": "06/01/2024", "valor": "1,5"} and broken[6, 0] == bodies[5]


def test_text_and_parsed_responses_load_alike(spark, small_root, tmp_path):
    """The landed tables written out as text give the same raw tables, and loading them again changes nothing."""
    land = Landings(spark, small_root)
    text = lambda c: F.coalesce(F.when(F.isnan(c), None).otherwise(F.col(c).cast("decimal(24,12)")).cast("string"), F.lit("null"))
    line = F.concat_ws(",", "bar_date", *(text(c) for c in ("open", "high", "low", "close", "adj_close")),
                       F.coalesce(F.col("volume").cast("string"), F.lit("")))
    bars = land.bar_landings.filter("abs(open) < 1e9 OR open IS NULL")
    # A line's place decides between copies, so each response keeps its order; gaps in the numbers close up.
    prices = bars.dropDuplicates(["fetch_id", "line_no"]).groupBy("fetch_id", "symbol", "fetched_at").agg(
        F.sort_array(F.collect_list(F.struct("line_no", line.alias("x")))).alias("lines")).select(
        "fetch_id", "symbol", "fetched_at", F.concat_ws("\n", F.lit(HEAD), "lines.x").alias("body"))
    macro = land.series_payloads.select("fetch_id", "series_code", "fetched_at", F.to_json("records").alias("body"))
    wh = Warehouse(spark, str(tmp_path))
    with wh.set_aside(prices, "texts") as prices, wh.set_aside(macro, "texts") as macro:
        inserted = text_loads.load_price_texts(wh, prices), text_loads.load_macro_texts(wh, macro, land.series_catalog)
        raw = {"stocks": ingest.land_price_bars(bars), "indicators": ingest.land_indicator_payloads(land.series_payloads, land.series_catalog)}
        for n, (name, want) in zip(inserted, raw.items()):
            got = wh.read("raw", name)
            assert n == got.count() == want.count()
            assert got.select(*want.columns).exceptAll(want).count() == 0
        unreadable = wh.read("quarantine", "unreadable").count()
        assert text_loads.load_price_texts(wh, prices) == text_loads.load_macro_texts(wh, macro, land.series_catalog) == 0
        assert wh.read("quarantine", "unreadable").count() == unreadable


def test_days_without_new_bars_are_named(spark, tmp_path):
    bodies = [f"{HEAD}\n2024-01-10,1,1,1,1,1,1"]
    later = price_texts(spark, bodies, T0 + dt.timedelta(days=1)).withColumn("fetch_id", F.lit(9).cast("long"))
    wh = Warehouse(spark, str(tmp_path))
    assert text_loads.load_price_texts(wh, price_texts(spark, bodies).union(later)) == 1
    assert sorted(map(tuple, wh.read("quality", "price_arrivals").collect())) == [
        (dt.date(2024, 1, 10), 1, 1, False), (dt.date(2024, 1, 11), 1, 0, True)]


def test_empty_folder_of_responses(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert text_loads.load_price_texts(wh, price_texts(spark, [])) == 0
    assert text_loads.load_macro_texts(wh, macro_texts(spark, []), catalog(spark)) == 0
    assert wh.read("quarantine", "unreadable").count() == wh.read("raw", "stocks").count() == 0
