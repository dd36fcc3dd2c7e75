"""Vendor responses that were stored as the text that was sent, turned into the landed tables' form.

A price response is CSV whose first line names its columns; a macro response is a JSON array of
``{data, valor}`` objects.  Both keep what can be read and list what cannot, with the response it came from,
so one broken line costs only itself.  All of it is column expressions over the responses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.functions.columns import normalize_ticker, parse_dmy_date, parse_plain_decimal
from pregao.sources.landings import Landings

#: Columns of a price response and where the landed bars keep them.
PRICE_COLUMNS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}
FAULT_COLUMNS = ["feed", "fetch_id", "position", "series", "fetched_at", "content"]
FAULT_KEY = ["feed", "fetch_id", "position"]

_BLANK = r"^\s*$"
#: A comma outside double quotes: an even number of them follows.
_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"
#: Follows the text of a response while it is parsed, which shows that the response ended where its array did.
_END = "end of response"


# ---------------------------------------------------------------- prices


def _cells(line: Column) -> Column:
    """Fields of a CSV line without surrounding white space and quotes."""
    raw = F.when(line.contains('"'), F.split(line, _COMMA, -1)).otherwise(F.split(line, ",", -1))

    def clean(cell: Column) -> Column:
        cell = F.regexp_replace(cell, r"^\s+|\s+$", "")
        inner = F.regexp_replace(F.regexp_extract(cell, r'(?s)^"(.*)"$', 1), '""', '"')
        return F.when(cell.rlike(r'(?s)^".*"$'), F.regexp_replace(inner, r"^\s+|\s+$", "")).otherwise(cell)

    return F.transform(raw, clean)


def price_lines(responses: DataFrame) -> DataFrame:
    """Every line of CSV price responses: its place, its text, whether it can be read, and the bar it holds.

    ``line_no`` counts the lines after the first, without blank ones.  A response without a usable first
    line gives one row with ``line_no`` 0 and its whole text.
    """
    lines = F.filter(F.split("body", r"\r?\n", -1), lambda x: ~x.rlike(_BLANK))
    headed = responses.select("fetch_id", "symbol", "fetched_at", "body", F.coalesce(lines, F.array()).alias("lines")) \
        .withColumn("header", _cells(F.coalesce(F.get("lines", F.lit(0)), F.lit(""))))
    usable = reduce(Column.__and__, (F.array_contains("header", c) for c in ("Date", *PRICE_COLUMNS)))
    numbered = F.transform(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))),
                           lambda x, i: F.struct((i + 1).alias("line_no"), x.alias("content")))
    whole = F.array(F.struct(F.lit(0).alias("line_no"), F.col("body").alias("content")))
    rows = headed.select("fetch_id", "symbol", "fetched_at", "header",
                         F.explode(F.when(usable, numbered).otherwise(whole)).alias("line")) \
        .select("fetch_id", "symbol", "fetched_at", "header", "line.*") \
        .withColumn("cells", F.when(F.col("line_no") > 0, _cells(F.col("content"))))

    def cell(name: str) -> Column:
        return F.get("cells", F.array_position("header", name).cast("int") - 1)

    cells = rows.select("fetch_id", "line_no", "fetched_at", "symbol", "content",
                        (F.size("cells") == F.size("header")).alias("complete"), cell("Date").alias("day"),
                        *(F.nullif(F.nullif(cell(c), F.lit("")), F.lit("null")).alias(name) for c, name in PRICE_COLUMNS.items()))
    date = F.when(F.col("day").rlike(_DATE), F.try_to_date(F.substring("day", 1, 10), "yyyy-MM-dd"))
    fits = [F.col(c).isNull() | F.col(c).rlike(_WHOLE_NUMBER if c == "volume" else _NUMBER) for c in PRICE_COLUMNS.values()]
    readable = reduce(Column.__and__, fits, F.col("complete") & date.isNotNull())
    return cells.select(
        "fetch_id", "line_no", "fetched_at", "symbol", "content", F.coalesce(readable, F.lit(False)).alias("readable"),
        date.alias("bar_date"), *(F.col(c).try_cast("double").alias(c) for c in ("open", "high", "low", "close")),
        F.col("volume").try_cast("decimal(38,0)").try_cast("bigint").alias("volume"), F.col("adj_close").try_cast("double").alias("adj_close"))


def readable_bars(lines: DataFrame) -> DataFrame:
    """The readable lines in the form of landed bars."""
    return lines.filter("readable").drop("content", "readable")


def unreadable_price_lines(lines: DataFrame) -> DataFrame:
    """Lines and whole responses that cannot be read, each once however often it was delivered."""
    return lines.filter("NOT readable").select(
        F.lit("prices").alias("feed"), "fetch_id", F.col("line_no").alias("position"),
        normalize_ticker("symbol").alias("series"), "fetched_at", "content").dropDuplicates(FAULT_KEY)


# ---------------------------------------------------------------- macro series


def macro_payloads(responses: DataFrame) -> DataFrame:
    """JSON macro responses in the form of landed payloads, with the text of each element and of the whole.

    ``records`` is NULL unless the response is one valid JSON array.  An element that is no record (no
    object, ``data`` no text, ``valor`` neither text nor number) has NULL in place of what it lacks, so the
    positions of the others stay.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f', "{_END}"]')))
    whole = responses.select("fetch_id", "series_code", "fetched_at", "body", parsed.alias("parsed"))
    ended = (F.size(F.try_variant_get("parsed", "$", "array<variant>")) == 2) & (F.try_variant_get("parsed", "$[1]", "string") == _END)

    def part(element: Column, name: str) -> tuple[Column, Column]:
        value = F.try_variant_get(element, f"$.{name}", "variant")
        return value, F.schema_of_variant(value)

    def record(element: Column) -> Column:
        (data, data_kind), (valor, valor_kind) = part(element, "data"), part(element, "valor")
        number = F.try_variant_get(valor, "$", "decimal(38,18)").cast("string")
        return F.struct(
            F.when(data_kind == "STRING", F.try_variant_get(data, "$", "string")).alias("data"),
            F.when(valor_kind == "STRING", F.try_variant_get(valor, "$", "string"))
            .when(valor_kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), number).alias("valor"),
            F.coalesce(F.to_json(element), F.lit("null")).alias("content"))

    records = F.transform(F.try_variant_get("parsed", "$[0]", "array<variant>"), record)
    return whole.select("fetch_id", "series_code", F.lit(None).cast("date").alias("requested_from"),
                        F.lit(None).cast("date").alias("requested_to"), "fetched_at", F.when(ended, records).alias("records"), "body")


def unreadable_macro_records(payloads: DataFrame) -> DataFrame:
    """Elements and whole responses that cannot be read, each once however often it was delivered."""
    element = F.struct(F.lit(None).cast("string").alias("data"), F.lit(None).cast("string").alias("valor"), F.col("body").alias("content"))
    rows = payloads.select("fetch_id", "series_code", "fetched_at", F.col("records").isNotNull().cast("int").alias("first"),
                           F.posexplode(F.coalesce("records", F.array(element))).alias("at", "record"))
    broken = parse_dmy_date("record.data").isNull() | parse_plain_decimal("record.valor").isNull()
    return rows.filter(broken).select(
        F.lit("indicators").alias("feed"), "fetch_id", (F.col("at") + F.col("first")).alias("position"),
        F.col("series_code").alias("series"), "fetched_at", "record.content").dropDuplicates(FAULT_KEY)


class TextLandings(Landings):
    """A landing folder whose price bars and macro series are the readable part of text responses."""

    @property
    def bar_landings(self) -> DataFrame:
        return readable_bars(price_lines(self.price_texts))

    @property
    def series_payloads(self) -> DataFrame:
        return macro_payloads(self.macro_texts).drop("body")
