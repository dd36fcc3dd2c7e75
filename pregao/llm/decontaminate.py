"""Benchmark decontamination with one Aho-Corasick automaton over the test items.

Test texts and documents are normalised alike: lower case, words of letters and digits.  Every
test word gets a code of two symbols, so a window costs the automaton two nodes a word, however long
the words are.  It scans the codes of each text once; what it finds is mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import per_process, staged, text_slices, utf8

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z and turns whatever is no letter, digit or non-ASCII byte into a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))
#: Test words in one automaton (about), which bounds a worker's memory; a larger benchmark takes several scans.
AUTOMATON_WORDS = 1 << 19
HITS = "array<struct<item:string,first:int,last:int,start:int,end:int>>"


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class Windows(NamedTuple):
    """Codes of the test words, an automaton over windows of them, and each window's length and items."""

    codes: dict[bytes, str]
    automaton: object
    sizes: array
    owners: list[Sequence[str]]


def word_code(n: int) -> str:
    """Two symbols from separate ranges, so no code starts inside another, and few enough that nodes stay small."""
    return chr(1024 + (n >> 10)) + chr(n & 1023)


#: Stands for words that no test has; no code starts with it.
UNKNOWN = "\0\0"


def build_automaton(items: tuple[tuple[str, bytes], ...], window: int) -> Windows:
    """All windows of the items' words; an item with fewer words is one window."""
    import ahocorasick

    found = Windows({}, ahocorasick.Automaton(ahocorasick.STORE_INTS), array("i"), [])
    codes, automaton, sizes, owners = found
    for item, text in items:
        words = [codes.get(w) or codes.setdefault(w, word_code(len(codes))) for w in normal_words(text)]
        alone = (item,)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            key = "".join(words[i:i + window])
            at = automaton.get(key, -1)
            if at < 0:
                automaton.add_word(key, len(owners))
                sizes.append(len(key) // 2)
                owners.append(alone)
            elif len(owners[at]) == 1 and owners[at][0] != item:
                owners[at] = [owners[at][0], item]
            elif owners[at][-1] != item:
                owners[at].append(item)
    if owners:
        automaton.make_automaton()
    return found


def find_hits(tests: Windows, text: bytes) -> tuple[int, list[dict]]:
    """Word count, and for each item the runs of words (and characters) inside its windows."""
    words = normal_words(text)
    if not words or not tests.owners:
        return len(words), []
    found = [(last // 2 + 1, at) for last, at in tests.automaton.iter("".join(map(tests.codes.get, words, repeat(UNKNOWN))))]
    if not found:
        return len(words), []
    runs: dict[str, list[list[int]]] = defaultdict(list)
    for start, end, at in sorted((end - tests.sizes[at], end, at) for end, at in found):
        for item in tests.owners[at]:
            if runs[item] and start <= runs[item][-1][1]:
                runs[item][-1][1] = max(runs[item][-1][1], end)
            else:
                runs[item].append([start, end])
    spans = [m.span() for m in WORD.finditer(text.decode())]
    return len(words), [{"item": item, "first": a, "last": b - 1, "start": spans[a][0], "end": spans[b - 1][1]}
                        for item in sorted(runs) for a, b in runs[item]]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_hit, items, hits`` for every document.

    ``hits`` lists runs of words inside occurring windows, with word numbers (both inclusive)
    and character offsets; ``n_hit`` counts distinct words in them; ``items`` are the test
    items concerned, as strings in order.  An item shorter than ``window`` words counts as one window,
    an item or text without words matches nothing, and null texts have no words.
    """
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")) \
        .filter("item IS NOT NULL AND text IS NOT NULL")
    size = tests.agg(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).head()[0] or 0
    parts = max(1, -(-size // AUTOMATON_WORDS))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if parts > 1:  # ids may repeat or be null, so each row gets a number to bring its scans together
        numbered = staged(texts.withColumn("row", F.monotonically_increasing_id()), "benchmark-texts")
        texts = numbered.select(F.struct("row", "doc_id").alias("doc_id"), "text")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, hits {HITS}"

    def scan(part: int) -> DataFrame:
        rows = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        items = docs.sparkSession.sparkContext.broadcast(tuple((r[0], r[1].encode()) for r in rows))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = per_process(build_automaton, items.value, window)
            for b in text_slices(batches, 1):
                found = [find_hits(automaton, t) for t in utf8(b.column(1))]
                yield pa.record_batch([b.column(0), pa.array([n for n, _ in found], pa.int64()),
                                       pa.array([h for _, h in found], HIT_TYPE)], ["doc_id", "n_words", "hits"])

        return texts.mapInArrow(run, schema)

    found = scan(0)
    if parts > 1:
        scans = reduce(DataFrame.unionByName, [staged(scan(i), "benchmark-scan") for i in range(parts)])
        found = scans.groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                            F.flatten(F.collect_list("hits")).alias("hits")) \
            .withColumn("doc_id", F.col("doc_id.doc_id"))
    words = F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"])))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))).alias("items"), "hits")


HIT_TYPE = pa.list_(pa.struct([("item", pa.string()), *((n, pa.int32()) for n in ("first", "last", "start", "end"))]))
