"""SimHash near-duplicates through a Gray-order hierarchical index.

Fingerprints sorted by Gray rank put values with equal leading bit patterns side by side.
The index groups neighbours into nodes; a node keeps the bits on which all below it agree
(its mask and value), less those its parent already has.  A search adds up the differing
bits on the way down and drops a whole group once they exceed the limit.

Spark deals the distinct fingerprints to many such indexes.  Two that differ in ``b`` bits or fewer agree in at
least one of ``b + 1`` segments, so each travels once for every segment, whatever the size of the corpus.
Where very many agree in a segment, as near copies of one text do, that index would be too large for a task.
Its fingerprints are linked over the values halfway between them, of which each has only a few members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import staged, text_slices, utf8
from pregao.llm.components import component_labels

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints in one index (about), and children of a node.
INDEX_ROWS, FAN_OUT = 1 << 13, 8
#: An index with more fingerprints than this is taken apart.
MOST_ROWS = 16 * INDEX_ROWS


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in over half of the shingles' XXH64 hashes (seed 42); zero without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if n > 1 else words
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - n + 1)
    votes = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, version, fp``: a hash of every text, and its 64-bit fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, 1):
            found = np.array([fingerprint(t, shingle_words) for t in utf8(b.column(1))], np.uint64)
            yield pa.record_batch([b.column(0), b.column(2), pa.array(found.view(np.int64))], ["doc_id", "version", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col)) \
        .mapInArrow(run, "doc_id long, version long, fp long")


def gray_order(fps: np.ndarray) -> np.ndarray:
    """Positions in order of the fingerprints' places in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fps = fps ^ (fps >> np.uint64(shift))
    return np.argsort(fps, kind="stable")


class GrayIndex:
    """Tree over fingerprints that are sorted by Gray rank."""

    def __init__(self, fps: np.ndarray):
        levels = [(fps, np.full(len(fps), FULL))]
        while len(levels[-1][0]) > FAN_OUT:
            v, m = levels[-1]
            starts = np.arange(0, len(v), FAN_OUT)
            agreed = np.bitwise_and.reduceat(m, starts) & ~(
                np.bitwise_or.reduceat(v, starts) ^ np.bitwise_and.reduceat(v, starts))
            levels.append((v[starts], agreed))
        #: From the top down: value, and the bits that the parent has not yet compared.
        self.levels = []
        for i, (v, m) in enumerate(levels):
            above = np.repeat(levels[i + 1][1], FAN_OUT)[: len(v)] if i + 1 < len(levels) else np.uint64(0)
            self.levels.insert(0, (v, m & ~above))

    def search(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and fingerprint positions that differ in at most ``limit`` bits."""
        top = len(self.levels[0][0])
        q, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        spent = np.zeros(len(q), np.uint8)
        for depth, (value, mask) in enumerate(self.levels):
            if depth:
                q, spent = np.repeat(q, FAN_OUT), np.repeat(spent, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                if len(node) and node.max() >= len(value):
                    real = node < len(value)
                    q, spent, node = q[real], spent[real], node[real]
            spent = spent + np.bitwise_count((queries[q] ^ value[node]) & mask[node])
            near = spent <= limit
            q, node, spent = q[near], node[near], spent[near]
        return q, node


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]``; a label is the smallest position of its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (up := labels[labels] != labels).any():
            labels[up] = labels[labels[up]]


def link_near(ids: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints: a star around the smallest id of each group, not all pairs."""
    order = np.argsort(ids, kind="stable")
    ids, fps = ids[order], fps[order].view(np.uint64)
    ranked = gray_order(fps)
    index, labels = GrayIndex(fps[ranked]), np.arange(len(ids))
    for start in range(0, len(ids), 2048):
        q, found = index.search(fps[start:start + 2048], max_bits)
        join_labels(labels, q + start, ranked[found])
    moved = np.flatnonzero(labels != np.arange(len(ids)))
    return ids[moved], ids[labels[moved]]


def halfway_links(groups: DataFrame, max_bits: int) -> DataFrame:
    """The links of :func:`near_links`, found without comparing the fingerprints of a crowded index.

    Two values differ in ``max_bits`` bits or fewer exactly if some value lies within half of that (rounded down) of one
    and half (rounded up) of the other.  Every fingerprint is sent to the values around it, and all that meet
    at one are linked to the smallest id of the closer ones.  No more can meet than a value has neighbours.
    """
    closer, all_around = max_bits // 2, (max_bits + 1) // 2
    flips = [sum(1 << bit for bit in bits) for n in range(all_around + 1) for bits in combinations(range(64), n)]
    around = F.array(*(F.lit(x - (x >> 63 << 64)).cast("long") for x in flips))
    met = groups.select("first", "fp", F.posexplode(around).alias("at", "flip")) \
        .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("middle")) \
        .agg(F.min(F.when(F.col("at") < sum(comb(64, n) for n in range(closer + 1)), F.col("first"))).alias("b"),
             F.collect_list("first").alias("members"))
    return met.filter("b IS NOT NULL AND size(members) > 1").select(F.explode("members").alias("a"), "b").filter("a <> b")


def near_links(groups: DataFrame, max_bits: int, most_rows: int = MOST_ROWS) -> DataFrame:
    """``a, b``: links that connect the rows of ``fp, first`` (distinct fingerprints) at most ``max_bits`` apart."""
    cuts = [i * 64 // (max_bits + 1) for i in range(max_bits + 2)]
    indexes = max(1, groups.count() * (max_bits + 1) // INDEX_ROWS)
    places = [F.pmod(F.xxhash64(F.lit(low), F.shiftrightunsigned(F.shiftleft("fp", 64 - high), 64 - high + low)),
                     F.lit(indexes)) for low, high in zip(cuts, cuts[1:])]

    def link(table: pa.Table) -> pa.Table:
        a, b = link_near(table["first"].to_numpy(), table["fp"].to_numpy(), max_bits)
        return pa.table({"a": a, "b": b})

    def indexed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("index").applyInArrow(link, "a long, b long")

    dealt = groups.select("first", "fp", F.explode(F.array_distinct(F.array(*places))).alias("index"))
    crowded = staged(dealt.groupBy("index").count().filter(F.col("count") > most_rows).select("index"), "crowded-indexes")
    if not crowded.take(1):
        return indexed(dealt)
    apart = dealt.join(crowded, "index", "left_semi").select("first", "fp").distinct()
    return indexed(dealt.join(crowded, "index", "left_anti")).unionByName(halfway_links(apart, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, version, fp, component_id`` of every document.

    ``component_id`` is the smallest id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits.  Texts without words have fingerprint zero and are
    linked like any other.  A row without an id gets a fingerprint and no component.  Where rows share
    an id, ``version`` (a hash of the text) tells their texts apart.
    """
    prints = staged(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = staged(prints.filter("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("first")),
                    "fingerprint-groups")
    labels = component_labels(near_links(groups, max_bits))
    placed = groups.join(labels, groups["first"] == labels["node"], "left") \
        .select("fp", F.coalesce("component", "first").alias("component_id"))
    return prints.join(placed, "fp", "left").select(
        "doc_id", "version", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
