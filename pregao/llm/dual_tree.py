"""Ranked lexical search for many items at once, with a tree over the items and one over the documents.

A document's coordinate for a term is what one occurrence of the term in an item adds to the score; an
item's coordinate is how often it has the term.  A node of either tree holds the largest coordinates
below it, so the product of two nodes bounds the score of every pair below them.  Once that
bound is under the weakest k-th score of the node's items, the whole batch of pairs is dropped, and no
result is lost.

Every task searches its own documents.  The best of all tasks are ranked by Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.common import staged, text_slices, utf8
from pregao.llm.decontaminate import normal_words

#: Bytes of item text that travel at a time; more items take several searches.
ITEM_BYTES = 8 << 20
#: Items in one tree, and the distinct terms they may have together (but for a single item).
BLOCK_ITEMS, BLOCK_TERMS = 256, 8192
#: Items and documents in a leaf, children of a node, and documents in one tree.
ITEM_LEAF, DOC_LEAF, FAN_OUT, TREE_DOCS = 8, 32, 8, 4096
#: Documents that one task searches.
TASK_DOCS = 4 * TREE_DOCS
#: Stands for a missing document id, which comes last.
NO_ID = np.iinfo(np.int64).max


def largest(rows: np.ndarray, size: int) -> np.ndarray:
    """Largest coordinates of every ``size`` neighbouring rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size))


class ItemTree:
    """Items over their own terms; ``levels`` has the nodes' coordinates, leaves first."""

    def __init__(self, numbers: list[int], terms: list[Counter], weights: np.ndarray, k: int):
        # Items that share their rarest term become neighbours.
        order = sorted(range(len(terms)), key=lambda i: max(((weights[t], t) for t in terms[i]), default=(0, 0)))
        self.numbers = np.array(numbers, np.int64)[order]
        own = np.unique(np.fromiter(chain.from_iterable(terms), np.int64))
        self.column = np.full(len(weights), -1)
        self.column[own] = np.arange(len(own))
        self.items = np.zeros((len(terms), len(own)), np.int64)
        for row, i in zip(self.items, order):
            row[self.column[[*terms[i]]]] = [*terms[i].values()]
        self.levels = [largest(self.items.astype(float), ITEM_LEAF)]
        while len(self.levels[-1]) > 1:
            self.levels.append(largest(self.levels[-1], FAN_OUT))
        self.scores = np.zeros((len(terms), k), np.int64)
        self.docs = np.full((len(terms), k), NO_ID)

    def below(self, level: int, node: int) -> slice:
        """The items under a node."""
        size = ITEM_LEAF * FAN_OUT ** level
        return slice(node * size, (node + 1) * size)

    def search(self, docs: DocTree) -> None:
        self._visit(len(self.levels) - 1, 0, docs, len(docs.levels) - 1, np.arange(len(docs.levels[-1])))

    def _visit(self, level: int, node: int, docs: DocTree, depth: int, under: np.ndarray) -> None:
        """Compare an item node with document nodes of one level, and go down where a pair may still count."""
        own = self.below(level, node)
        # The bounds are sums of floats; the margin covers their rounding.
        bounds = docs.levels[depth][under] @ self.levels[level][node] * (1 + 1e-9)
        near = bounds >= max(1, self.scores[own, -1].min())
        under, bounds = under[near], bounds[near]
        if not len(under):
            return
        if depth:
            under = (under[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            under = under[under < len(docs.levels[depth - 1])]
        if level:
            children = range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1])))
            for child in children:
                self._visit(level - 1, child, docs, max(0, depth - 1), under)
        elif depth:
            self._visit(0, node, docs, depth - 1, under)
        else:
            for i in np.argsort(-bounds):
                if bounds[i] < self.scores[own, -1].min():
                    break
                self._rank(own, *docs.leaf_scores(under[i], self.items[own]))

    def _rank(self, own: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        if not (scores >= np.maximum(1, self.scores[own, -1:])).any():
            return
        scores = np.concatenate([self.scores[own], scores], 1)
        ids = np.concatenate([self.docs[own], np.broadcast_to(ids, (len(scores), len(ids)))], 1)
        best = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
        self.scores[own], self.docs[own] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


class DocTree:
    """Documents over the terms of one item tree."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, column: np.ndarray, value: np.ndarray, columns: int):
        # Documents that share their heaviest term become neighbours; the others are left out.
        by_value = np.lexsort((column, value, doc))
        last = by_value[np.r_[np.flatnonzero(np.diff(doc[by_value])), len(doc) - 1]] if len(doc) else by_value
        found = doc[last]
        ranked = found[np.lexsort((-value[last], column[last]))]
        place = np.full(len(ids), -1)
        place[ranked] = np.arange(len(ranked))
        order = np.argsort(place[doc], kind="stable")
        self.ids, self.doc, self.column, self.value = ids[ranked], place[doc][order], column[order], value[order]
        self.starts = np.searchsorted(self.doc, np.arange(len(ranked) + 1))
        leaves = np.zeros((-(-len(ranked) // DOC_LEAF), columns))
        np.maximum.at(leaves, (self.doc // DOC_LEAF, self.column), self.value)
        self.levels = [leaves]
        while len(self.levels[-1]) > FAN_OUT:
            self.levels.append(largest(self.levels[-1], FAN_OUT))

    def leaf_scores(self, leaf: int, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a leaf's documents and their exact scores, a row for each item."""
        first, last = leaf * DOC_LEAF, min((leaf + 1) * DOC_LEAF, len(self.ids))
        starts = self.starts[first:last]
        span = slice(starts[0], self.starts[last])
        return self.ids[first:last], np.add.reduceat(items[:, self.column[span]] * self.value[span], starts - starts[0], 1)


def term_vectors(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of each text that has any, and the occurrences of the given ones."""
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, size = known.value.get, max(1, len(known.value))
        for b in text_slices(batches, 1):
            split = [normal_words(t) for t in utf8(b.column(1))]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            ids = np.fromiter((find(w, -1) for w in chain.from_iterable(split)), np.int64, int(sizes.sum()))
            keys, counts = np.unique((np.repeat(np.arange(len(split)), sizes) * size + ids)[ids >= 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(split) + 1) * size).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % size, counts)]
            yield pa.record_batch([b.column(0), pa.array(sizes), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)) \
        .mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").filter("n > 0")


def term_weights(vectors: DataFrame, documents: int, terms: int) -> np.ndarray:
    """Weight of every term from the number of documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, np.int64)
        for b in batches:
            seen += np.bincount(b.column(0).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(held), pa.array(seen[held])], ["term", "df"])

    df = np.zeros(terms, np.int64)
    for r in vectors.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[r.term] = r.df
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(x) + 1))) for x in df], np.int64)


def item_blocks(items: list[Counter]) -> Iterator[list[int]]:
    """Numbers of the items of each tree."""
    block: list[int] = []
    terms: set[int] = set()
    for i, own in enumerate(items):
        if block and (len(block) == BLOCK_ITEMS or len(terms | own.keys()) > BLOCK_TERMS):
            yield block
            block, terms = [], set()
        block.append(i)
        terms |= own.keys()
    if block:
        yield block


def search_part(docs: DataFrame, rows: list, first: int, k: int, id_col: str, text_col: str) -> DataFrame:
    """``item, item_id, doc_id, score``: the best of each task's documents for every item, numbered from ``first``."""
    numbers: dict[bytes, int] = {}
    items = [Counter(numbers.setdefault(w, len(numbers)) for w in normal_words(r.text.encode())) for r in rows]
    vectors = staged(term_vectors(docs, numbers, id_col, text_col), "term-vectors")
    documents, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head()
    known = docs.sparkSession.sparkContext.broadcast(
        (items, [r.item_id for r in rows], term_weights(vectors, documents, len(numbers))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, names, weights = known.value
        trees = [ItemTree(block, [items[i] for i in block], weights, k) for block in item_blocks(items)]
        for b in (x.slice(i, TREE_DOCS) for x in batches for i in range(0, x.num_rows, TREE_DOCS)):
            ids = b.column(0).fill_null(NO_ID).to_numpy()
            # Python's integers do not overflow, however long the text.
            norm = np.array([25 + 75 * n * documents // total for n in b.column(1).to_pylist()], np.int64)
            term, count = (b.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            doc = np.repeat(np.arange(len(ids)), b.column(2).value_lengths().to_numpy())
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[doc]))
            for tree in trees:
                column = tree.column[term]
                own = (column >= 0) & (value > 0)
                if own.any():
                    tree.search(DocTree(ids, doc[own], column[own], value[own], tree.items.shape[1]))
        for tree in trees:
            item, place = np.nonzero(tree.scores)
            item, ids, scores = tree.numbers[item], tree.docs[item, place], tree.scores[item, place]
            yield pa.record_batch([pa.array(first + item), pa.array([names[i] for i in item], pa.string()),
                                   pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "item_id", "doc_id", "score"])

    # The table is small for the work in it, so its files alone would give too few tasks.
    return vectors.repartition(1 + documents // TASK_DOCS).mapInArrow(run, "item long, item_id string, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item, above 0.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case.  Equal scores rank by
    ascending document id; rows without an id come last.  Items equal in id and text count once.  Null and
    empty texts have no terms, so they neither find nor are found.
    """
    tests = staged(items.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
                   .filter("text IS NOT NULL").distinct(), "search-items")
    size = tests.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    parts = max(1, -(-size // ITEM_BYTES))
    found, items_before = [], 0
    for part in range(parts):
        rows = tests.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        found.append(staged(search_part(docs, rows, items_before, k, id_col, text_col), "search-results"))
        items_before += len(rows)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select(F.col("item_id").cast(items.schema[item_col].dataType), "rank", "doc_id", "score")
