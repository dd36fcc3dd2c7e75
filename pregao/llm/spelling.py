"""Spelling variants: words one letter apart, found by asking Bloom filters for every edit.

Every edit of a word that could be another word is generated, as a hash only.  The vocabulary lies in
Bloom filters, one for each word length, whose bits for a word share one 64-bit block.  They travel to
all tasks, which ask them for each edit.  Only edits that a filter may hold are spelled out and joined
with the vocabulary itself, which removes what the filters let through in error.

A pair of words is asked for once: from the longer word, or from the one whose letter comes first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import staged, text_slices, utf8

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Letters a word may have, once A-Z are lower case; each is one byte in Latin-1.
LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint8)
RUN = r"[a-zÀ-ÿ]{%d,}"
#: Filter bits for a word, blocks in a page, and pages that travel at a time (64 MB).
WORD_BITS, PAGE, PAGES = 32, 512, 1 << 14
#: Edits hashed at a time, and distinct words a task counts before it passes them on.
STEP, COUNTED = 1 << 19, 200_000
#: Letters of the words that one task asks for; the edits to hash are about a hundred times as many.
TASK_LETTERS = 500_000

_random = np.random.default_rng(11)
LETTER_HASH = _random.integers(0, 1 << 64, 256, np.uint64)
#: Five bits of a block for each value of 16 hash bits.
MASKS = np.bitwise_or.reduce(np.uint64(1) << _random.integers(0, 64, (1 << 16, 5), np.uint64), 1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of letters in whole texts that are long and frequent enough, A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(RUN % min_letters).findall, Counter()
        for b in text_slices(batches, 0):
            for text in utf8(b.column(0)):
                seen.update(find(text.translate(LOWER).decode()))
            if len(seen) > COUNTED:
                yield pa.record_batch([pa.array(list(seen)), pa.array(list(seen.values()))], ["word", "n"])
                seen = Counter()
        yield pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return docs.select(F.col(text_col)).mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


@dataclass(frozen=True)
class Filters:
    """Pages ``first`` and following of all filters; ``shards`` has first page and blocks by word length."""

    shards: dict[int, tuple[int, int]]
    first: int = 0
    blocks: np.ndarray | None = None

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block numbers over all pages, and the bits that a word with such a hash has there."""
        page, blocks = self.shards[length]
        mixed = (hashes ^ hashes >> np.uint64(33)) * BASE
        mixed ^= mixed >> np.uint64(29)
        at = (mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        return at.astype(np.int64) + page * PAGE, MASKS[(mixed & np.uint64(0xFFFF)).astype(np.int64)]

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        at, bits = self.places(hashes, length)
        at -= self.first * PAGE
        here = (at >= 0) & (at < len(self.blocks))
        return here & (self.blocks[np.where(here, at, 0)] & bits == bits)

    def meets(self, length: int) -> bool:
        """Whether words of this length may lie in these pages."""
        page, blocks = self.shards.get(length, (-1, 0))
        return blocks > 0 and page < self.first + len(self.blocks) // PAGE and page + -(-blocks // PAGE) > self.first


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the words of each length and their letters, a row for each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if words else ():
        letters = "".join(words[i] for i in own).encode("latin-1")
        yield own, np.frombuffer(letters, np.uint8).reshape(len(own), -1)


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, BASE)], dtype=np.uint64)


def deletions(letters: np.ndarray) -> np.ndarray:
    """Hash of each word without its letter ``i``, in column ``i``."""
    each = LETTER_HASH[letters] * powers(letters.shape[1])
    upto = np.cumsum(each, 1, dtype=np.uint64)
    return upto - each + (upto[:, -1:] - upto) * BACK


def likely_edits(words: list[str], filters: Filters) -> Iterator[tuple[int, str]]:
    """Word numbers and those edits of the words that the filters may hold."""
    for own, letters in by_length(words):
        length = letters.shape[1]
        if filters.meets(length - 1):
            for a in range(0, len(own), max(1, STEP // length)):
                part = letters[a:a + max(1, STEP // length)]
                last = np.c_[part[:, 1:] != part[:, :-1], np.ones(len(part), bool)]  # of equal neighbours
                for w, i in np.argwhere(filters.may_hold(deletions(part), length - 1) & last).tolist():
                    word = words[own[a + w]]
                    yield own[a + w], word[:i] + word[i + 1:]
        if filters.meets(length):
            scale, columns = powers(length), max(1, STEP // len(LETTERS))
            rows = max(1, columns // length)
            for a in range(0, len(own), rows):
                part = letters[a:a + rows]
                whole = (LETTER_HASH[part] * scale).sum(1, dtype=np.uint64)
                for c in range(0, length, columns):
                    old = part[:, c:c + columns, None]
                    edits = whole[:, None, None] + (LETTER_HASH[LETTERS] - LETTER_HASH[old]) * scale[c:c + columns, None]
                    for w, i, k in np.argwhere(filters.may_hold(edits, length) & (LETTERS > old)).tolist():
                        word = words[own[a + w]]
                        yield own[a + w], word[:c + i] + chr(LETTERS[k]) + word[c + i + 1:]


def filter_pages(words: DataFrame, shards: dict[int, tuple[int, int]]) -> DataFrame:
    """``page, bits``: the filters of all words, in pages that hold about as many words each."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = Filters(shards)
        for b in batches:
            for _, letters in by_length(b.column(0).to_pylist()):
                scaled = LETTER_HASH[letters] * powers(letters.shape[1])
                at, bits = filters.places(scaled.sum(1, dtype=np.uint64), letters.shape[1])
                yield pa.record_batch([pa.array(at // PAGE), pa.array(at % PAGE), pa.array(bits.view(np.int64))],
                                      ["page", "block", "bits"])

    def pack(table: pa.Table) -> pa.Table:
        blocks = np.zeros(PAGE, np.int64)
        np.bitwise_or.at(blocks, table["block"].to_numpy(), table["bits"].to_numpy())
        return pa.table({"page": table["page"][:1], "bits": pa.array([blocks.tobytes()], pa.binary())})

    return staged(words.select("word").mapInArrow(place, "page long, block long, bits long")
                  .groupBy("page").applyInArrow(pack, "page long, bits binary"), "spelling-filters")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each pair of words that are one letter apart, once."""
    shards, total, tasks = {}, 0, 1
    # A row for each word length that occurs.
    for r in words.groupBy(F.length("word").alias("size")).count().orderBy("size").collect():
        blocks = max(64, r["count"] * WORD_BITS // 64)
        shards[r["size"]] = total, blocks
        total += -(-blocks // PAGE)
        tasks += r["count"] * r["size"] // TASK_LETTERS
    pages, context, found = filter_pages(words, shards), words.sparkSession.sparkContext, []
    for first in range(0, max(total, 1), PAGES):
        blocks = np.zeros((min(PAGES, total - first), PAGE), np.uint64)
        for r in pages.filter(F.col("page").between(first, first + PAGES - 1)).collect():
            blocks[r.page - first] = np.frombuffer(r.bits, np.uint64)
        known = context.broadcast(Filters(shards, first, blocks.ravel()))

        def ask(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for b in batches:
                edits = [*likely_edits(b.column(0).to_pylist(), known.value)]
                at = pa.array([i for i, _ in edits], pa.int64())
                yield pa.record_batch([b.column(0).take(at), b.column(1).take(at), pa.array([x for _, x in edits], pa.string())],
                                      ["word", "n", "near"])

        found.append(staged(words.repartition(tasks, "word").mapInArrow(ask, "word string, n long, near string"), "likely-variants"))
    likely = found[0]
    for more in found[1:]:
        likely = likely.unionByName(more)
    return likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def last_forms(forms: DataFrame, hops: int) -> DataFrame:
    """``word, root``: where ``word, form`` links end after at most ``hops`` of them; each pass doubles the way."""
    ends, way = forms.select("word", F.col("form").alias("root")), 1
    while way < hops:
        onward = ends.select(F.col("word").alias("at"), F.col("root").alias("further"))
        ends = staged(ends.join(onward, F.col("root") == F.col("at"), "left")
                      .select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
        way *= 2
    return ends


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10,
                      text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    Words are runs of at least ``min_letters`` letters seen ``min_count`` times.  Of the words one letter
    apart, ``n_near`` of them, the most frequent (the first in code-point order among equals) is the
    ``form`` if it is ``ratio`` times as frequent.  ``root`` is where forms of forms end.  Null and empty
    texts have no words; equal rows count as often as they occur.
    """
    words = staged(word_counts(docs, min_letters, min_count, text_col), "spelling-words")
    near = near_words(words)
    sides = near.select(F.explode(F.array(
        F.struct("word", "n", F.col("near_n").alias("m"), F.col("near").alias("other")),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("n").alias("m"), F.col("word").alias("other"))
    )).alias("side")).select("side.*")
    alone = words.select("word", "n", F.lit(None).cast("long").alias("m"), F.lit(None).cast("string").alias("other"))
    first = F.min(F.when(F.col("other").isNotNull(), F.struct((-F.col("m")).alias("m"), "other")))
    grouped = sides.unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("other").alias("n_near"), first.alias("first"))
    better = -F.col("first.m") >= ratio * F.col("n")
    found = staged(grouped.select("word", "n", "n_near", F.when(better, F.col("first.other")).alias("form"),
                                  F.when(better, -F.col("first.m")).alias("form_n")), "spelling-forms")
    most = found.agg(F.max("n")).head()[0] or 1
    ends = last_forms(found.filter("form IS NOT NULL"), math.ceil(math.log(most, ratio)))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
