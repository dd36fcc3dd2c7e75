"""Repeated runs of lines, found with a suffix array over line ids that Spark builds by prefix doubling.

Every line that occurs more than once gets a rank.  Doubling ranks runs of 2, 4, 8, ... lines by
the sorted pairs of the ranks of their halves, so ranks order the suffixes that start at
each line.  Suffixes that share their first ``n`` lines form one interval with a common prefix of at
least ``n``; two overlapping ranks name it.  In each interval the first place in the corpus
keeps its lines and the later copies lose them.

A run counts once it has ``min_words`` words.  Each line has a word, so no more than
``min_words`` lines are ever needed to tell, and the doublings are few whatever the input.
Overlapping intervals together cover each maximal repeated run in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregao.llm.common import staged, text_slices, utf8

LINE = "doc long, version long, seq int, line int, words int, h1 long, h2 long"
DOC = ["doc", "version"]


def word_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for every line with a word: its number, place among such lines, words and 128-bit hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        names = [x.split()[0] for x in LINE.split(", ")]
        for b in text_slices(batches, 1):
            doc, version, seq, line, words, hashes = [], [], [], [], [], []
            for i, text in zip(b.column(0).to_pylist(), utf8(b.column(1))):
                own = [(k, n, x) for k, x in enumerate(text.split(b"\n")) if (n := len(x.split()))]
                doc += [i] * len(own)
                version += [xxhash.xxh64_intdigest(text, 42)] * len(own)
                seq += range(len(own))
                line += [k for k, _, _ in own]
                words += [n for _, n, _ in own]
                hashes += [xxhash.xxh3_128_digest(x) for _, _, x in own]
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [pa.array(doc, pa.int64()), pa.array(np.array(version, np.uint64).view(np.int64)),
                 *(pa.array(x, pa.int32()) for x in (seq, line, words)),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], names)

    return docs.select(F.col(id_col).cast("long"), text_col).filter(F.col(id_col).isNotNull()).mapInArrow(run, LINE)


def add_rank(lines: DataFrame, first: str, second: str, rank: str) -> DataFrame:
    """Number the pairs ``(first, second)`` that occur more than once, in sorted order; others get null."""
    pairs = lines.filter(F.col(first).isNotNull() & F.col(second).isNotNull()).groupBy(first, second) \
        .agg(F.count("*").alias("n")).filter("n > 1").select(first, second)
    ranked = staged(pairs, "line-pairs").orderBy(first, second).withColumn(rank, F.monotonically_increasing_id())
    return lines.join(ranked, [first, second], "left")


def ranked_lines(lines: DataFrame, min_words: int) -> tuple[DataFrame, int]:
    """Repeated lines with ranks ``r0``, ``r1``, ... of the runs of 1, 2, 4, ... lines from there."""
    # Rows equal in id and text bring each line several times.
    ranked = staged(add_rank(lines, "h1", "h2", "r0").filter("r0 IS NOT NULL").drop("h1", "h2")
                    .dropDuplicates([*DOC, "seq"]), "line-ranks")
    level = 0
    while 2 << level <= min_words:
        half = 1 << level
        ahead = Window.partitionBy(*DOC).orderBy("seq").rangeBetween(half, half)
        paired = ranked.withColumn("next", F.first(f"r{level}").over(ahead))
        ranked = staged(add_rank(paired, f"r{level}", "next", f"r{level + 1}").drop("next"), "line-ranks")
        level += 1
    return ranked, level + 1


def shortest_runs(seq: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the shortest runs with enough words, from each line on and back from each line."""
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(words))
    end = np.searchsorted(total, total[at] + min_words)
    begin = np.searchsorted(total, total[at + 1] - min_words, side="right") - 1
    spans = np.concatenate([np.stack([at, end])[:, end <= len(words)], np.stack([begin, at + 1])[:, begin >= 0]], 1)
    spans = np.unique(spans, axis=1)
    whole = seq[spans[1] - 1] - seq[spans[0]] == spans[1] - 1 - spans[0]  # no unique line in between
    return spans[0][whole], (spans[1] - spans[0])[whole]


def repeated_lines(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, version, cut``: the numbers of the lines that are later copies, for documents that have any.

    Places are ordered by document id, then line.  ``version`` is a hash of the text, which tells rows with
    equal ids apart.
    """
    ranked, levels = ranked_lines(word_lines(docs, id_col, text_col), min_words)
    columns = ["seq", "line", "words", *(f"r{k}" for k in range(levels))]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for at, rows in enumerate(b.column(2)):
                rows = rows.values
                seq, line, words = (rows.field(c).to_numpy() for c in columns[:3])
                ranks = np.stack([rows.field(c).fill_null(-1).to_numpy() for c in columns[3:]])
                start, n = shortest_runs(seq, words, min_words)
                level = np.frexp(n)[1] - 1
                a, z = ranks[level, start], ranks[level, start + n - (1 << level)]
                found.append(np.stack([np.full(len(n), at), line[start], line[start + n - 1], n, a, z])[:, (a >= 0) & (z >= 0)])
            at, first, last, n, a, z = np.concatenate(found, axis=1)
            yield pa.record_batch([b.column(0).take(pa.array(at)), b.column(1).take(pa.array(at)),
                                   *(pa.array(x.astype(np.int32)) for x in (first, last, n)), pa.array(a), pa.array(z)],
                                  ["doc", "version", "first", "last", "n", "a", "z"])

    runs = staged(
        ranked.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("lines"))
        .mapInArrow(windows, "doc long, version long, first int, last int, n int, a long, z long"), "line-runs")
    place = F.struct("doc", "version", "first")
    # Written first: the join can then split the places of a very common run over several tasks.
    kept = staged(runs.groupBy("n", "a", "z").agg(F.min(place).alias("keep"), F.count("*").alias("copies"))
                  .filter("copies > 1").drop("copies"), "first-runs")
    later = runs.join(kept, ["n", "a", "z"]).filter(place > F.col("keep"))
    return later.groupBy(*DOC).agg(F.array_sort(F.array_distinct(F.flatten(
        F.collect_set(F.sequence("first", "last"))))).alias("cut"))


def cut_lines(text: str, cut: list[int]) -> str:
    """The text without the given lines and the blank lines that follow them."""
    gone, kept, after = set(cut), [], False
    for i, line in enumerate(text.split("\n")):
        after = i in gone or after and not line.strip(" \t\r\x0b\x0c")
        if not after:
            kept.append(line)
    return "\n".join(kept)


def delete_repeats(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   cut_col: str = "cut_lines") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted, and the numbers of the deleted lines.

    Null texts and rows without an id stay as they are, with null in ``cut_col``.  Rows equal in id and text
    count as one document.  A column that already has the name of ``cut_col`` is replaced.
    """
    docs = docs.drop(cut_col)
    edits = repeated_lines(docs, min_words, id_col, text_col)
    names, at = docs.columns, docs.columns.index(text_col)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, at):
            columns = list(b.columns)
            texts = columns[at].to_pylist()
            for i, cut in enumerate(columns[-1].to_pylist()):
                if cut:
                    texts[i] = cut_lines(texts[i], cut)
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*names, cut_col])

    with_edits = T.StructType([*docs.schema, T.StructField(cut_col, T.ArrayType(T.IntegerType()))])
    d, e = docs.alias("d"), edits.alias("e")
    same = (F.col(f"d.{id_col}").cast("long") == F.col("e.doc")) & (F.xxhash64(f"d.{text_col}") == F.col("e.version"))
    return d.join(e, same, "left").select("d.*", F.col("e.cut").alias(cut_col)).mapInArrow(edit, with_edits)
