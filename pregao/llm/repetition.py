"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Word hashes of many documents are laid in one array, and a rolling polynomial hash gives
the n-grams of every length in turn.  An n-gram can only repeat where its shorter
part repeats, so each length looks at what the one before has left.  Shares count the
later copies of an n-gram or line, not its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pregao.llm.common import text_slices, utf8

#: Largest accepted share of characters inside repeated n-grams, by words in the n-gram.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest accepted share of characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20
MIN_WORDS, MAX_REPEAT_WORDS_PERCENT, BASE_WORDS = 50, 50, 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["dup_line_share", *(f"dup_{n}gram_share" for n in MAX_NGRAM_SHARE)]
FLAGS = ["base_failed", "kept"]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts, shares and verdicts of whole texts (UTF-8)."""
    split = [t.split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(texts))
    words = list(chain.from_iterable(split))
    doc = np.repeat(np.arange(len(texts)), n_words)
    ends = np.repeat(np.cumsum(n_words), n_words)
    chars = np.zeros(0, np.int64)
    if words:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = (np.frombuffer(b"".join(words), np.uint8) & 0xC0) != 0x80  # bytes that begin a character
        chars = np.add.reduceat(letters, np.cumsum(sizes) - sizes, dtype=np.int64)
    in_words = np.bincount(doc, chars, len(texts)).astype(np.int64)
    out = {"n_words": n_words, "word_chars": in_words,
           "n_symbols": np.array([len(t) - len(t.translate(None, b"#*$%&|<>")) for t in texts], np.int64)}

    copies, copied = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for i, text in enumerate(texts):
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        if len(lines) > 1 and len(set(lines)) < len(lines):
            seen: set[bytes] = set()
            for line in lines:
                if line in seen:
                    copies[i] += 1
                    copied[i] += len(b"".join(line.split()).decode())
                seen.add(line)
    out["n_dup_lines"] = copies
    total = np.maximum(in_words, 1)
    out["dup_line_share"] = copied / total

    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolling = hashes + (doc.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    place = np.arange(len(words))
    open_at, last = np.ones(len(words) + 1, bool), 1
    for n in range(2, max(MAX_NGRAM_SHARE) + 1):
        if len(words) >= n:
            rolling = rolling[: len(words) - n + 1] * _BASE + hashes[n - 1:]
        if n != BASE_WORDS and n not in MAX_NGRAM_SHARE:
            continue
        if len(words) >= n:
            at = place[: len(rolling)]
            at = at[(at + n <= ends[: len(rolling)]) & open_at[at] & open_at[at + n - last]]
            at = at[_repeated(rolling[at])]
        else:
            at = place[:0]
        open_at, last = np.zeros(len(words) + 1, bool), n
        open_at[at] = True
        if n != BASE_WORDS:
            at = np.delete(at, np.unique(rolling[at], return_index=True)[1])
        steps = np.zeros(len(words) + 1, np.int64)
        steps[at] += 1
        steps[at + n] -= 1
        inside = np.cumsum(steps)[:-1] > 0
        if n == BASE_WORDS:
            out["n_repeat_words"] = np.bincount(doc[inside], minlength=len(texts)).astype(np.int64)
        else:
            out[f"dup_{n}gram_share"] = np.bincount(doc[inside], chars[inside], len(texts)) / total

    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_WORDS_PERCENT * n_words)
    accepted = out["dup_line_share"] <= MAX_LINE_SHARE
    for n, most in MAX_NGRAM_SHARE.items():
        accepted &= out[f"dup_{n}gram_share"] <= most
    out["kept"] = ~out["base_failed"] & accepted
    return out


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, shares and verdict of every whole text; a null or empty text has no words and fails."""
    pairs = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    schema = T.StructType([pairs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in COUNTS),
                           *(T.StructField(c, T.DoubleType()) for c in SHARES),
                           *(T.StructField(c, T.BooleanType()) for c in FLAGS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, 1):
            found = measure(utf8(b.column(1)))
            names = [*COUNTS, *SHARES, *FLAGS]
            yield pa.record_batch([b.column(0), *(pa.array(found[c]) for c in names)], ["doc_id", *names])

    return pairs.mapInArrow(run, schema)


def keep_accepted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, at):
            yield b.filter(pa.array(measure(utf8(b.column(at)))["kept"]))

    return docs.mapInArrow(run, docs.schema)
