"""Pseudo-likelihood of documents under a bidirectional window network.

The network predicts a word from the two words on either side.  The word itself is never among them, so
training and scoring both predict every word of a text; scoring adds up the log-probabilities.

Every word of the corpus has a probability of its own.  Words seen often enough for the size of the corpus
are known to the network.  They lie in about as many groups as a group has words, and the network predicts the
group and then the word in it.  The last place of a group stands for all its other words, which share its
probability by their counts.  The counts are a Spark table; those of common words travel with the network,
the others are joined.

Texts are split and looked up once.  Training and scoring read the words' places in the network from a table.

Training runs on Spark in rounds.  In each round every task trains a copy of the network on its
own documents, and the copies are averaged by the words they saw.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import staged, text_slices, utf8

WIDTH = 32
OFFSETS = (-2, -1, 1, 2)
ROUNDS, BATCH, RATE = 2, 1024, 0.01
#: Positions scored at a time, and weights in a piece when copies are averaged.
STEP, PIECE = 16384, 4096
#: Words of whole texts that a task lays out at a time (a longer text comes alone).
SLICE_WORDS = 1 << 19
#: A word is common if it is at least one in so many; the scores do not depend on it.
COMMON = 1 << 21


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in the whole corpus, in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for b in text_slices(batches, 1):
            for text in utf8(b.column(1)):
                seen.update(text.lower().split())
            if len(seen) > 1_000_000:
                yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()))], ["word", "n"])
                seen = Counter()
        yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return staged(texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


@dataclass(frozen=True)
class Vocabulary:
    """Common words by falling count, of which the first ``groups * (slots - 1)`` are known to the network."""

    words: list[bytes]
    counts: np.ndarray
    groups: int
    slots: int
    #: Occurrences of each group's unknown words.
    others: np.ndarray

    @property
    def place_type(self) -> np.dtype:
        """How places in the network (and the border) are stored."""
        return np.dtype("<u2" if self.groups * self.slots < 1 << 16 else "<u4")

    @property
    def known(self) -> int:
        return self.groups * (self.slots - 1)


def vocabulary(counts: DataFrame, common: int = COMMON) -> Vocabulary:
    """A word is known if it occurs a quarter of the root of the corpus size, so the network grows slower than the corpus."""
    total = counts.agg(F.sum("n")).head()[0] or 0
    often = math.sqrt(total) / 4
    rows = sorted(counts.filter(F.col("n") >= min(often, total / common)).collect(), key=lambda r: (-r.n, r.word))
    words, n = [bytes(r.word) for r in rows], np.array([r.n for r in rows], np.int64)
    known = int((n >= often).sum())
    groups = max(1, math.isqrt(known))
    slots = known // groups + 1
    others = np.zeros(groups, np.int64)
    for r in counts.groupBy((F.crc32("word") % groups).alias("group")).agg(F.sum("n").alias("n")).collect():
        others[r.group] = r.n
    for word, k in zip(words[:groups * (slots - 1)], n):
        others[zlib.crc32(word) % groups] -= k
    return Vocabulary(words, n, groups, slots, others)


class WordIds(dict):
    """Number of every common word; any other word gets one by its group."""

    def __init__(self, words: Vocabulary):
        super().__init__((w, i) for i, w in enumerate(words.words))
        self.common, self.groups = len(words.words), words.groups
        group = np.array([zlib.crc32(w) % words.groups for w in words.words[words.known:]] + [*range(words.groups)], np.int64)
        #: By number: the word's place in the network, and the logarithm of its share of that place.
        self.place = np.concatenate([np.arange(words.known), words.known + group])
        self.share = np.zeros(len(self.place))
        self.share[words.known:] = -np.log(np.maximum(words.others, 1))[group]
        self.share[words.known:self.common] += np.log(words.counts[words.known:])

    def __missing__(self, word: bytes) -> int:
        return self.common + zlib.crc32(word) % self.groups

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[bytes]]]:
        """Places in the network of all texts' words, words in each text, logarithms of the words' shares, and
        each text's words whose counts are not at hand."""
        split = [t.lower().split() for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        total = int(sizes.sum())
        ids = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int64, total)
        text = np.repeat(np.arange(len(split)), sizes)
        rare: list[list[bytes]] = [[] for _ in split]
        found = np.flatnonzero(ids >= self.common)
        first = np.cumsum(sizes) - sizes
        for t, i in zip(text[found].tolist(), (found - first[text[found]]).tolist()):
            rare[t].append(split[t][i])
        return self.place[ids], sizes, self.share[ids], rare


def with_borders(places: np.ndarray, sizes: np.ndarray, border: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words in a row with two borders between texts, and the words' positions in it."""
    at = np.arange(len(places)) + 2 + 2 * np.repeat(np.arange(len(sizes)), sizes)
    row = np.full(len(places) + 2 * len(sizes) + 2, border)
    row[at] = places
    return row, at


def number_words(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """``doc_id, turn, places, share, rare`` of every text: the round it trains in, its words' places in the
    network (as bytes, which Spark moves at once), the sum of their shares' logarithms, and its words whose
    counts are not at hand."""
    kind = words.place_type
    known = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(known.value)
        for b in text_slices(batches, 1):
            places, sizes, share, rare = ids.look_up(utf8(b.column(1)))
            ends = np.r_[0, np.cumsum(sizes)]
            offsets = pa.py_buffer((ends * kind.itemsize).astype(np.int32))
            stored = pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(places.astype(kind))])
            total = np.r_[0, np.cumsum(share)][ends]
            yield pa.record_batch(
                [b.column(0), b.column(2), stored, pa.array(np.diff(total)), pa.array(rare, pa.list_(pa.binary()))], ["doc_id", "turn", "places", "share", "rare"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).alias("turn")
    return staged(texts.select("doc_id", "text", turn).mapInArrow(
        run, f"doc_id {id_type}, turn long, places binary, share double, rare array<binary>"), "word-places")


def place_slices(batches: Iterator[pa.RecordBatch], column: int,
                 kind: np.dtype) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with about ``SLICE_WORDS`` words each: the rows, their words' places and word counts."""
    for part in text_slices(batches, column, SLICE_WORDS * kind.itemsize):
        stored = part.column(column).to_pylist()
        sizes = np.fromiter(map(len, stored), np.int64, len(stored)) // kind.itemsize
        yield part, np.frombuffer(b"".join(stored), kind).astype(np.int64), sizes


@dataclass(frozen=True)
class Network:
    """All weights in one array; place ``p`` is slot ``p // groups`` of group ``p % groups``."""

    groups: int
    slots: int
    weights: np.ndarray

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Views: a context table for each offset (its last row is the border), outputs of groups and of their slots."""
        size = self.groups * self.slots
        a = len(OFFSETS) * (size + 1) * WIDTH
        b = a + self.groups * (WIDTH + 1)
        return (self.weights[:a].reshape(len(OFFSETS), size + 1, WIDTH), self.weights[a:b].reshape(self.groups, WIDTH + 1),
                self.weights[b:].reshape(self.groups, self.slots, WIDTH + 1))


def new_network(groups: int, slots: int, seed: int = 7) -> Network:
    size = groups * slots
    n = len(OFFSETS) * (size + 1) * WIDTH + (groups + size) * (WIDTH + 1)
    network = Network(groups, slots, np.random.default_rng(seed).normal(0, 0.1, n).astype(np.float32))
    for out in network.parts()[1:]:
        out[..., WIDTH] = 0
    return network


def order_of(values: np.ndarray) -> np.ndarray:
    """Stable order of small numbers; 16 bits sort much faster."""
    return np.argsort(values.astype(np.uint16) if values.max(initial=0) < 1 << 16 else values, kind="stable")


def softmax(hidden: np.ndarray, out: np.ndarray) -> np.ndarray:
    scores = exponentials(hidden, out)
    scores /= row_sums(scores)[:, None]
    return scores


def row_sums(scores: np.ndarray) -> np.ndarray:
    return scores @ np.ones(scores.shape[1], np.float32)  # several times as fast as sum


def exponentials(hidden: np.ndarray, out: np.ndarray) -> np.ndarray:
    scores = hidden @ out.T
    # No activation exceeds one, so the weights tell whether a score can overflow.
    if np.abs(out).sum(1).max() > 60:
        scores.clip(-60, 60, out=scores)
    return np.exp(scores, out=scores)


def chosen_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The part of each row's sum that its chosen column has."""
    return scores[np.arange(len(scores)), chosen].astype(np.float64) / row_sums(scores)


def hidden_layer(tables: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Activations for the words at ``at``, with a one at the end for the outputs' bias."""
    total = tables[0].take(row[at + OFFSETS[0]], 0)
    for table, offset in zip(tables[1:], OFFSETS[1:]):
        total += table.take(row[at + offset], 0)
    hidden = np.ones((len(at), WIDTH + 1), np.float32)
    np.tanh(total, out=hidden[:, :WIDTH])
    return hidden


def by_group(network: Network, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the words at ``at`` by group; in that order their groups and slots, and where each group starts."""
    slot, group = np.divmod(row[at], network.groups)
    order = order_of(group)
    return order, group[order], slot[order], np.searchsorted(group[order], np.arange(network.groups + 1))


def log_probabilities(network: Network, row: np.ndarray, places: np.ndarray) -> np.ndarray:
    tables, groups, slots = network.parts()
    found = np.empty(len(places))
    for i in range(0, len(places), STEP):
        at = places[i:i + STEP]
        order, group, slot, starts = by_group(network, row, at)
        hidden = hidden_layer(tables, row, at[order])
        p = chosen_share(exponentials(hidden, groups), group)
        for g in np.flatnonzero(np.diff(starts)):
            a, b = starts[g], starts[g + 1]
            p[a:b] *= chosen_share(exponentials(hidden[a:b], slots[g]), slot[a:b])
        found[i + order] = np.log(p)
    return found


def gradient(network: Network, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Slope of the mean negative log-probability of the words at ``at``."""
    order, group, slot, starts = by_group(network, row, at)
    at, each = at[order], np.arange(len(at))
    tables, groups, slots = network.parts()
    slope = replace(network, weights=np.zeros_like(network.weights))
    table_slope, group_slope, slot_slope = slope.parts()
    hidden = hidden_layer(tables, row, at)
    off = softmax(hidden, groups)
    off[each, group] -= 1
    group_slope[:] = off.T @ hidden
    back = off @ groups
    for g in np.flatnonzero(np.diff(starts)):
        a, b = starts[g], starts[g + 1]
        off = softmax(hidden[a:b], slots[g])
        off[each[:b - a], slot[a:b]] -= 1
        slot_slope[g] = off.T @ hidden[a:b]
        back[a:b] += off @ slots[g]
    back = back[:, :WIDTH] * (1 - hidden[:, :WIDTH] ** 2)
    for table, offset in zip(table_slope, OFFSETS):
        seen = row[at + offset]
        order = order_of(seen)
        first = np.flatnonzero(np.r_[True, np.diff(seen[order]) > 0])
        table[seen[order[first]]] = np.add.reduceat(back[order], first)
    slope.weights[:] /= len(at)
    return slope.weights


class Adam:
    def __init__(self, network: Network):
        self.network = replace(network, weights=network.weights.copy())
        self.mean, self.square, self.step = np.zeros_like(network.weights), np.zeros_like(network.weights), 0

    def descend(self, slope: np.ndarray) -> None:
        self.step += 1
        self.mean *= 0.9
        self.mean += 0.1 * slope
        slope *= slope
        slope *= 0.01
        self.square *= 0.99
        self.square += slope
        size = np.sqrt(self.square, out=slope)
        size += 1e-8
        np.divide(self.mean, size, out=size)
        size *= RATE * math.sqrt(1 - 0.99 ** self.step) / (1 - 0.9 ** self.step)
        self.network.weights[:] -= size


def train(numbered: DataFrame, words: Vocabulary) -> Network:
    """A network trained on every word of all documents, each document in one of the rounds."""
    spark, network = numbered.sparkSession, new_network(words.groups, words.slots)
    # A step costs as much as the network is large, so a larger one takes more words at a time.
    size, kind = words.groups * words.slots, words.place_type
    batch = max(BATCH, 4 * size)
    for turn in range(ROUNDS):
        start = spark.sparkContext.broadcast(network)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            model, seen = Adam(start.value), 0
            for _, places, sizes in place_slices(batches, 0, kind):
                row, places = with_borders(places, sizes, size)
                np.random.default_rng(len(places)).shuffle(places)
                for i in range(0, len(places), batch):
                    model.descend(gradient(model.network, row, places[i:i + batch]))
                seen += len(places)
            if seen:
                weights = model.network.weights
                pieces = [weights[i:i + PIECE].tobytes() for i in range(0, len(weights), PIECE)]
                yield pa.record_batch([pa.array(range(len(pieces)), pa.int32()), pa.array([seen] * len(pieces), pa.int64()),
                                       pa.array(pieces, pa.binary())], ["piece", "seen", "weights"])

        def average(table: pa.Table) -> pa.Table:
            seen, total = table["seen"].to_numpy(), 0
            for n, piece in zip(seen, table["weights"]):
                total = total + n / seen.sum() * np.frombuffer(piece.as_buffer(), np.float32)
            return pa.table({"piece": table["piece"][:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

        rows = numbered.filter(F.col("turn") == turn).select("places").mapInArrow(run, "piece int, seen long, weights binary") \
            .groupBy("piece").applyInArrow(average, "piece int, weights binary").collect()
        if rows:
            merged = b"".join(bytes(r.weights) for r in sorted(rows, key=lambda r: r.piece))
            network = replace(network, weights=np.frombuffer(merged, np.float32))
    return network


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every whole text.

    The network is trained on the same documents first.  A text without words has likelihood 0 and no mean.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts, context = word_counts(texts), texts.sparkSession.sparkContext
    words = vocabulary(counts, common)
    numbered = number_words(texts, words)
    network = context.broadcast(train(numbered, words))
    border, places_as = words.groups * words.slots, words.place_type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, places, sizes in place_slices(batches, 1, places_as):
            row, places = with_borders(places, sizes, border)
            sums = np.concatenate([[0], np.cumsum(log_probabilities(network.value, row, places))])
            ends = np.cumsum(sizes)
            yield pa.record_batch([b.column(0), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes] + b.column(2).to_numpy()),
                                   b.column(3)], ["doc_id", "n_words", "partial", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = staged(numbered.select("doc_id", "places", "share", "rare").mapInArrow(run, f"doc_id {kind}, n_words long, partial double, rare array<binary>")
                    .withColumn("row", F.monotonically_increasing_id()), "word-scores")
    # No word in this join is frequent, so no key is large.
    rest = scored.select("row", F.explode("rare").alias("word")).join(counts, "word") \
        .groupBy("row").agg(F.sum(F.log("n")).alias("rest"))
    total = F.col("partial") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))
