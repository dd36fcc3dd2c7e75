"""Personal data in texts: fixed patterns, and a skip-chain conditional random field around them.

Patterns find what is certain.  The field labels every token with a digit or an at sign:
neighbours share a potential, and so do distant tokens that repeat or resemble each other, so
that a number once known as a phone number is one wherever the document has it.  Loopy message
passing settles the labels of all tokens together.

The potentials are trained piecewise from counts over the whole corpus, with the
patterns' own finds as labels: token shapes, neighbouring labels, and labels of alike tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import text_slices, utf8

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
# A number can only begin where no digit precedes, which spares long digit runs a second look.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
EDGE = ".,;:!?()[]{}<>\"'*#%&$|"
#: Shapes of a token; bit ``i`` of its mask is set if shape ``i`` holds.
SHAPES = 14
SPAN = "array<struct<start:int,kind:int,end:int,base:boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the patterns find, each kind leftmost and without overlap."""
    out, done, before = [], 0, 0
    at = text.find("@")
    while at >= 0:
        head = text[max(done, before):at]
        start = at - (len(head) - len(head.rstrip(LOCAL)))
        if start < at and (m := DOMAIN.match(text, at)):
            out.append((start, 0, m.end()))
            done = m.end()
        before = at + 1
        at = text.find("@", before)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(d := only_digits(m[0])) <= 19 and luhn(d):
            out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(only_digits(m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


@dataclass
class Graph:
    """Tokens with a digit or at sign of some documents, their shapes, labels and links."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    label: np.ndarray  # 0 none, else kind + 1, as the patterns have it
    chain: np.ndarray  # pairs of neighbours
    skip: np.ndarray  # pairs of tokens that are alike


def shape_of(core: str, digits: str, before: str) -> int:
    n = len(digits)
    plain = not any(c.isalpha() for c in core)
    tests = (
        "@" in core, "@" in core and "." in core.partition("@")[2], plain and core.count(".") == 3 and n < 13,
        n <= 2, 3 <= n <= 4, n == 7, 8 <= n <= 13 and n != 7, 14 <= n <= 19, n > 19, plain,
        14 <= n <= 19 and luhn(digits), "+" in before, "(" in before, "-" in core)
    return sum(1 << i for i, true in enumerate(tests) if true)


def build_graph(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Graph:
    """Alike tokens are linked one after the other, so a token that repeats often has few links.

    Neighbouring short groups of digits count as one number, and their tokens are linked from the last one back.
    """
    rows, chain, skip = [], [], {}
    for doc, text in enumerate(texts):
        if not HINT.search(text):
            continue
        own, at, previous, last, groups = spans[doc], 0, None, {}, []
        furthest = 0
        for place, m in enumerate(TOKEN.finditer(text)):
            word = m[0]
            if not HINT.search(word):
                continue
            core = word.strip(EDGE)
            start = m.start() + len(word) - len(word.lstrip(EDGE))
            end, digits = start + len(core), only_digits(core)
            while at < len(own) and own[at][2] <= start:
                at += 1
            inside = next((k + 1 for s, k, e in own[at:at + 4] if s < end and e > start), 0)
            node = len(rows)
            rows.append((doc, start, end, shape_of(core, digits, text[m.start():start] + core[:1]), inside))
            if previous is not None and place - furthest == 1:
                chain.append((previous, node))
            else:
                groups = []
            previous, furthest = node, place
            key, nodes = core.lower() if "@" in core else digits[-7:] if len(digits) >= 7 else None, [node]
            if key or any(c.isalpha() for c in core):
                groups = []
            else:
                groups = [*groups[-6:], (node, digits)]
                joined, nodes = "", []
                while len(joined) < 7 and len(nodes) < len(groups):
                    n, part = groups[-1 - len(nodes)]
                    joined, nodes = part + joined, [*nodes, n]
                key = joined[-7:] if len(joined) >= 7 else None
            if key:
                skip.update(dict.fromkeys(zip(last.get(key, ()), nodes)))
                last[key] = nodes
    table = np.array(rows, np.int64).reshape(-1, 5)
    return Graph(*table.T, np.array(chain, np.int64).reshape(-1, 2), np.array([*skip], np.int64).reshape(-1, 2))


def count_labels(docs: DataFrame) -> dict[str, list]:
    """Shapes by label, and label pairs of neighbours and of alike tokens, counted over all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for b in text_slices(batches, 0):
            texts = [t for x in utf8(b.column(0)) if HINT.search(t := x.decode())]
            g = build_graph(texts, [pattern_spans(t) for t in texts])
            seen.update(zip("s" * len(g.doc), g.shape.tolist(), g.label.tolist()))
            for name, pairs in (("c", g.chain), ("k", g.skip)):
                seen.update(zip(name * len(pairs), *g.label[pairs].T.tolist()))
        yield pa.RecordBatch.from_pylist([{"piece": p, "x": x, "y": y, "n": n} for (p, x, y), n in seen.items()],
                                         pa.schema([("piece", pa.string()), ("x", pa.int64()), ("y", pa.int64()), ("n", pa.int64())]))

    # At most 2^SHAPES * 5 + 50 rows, whatever the corpus.
    rows = docs.select("text").mapInArrow(run, "piece string, x long, y long, n long") \
        .groupBy("piece", "x", "y").agg(F.sum("n").alias("n")).collect()
    return {p: [(r.x, r.y, r.n) for r in rows if r.piece == p] for p in "sck"}


@dataclass(frozen=True)
class Field:
    """Log-potentials: of shapes by label, of neighbouring labels, and of labels of alike tokens."""

    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def train(counts: dict[str, list], steps: int = 400, rate: float = 0.5) -> Field:
    """Softmax regression on the shapes; pair potentials are smoothed log-ratios to independence."""
    labels = len(KINDS) + 1
    table = np.array(sorted(counts["s"]), np.int64).reshape(-1, 3)
    x = np.c_[(table[:, :1] >> np.arange(SHAPES)) & 1, np.ones(len(table))].astype(float)
    y, n = np.eye(labels)[table[:, 1]], table[:, 2:].astype(float)
    n = n / max(1.0, n.sum())
    # Every label weighs alike, or the rare kinds would hardly be learned.
    share = (y * n).sum(0)
    weight = n * (y / np.maximum(share, 1e-12)).sum(1, keepdims=True) / labels
    w, speed = np.zeros((SHAPES + 1, labels)), np.full((SHAPES + 1, labels), 1e-8)
    for _ in range(steps if len(table) else 0):
        score = x @ w
        p = np.exp(score - score.max(1, keepdims=True))
        slope = x.T @ (weight * (p / p.sum(1, keepdims=True) - y)) + 1e-5 * w
        speed += slope ** 2
        w -= rate * slope / np.sqrt(speed)
    pairs = []
    for piece in "ck":
        seen = np.full((labels, labels), 0.5)
        for a, b, k in counts[piece]:
            seen[a, b] += k
            if piece == "k":
                seen[b, a] += k
        both = seen / seen.sum()
        pairs.append(np.log(both / (both.sum(1, keepdims=True) * both.sum(0))).clip(-4, 4))
    return Field(w, *pairs)


def marginals(graph: Graph, field: Field, rounds: int = 10, damping: float = 0.3) -> np.ndarray:
    """Label probabilities of all tokens by loopy belief propagation."""
    x = np.c_[(graph.shape[:, None] >> np.arange(SHAPES)) & 1, np.ones(len(graph.shape))]
    local = x @ field.shapes
    a = np.concatenate([graph.chain[:, 0], graph.skip[:, 0]])
    b = np.concatenate([graph.chain[:, 1], graph.skip[:, 1]])
    pair = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for p, e in
                           ((field.chain, graph.chain), (field.skip, graph.skip))])
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(a))
    message = np.zeros((len(source), local.shape[1]))
    belief = local.copy()
    for _ in range(rounds if len(source) else 0):
        score = (belief[source] - message[back])[:, :, None] + pair
        top = score.max(1)
        new = top + np.log(np.exp(score - top[:, None]).sum(1))
        message = damping * message + (1 - damping) * (new - new.max(1, keepdims=True))
        belief = local.copy()
        np.add.at(belief, target, message)
    p = np.exp(belief - belief.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def find_spans(texts: list[str], field: Field, least: float) -> list[list[dict]]:
    """Pattern spans and those the field adds: tokens outside of them with a kind's probability of ``least``."""
    base = [pattern_spans(t) if HINT.search(t) else [] for t in texts]
    out = [[{"start": s, "kind": k, "end": e, "base": True} for s, k, e in own] for own in base]
    graph = build_graph(texts, base)
    if len(graph.doc):
        p = marginals(graph, field)
        kind = p.argmax(1)
        for i in np.flatnonzero((graph.label == 0) & (kind > 0) & (p.max(1) >= least) & (graph.end > graph.start)):
            own, start, end, k = out[graph.doc[i]], int(graph.start[i]), int(graph.end[i]), int(kind[i]) - 1
            if k == 3 and own and own[-1]["kind"] == k and not own[-1]["base"] and start - own[-1]["end"] <= 3:
                own[-1]["end"] = end  # parts of one phone number
            else:
                own.append({"start": start, "kind": k, "end": end, "base": False})
    return [sorted(own, key=lambda s: (s["start"], s["kind"])) for own in out]


def personal_data(docs: DataFrame, least: float = 0.95, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, found``: spans of every whole text in code points, end exclusive, ordered by start and kind.

    ``kind`` counts through ``KINDS``; ``base`` tells the patterns' spans from the field's.  A null or
    empty text has none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    field = train(count_labels(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches, 1):
            spans = find_spans([t.decode() for t in utf8(b.column(1))], field, least)
            yield pa.record_batch([b.column(0), pa.array(spans, SPAN_TYPE)], ["doc_id", "found"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, found {SPAN}")
