"""The corpus queries over whole tables that the tests build, against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

pytest.importorskip("pregao.llm")

from pregao.llm import decontaminate, dual_tree, queries, spelling

# Made-up contact data, licence lines, repeated rows, and empty, blank, long and missing texts.
TEXTS = [
    "Mail ana@mail.example or call +55 (11) 91234-5678 from 10.0.0.255 with 4111 1111 1111 1111 1, not 1.2.3.400.",
    "Card 4539 1488 0343 6467 and 378282246310005 x", "ana@mail.example ana@mail.example @ a@b +1 234", "", None, "  \n",
    "Released under the MIT License. mit-license! Mit\nlicense", "Licensed under the Apache License, Version 2.0.",
    "This work is licensed under CC BY-NC 4.0.", "GNU General Public License " * 40, "É" * 3000 + " word " * 3000,
    "Licensed under the Apache License, Version 2.0.",
]
ITEMS = ["apache license version", "word", "mail or call ana", "", None, "nothing fits this", "word"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """``documents`` and ``benchmark`` tables, the first document with a copy of its row."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([*enumerate(ITEMS)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, kind in (("documents", "doc_id"), ("benchmark", "item_id")):
        spark.createDataFrame([], f"{kind} long, text string").write.parquet(f"{root}/{name}.parquet")
    return root


def plain_spans(text):
    """Spans of the four patterns, each leftmost and without overlap."""
    luhn = lambda d: sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    return sorted((m.start(), k, name, m.end()) for k, (name, (pattern, fits)) in enumerate(kinds.items())
                  for m in re.finditer(pattern, text) if fits(m[0]))


def test_personal_data_columns(spark, folder, empty_folder):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        spans = plain_spans(TEXTS[r.doc_id] or "")
        count = Counter(name for *_, name, _ in spans)
        digest = hashlib.sha256(",".join(f"{name}:{a}:{b}" for a, _, name, b in spans).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[k] for k in ("email", "ip", "card", "phone")), r
        assert r.base_sha256 == digest
    assert queries.personal_data_spans(spark, empty_folder).count() == 0


def plain_contamination(text, items, window=10):
    """Words inside any occurrence of an item's windows, and the items that occur."""
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i:i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("words", [1 << 19, 3])
def test_contamination_columns(spark, folder, empty_folder, monkeypatch, words):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", words)
    got = queries.benchmark_contamination(spark, folder).collect()
    want = [(i, *plain_contamination(t, list(enumerate(ITEMS)))) for i, t in [*enumerate(TEXTS), (0, TEXTS[0])]]
    assert sorted(map(tuple, got)) == sorted(want)
    assert queries.benchmark_contamination(spark, empty_folder).count() == 0


def test_license_columns(spark, folder, empty_folder):
    got = queries.license_scan(spark, folder).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r.doc_id] or ""))
        places = [(i, label) for phrase, label in queries.LICENSE_PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts), max(starts), ",".join(sorted({x for _, x in places}))), r
    by_id = {r.doc_id: r for r in got}
    assert by_id[8].labels == "cc-by-nc" and by_id[8].score == pytest.approx(1)
    assert by_id[7].labels == "apache" and by_id[10].labels == "" and by_id[10].score == 0
    assert queries.license_scan(spark, empty_folder).count() == 0


def test_notice_with_words_put_in_between_is_still_found(spark):
    from pregao.llm import licenses

    notice = next(n for n in licenses.known_notices() if n.label == "bsd")
    words = list(notice.words)
    changed = " ".join(["Copyright 2020 A. Person."] + words[:30] + ["really"] + words[30:])  # a made-up holder
    scattered = " ".join(reversed(words))
    frame = spark.createDataFrame([(1, changed), (2, scattered), (3, "other words only")], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(frame, queries.LICENSE_PHRASES).collect()}
    assert got[1].notices == ["bsd"] and 0.5 <= got[1].score < 1
    assert got[2].notices == [] == got[3].notices


def plain_ranking(docs, items, k):
    """``item_id, rank, doc_id, score`` by comparing every item with every document."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in sorted({(i, t) for i, t in items if t is not None}):
        scores = []
        for doc, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            scores.append((sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                               for t in terms(text) if t in c), doc))
        best = sorted((-s, d) for s, d in scores if s > 0)[:k]
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return out


def test_ranking_of_odd_rows(spark, folder, empty_folder):
    got = queries.ranked_search(spark, folder)
    docs = [*enumerate(TEXTS), (0, TEXTS[0])]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, [*enumerate(ITEMS)], 10)
    assert queries.ranked_search(spark, empty_folder).count() == 0


@pytest.mark.parametrize("item_bytes", [8 << 20, 64])
def test_search_in_parts_loses_nothing(spark, monkeypatch, item_bytes):
    import random

    monkeypatch.setattr(dual_tree, "ITEM_BYTES", item_bytes)
    rng = random.Random(8)
    pool = [f"t{i}" for i in range(60)]
    text = lambda most: " ".join(rng.choices(pool, [1 / (i + 1) for i in range(60)], k=rng.randint(1, most)))
    docs, items = [(i, text(40)) for i in range(300)], [(i, text(9)) for i in range(40)]
    got = dual_tree.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(2),
                                     spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 4)


def test_pruned_trees_keep_the_best(monkeypatch):
    import numpy as np

    for name, value in {"ITEM_LEAF": 2, "DOC_LEAF": 3, "FAN_OUT": 2}.items():
        monkeypatch.setattr(dual_tree, name, value)
    rng = np.random.default_rng(4)
    items = [Counter(rng.choice(30, rng.integers(1, 6)).tolist()) for _ in range(21)]
    tree = dual_tree.ItemTree([*range(21)], items, rng.integers(1, 99, 30), 4)
    seen = np.zeros((0, 30), np.int64)
    for _ in range(6):  # several trees of documents, one after another
        held = rng.integers(1, 50, (25, 30)) * (rng.random((25, 30)) < 0.2)
        doc, term = np.nonzero(held)
        known = tree.column[term] >= 0
        doc, term = doc[known], term[known]
        tree.search(dual_tree.DocTree(np.arange(25) + len(seen), doc, tree.column[term], held[doc, term], tree.items.shape[1]))
        seen = np.concatenate([seen, held])
    for number, scores, docs in zip(tree.numbers, tree.scores, tree.docs):
        exact = sum(n * seen[:, t] for t, n in items[number].items())
        best = sorted((-s, d) for d, s in enumerate(exact.tolist()) if s > 0)[:4]
        assert [(-s, d) for s, d in zip(scores.tolist(), docs.tolist()) if s] == best


def plain_variants(counts, ratio):
    """All columns of the variants by comparing every two words."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    beside = {w: sorted((-counts[v], v) for v in counts if near(v, w)) for w in counts}
    form = {w: b[0][1] for w, b in beside.items() if b and -b[0][0] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(beside[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("pages", [1 << 14, 2])
def test_variants_match_all_pairs(spark, monkeypatch, pages):
    import random

    monkeypatch.setattr(spelling, "PAGES", pages)
    rng = random.Random(6)
    words = {"abcdefgh", "abcdefgg", "éabcdefg", "àabcdefg", "aaaaaaa", "aaaaaaaa", "x" * 3000, "x" * 2999, "y" * 700}
    for _ in range(400):
        w = list(rng.choice(sorted(words))[:40].ljust(7, "q"))
        w[rng.randrange(len(w))] = rng.choice(["", "a", "b", "ç", "ÿ", "zz"])
        words.add("".join(w))
    counts = {w: rng.choice([2, 3, 25, 300, 4000]) for w in sorted(words) if len(w) >= 7}
    rows = [(i, " ".join([w.replace("a", "A")] * min(n, 500))) for i, (w, n) in enumerate(counts.items()) for _ in range(-(-n // 500))]
    frame = spark.createDataFrame([*rows, (None, None), (1, ""), (2, "short onceonly")], "doc_id long, text string")
    counts = Counter()
    for _, text in rows:
        counts.update(text.lower().split())
    got = spelling.spelling_variants(frame)
    assert set(map(tuple, got.collect())) == plain_variants(dict(counts), 10)
    assert any(r.root not in (r.word, r.form) for r in got.collect())
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_filters_hold_every_word():
    words = ["abcdefg", "bcdefgh", "éêëìíîïñ"]
    shards, pages = {7: (0, 64), 8: (1, 64)}, 2
    import numpy as np

    filters = spelling.Filters(shards, 0, np.zeros(pages * spelling.PAGE, np.uint64))
    for _, letters in spelling.by_length(words):
        scaled = spelling.LETTER_HASH[letters] * spelling.powers(letters.shape[1])
        at, bits = filters.places(scaled.sum(1, dtype=np.uint64), letters.shape[1])
        np.bitwise_or.at(filters.blocks, at, bits)
    found = defaultdict(set)
    for i, edit in spelling.likely_edits(["abcdefh", "abcdefgh"], filters):
        found[i].add(edit)
    assert not found[0] & {"abcdefg"}  # asked from the word with the letter that comes first
    assert {"abcdefg", "bcdefgh"} <= found[1]


def test_pipeline_keeps_texts_of_repeated_ids(spark):
    import corpus_pipeline

    text = lambda word: " ".join(f"{word}{i}" for i in range(60))
    rows = [(1, text("a")), (2, text("b")), (2, text("a")), (3, text("c")), (3, text("c")), (None, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_duplicates(spark, docs, "")
    assert sorted(map(str, got.collect())) == sorted(map(str, spark.createDataFrame(
        [rows[0], rows[1], rows[3], rows[5]], docs.schema).collect()))
