"""Each corpus operator against a brute-force version, an exact round trip or a known outcome."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

pytest.importorskip("pregao.llm")

from pregao.llm import (
    byte_bpe,
    decontaminate,
    huffman,
    line_dedup,
    personal_data,
    pseudo_likelihood,
    repetition,
    simhash,
    url_filter,
    warc,
)
from pregao.llm.common import tokenizer_file
from pregao.llm.components import component_labels

# Made up for the tests: empty, blank, very long, accented, repeated and null texts.
TEXTS = ["", "  \n ", "one", "x" * 20000, "Él año, naïve café! 日本語 \x1c ½", "a b c d " * 30,
         "The same line with quite a few words in it, long enough to count as one, twice over now.\nend",
         "Other start\nThe same line with quite a few words in it, long enough to count as one, twice over now.",
         "a b c d " * 30, "it's 12 o'clock\n\n\nand  all   well\t!", None]
SCHEMA = "doc_id long, text string, words string, fp string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "w", "f") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_huffman_files_return_every_id(docs, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    got, at = by_id(huffman.archive_ids(docs, path)), 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    assert huffman.archive_ids(nothing, path).count() == 0


def test_code_lengths_are_limited_and_optimal():
    assert huffman.code_lengths(np.array([0, 5, 0])).tolist() == [0, 1, 0]
    assert huffman.code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]
    skewed = huffman.code_lengths(2 ** np.arange(30), max_bits=8)
    assert skewed.max() <= 8 and (0.5 ** skewed.astype(float)).sum() <= 1
    ids = np.random.default_rng(1).geometric(0.2, 5000) % 30
    lengths = huffman.code_lengths(np.bincount(ids, minlength=30), 9)
    words, marks = huffman.pack(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.unpack(words, marks, len(ids), huffman.decode_table(lengths)) == ids).all()


def test_repetition_counts_match_brute_force(docs, nothing):
    got = by_id(repetition.repetition_report(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        inside = {k for j in range(len(words) - 2) if grams[tuple(words[j:j + 3])] > 1 for k in range(j, j + 3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(inside)), i
    assert not got[5].kept and got[5].dup_5gram_share > 0.9
    assert repetition.keep_accepted(docs).columns == docs.columns
    assert repetition.repetition_report(nothing).count() == 0


def test_archives_return_pages_and_refer_repeats_to_the_first(spark):
    rows = [(3, "http://a/ b", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://c", None), (4, "x", "")]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2)}
    assert bytes(got[1].payload).decode() == "<p>é</p>" and got[3].payload_bytes == 9


def test_archive_file_carries_its_dictionary():
    import io

    rng = random.Random(1)
    records = [warc.record(i, "u", " ".join(rng.choices(["alpha", "beta", "gamma", str(i)], k=200)).encode(), None, "d")
               for i in range(300)]
    out = io.BytesIO()
    warc.write_file(out, iter(records))
    assert int.from_bytes(out.getvalue()[:4], "little") == warc.DICTIONARY_FRAME
    assert list(warc.read_records(out.getvalue())) == records


def test_near_fingerprints_form_the_brute_force_components():
    rng = np.random.default_rng(3)
    fps = np.concatenate([rng.integers(0, 1 << 63, 300), np.full(40, 12345)]).astype(np.uint64)
    fps[300:] ^= np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)
    fps = np.unique(fps)
    a, b = simhash.link_near(np.arange(len(fps)), fps.view(np.int64), 2)
    label = np.arange(len(fps))
    label[a] = b
    near = np.bitwise_count(fps[:, None] ^ fps) <= 2
    expected = np.arange(len(fps))
    while (new := np.array([expected[row].min() for row in near])).tolist() != expected.tolist():
        expected = new
    assert label.tolist() == expected.tolist()


@pytest.mark.parametrize("max_bits, most_rows", [(0, 1), (1, 1), (2, 1), (2, 10**6), (3, 1)])
def test_crowded_indexes_lose_no_link(spark, max_bits, most_rows):
    rnd = random.Random(3)
    fps = {0, (1 << 64) - 1} | {rnd.getrandbits(64) for _ in range(5)}
    for _ in range(60):
        near = rnd.choice(sorted(fps))
        for bit in rnd.sample(range(64), rnd.randint(1, 4)):
            near ^= 1 << bit
        fps.add(near)
    fps = sorted(fps)
    rnd.shuffle(fps)
    want = list(range(len(fps)))
    for i, x in enumerate(fps):
        for j in range(i):
            if (x ^ fps[j]).bit_count() <= max_bits and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    rows = spark.createDataFrame([(i, x - (x >> 63 << 64)) for i, x in enumerate(fps)], "first long, fp long")
    links = simhash.near_links(rows, max_bits, most_rows)
    assert all((fps[r.a] ^ fps[r.b]).bit_count() <= max_bits for r in links.collect()) or most_rows > 1
    got = dict(component_labels(links).collect())
    assert [got.get(i, i) for i in range(len(fps))] == want


def test_equal_and_wordless_texts_share_a_simhash_group(docs, nothing):
    got = by_id(simhash.near_duplicates(docs))
    assert got[5].component_id == got[8].component_id == 5
    assert {got[i].component_id for i in (0, 1, 10)} == {0} and got[0].fp == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_benchmark_windows_are_found_with_their_offsets(spark):
    item = "Which of these ten words, when taken together, are a test?"
    rows = [(1, f"Intro. {item.upper()} Outro"), (2, "Which of these ten words"), (3, None), (4, "short one here")]
    got = by_id(decontaminate.benchmark_hits(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, "Short, one"), (9, ""), (10, None)], "item_id long, text string")))
    assert (got[1].n_hit, got[1].items, got[1].n_words) == (11, ["7"], 13)
    assert rows[0][1][got[1].hits[0].start:got[1].hits[0].end] == item.upper().rstrip("?")
    assert (got[2].n_hit, got[3].n_words, got[4].items, got[4].n_hit) == (0, 0, ["8"], 2)


def test_benchmark_size_does_not_change_the_rows(spark, monkeypatch):
    rows = [(1, "alpha beta"), (1, "gamma"), (None, "beta gamma"), (None, "alpha"), (2, "alpha"), (2, "alpha")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(i, w) for i, w in enumerate(("alpha", "beta", "gamma"))], "item_id long, text string")
    found = lambda: sorted(map(str, decontaminate.benchmark_hits(frame, items).drop("hits").collect()))
    whole = found()
    monkeypatch.setattr(decontaminate, "AUTOMATON_WORDS", 2)
    assert found() == whole and len(whole) == len(rows)


def longest_earlier(rows, min_words):
    """Lines inside runs that occur earlier, by comparing all places."""
    lines = {i: [(k, x) for k, x in enumerate(t.split("\n")) if x.split()] for i, t in rows}
    seen, out = defaultdict(list), defaultdict(set)
    for i in sorted(lines):
        for s, (_, first) in enumerate(lines[i]):
            best = 0
            for j, r in seen[first]:
                n = 0
                while s + n < len(lines[i]) and r + n < len(lines[j]) and lines[i][s + n][1] == lines[j][r + n][1]:
                    n += 1
                best = max(best, n)
            seen[first].append((i, s))
            if sum(len(x.split()) for _, x in lines[i][s:s + best]) >= min_words:
                out[i].update(range(lines[i][s][0], lines[i][s + best - 1][0] + 1))
    return dict(out)


def test_later_copies_of_line_runs_are_cut(spark, nothing):
    rng = random.Random(3)
    pool = [f"w{k} " * rng.randint(1, 9) for k in range(12)] + [""]
    rows = [(i, "\n".join(rng.choices(pool[:4 + 8 * (i % 2)], k=rng.randint(0, 25)))) for i in range(40)]
    frame = spark.createDataFrame([*rows, (99, None), (None, "a")], "doc_id long, text string")
    got = line_dedup.delete_repeats(frame, 11)
    assert {r.doc_id: set(r.cut_lines) for r in got.collect() if r.cut_lines} == longest_earlier(rows, 11)
    assert got.count() == 42 and line_dedup.delete_repeats(nothing).count() == 0


def test_rows_that_came_twice_count_once(spark):
    short = "\n".join(f"short line {k}" for k in range(8))
    rows = [(1, f"first\n{short}"), (2, f"second\n{short}\nend")]
    got = line_dedup.delete_repeats(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, rows[0][1])] * 2 + [(2, "second\nend")] * 2


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(path))})
    coded = byte_bpe.encode_texts(docs, path)
    decoded = by_id(byte_bpe.decode_ids(coded, path))
    for i, row in by_id(coded).items():
        assert row.ids == known.encode_ordinary(TEXTS[i] or "")
        assert bytes(decoded[i].decoded).decode() == (TEXTS[i] or "")


def test_all_globs_match_as_regular_expressions_do():
    rng = random.Random(5)
    globs = ["".join(rng.choices(["a", "b", "/", "*", "**", "?"], k=rng.randint(1, 7))) for _ in range(60)]
    urls = ["".join(rng.choices("ab/", k=rng.randint(0, 9))) for _ in range(300)]
    form = lambda g: re.compile("".join({"*": "[^/]*", "**": ".*", "?": "."}.get(x, x) for x in re.findall(r"\*\*|.", g)))
    got = url_filter.ShiftAnd(globs).match([u.encode() for u in urls])
    assert got.tolist() == [[bool(form(g).fullmatch(u)) for g in globs] for u in urls]


def test_host_list_blocks_every_category_and_spares_lookalikes(spark):
    # Made-up hosts, but for two well-known ones.
    blocked = ["ads.news.example/x", "my-adult.example", "bet.example:80/", "best-poker.example/", "cheap-pills.example/a",
               "notspam.example/", "stats.doubleclick.net", "snai.it/a", "free.xxx", "ad.example/"]
    spared = ["downloads.example/ads/", "alphabet.example/", "essex.example/sex.html", "specialist.example", "gov.ad/", "xnxx.com.example", "notxnxx.community/", "xnxx.com/a", ""]  # a named rule allows the last but one
    rows = [(i, f"https://{u}") for i, u in enumerate(blocked + spared)]
    rules = [url_filter.site_rule("com/", "allow"), *url_filter.host_rules()]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [got[i] for i in range(len(rows))] == ["block"] * len(blocked) + ["allow"] * len(spared)


def test_repeated_number_takes_the_label_of_its_like(spark):
    # Made-up contact data.
    rows = [(i, f"call +1 (01{i % 10}) 555-77{i:02d} or mail a{i}@b.example, item {i} of 2024") for i in range(50)]
    field = personal_data.train(personal_data.count_labels(spark.createDataFrame(rows, "doc_id long, text string")))
    text = "call +1 (017) 555-7713 now, then (017) 555-7713 again in 2024"
    found = personal_data.find_spans([text], field, 0.9)[0]
    assert [text[s["start"]:s["end"]] for s in found if s["base"]] == ["+1 (017) 555-7713"]
    assert any("555-7713" in text[s["start"]:s["end"]] for s in found if not s["base"])
    assert personal_data.find_spans(["", "no numbers"], field, 0.9) == [[], []]


def test_numbers_in_short_groups_are_linked():
    # Made-up phone number.
    text = "call +55 11 91234 5678 now or later 11 91234 5678 in 2024"
    graph = personal_data.build_graph([text], [personal_data.pattern_spans(text)])
    words = [text[a:b] for a, b in zip(graph.start, graph.end)]
    assert sorted((words[a], words[b]) for a, b in graph.skip) == [(w, w) for w in ("11", "5678", "91234")]


def laid_out(ids, texts):
    """All words in a row with borders, their positions, and the logarithms of their shares."""
    places, sizes, share, _ = ids.look_up(texts)
    return *pseudo_likelihood.with_borders(places, sizes, ids.place[-1] + 1), share


def test_network_prefers_held_out_text_to_its_shuffle(spark, nothing):
    rng = random.Random(2)
    sentence = lambda: " ".join(f"{a} {a}x {a}y" for a in rng.choices("abcdefgh", k=40))
    frame = spark.createDataFrame([(i, sentence()) for i in range(4000)], "doc_id long, text string").coalesce(1)
    words = pseudo_likelihood.vocabulary(pseudo_likelihood.word_counts(frame))
    weights, ids = pseudo_likelihood.train(pseudo_likelihood.number_words(frame, words), words), pseudo_likelihood.WordIds(words)
    new = sentence().split()
    mixed = rng.sample(new, len(new))
    score = lambda t: pseudo_likelihood.log_probabilities(weights, *laid_out(ids, [" ".join(t).encode()])[:2]).mean()
    assert score(new) > score(mixed) + 0.2
    assert pseudo_likelihood.score_documents(nothing).count() == 0


def test_training_predicts_every_word(spark):
    frame = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(64))) for i in range(4)], "doc_id long, text string")
    words = pseudo_likelihood.vocabulary(pseudo_likelihood.word_counts(frame))
    before = pseudo_likelihood.new_network(words.groups, words.slots).parts()[0]
    after = pseudo_likelihood.train(pseudo_likelihood.number_words(frame, words), words).parts()[0]
    # Each word stands two places before another, but for the last two of the text.
    learned = (before[0] != after[0]).any(1)[[words.words.index(f"w{k}".encode()) for k in range(64)]]
    assert words.known == 64 and learned.tolist() == [True] * 62 + [False] * 2


def test_every_word_has_a_probability_of_its_own(spark):
    rng = random.Random(4)
    pool = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choices(pool, [1 / (k + 1) for k in range(400)], k=60)) for _ in range(200)]
    seen = Counter(" ".join(texts).split())
    rare, rarer = (next(w for w in seen if seen[w] == n) for n in (9, 3))
    rows = [*enumerate(texts), (None, f"w0 {rare} w1"), (None, f"w0 {rarer} w1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    words = pseudo_likelihood.vocabulary(pseudo_likelihood.word_counts(frame))
    assert 0 < words.known < len(seen) and (words.others > 0).all()
    row, places, share = laid_out(pseudo_likelihood.WordIds(words), [f"w0 {w} w1".encode() for w in seen])
    found = pseudo_likelihood.log_probabilities(pseudo_likelihood.train(pseudo_likelihood.number_words(frame, words), words), row, places) + share
    assert np.exp(found[1::3]).sum() == pytest.approx(1, abs=1e-4)
    at_hand, joined = ([(r.n_words, r.log_likelihood) for r in pseudo_likelihood.score_documents(frame, common=n).collect()]
                       for n in (1 << 21, 1))
    assert sorted(at_hand) == [pytest.approx(x) for x in sorted(joined)] and len({x for n, x in joined if n == 3}) == 2


def test_pipeline_runs_on_odd_documents(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, component_id int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert set(r.doc_id for r in stage(spark, frame, root).collect()) <= set(range(len(TEXTS)))
        assert stage(spark, frame, root).columns == frame.columns


def test_pipeline_fails_on_ids_of_another_text(docs, monkeypatch):
    import corpus_pipeline
    from pyspark.sql import functions as F

    encode = byte_bpe.encode_texts
    assert corpus_pipeline.byte_bpe_encoding(None, docs, "").count() == len(TEXTS)
    assert {r.doc_id for r in corpus_pipeline.byte_bpe_encoding(None, docs, "").collect()} == set(range(len(TEXTS)))
    monkeypatch.setattr(byte_bpe, "encode_texts", lambda *a: encode(*a).withColumn("text", F.lit("another")))
    with pytest.raises(Exception, match="do not decode"):
        corpus_pipeline.byte_bpe_encoding(None, docs, "").collect()
