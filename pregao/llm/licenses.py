"""Licence notices in files, found through a positional index of the notices' rare words.

The corpus tells how rare each word of the known notices is.  The rarest words of every notice form the
index, with their positions in it.  In a file that holds any of those no notice can do without, the
index words vote for the places where a notice may begin; votes that agree on one place add up.  A
notice counts if enough of its rare words stand where it has them and its key phrases are all in the file.

Everything is a DataFrame expression within the file's row, so no file waits for another.
"""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOTICES = os.path.join(os.path.dirname(os.path.abspath(__file__)), "license_texts.txt")
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words of a notice in the index, and the share of their weight that must be in place.
RARE_WORDS, IN_PLACE = 8, 0.5


@dataclass(frozen=True)
class Notice:
    label: str
    keys: tuple[str, ...]
    words: tuple[str, ...]


def known_notices(path: str = NOTICES) -> list[Notice]:
    with open(path, encoding="utf-8") as lines:
        rows = [[x.strip() for x in line.split("|")] for line in lines if line.strip() and line[0] != "#"]
    return [Notice(label, tuple(k.strip() for k in keys.split(";")), tuple(text.split())) for label, keys, text in rows]


def spaced_words(text: Column) -> Column:
    """The text's words, A-Z in lower case, with one space between them and at either end."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, NO_WORD, " ")), F.lit(" "))


def rare_word_index(texts: DataFrame, notices: list[Notice]) -> list[dict]:
    """``word, notice, at, share``: each notice's rarest words in the corpus; the shares of a notice add up to 1."""
    vocabulary = sorted({w for n in notices for w in n.words})
    # No more rows than the notices have words.
    held = {r.word: r.n for r in texts.select(F.explode(F.array_intersect(F.lit(vocabulary), "words")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).collect()}
    total, index = texts.count(), []
    for i, notice in enumerate(notices):
        rarest = sorted(set(notice.words), key=lambda w: (held.get(w, 0), w))[:RARE_WORDS]
        own = [(w, at, math.log(1 + (total + 1) / (held.get(w, 0) + 1))) for at, w in enumerate(notice.words) if w in rarest]
        weight = sum(x for *_, x in own)
        index += [{"word": w, "notice": i, "at": at, "share": x / weight} for w, at, x in own]
    return index


def telling_words(index: list[dict]) -> list[str]:
    """The rarest words of each notice, without any of which no other words of it are enough."""
    shares: dict[int, Counter] = {}
    for p in index:
        shares.setdefault(p["notice"], Counter())[p["word"]] += p["share"]
    found = set()
    for own in shares.values():
        rest = 1.0
        for word, share in own.most_common():
            if rest < IN_PLACE - 1e-9:
                break
            found.add(word)
            rest -= share
    return sorted(found)


def phrase_places(words: Column, phrase: str) -> Column:
    """Word numbers at which a phrase begins."""
    parts = phrase.split()

    def begins(word: Column, at: Column) -> Column:
        return reduce(Column.__and__, (F.get(words, at + k) == part for k, part in enumerate(parts[1:], 1)), word == parts[0])

    return F.filter(F.transform(words, lambda word, at: F.when(begins(word, at), at)), lambda at: at.isNotNull())


def best_shares(words: Column, index: list[dict], notices: int) -> Column:
    """For each notice, the largest share of its rare words that agree on one beginning in the file."""
    postings: dict[str, list] = {}
    for p in index:
        postings.setdefault(p["word"], []).append({k: p[k] for k in ("notice", "at", "share")})
    lookup = F.from_json(F.lit(json.dumps(postings)), "map<string,array<struct<notice:int,at:int,share:double>>>")
    rare = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda x: F.array_contains(F.lit(sorted(postings)), x["word"]))
    votes = F.sort_array(F.flatten(F.transform(rare, lambda x: F.transform(
        F.element_at(lookup, x["word"]),
        lambda p: F.struct(p["notice"].alias("notice"), (x["at"] - p["at"]).alias("start"), p["share"].alias("share"))))))

    def add(state: Column, vote: Column) -> Column:
        same = (state["notice"] == vote["notice"]) & (state["start"] == vote["start"])
        share = vote["share"] + F.when(same, state["share"]).otherwise(0.0)
        best = F.when(share < IN_PLACE, state["best"]).otherwise(F.transform(
            state["best"], lambda x, i: F.when(i == vote["notice"], F.greatest(x, share)).otherwise(x)))
        return F.struct(vote["notice"].alias("notice"), vote["start"].alias("start"), share.alias("share"), best.alias("best"))

    none = F.struct(F.lit(-1).alias("notice"), F.lit(0).alias("start"), F.lit(0.0).alias("share"),
                    F.array_repeat(F.lit(0.0), notices).alias("best"))
    return F.aggregate(votes, none, add, lambda state: state["best"])


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], notices: list[Notice] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, places, notices, score`` of every whole text.

    ``places`` lists ``start, label`` wherever one of the ``phrases`` (with their labels) stands, counted in
    words from 0.  ``notices`` are the labels of licence notices found through the index, and ``score`` the
    largest share of a notice's rare words in place, from 0 to 1.  A null or empty text has neither;
    equal rows and rows without an id are judged like any other.
    """
    notices = known_notices() if notices is None else notices
    flat = docs.select(F.col(id_col).alias("doc_id"), spaced_words(F.col(text_col)).alias("flat"))
    texts = flat.select("doc_id", "flat", F.split(F.trim("flat"), " ").alias("words"))
    index = rare_word_index(texts, notices)
    words = F.col("words")

    def present(phrase: str) -> Column:
        return F.contains("flat", F.lit(f" {phrase} "))

    def labelled(phrase: str, label: str) -> Column:
        return F.when(present(phrase), F.transform(
            phrase_places(words, phrase), lambda at: F.struct(at.alias("start"), F.lit(label).alias("label"))))

    places = F.sort_array(F.flatten(F.array_compact(F.array(*(labelled(p, x) for p, x in phrases.items())))))
    telling = F.arrays_overlap(F.lit(telling_words(index)), "words")
    found = texts.withColumn("best", F.when(telling, best_shares(words, index, len(notices))))
    sure = [F.when((F.get("best", F.lit(i)) >= IN_PLACE) & reduce(Column.__and__, map(present, n.keys)),
                   F.struct(F.get("best", F.lit(i)).alias("share"), F.lit(n.label).alias("label"))) for i, n in enumerate(notices)]
    return found.select(
        "doc_id", F.when(F.col("flat") == "  ", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        places.alias("places"), F.array_compact(F.array(*sure)).alias("sure")).select(
        "doc_id", "n_words", "places", F.sort_array(F.array_distinct("sure.label")).alias("notices"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("sure.share"), F.lit(0.0))).alias("score"))
