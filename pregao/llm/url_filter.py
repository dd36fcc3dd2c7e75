"""URL filters as one bit-parallel automaton over wildcard rules.

Rules are globs over the canonical URL (lower-case host, then path): ``*`` stands for any
characters but a slash, ``**`` for any characters, ``?`` for one character, ``^`` for one that is neither
letter nor digit.  All rules lie side by
side in the bits of a few machine words.  One shift, two masks looked up by the next byte, and
every rule has moved on by a character, for a whole batch of URLs at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import utf8

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ONE = np.uint64(1)
#: The list of hosts to block.
HOST_RULES = os.path.join(os.path.dirname(os.path.abspath(__file__)), "host_rules.txt")
#: What ``^`` stands for.
MARKS = [b for b in range(128) if not chr(b).isalnum()]
#: URLs matched at a time.
STEP = 1024


@dataclass(frozen=True)
class Rule:
    """A named verdict for the URLs that fit one of its globs; the longest name wins."""

    name: str | None
    verdict: str
    globs: tuple[str, ...]


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for ``host/path``: the host and its subdomains, and paths that start alike."""
    literal = re.sub(r"([*?^\\])", r"\\\1", site)
    return Rule(site, verdict, (f"{literal}**", f"*.{literal}**"))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A nameless rule for hosts that contain a word; it yields to every named rule."""
    return Rule(None, verdict, (f"*{word}**",))


def host_rules(path: str = HOST_RULES) -> list[Rule]:
    """Nameless rules that block the hosts of a list by category; they yield to every named rule."""
    forms = {"part": ("*{}**",), "glob": ("{}",), "site": [s + "{}" + end for s in ("", "*.") for end in ("", "/**", ":**")],
             "word": [s + "{}" + end for s in ("", "*.", "*-") for end in ("", "^**")]}
    rules = []
    with open(path, encoding="utf-8") as lines:
        for kind, *entries in (line.split() for line in lines if line.strip() and line[0] not in "#["):
            rules += [Rule(None, "block", tuple(f.format(x) for f in forms[kind])) for x in entries]
    return rules


class ShiftAnd:
    """All globs in one state vector; bit ``i`` of a glob: its first ``i`` characters are matched."""

    def __init__(self, globs: Sequence[str]):
        parsed = [self._parse(g) for g in globs]
        bits = sum(len(tokens) + 1 for tokens, _ in parsed)
        self.words = bits // 64 + 1
        step, stay = np.zeros((2, 256, self.words * 64), bool)
        start, self.final, at = np.zeros(self.words * 64, bool), [], 0
        for tokens, loops in parsed:
            start[at] = True
            for i, byte in enumerate(tokens):
                step[byte, at + i + 1] = True
            for i, slashes in loops.items():
                stay[:, at + i] = True
                stay[ord("/"), at + i] = slashes
            at += len(tokens) + 1
            self.final.append(at - 1)
        self.step, self.stay = self._pack(step), self._pack(stay)
        self.start = self._pack(start[None])[0]

    @staticmethod
    def _pack(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=1, bitorder="little").view("<u8").astype(np.uint64)

    @staticmethod
    def _parse(glob: str) -> tuple[list[int | slice | list[int]], dict[int, bool]]:
        """Bytes that fit at each place, and after how many of them a run may follow (True: with slashes)."""
        tokens: list[int | slice | list[int]] = []
        loops: dict[int, bool] = {}
        for part in re.findall(rb"\*\*|\\.|.", glob.encode(), re.DOTALL):
            if part in (b"*", b"**"):
                loops[len(tokens)] = loops.get(len(tokens), False) or part == b"**"
            else:
                tokens.append(slice(None) if part == b"?" else MARKS if part == b"^" else part[-1])
        return tokens, loops

    def match(self, urls: list[bytes]) -> np.ndarray:
        """For each URL and glob, whether the glob fits the whole URL."""
        sizes = np.fromiter(map(len, urls), np.int64, len(urls))
        order = np.argsort(-sizes, kind="stable")
        flat = np.frombuffer(b"".join(urls) or b"\0", np.uint8)
        begin = (np.cumsum(sizes) - sizes)[order]
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.tile(self.start, (len(urls), 1))
        for at, k in enumerate(running.tolist()):
            byte, now = flat[begin[:k] + at], state[:k]
            moved = now << ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:k] = moved & self.step[byte] | now & self.stay[byte]
        final = np.array(self.final, np.int64)
        hit = (state[:, final // 64] >> (final % 64).astype(np.uint64) & ONE).astype(bool)
        out = np.empty_like(hit)
        out[order] = hit
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    The host runs from the first ``://`` to the next slash, question or number sign,
    the path from there to the query or fragment.  A null or a URL without ``://`` has neither.
    Of several rules that fit, the one with the longest name decides, and the first one given among equals;
    nameless rules decide only where no named one fits.  Equal rows are judged alike.
    """
    rules = sorted(rules, key=lambda r: -len(r.name or ""))
    globs = [g for r in rules for g in r.globs]
    owner = np.repeat(np.arange(len(rules)), [len(r.globs) for r in rules])
    names = pa.array([*(r.name for r in rules), None], pa.string())
    verdicts = pa.array([*(r.verdict for r in rules), default], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ShiftAnd(globs)
        for b in (x.slice(i, STEP) for x in batches for i in range(0, x.num_rows, STEP)):
            urls = [h + p for h, p in zip(utf8(b.column(1)), utf8(b.column(2)))]
            hit = automaton.match(urls)
            best = np.where(hit.any(1), owner[hit.argmax(1)] if globs else 0, len(rules))
            yield pa.RecordBatch.from_arrays(
                [*b.columns, names.take(pa.array(best)), verdicts.take(pa.array(best))],
                ["page_id", "host", "path", "rule", "verdict"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.instr("u", "://") > 0, F.expr("substring(u, instr(u, '://') + 3)")).otherwise("")
    parts = pages.select(F.col(id_col).alias("page_id"), url.alias("u")).select("page_id", rest.alias("r")).select(
        "page_id", F.translate(F.regexp_extract("r", "^[^/?#]*", 0), UPPER, UPPER.lower()).alias("host"),
        F.regexp_extract("r", "^[^/?#]*([^?#]*)", 1).alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")
