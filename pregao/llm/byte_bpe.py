"""Byte-level BPE through sentencepiece: encode whole texts to ids and decode them again.

A sentencepiece BPE model is serialised directly from the ranked vocabulary.  Its pieces are
the tokens with every byte written as a printable letter, a piece's score is its negative
rank, and normalisation is the identity, so merges happen in rank order.  Texts are cut by
the vocabulary's split pattern first, and every piece is encoded by itself.
"""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pregao.llm.common import per_process, text_slices
from pregao.llm.word_ids import BYTE_LETTERS, ENDINGS

#: How texts are cut before encoding; the pattern that the ranked vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks kept in a worker's table; it starts anew beyond that, which costs time only.
TABLE_CHUNKS = 250_000
TWO_SPACES = re.compile(r"[\s\x1c-\x1f\x85]{2}")


def read_ranks(path: str) -> list[bytes]:
    """The tokens' bytes in order of rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks of {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a varint or a 32-bit float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def letters(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_LETTERS)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ``i`` is token ``i``; one unknown piece follows."""
    pieces = [_field(1, _field(1, letters(t).encode()) + _field(2, -float(i))) for i, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    # model type BPE, vocabulary size, ids of the unknown piece; no start, end or padding
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)) \
        + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))
    # identity: no dummy prefix, white space neither removed nor escaped
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normaliser)


class Encoder:
    """Encodes texts with one ranked vocabulary."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        import regex
        from sentencepiece import SentencePieceProcessor

        tokens = read_ranks(path)
        self.whole = {t: i for i, t in enumerate(tokens)}
        self.model = SentencePieceProcessor(model_proto=serialise_model(tokens))
        self.cut = regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}  # ids as little-endian 32-bit integers
        self.chunks: dict[str, bytes] = {}

    def _chunks(self, text: str) -> list[str]:
        """Cut before single spaces between words, where the pattern always cuts too.

        Where white space meets white space the pattern looks ahead, so such a text
        is cut by the pattern alone.
        """
        if not text:
            return []
        if TWO_SPACES.search(text):
            return self.cut(text)
        first, *rest = text.split(" ")
        return [first, *(" " + x for x in rest)] if first else [" " + x for x in rest]

    def _cut_chunk(self, chunk: str) -> list[str]:
        """The pattern's pieces; a word of letters with final punctuation needs no search."""
        stem = chunk.rstrip(ENDINGS)
        if stem.isalpha() or stem[:1] == " " and stem[1:].isalpha():
            return [stem, chunk[len(stem):]] if len(stem) < len(chunk) else [stem]
        return self.cut(chunk)

    def _learn(self, chunks: set[str]) -> None:
        cut = {c: self._cut_chunk(c) for c in chunks}
        new = []
        for piece in set(chain.from_iterable(cut.values())).difference(self.pieces):
            rank = self.whole.get(piece.encode())
            if rank is None:
                new.append(piece)
            else:
                self.pieces[piece] = array("i", (rank,)).tobytes()
        coded = self.model.encode([letters(p.encode()) for p in new], num_threads=1) if new else []
        self.pieces.update((p, array("i", ids).tobytes()) for p, ids in zip(new, coded))
        find = self.pieces.__getitem__
        for chunk, pieces in cut.items():
            self.chunks[chunk] = find(pieces[0]) if len(pieces) == 1 else b"".join(map(find, pieces))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        split = [self._chunks(t) for t in texts]
        if len(self.chunks) > TABLE_CHUNKS:
            self.chunks, self.pieces = {}, {}
        new = set(chain.from_iterable(split)).difference(self.chunks)
        if new:
            self._learn(new)
        coded = [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]
        ends = np.cumsum([0, *(len(x) // 4 for x in coded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32)))


class Decoder:
    """Turns ids back into bytes."""

    def __init__(self, path: str):
        self.bytes_of = pa.array(read_ranks(path), pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; a null list has none."""
        ids = pc.fill_null(ids, [])
        pieces = self.bytes_of.take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False))])
        lists = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))])
        text = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends[lists].astype(np.int64)), pieces.buffers()[2]])
        return text.cast(pa.binary())


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of every whole text; a null text counts as empty and has no ids.

    A column that already has the name of ``ids_col`` is replaced.
    """
    others = [c for c in docs.columns if c != ids_col]
    at = others.index(text_col)
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(ids_col, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = per_process(Encoder, ranks)
        for b in text_slices(batches, at):
            ids = bpe.encode([x or "" for x in b.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays([*b.columns, ids], [*others, ids_col])

    return docs.select(*others).mapInArrow(run, schema)


def decode_ids(coded: DataFrame, ranks: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``coded`` with the bytes its ids stand for in place of the ids."""
    others = [c for c in coded.columns if c not in (ids_col, out_col)]
    schema = T.StructType([*(coded.schema[c] for c in others), T.StructField(out_col, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = per_process(Decoder, ranks)
        for b in batches:
            for part in (b.slice(i, 500) for i in range(0, b.num_rows, 500)):
                decoded = bpe.decode(part.column(len(others)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], decoded], [*others, out_col])

    return coded.select(*others, ids_col).mapInArrow(run, schema)
