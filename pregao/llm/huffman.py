"""Token ids on disk as canonical, length-limited Huffman codes.

The codes come from the ids' counts over the whole corpus.  A file is a row of
segments, each readable by itself: a JSON header, an index (document ids, token
counts, the bit offset of every block) and the code bits.  Blocks hold a fixed number of
ids, so a reader can decode all blocks of a segment side by side with one lookup table,
or start at any block.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pregao.llm.common import per_process, staged, store, text_slices, utf8
from pregao.llm.word_ids import WordIds
from pregao.sources.warehouse import new_run_dir

MAGIC = b"HUFIDS1\n"
MAX_BITS = 18
#: Ids between two bit-offset checkpoints, in a segment, and (about) in a file.
BLOCK_IDS, SEGMENT_IDS, FILE_IDS = 1024, 2 << 20, 16 << 20
SEGMENTS = "file string, part long, segment long, at long, bytes long, docs long, tokens long"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``max_bits`` bits (package-merge).

    A symbol without a count gets length 0.  More symbols than ``max_bits`` can tell
    apart raise the limit to the bits needed.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    leaves = used[np.argsort(counts[used], kind="stable")]
    weights = counts[leaves].astype(np.float64)
    merged, is_leaf = weights, [np.ones(len(weights), bool)]
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        is_leaf.append(order < len(weights))
    take = 2 * len(leaves) - 2
    for level in reversed(is_leaf):
        n = int(level[:take].sum())
        lengths[leaves[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype(np.int64)
    if len(order):
        top = int(sizes[-1])
        starts = np.cumsum(1 << (top - sizes)) - (1 << (top - sizes))
        codes[order] = starts >> (top - sizes)
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code bits as big-endian 64-bit words, and the bit offset of every block."""
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    at = end - size
    words = np.zeros((int(end[-1]) >> 6) + 2 if len(ids) else 2, np.uint64)
    if len(ids):
        word, room = at >> 6, 64 - (at & 63)
        code, over = codes[ids], size - room
        fits = over <= 0
        first = np.where(fits, code << np.where(fits, -over, 0).astype(np.uint64),
                         code >> np.where(fits, 0, over).astype(np.uint64))
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        words[word[starts]] = np.bitwise_or.reduceat(first, starts)
        rest = np.flatnonzero(~fits)
        words[word[rest] + 1] |= code[rest] << (64 - over[rest]).astype(np.uint64)
    return words.astype(">u8"), at[::BLOCK_IDS]


def decode_table(lengths: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Bits to look at, and for each value of them the symbol and its code length."""
    top = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (top - lengths[order].astype(np.int64))
    symbols, sizes = np.zeros(1 << top, np.uint32), np.ones(1 << top, np.uint8)
    symbols[: spans.sum()] = np.repeat(order, spans)
    sizes[: spans.sum()] = np.repeat(lengths[order], spans)
    return top, symbols, sizes


def unpack(words: np.ndarray, checkpoints: np.ndarray, n: int, table) -> np.ndarray:
    """All ``n`` ids; every step decodes one id of each block."""
    top, symbols, sizes = table
    words = words.astype(np.uint64)
    out = np.zeros((BLOCK_IDS, len(checkpoints)), np.uint32)
    at = checkpoints.astype(np.int64)
    last = n - (len(checkpoints) - 1) * BLOCK_IDS  # ids in the last block
    shift = np.uint64(64 - top)
    for step in range(min(n, BLOCK_IDS)):
        if step == last:
            at = at[:-1]
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        seen = ((words[word] << bit) | (words[word + 1] >> np.uint64(1) >> (np.uint64(63) - bit))) >> shift
        out[step, : len(at)] = symbols[seen]
        at = at + sizes[seen]
    return out.T.reshape(-1)[:n]


def encode_ids(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
               end_id: int | None = None) -> DataFrame:
    """``doc_id, width, ids`` of every whole text: little-endian ids of ``width`` bytes; null is an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = per_process(WordIds, tokenizer)
        for b in text_slices(batches, 1):
            end = b"" if end_id is None else end_id.to_bytes(words.width, "little")
            ids = [x + end for x in words.encode(utf8(b.column(1)))]
            yield pa.record_batch([b.column(0), pa.array([words.width] * len(ids), pa.int32()),
                                   pa.array(ids, pa.binary())], ["doc_id", "width", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, width int, ids binary")


def joined(widths: pa.Array, blobs: list[bytes]) -> np.ndarray:
    """All ids of a batch in a row."""
    return np.frombuffer(b"".join(blobs), f"<u{widths[0].as_py() if len(widths) else 4}")


def id_counts(ids: DataFrame) -> np.ndarray:
    """Occurrences of every id in the corpus; as long as the largest id, so vocabulary-bound."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            flat = joined(b.column(0), utf8(b.column(1)))
            found = np.bincount(flat, minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = ids.select("width", "ids").mapInArrow(count, "id long, n long") \
        .groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    return counts


def write_corpus(ids: DataFrame, folder: str) -> DataFrame:
    """Write ``doc_id, width, ids`` to files in ascending ``doc_id`` order (null first, ties by ids).

    Returns the list of segments.  Every attempt of a task writes a file of its own name and
    only files of finished attempts are listed, so a lost executor does no harm.  The
    folder must be one that all executors reach.
    """
    counts = id_counts(ids)
    lengths = code_lengths(counts)
    parts = max(1, -(-int(counts.sum()) // FILE_IDS))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        codes = canonical_codes(lengths)
        part = TaskContext.get().partitionId()
        files, root = store(folder)
        files.create_dir(root)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.huf"
        rows, at = [], 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for docs, sizes, flat in _segments(batches):
                words, checkpoints = pack(flat, codes, lengths)
                index = zlib.compress(b"".join([
                    lengths.tobytes(), np.array([x is None for x in docs], np.uint8).tobytes(),
                    np.array([x or 0 for x in docs], "<i8").tobytes(),
                    np.array(sizes, "<i8").tobytes(),
                    checkpoints.astype("<i8").tobytes()]), 1)
                head = json.dumps({"symbols": len(lengths), "docs": len(docs), "ids": len(flat),
                                   "index": len(index), "bits": words.nbytes}).encode() + b"\n"
                segment = b"".join([MAGIC, head, index, words.tobytes()])
                out.write(segment)
                size = len(segment)
                rows.append((f"{folder}/{name}", part, len(rows), at, size, len(docs), len(flat)))
                at += size
        yield pa.record_batch([pa.array(x) for x in zip(*rows)], SEGMENT_NAMES) if rows else \
            pa.RecordBatch.from_pylist([], SEGMENT_SCHEMA)

    ordered = ids.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
    return staged(ordered.mapInArrow(write, SEGMENTS), "huffman-segments")


SEGMENT_NAMES = [x.split()[0] for x in SEGMENTS.split(", ")]
SEGMENT_SCHEMA = pa.schema([(n, pa.string() if n == "file" else pa.int64()) for n in SEGMENT_NAMES])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[int], np.ndarray]]:
    """Documents, their token counts and all their ids, enough for a segment at a time."""
    docs, sizes, held, total = [], [], [], 0
    for b in batches:
        for i in range(0, b.num_rows, 1000):
            part = b.slice(i, 1000)
            blobs = utf8(part.column(2))
            held.append(joined(part.column(1), blobs))
            docs += part.column(0).to_pylist()
            sizes += [len(x) // held[-1].itemsize for x in blobs]
            total += len(held[-1])
            if total >= SEGMENT_IDS:
                yield docs, sizes, np.concatenate(held)
                docs, sizes, held, total = [], [], [], 0
    if docs:
        yield docs, sizes, np.concatenate(held)


def read_segment(data: bytes) -> tuple[list, np.ndarray, np.ndarray]:
    """Document ids, their token counts, and all ids of one segment."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a segment of Huffman-coded ids")
    start = data.index(b"\n", len(MAGIC)) + 1
    head = json.loads(data[len(MAGIC):start])
    index = zlib.decompress(data[start:start + head["index"]])
    at, parts = 0, []
    blocks = -(-head["ids"] // BLOCK_IDS)
    for kind, n in (("u1", head["symbols"]), ("u1", head["docs"]), ("<i8", head["docs"]),
                    ("<i8", head["docs"]), ("<i8", blocks)):
        parts.append(np.frombuffer(index, kind, n, at))
        at += parts[-1].nbytes
    lengths, null, docs, tokens, checkpoints = parts
    words = np.frombuffer(data, ">u8", head["bits"] // 8, start + head["index"])
    ids = unpack(words, checkpoints, head["ids"], decode_table(lengths)) if blocks else np.zeros(0, np.uint32)
    return [None if gone else d for d, gone in zip(docs.tolist(), null)], tokens, ids


def read_corpus(segments: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files; ``start`` counts the ids before a document."""
    totals = segments.groupBy("part").agg(F.sum("tokens").alias("n")) \
        .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = segments.join(totals, "part").withColumn(
        "start", F.col("before") + F.sum("tokens").over(Window.partitionBy("part").orderBy("segment"))
        - F.col("tokens")).select("file", "at", "bytes", "start")
    n = segments.sparkSession.sparkContext.defaultParallelism

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                files, path = store(row["file"])
                with files.open_input_file(path) as f:
                    docs, tokens, ids = read_segment(f.read_at(row["bytes"], row["at"]))
                ends = np.cumsum(tokens)
                blob, step = ids.astype("<u4", copy=False), 2000
                for i in range(0, len(docs), step):
                    e, k = ends[i:i + step], tokens[i:i + step]
                    first = int(e[0] - k[0])
                    offsets = pa.array(np.r_[0, e - first] * 4, pa.int64()).buffers()[1]
                    values = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(e), [None, offsets, pa.py_buffer(blob[first:int(e[-1])].tobytes())])
                    yield pa.record_batch(
                        [pa.array(docs[i:i + step], pa.int64()), pa.array(row["start"] + e - k), pa.array(k),
                         values.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return placed.repartition(4 * n, "file", "at").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def archive_ids(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Encode every document, write the coded files to the shared folder and read them back."""
    ids = staged(encode_ids(docs, tokenizer, end_id=end_id), "token-ids")
    return read_corpus(write_corpus(ids, new_run_dir(docs.sparkSession, "huffman-files")))
