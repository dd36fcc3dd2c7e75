"""Web archives compressed record by record with a Zstandard dictionary of their own.

A ``.warc.zst`` file begins with a skippable frame that holds the dictionary, built from
records of that very file; each record is one frame after it, so any record can be read
by itself.  Of pages with equal payloads one is stored in full and the others
are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.common import staged, store, text_slices, utf8
from pregao.sources.warehouse import new_run_dir

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, LEVEL = 64 << 10, 3
#: Bytes of records that a file's dictionary is built from, and of records in a file.
SAMPLE_BYTES, FILE_BYTES = 4 << 20, 128 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, " \
                "payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url or "")
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             *([f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if revisit else []),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA``; a revisit has no payload, but its size and digest."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), digest(payload)) != (size, stated):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda key: int(fields[key][10:-1]) if fields.get(key, "<urn:page:>") != "<urn:page:>" else None
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": stated,
            "payload": None if revisit else payload}


def build_dictionary(records: list[bytes]):
    """A dictionary from whole records, or None where they are too few to build one."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def write_file(out, records: Iterator[bytes]) -> tuple[int, int]:
    """Write records up to the size of a file; returns their number and the bytes written."""
    import zstandard

    held, size = [], 0
    for r in records:
        held.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(held)
    written = 0
    if dictionary:
        data = dictionary.as_bytes()
        written += out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    for r in held:
        written += out.write(packer.compress(r))
    n = len(held)
    while size < FILE_BYTES and (r := next(records, None)) is not None:
        written += out.write(packer.compress(r))
        size, n = size + len(r), n + 1
    return n, written


def read_records(data: pa.NativeFile | bytes) -> Iterator[bytes]:
    """The records of one file, in order."""
    import zstandard

    view = memoryview(data)
    dictionary = None
    if len(view) >= 8 and struct.unpack("<I", view[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", view[4:8])[0]
        dictionary = zstandard.ZstdCompressionDict(view[8:8 + size])
        view = view[8 + size:]
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while len(view):
        frame = unpacker.decompressobj()
        parts, at = [], 0
        while not frame.eof:
            parts.append(frame.decompress(view[at:at + 65536]))
            at += 65536
        yield b"".join(parts)
        view = view[min(at, len(view)) - len(frame.unused_data):]


def write_archive(pages: DataFrame, folder: str, date: str, min_bytes: int = 0, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every page below ``folder``; returns the list of files.

    Of equal payloads of at least ``min_bytes`` bytes the smallest page id is stored in full.
    A null payload is an empty one.  Every attempt of a task writes files of its own name,
    and only those of finished attempts are listed.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    key = F.sha2("html", 256)
    repeats = rows.filter(F.octet_length("html") >= min_bytes).groupBy(key.alias("key")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    placed = rows.withColumn("key", key).join(repeats, "key", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for b in text_slices(batches, 2):
                for page, url, html, first in zip(b.column(0).to_pylist(), b.column(1).to_pylist(),
                                                  utf8(b.column(2)), b.column(3).to_pylist()):
                    yield record(page, url, html, first, date)

        todo = records()
        files, root = store(folder)
        files.create_dir(root)
        while (first := next(todo, None)) is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                n, size = write_file(out, _with_first(first, todo))
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n]), pa.array([size])],
                                  ["file", "records", "bytes"])

    return staged(placed.mapInArrow(write, "file string, records long, bytes long"), "warc-files")


def _with_first(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archive(files: DataFrame) -> DataFrame:
    """All records of the listed files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri in b.column(0).to_pylist():
                source, path = store(uri)
                with source.open_input_file(path) as f:
                    held = []
                    for data in read_records(f.read_buffer()):
                        held.append(parse_record(data))
                        if len(held) == 200:
                            yield pa.RecordBatch.from_pylist(held, ARROW_RECORD)
                            held = []
                    yield pa.RecordBatch.from_pylist(held, ARROW_RECORD)

    n = files.sparkSession.sparkContext.defaultParallelism
    return files.select("file").repartition(4 * n, "file").mapInArrow(read, RECORD_SCHEMA)


ARROW_RECORD = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k])
                          for n, k in (x.split() for x in RECORD_SCHEMA.split(", "))])


def archive_pages(pages: DataFrame, date: str = "2026-01-09T00:00:00Z") -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back."""
    return read_archive(write_archive(pages, new_run_dir(pages.sparkSession, "warc"), date))
