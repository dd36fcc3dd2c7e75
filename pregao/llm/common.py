"""Helpers the corpus operators share: Arrow batch handling and staged tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from pregao.sources.warehouse import new_run_dir

#: Bytes of text that one step of a Python task works on at a time (a longer text comes alone).
SLICE_BYTES = 2 << 20


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Cuts lineage: a lost executor rereads files in place of computing them again.
    """
    folder = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_slices(batches: Iterator[pa.RecordBatch], column: int,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a slice holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The values as UTF-8 bytes; a null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a file or folder that driver and executors share."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def per_process(build: Callable, *args):
    """``build(*args)``, made once in each Python worker and kept between tasks until it needs another."""
    key = (build, args)
    if key not in _kept:
        _kept.clear()
        _kept[key] = build(*args)
    return _kept[key]


_kept: dict = {}
