"""Warehouse folder: layered Parquet tables, idempotent appends and ad-hoc SQL.

Tables live below one root folder, one sub-folder per layer (``raw``,
``staging``, ``features``, ``marts``, ``seeds``, ``quarantine``).  Large tables
are partitioned by ``year`` so that the key check of a daily load and date-bounded
reads touch only the partitions they need.

Parquet has no unique keys, so an idempotent load is an anti-join of the batch
against the target's keys followed by an append from a single writer.  The
anti-join reads only the target partitions spanned by the batch.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "year"
#: Folder inside a table for the bounds of its writes; readers skip names with an underscore.
BOUNDS = "_bounds"
#: Tables are mostly doubles and prices, which zstd packs about a tenth tighter than Spark's default codec.
CODEC = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder.

    ``spark.checkpoint.dir`` when the session names one.  Otherwise the SQL
    warehouse folder, which is also shared on a cluster; the checkpoint folder is
    then set below it so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if current:
        return os.path.dirname(current.rstrip("/"))
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{base}/_pregao_scratch"
    sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run below the shared root."""
    return f"{shared_root(spark)}/pregao-runs/{label}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


_SCHEMA_MARKER = "_schema"


def _write_schema_marker(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Keep the schema of a table written without rows (a partitioned write leaves no file).

    Folders starting with ``_`` are invisible to the Parquet reader.
    """
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/{_SCHEMA_MARKER}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; a table written without rows reads as an empty frame."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        try:
            marker = spark.read.text(f"{path}/{_SCHEMA_MARKER}").first()
        except AnalysisException:
            raise
        if marker is None:
            raise
        return spark.createDataFrame([], T.StructType.fromJson(json.loads(marker[0])))


class Warehouse:
    """Layered Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of the tables this object wrote: reading them back skips
        # schema inference (footer reads) on every read.
        self._schemas: dict[str, T.StructType] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        path = self.path(layer, name)
        return path in self._schemas or table_exists(self.spark, path)

    def read(self, layer: str, name: str, keep_partition: bool = False) -> DataFrame:
        """Read a table; the ``year`` partition column is dropped unless ``keep_partition``.

        Keeping it lets filters on ``year`` prune whole partitions at planning time.
        """
        path = self.path(layer, name)
        known = self._schemas.get(path)
        df = (self.spark.read.schema(known).parquet(path) if known is not None
              else read_table(self.spark, path))
        if not keep_partition and PARTITION_COLUMN in df.columns and _hidden_partition(df):
            df = df.drop(PARTITION_COLUMN)
        return df

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              partition_year_of: str | None = None) -> DataFrame:
        """Write a table (``append``, ``overwrite`` or ``errorifexists``) and read it back.

        ``partition_year_of`` names a date column or a ``yyyymmdd`` integer
        column whose year partitions the table.
        """
        self.write_counted(df, self.path(layer, name), mode, partition_year_of)
        return self.read(layer, name)

    def truncate(self, layer: str, name: str) -> None:
        """Empty a table, keeping its schema."""
        df = self.spark.read.parquet(self.path(layer, name))
        self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(
            self.path(layer, name))

    def bounds(self, layer: str, name: str) -> tuple | None:
        """Least and greatest value of the column a table's years come from, without reading its rows.

        Every write notes its own bounds beside the data.  None where no write did, or none had rows.
        """
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, name)}/{BOUNDS}")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        notes = [json.loads(f.getPath().getName()) for f in files.listStatus(folder)]
        low, high = min(n[0] for n in notes), max(n[1] for n in notes)
        return tuple(dt.date.fromisoformat(x) if isinstance(x, str) else x for x in (low, high))

    def _note_bounds(self, path: str, low, high) -> None:
        """An empty file whose name holds the bounds; equal ones fall together."""
        values = [x.isoformat() if isinstance(x, dt.date) else x for x in (low, high)]
        # A name must not hold a colon or quotes that a path would escape, so dates go as text in JSON.
        note = self.spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BOUNDS}", json.dumps(values, separators=(",", ":")))
        note.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(note, True).close()

    @contextmanager
    def set_aside(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """A written copy of ``df`` that lasts as long as the block.

        For rows that several writes need, or that come from a table about to be overwritten.
        """
        folder = self._new_staging(name)
        try:
            df.write.parquet(folder, compression=CODEC)
            yield self.spark.read.schema(df.schema).parquet(folder)
        finally:
            self._discard(folder)

    def _new_staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def _discard(self, staging: str) -> None:
        """Remove a staging folder that this call's caller has just written."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(staging)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def replace_rows(self, rows: DataFrame, layer: str, name: str, keys: Sequence[str], partition_year_of: str,
                     whole: Sequence | None = None) -> None:
        """Put ``rows`` in place of stored ones with equal keys, or add them.

        Only the year partitions that the rows fall into are read and written again.  The new files take the old
        ones' place when all are written.  ``whole`` lists values of the year column for which ``rows`` has all that
        the table shall hold: what is stored for these goes without being compared.
        """
        path, rows = self.path(layer, name), _with_partition_year(rows, partition_year_of)
        span = rows.groupBy(PARTITION_COLUMN).agg(F.min(partition_year_of), F.max(partition_year_of)).collect()
        if not span:
            return
        stored = self.read(layer, name, keep_partition=True).filter(F.col(PARTITION_COLUMN).isin([r[0] for r in span]))
        kept = (stored.join(rows.select(*keys), list(keys), "left_anti") if whole is None
                else stored.filter(~F.col(partition_year_of).isin(list(whole))))
        merged = kept.select(*stored.columns).unionByName(rows.select(*stored.columns))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(
            path, compression=CODEC)
        self._note_bounds(path, min(r[1] for r in span), max(r[2] for r in span))

    def insert_if_absent(self, batch: DataFrame, layer: str, name: str, keys: Sequence[str],
                         required: Iterable[str] = (), partition_year_of: str | None = None) -> int:
        """Append the batch rows whose key the table does not hold yet; return how many."""
        return self.insert_batch(batch, layer, name, keys, required, partition_year_of)[0]

    def insert_batch(self, batch: DataFrame, layer: str, name: str, keys: Sequence[str],
                     required: Iterable[str] = (), partition_year_of: str | None = None) -> tuple[int, dt.date | int | None]:
        """As :meth:`insert_if_absent`; also returns the least value of the year column in the whole batch.

        The batch must already hold one row per key.  Stored rows are never
        replaced, so loading the same batch twice inserts nothing.  The batch is
        staged to its own folder first, which tells the years it spans: the target's key
        scan is limited to those.
        """
        missing = [c for c in list(keys) + list(required) if c not in batch.columns]
        if missing:
            raise ValueError(f"batch for {name} lacks required columns {missing}")
        target = self.path(layer, name)
        if not (target in self._schemas or table_exists(self.spark, target)):
            metrics = self._write_observed(batch, target, "append", partition_year_of)
            return metrics["rows"], metrics.get("lo")
        staging = self._new_staging(name)
        try:
            metrics = self._write_observed(batch, staging, "errorifexists", partition_year_of, keep_schema=False)
            if not metrics["rows"]:
                return 0, None
            known = self._schemas.get(target)
            # The files to read are listed here, so the append does not change what the join sees.
            stored = (self.spark.read.schema(known).parquet(target) if known is not None
                      else self.spark.read.parquet(target))
            bounds = (metrics.get("lo"), metrics.get("hi"))
            fresh = self._read_path(staging).join(_key_slice(stored, keys, partition_year_of, bounds), list(keys),
                                                  "left_anti")
            return self.write_counted(fresh.select(*batch.columns), target, "append", partition_year_of), bounds[0]
        finally:
            self._schemas.pop(staging, None)
            self._discard(staging)

    def _read_path(self, path: str) -> DataFrame:
        known = self._schemas.get(path)
        df = self.spark.read.schema(known).parquet(path) if known is not None \
            else self.spark.read.parquet(path)
        return df.drop(PARTITION_COLUMN) if _hidden_partition(df) else df

    def write_counted(self, df: DataFrame, path: str, mode: str,
                      partition_year_of: str | None = None, keep_schema: bool = True) -> int:
        """Write ``df`` to ``path`` and return the number of rows written.

        With ``keep_schema`` a write without rows leaves a schema marker, so the
        table stays readable.
        """
        return self._write_observed(df, path, mode, partition_year_of, keep_schema)["rows"]

    def _write_observed(self, df: DataFrame, path: str, mode: str,
                        partition_year_of: str | None = None, keep_schema: bool = True) -> dict:
        """Write and return metrics gathered by the write job itself: the row count
        and, for a partitioned table, the bounds of the column the years come from."""
        obs = Observation(f"rows_{uuid.uuid4().hex[:12]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if partition_year_of:
            metrics += [F.min(partition_year_of).alias("lo"), F.max(partition_year_of).alias("hi")]
        out = _with_partition_year(df, partition_year_of).observe(obs, *metrics)
        writer = out.write.mode(mode)
        if partition_year_of:
            writer = writer.partitionBy(PARTITION_COLUMN)
        writer.parquet(path, compression=CODEC)
        observed = dict(obs.get)
        rows = int(observed.get("rows", 0) or 0)
        observed["rows"] = rows
        if rows and partition_year_of and keep_schema:
            self._note_bounds(path, observed["lo"], observed["hi"])
        if keep_schema and rows == 0 and (mode != "append" or not table_exists(self.spark, path)):
            _write_schema_marker(self.spark, out.schema, path)
        if mode != "append" or path not in self._schemas:
            self._schemas[path] = _partition_last(out.schema, partition_year_of)
        return observed

    def run_sql(self, query: str, params: dict | None = None,
                tables: dict[str, tuple[str, str]] | None = None) -> DataFrame:
        """Ad-hoc SQL with named parameters over warehouse tables.

        ``tables`` maps view names to ``(layer, name)``; every table is registered
        as a temporary view of that name.  Parameters are bound as literals
        (``:name`` markers), never pasted into the text.
        """
        for view, (layer, name) in (tables or {}).items():
            self.read(layer, name).createOrReplaceTempView(view)
        return self.spark.sql(query, args=params or {})


def _partition_last(schema: T.StructType, partition_year_of: str | None) -> T.StructType:
    """Schema as the reader sees it: the partition column comes last."""
    if not partition_year_of:
        return schema
    fields = [f for f in schema.fields if f.name != PARTITION_COLUMN]
    return T.StructType(fields + [schema[PARTITION_COLUMN]])


def _hidden_partition(df: DataFrame) -> bool:
    return df.columns[-1] == PARTITION_COLUMN


def _with_partition_year(df: DataFrame, column: str | None) -> DataFrame:
    if not column:
        return df
    dtype = dict(df.dtypes)[column]
    if dtype == "date":
        return df.withColumn(PARTITION_COLUMN, F.year(column))
    return df.withColumn(PARTITION_COLUMN, (F.col(column) / 10000).cast("int"))


def _key_slice(stored: DataFrame, keys: Sequence[str], partition_year_of: str | None,
               bounds: tuple) -> DataFrame:
    """Keys of the stored table, restricted to the span of the batch.

    The bounds were observed while the batch was staged; the filter on the
    stored table prunes whole year partitions and row groups.
    """
    if (not partition_year_of or partition_year_of not in keys
            or PARTITION_COLUMN not in stored.columns):
        return stored.select(*keys)
    lo, hi = bounds
    if lo is None:
        return stored.select(*keys).limit(0)
    years = (lo.year, hi.year) if hasattr(lo, "year") else (lo // 10000, hi // 10000)
    return (stored
            .filter(F.col(PARTITION_COLUMN).between(*years))
            .filter(F.col(partition_year_of).between(F.lit(lo), F.lit(hi)))
            .select(*keys))
