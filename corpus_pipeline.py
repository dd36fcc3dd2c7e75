"""A text corpus made ready for training, in five stages.

Every stage takes the documents its predecessor kept and returns those it keeps, with all
their columns; the last returns their token ids.  ``run`` writes each stage's result as Parquet
below the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import byte_bpe, decontaminate, line_dedup, repetition, simhash
from pregao.llm.common import staged, tokenizer_file


def _keyed(docs: DataFrame) -> DataFrame:
    """``text`` of every row, with a ``doc_id`` of id and text, since ids may repeat."""
    return docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")).alias("doc_id"), "text")


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``docs`` with keys of id and text; a row without an id has no match."""
    keys = keys.select(F.col("doc_id.id").alias("__id"), F.col("doc_id.version").alias("__version"))
    return docs.join(keys, (docs["doc_id"] == keys["__id"]) & (F.xxhash64(docs["text"]) == keys["__version"]), how)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return _matching(docs, dropped, "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; a null text is too short."""
    return repetition.keep_accepted(docs)


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing is left."""
    edited = line_dedup.delete_repeats(docs, cut_col="__cut_lines")
    emptied = F.col("__cut_lines").isNotNull() & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    left = edited.filter(~emptied).drop("__cut_lines")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group (three-word shingles, two bits).

    Texts are told apart by id and text, as ids may repeat; of rows equal in both, one stays.
    """
    found = staged(simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
                   .filter("doc_id IS NOT NULL")
                   .select(F.struct(F.col("doc_id").alias("id"), "version").alias("doc_id"), "component_id")
                   .groupBy("doc_id", "component_id").agg(F.count("*").alias("copies")), "near-duplicates")
    first = found.groupBy("component_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("texts")).filter("texts > 1")
    kept = _without(docs, found.join(first, "component_id").filter("doc_id <> first"))
    copied = found.filter("copies > 1").select("doc_id")
    if not copied.take(1):
        return kept
    repeated = _matching(kept, copied, "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(kept, copied).unionByName(repeated)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontaminate.benchmark_hits(_keyed(docs), benchmark).filter("n_hit > 0"))


def byte_bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: the byte-level BPE ids of every text that was kept.

    The ids are decoded again, and the stage fails if that does not give the text.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_ids(coded.withColumn("again", F.col("ids")), ranks, ids_col="again")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    wrong = F.raise_error(F.concat(F.lit("ids do not decode to the text of document "), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.when(same, F.col("ids")).otherwise(wrong).alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("simhash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("byte-level bpe", byte_bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
