"""The corpus operators applied to whole tables of a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm import byte_bpe, decontaminate, dual_tree, huffman, licenses, line_dedup, personal_data, pseudo_likelihood, repetition, simhash, url_filter, warc
from pregao.llm.common import tokenizer_file

PACKAGE_HOME = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: Sites with a verdict of their own; of those that fit a URL, the longest decides.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
              "net/es/": "block", "net/fr/": "block"}

#: Words that name a licence wherever they stand together.
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of the folder; also lets Python workers import this package where it lies uninstalled."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_HOME)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def huffman_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place, length and checksum in Huffman-coded id files, as read back."""
    ids = huffman.archive_ids(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text they decode to, as counts and digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_texts(table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    digests = coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                           F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    return byte_bpe.decode_ids(digests, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether the quality rules keep it."""
    return repetition.repetition_report(table(spark, sf_dir, "documents")).select(
        "doc_id", *repetition.COUNTS, "base_failed", "kept", *repetition.SHARES)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group at two differing bits or fewer."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words inside ten-word windows of the benchmark, and the items concerned."""
    found = decontaminate.benchmark_hits(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def warc_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from dictionary-compressed web archives."""
    return warc.archive_pages(table(spark, sf_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = [*(url_filter.site_rule(site, verdict) for site, verdict in SITE_RULES.items()),
             *url_filter.host_rules()]
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), rules)


def repeated_line_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs, and the numbers of the lines it lost."""
    return line_dedup.delete_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's email, IP, card and phone spans: counts and digest of the patterns' own, and all of them."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("found", lambda s: s["base"])

    def count_of(k: int) -> F.Column:
        return F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long").alias(f"n_{personal_data.KINDS[k]}")

    counts = [count_of(k) for k in range(len(personal_data.KINDS))]
    return personal_data.personal_data(table(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log-likelihood under a network that predicts each word from both sides."""
    return pseudo_likelihood.score_documents(table(spark, sf_dir, "documents"))


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that score highest for every benchmark item."""
    return dual_tree.ranked_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's places of licence names, and the licences it is under."""
    found = licenses.scan_licenses(table(spark, sf_dir, "documents"), LICENSE_PHRASES)
    named = F.sort_array(F.array_distinct("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"), F.array_max("places.start").cast("long").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(named, "notices")), ",").alias("labels"), "score")
