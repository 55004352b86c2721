"""The operators applied to ``<tables_dir>/documents.parquet`` and ``embeddings.parquet``.

Tokenizer files are read from ``tokenizer_dir`` (default: the environment
variable TOKENIZER_DIR), a folder that every executor must have.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    hard_negatives,
    line_quality,
    mixing,
    near_dedup,
    piece_bpe,
    piece_counts,
    quality_rules,
    repeated_spans,
    sharding,
    token_store,
)


@lru_cache(maxsize=None)
def ship_package(application: str, context: SparkContext) -> None:
    """Give the executors' Python workers this package, once per application."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), "twinledger"), "zip", root, "twinledger"))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark.sparkContext.applicationId, spark.sparkContext)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict of every document."""
    ledger = config.materialize(quality_rules.rule_ledger(documents(spark, tables_dir)), "rule_ledger")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules.apply_policy(ledger).select(*first, "failed_rules", "only_rule")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    return sharding.assign_shards(documents(spark, tables_dir), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's ids, as read back from a token store."""
    store = token_store.store_and_read_back(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return store.select(
        "doc_id", "start", (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"), F.crc32("token_bytes").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document and whether it stays."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def cut_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its strings of 100 bytes that occur earlier."""
    return repeated_spans.remove_repeated_spans(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.words_taken(documents(spark, tables_dir))


def line_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a field fitted on ``labels``."""
    docs = documents(spark, tables_dir)
    field = line_quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return line_quality.score_documents(docs, field).select(
        "doc_id", line_quality.held_out().alias("held_out"), "score", (F.col("score") >= line_quality.THRESHOLD).cast("int").alias("predicted")
    )


def piece_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of unigram pieces of every document, and the score of its best segmentation."""
    return piece_counts.count_pieces(documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's ids and of the bytes they decode to."""
    rank_file = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return byte_bpe.encode_documents(documents(spark, tables_dir), rank_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document and whether it stays."""
    return near_dedup.near_duplicates(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id", "kept")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Labels of every seventh row are moved on by one, so that they do not just repeat the clusters.
    """
    ship_package(spark.sparkContext.applicationId, spark.sparkContext)
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").withColumn("label", moved))
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def piece_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Checksums of every document's sentencepiece ids and of the text they decode to."""
    return piece_bpe.encode_documents(documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model", tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(documents(spark, tables_dir))
