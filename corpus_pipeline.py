"""From raw documents to token ids: the stages of the training corpus.

``run`` applies the stages to ``<tables_dir>/documents.parquet``; each stage's
result is stored as Parquet and read by the next one.  A stage takes (spark,
docs, tables_dir) and, but for the last, returns documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm import byte_bpe, exact_dedup, line_quality, mixing, near_dedup
from twinledger.llm.queries import documents, tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line quality field, fitted on ``labels``, does not reject."""
    return line_quality.keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded_sha256, the checksum of the bytes that the ids decode to."""
    rank_file = tokenizer_path("byte_bpe_multi_50k.tiktoken", None)
    decoded = byte_bpe.encode_documents(docs, rank_file, decode=True)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage, stored.  A stage's own intermediates go when its result is stored."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = config.run_folder(spark, name)
        with config.temporary_tables(spark):
            result = stage(spark, docs, tables_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
