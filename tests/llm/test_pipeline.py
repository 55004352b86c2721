"""The corpus pipeline from raw documents to token ids, on the smallest documents table."""

from __future__ import annotations

import hashlib
import os

import corpus_pipeline
from twinledger.llm import byte_bpe


def test_every_kept_document_is_encoded_whole(spark, data_root, tokenizer_dir):
    tables = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, tables).collect()
    enc = byte_bpe.encoding(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    assert len({r["doc_id"] for r in rows}) > len(texts) / 2
    for r in rows:
        text = texts[r["doc_id"]]
        assert r["ids"] == enc.encode_ordinary(text) and r["n_tokens"] == len(r["ids"])
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
