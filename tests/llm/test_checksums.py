"""Verdicts and checksums that the document queries derive, against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from twinledger.llm import byte_bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_at_the_limits() -> list[str]:
    """Texts around 50 words, and around half of their words in repeated windows."""
    count = lambda n, start=0: " ".join(f"w{start + i}" for i in range(n))
    return [count(49), count(50), count(51), *(f"{count(n)} {count(n)} {count(rest, 100)}" for n, rest in ((20, 39), (20, 40), (20, 41), (30, 0), (3, 60)))]


@pytest.fixture(scope="module")
def stored(spark, odd_rows, no_docs, tmp_path_factory):
    """The folder of a documents table, and its rows."""
    rows = odd_rows + [(1000 + i, text, "en", "s1", len(text)) for i, text in enumerate(texts_at_the_limits())]
    tables = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, no_docs.schema).repartition(3).write.parquet(f"{tables}/documents.parquet")
    return tables, [(row[0], row[1] or "") for row in rows]


def fails_base_rules(text: str) -> bool:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_base_rules_reject_at_their_limits(spark, stored):
    tables, rows = stored
    got = queries.rule_verdicts(spark, tables).collect()
    want = Counter((doc_id, fails_base_rules(text)) for doc_id, text in rows)
    assert Counter((r["doc_id"], r["base_failed"]) for r in got) == want
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert {r["doc_id"] for r in got if (r["doc_id"] or 0) >= 1000 and not r["base_failed"]} == {1001, 1002, 1004, 1005, 1007}


def test_stored_ids_keep_their_order_and_checksum(spark, stored, tokenizer_dir):
    tables, rows = stored
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    ids = {text: np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4") for _, text in rows}
    got = sorted(queries.stored_token_ids(spark, tables, tokenizer_dir).collect(), key=lambda r: r["start"])
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == Counter((i, len(ids[t]), zlib.crc32(ids[t].tobytes())) for i, t in rows)
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got[:-1])]).tolist()


def test_checksums_of_ids_and_decoded_bytes(spark, stored, tokenizer_dir):
    tables, rows = stored
    enc: tiktoken.Encoding = byte_bpe.encoding(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = Counter()
    for doc_id, text in rows:
        ids = enc.encode_ordinary(text)
        want[doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha(text.encode())] += 1
    assert Counter(map(tuple, queries.byte_bpe_round_trip(spark, tables, tokenizer_dir).collect())) == want
