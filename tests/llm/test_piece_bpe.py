"""Piece encoding against the sentencepiece library on whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from twinledger.llm import piece_bpe


@pytest.fixture(scope="module")
def model_file(tokenizer_dir) -> str:
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_ids_and_decoded_texts_equal_the_library(odd_docs, odd_rows, no_docs, model_file):
    model = piece_bpe.piece_encoder(model_file).model
    ids = lambda text: (*model.encode(text or ""), model.eos_id())
    want = Counter((row[0], ids(row[1]), model.decode(list(ids(row[1])))) for row in odd_rows)
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in piece_bpe.encode_documents(odd_docs, model_file).collect()) == want
    assert piece_bpe.encode_documents(no_docs, model_file).count() == 0


def test_random_strings(model_file):
    encoder, pick = piece_bpe.piece_encoder(model_file), random.Random(2)
    texts = ["".join(pick.choices(symbols, k=pick.randint(1, 80))) for symbols in ("abcdeinorst", " ab▁\n\tthe é日🦄", "aa ", "0123.,-") for _ in range(300)]
    for text in texts + [" " * n + "the" for n in range(40)]:
        assert encoder.encode(text) == [*encoder.model.encode(text), encoder.model.eos_id()]


def test_very_long_words(model_file):
    encoder = piece_bpe.piece_encoder(model_file)
    text = "".join(random.Random(3).choices("abcdefgh", k=200_000))
    assert encoder.encode(text)[:-1] == encoder.model.encode(text)
    assert encoder.model.decode(encoder.encode(text + " " * 300_000 + "end")) == text + " " * 300_000 + "end"
