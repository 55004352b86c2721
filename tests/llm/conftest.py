"""Small document tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_texts() -> list[str | None]:
    pick = random.Random(7)
    syllables = ["ka", "lo", "mi", "Ré", "su", "TA", "ne", "vö", "x1", "42"]
    word = lambda: "".join(pick.choices(syllables, k=pick.randint(1, 4))) + pick.choice(["", "", "", ",", ".", "!!", "$"])
    line = lambda: " ".join(word() for _ in range(pick.randint(1, 30)))
    texts: list[str | None] = ["\n".join(line() for _ in range(pick.randint(1, 9))) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), texts[3].lower(), texts[5] + " ", texts[5]]
    texts += [None, "", " ", "\n\n", "a", "  two  blanks \t tab\x0bfeed  wide　 ", "x y z x y z x y z", "same\nsame\n \nsame", "日本語 テキスト 😀 é"]
    texts += [" ".join(line() for _ in range(400)), "ab" * 9000, "end <|endoftext|> </s> ▁▁ <0x0A>"]
    return texts


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows with NULLs in every column, repeated rows and repeated ids."""
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, len(text or "")) for i, text in enumerate(made_up_texts())]
    return rows + [rows[2], rows[2], (None, "no id", None, None, None), (4, "other text, same id", None, "s1", 3)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows over several partitions, with extra columns whose names the operators also use."""
    docs = spark.createDataFrame(odd_rows, SCHEMA).repartition(5)
    return docs.selectExpr("*", "1 AS size", "'x' AS digest", "0.5D AS score", "2 AS shard", "'k' AS kept")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
