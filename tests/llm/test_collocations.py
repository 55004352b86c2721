"""Collocations against plain counts of all phrases of small made-up texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from twinledger.llm.collocations import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        parts = lambda p: {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        covered = {part for p, a in candidates.items() for part in parts(p) if 100 * a >= 80 * candidates[part]}
        scored = []
        for p, a in candidates.items():
            score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]], p))
        best = sorted(s for s in scored if s[-1] not in covered)[:top]
        out += [(lang, rank + 1, phrase.decode(), -a, left, right, found[()], -score) for rank, (score, a, phrase, left, right, _) in enumerate(best)]
    return sorted(out)


def made_up_rows() -> list[tuple]:
    pick = random.Random(8)
    words = ["ka", "Lo", "mé", "x1", "日本", "\xa0", "a'b", "su"]
    text = lambda: "".join(pick.choices(words, [9, 7, 5, 3, 2, 1, 1, 1])[0] + pick.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(pick.randint(0, 60)))
    rows = [(pick.choice(["en", "de", None]), text()) for _ in range(120)]
    return rows + [("en", "one fixed phrase here")] * 9 + [("und", "ka lo"), ("en", None), ("fr", ""), ("en", "ka " * 3000)]


@pytest.mark.parametrize("min_count, top", [(4, 1000), (30, 5), (300, 10)])
def test_matches_plain_counts(spark, min_count, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(4)
    assert sorted(map(tuple, collocations(docs, min_count, top).collect())) == plain_collocations(rows, min_count, top)


def test_odd_rows_and_empty_tables(odd_docs, odd_rows, no_docs):
    assert sorted(map(tuple, collocations(odd_docs, 2).collect())) == plain_collocations([(row[2], row[1]) for row in odd_rows], 2, 2000)
    assert collocations(no_docs).count() == 0
