"""Near duplicates against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random
import re
import string

import numpy as np

from twinledger.llm import near_dedup
from twinledger.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_components(rows: list[tuple], size: int = 4) -> list[tuple]:
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((row[0] for row, h in zip(rows, group) if h == g and row[0] is not None), default=None) for g in group}
    return sorted(((row[0], len(s), smallest[g]) for row, s, g in zip(rows, sets, group)), key=repr)


def chains_of_edits() -> list[tuple]:
    """Groups of texts in which each next one has a few other words, some too far from the first one."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices(string.ascii_letters, k=5))
    rows = []
    for group in range(25):
        text = [word() for _ in range(pick.choice([6, 40, 120, 300]))]
        for _ in range(pick.randint(1, 14)):
            rows.append((len(rows), " ".join(text)))
            text = list(pick.choice([text, rows[-1][1].split()]))
            for _ in range(max(1, len(text) // pick.choice([25, 60, 120]))):
                text[pick.randrange(len(text))] = word()
    return rows


def check(spark, rows: list[tuple], size: int) -> None:
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = near_dedup.near_duplicates(docs, size).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=repr) == plain_components(rows, size)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_components_match_all_pairs(spark):
    check(spark, chains_of_edits(), 4)
    check(spark, chains_of_edits(), 5)


def test_odd_rows(spark, odd_rows, odd_docs, no_docs):
    check(spark, [row[:2] for row in odd_rows], 4)
    assert near_dedup.near_duplicates(no_docs).count() == 0
    odd_docs = odd_docs.selectExpr("*", "1 AS _id", "2 AS _key", "map(1, 2) AS row")
    left = near_dedup.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r["doc_id"] for r in left.collect()} == {r[2] for r in plain_components([row[:2] for row in odd_rows])}


def test_every_coordinate_fills_and_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    assert near_dedup.sketch(np.array([7], "u8")).max() < np.iinfo("u8").max
    shared, a, b = (rng.integers(0, 2**63, n, dtype="u8") for n in (800, 100, 100))
    agree = [np.mean(near_dedup.sketch(np.concatenate([shared, a]) + np.uint64(i)) == near_dedup.sketch(np.concatenate([shared, b]) + np.uint64(i))) for i in range(30)]
    assert abs(np.mean(agree) - 0.8) < 0.02


def test_long_paths_are_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100, 103: 100}
