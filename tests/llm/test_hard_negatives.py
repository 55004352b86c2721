"""Hard negatives against a comparison of all pairs of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from twinledger.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, v string"


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] * rng.uniform(0.2, 1) + rng.normal(size=20) * 0.8).astype("f4").tolist(), int(i % 4 if i % 5 else 9), "x") for i in range(300)]
    rows += [(1000 + i, rows[3][1], 3, "x") for i in range(12)]  # ties
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [0.5] * 7, [0.1] * 25]
    return rows + [(2000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(3000, rows[0][1], None, "x"), (None, rows[0][1], 1, "x")]


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    usable = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, own = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other == label) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][: mining.POSITIVES]:
            fits = [(-n, i) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p][: mining.NEGATIVES]
            out += [(anchor, positive, rank + 1, i, -p, n) for rank, (n, i) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [2048, 7])
def test_matches_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", at_once)
    rows = made_up_rows()[: 330 if at_once == 2048 else 90]
    vectors = mining.integer_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = mining.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows)


def test_intervals_hold_every_score_and_exclude_some():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-300, 300, (400, 32)).astype("f8")
    codes = mining.Codes(32)
    low, high = codes.intervals(codes.of(vectors), codes.planes(vectors[:50]), np.linalg.norm(vectors[:50], axis=1))
    scores = vectors[:50] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < np.sort(scores, axis=1)[:, -2:-1]).mean() > 0.1


def test_no_rows(spark):
    none = mining.integer_vectors(spark.createDataFrame([], SCHEMA))
    assert mining.hard_negatives(none, none).count() == 0
    one = mining.integer_vectors(spark.createDataFrame([(0, [1.0], 1, "x")], SCHEMA))
    assert mining.hard_negatives(one, one).count() == 0
