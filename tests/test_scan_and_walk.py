"""Segmented scans against a brute-force model, and the record alignment walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from twinledger.operators.scan import segmented_scan


def brute(rows):
    """Running values per sequence computed by a plain loop."""
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: r[1])
        total, last, prev = 0, None, None
        nexts = [None] * len(rs)
        nxt = None
        for i in range(len(rs) - 1, -1, -1):
            if rs[i][2] is not None:
                nxt = rs[i][2]
            nexts[i] = nxt
        for i, (_, order, value, flag) in enumerate(rs):
            total += flag
            before = last
            if value is not None:
                last = value
            out[(key, order)] = (total, last, before, nexts[i], i + 1)
    return out


@pytest.mark.parametrize("chunk", [1, 3, 7, 1 << 20])
def test_segmented_scan_matches_loop(spark, chunk):
    rnd = random.Random(chunk)
    rows = []
    for key in ("a", "b", "c"):
        order = 0
        for _ in range(rnd.randint(0, 40)):
            order += rnd.randint(1, 5)
            value = rnd.choice([None, None, f"v{order}"])
            rows.append((key, order, value, rnd.randint(0, 1)))
    df = spark.createDataFrame(rows, "k string, o bigint, v string, f int")
    out = segmented_scan(
        df, ["k"], "o",
        counts={"total": F.col("f")},
        carries={"last": F.col("v")},
        prior_carries={"before": F.col("v")},
        next_carries={"next": F.col("v")},
        row_number="pos",
        chunk=chunk,
    ).collect()
    want = brute(rows)
    got = {(r["k"], r["o"]): (r["total"], r["last"], r["before"], r["next"], r["pos"]) for r in out}
    assert got == want


def kinds(steps):
    return [(s.kind, (s.baseline or s.candidate).record_type) for s in steps]
