"""Removal of repeated strings against a dictionary of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import numpy as np

from twinledger.llm import queries, repeated_spans


def plain_cuts(rows: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone[start : start + 100] = b"\x01" * 100
            seen.add(part)
        spans = sum(flag for flag, _ in groupby(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def overlapping_texts() -> list[tuple]:
    """Made-up texts that share passages, with edits, periodic stretches and short repeats."""
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdeéß ", k=pick.randint(2, 9)))
    passage = lambda n: " ".join(word() for _ in range(n))
    shared = [passage(pick.choice([12, 18, 40, 200])) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [pick.choice([passage(pick.randint(1, 40)), pick.choice(shared), pick.choice(shared)[pick.randint(0, 60) :]]) for _ in range(pick.randint(1, 5))]
        texts.append(" ".join(parts))
    edited = list(texts[7])
    for _ in range(4):
        edited[pick.randrange(len(edited))] = "Z"
    texts += ["".join(edited), texts[3], "a" * 350, "xyz " * 80, "q" * 99, "q" * 100, "q" * 101, "", None, "abc " * 30 + texts[5][:150] + "abc " * 30]
    return list(enumerate(texts))


def test_cuts_match_a_dictionary_of_all_strings(spark):
    rows = overlapping_texts()
    pick = random.Random(2)
    docs = spark.createDataFrame(pick.sample(rows, len(rows)), "doc_id bigint, text string").repartition(6)
    got = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_spans.remove_repeated_spans(docs).collect())
    assert got == plain_cuts(rows)


def test_odd_rows_and_empty_tables(odd_docs, odd_rows, no_docs):
    got = repeated_spans.remove_repeated_spans(odd_docs).collect()
    assert sorted((repr(r["doc_id"]), r["n_bytes"]) for r in got) == sorted((repr(row[0]), len((row[1] or "").encode())) for row in odd_rows)
    assert all(r["n_bytes"] == r["n_removed"] + len(r["kept"]) for r in got)
    assert repeated_spans.remove_repeated_spans(no_docs).count() == 0


def test_slices_of_long_texts_hold_every_window_once(monkeypatch):
    data = " ".join(text or "" for _, text in overlapping_texts()).encode()

    def windows(parts) -> list[int]:
        return sorted(at for *_, place in parts for p in place for at in range(p >> 8, (p >> 8) + (p >> 1 & 127)))

    def joined(parts) -> list[np.ndarray]:
        return [np.concatenate(column) for column in zip(*parts)]

    def names(found) -> dict:
        name, _, place = joined(repeated_spans.window_names(data, found[2]))
        return dict(zip(place.tolist(), name.tolist()))

    whole = joined(repeated_spans.runs(data))
    whole_names = names(whole)
    monkeypatch.setattr(repeated_spans, "SLICE", 1000)
    cut = joined(repeated_spans.runs(data))
    assert windows([whole]) == windows([cut]) == list(range(len(data) - 99))
    assert names(cut) == whole_names


def test_checksums_are_those_of_the_remaining_bytes(spark, tmp_path):
    rows = overlapping_texts()
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r["kept_sha256"] for r in queries.cut_texts(spark, str(tmp_path)).collect()}
    assert got == {doc_id: hashlib.sha256(kept).hexdigest() for doc_id, *_, kept in plain_cuts(rows)}
