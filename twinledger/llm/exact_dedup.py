"""Exact deduplication in two passes over a Bloom filter.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as
the empty text.  The first pass sets the bits of every text's hash and notes
which bits were set more than once.  A text whose bits were all set more than
once may be repeated; only such rows are shuffled and compared by their full
hash, every other row passes straight through.  A false positive costs a
shuffled row, never a wrong result.

Of equal texts the row with the largest doc_id stays (NULL ids rank lowest);
of identical rows exactly one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm.text import ascii_lower, whole_text

HASHES = 4
BITS_PER_ROW = 16
# The filter never exceeds this size: past it more rows are shuffled, with the same result.
MAX_FILTER_BYTES = 64 << 20
SEGMENT_BYTES = 1 << 20
# Tasks that build partial filters, so that merging them stays a bounded shuffle.
FILTER_BUILDERS = 64


def text_digests(docs: DataFrame) -> DataFrame:
    """row_no, doc_id and digest (SHA-256 of the normalised text) of every row, stored.

    Storing fixes ``row_no``, which tells identical rows apart.
    """
    digest = F.unhex(F.sha2(F.encode(ascii_lower(whole_text()), "UTF-8"), 256))
    return config.materialize(
        docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", digest.alias("digest")), "text_digests"
    )


def bit_positions(digests: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each digest, one row per digest; ``bits`` is a power of two."""
    halves = digests[:, :16].copy().view("<u8")
    steps = np.arange(HASHES, dtype="u8")
    return (halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) & np.uint64(bits - 1)


def _digest_matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "u1").reshape(-1, 32)


def _set_bits(target: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(target, positions >> np.uint64(3), np.left_shift(1, positions & np.uint64(7)).astype("u1"))


def _bits_set(target: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (target[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype("u1")) & 1 == 1


def repeated_bits(digests: DataFrame, rows: int) -> np.ndarray:
    """The filter of hashes that may occur more than once, at most ``MAX_FILTER_BYTES``."""
    size = max(64, min(MAX_FILTER_BYTES, 1 << (max(1, rows * BITS_PER_ROW // 8) - 1).bit_length()))
    segment = min(size, SEGMENT_BYTES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(size, "u1"), np.zeros(size, "u1")
        for batch in batches:
            if batch.num_rows:
                places = bit_positions(_digest_matrix(batch.column(0).to_pylist()), size * 8)
                found, times = np.unique(places, return_counts=True)
                _set_bits(again, found[(times > 1) | _bits_set(once, found)])
                _set_bits(once, found)
        for at in range(0, size, segment):
            if once[at : at + segment].any():
                yield pa.RecordBatch.from_pydict(
                    {"segment": pa.array([at // segment], pa.int32()), "once": [once[at : at + segment].tobytes()], "again": [again[at : at + segment].tobytes()]}
                )

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        once, again = np.zeros(segment, "u1"), np.zeros(segment, "u1")
        for a, b in zip(part["once"], part["again"]):
            a = np.frombuffer(a, "u1")
            again |= np.frombuffer(b, "u1") | (once & a)
            once |= a
        return pd.DataFrame({"segment": part["segment"][:1], "again": [again.tobytes()]})

    merged = (
        digests.select("digest")
        .coalesce(FILTER_BUILDERS)
        .mapInArrow(build, "segment int, once binary, again binary")
        .groupBy("segment")
        .applyInPandas(merge, "segment int, again binary")
    )
    out = np.zeros(size, "u1")
    for row in merged.toLocalIterator():
        out[row["segment"] * segment : (row["segment"] + 1) * segment] = np.frombuffer(row["again"], "u1")
    return out


def with_repeat_flag(digests: DataFrame) -> DataFrame:
    """``digests`` with ``may_repeat``; false means that no other row has the same text."""
    bits = digests.sparkSession.sparkContext.broadcast(repeated_bits(digests, digests.count()))

    @F.pandas_udf("boolean")
    def may_repeat(digest: pd.Series) -> pd.Series:
        if not len(digest):
            return pd.Series([], dtype=bool)
        places = bit_positions(_digest_matrix(digest), bits.value.size * 8)
        return pd.Series(_bits_set(bits.value, places).all(axis=1))

    return config.materialize(digests.withColumn("may_repeat", may_repeat("digest")), "flagged_digests")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = with_repeat_flag(text_digests(docs))
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    alone = rows.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha
    )
    candidates = rows.where("may_repeat")
    groups = candidates.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row_no")).alias("stays"), F.count("*").alias("group_size")
    )
    grouped = candidates.join(config.materialize(groups, "text_groups"), "digest").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row_no") == F.col("stays.row_no")).alias("kept"), sha
    )
    return alone.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept.

    Rows that cannot be repeated stay where they are.  Of the others, each
    task first keeps its best row per text, so a text that fills a third of
    the table shuffles one row per task.
    """
    digest = F.unhex(F.sha2(F.encode(ascii_lower(whole_text()), "UTF-8"), 256))
    stored = text_digests(docs)
    bits = docs.sparkSession.sparkContext.broadcast(repeated_bits(stored, stored.count()))

    @F.pandas_udf("boolean")
    def may_repeat(digests: pd.Series) -> pd.Series:
        if not len(digests):
            return pd.Series([], dtype=bool)
        return pd.Series(_bits_set(bits.value, bit_positions(_digest_matrix(digests), bits.value.size * 8)).all(axis=1))

    row = F.struct(*[F.col(c) for c in docs.columns])
    flagged = docs.select(row.alias("_row"), digest.alias("_digest")).withColumn("_may_repeat", may_repeat("_digest"))
    alone = flagged.where(~F.col("_may_repeat")).select("_row.*")
    order = F.struct(F.col("_row.doc_id"), F.xxhash64("_row.text"))
    best = flagged.where("_may_repeat").groupBy("_digest").agg(F.max_by("_row", order).alias("_row")).select("_row.*")
    return alone.unionByName(best)
