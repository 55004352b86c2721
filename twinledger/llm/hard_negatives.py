"""Hard negatives of embeddings by rotated one-bit codes and exact scores.

Vectors are integers and a score is their inner product.  An anchor's positives
are its best rows with its own label; the hard negatives of a positive are the
best rows with another label whose score is a stated share of the positive's.

1. Each vector is rotated into ``CODE_FACTOR`` times as many dimensions, of which
   only the signs are kept.  Its alignment, also kept, is the factor that brings
   the code's direction nearest to the vector, and ``rest`` the length of what
   is left over.
2. Popcounts of the code against the bits of a rotated, rounded anchor estimate
   the score.  By Cauchy and Schwarz the leftover changes it by at most ``rest``
   times the anchor's length, so the true score lies in a known interval.
3. Pairs whose interval cannot enter an anchor's best rows are dropped; all
   others are scored in integers.  The codes never change a result.

Anchors are taken in blocks of bounded size, each against all rows.  A task
keeps only the best rows of each anchor.

Rows with a NULL id, label, vector or component, or a component that is not
finite, take no part.  Shorter vectors count as padded with zeros.  Scores must
fit in 64 bits.  Of rows with the same id all count; equal scores go by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger import config

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these shares of its positive, in percent.
LEAST_PERCENT, MOST_PERCENT = 30, 90
CODE_FACTOR = 4
# Bits of each rotated anchor dimension.
ANCHOR_BITS = 4
ANCHORS_AT_ONCE = 2048
PAIRS_AT_ONCE = 1 << 20
# Pairs whose vectors are held at once for their exact scores.
SCORED_AT_ONCE = 1 << 15
LOWEST = np.iinfo("i8").min


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and v (array<bigint>, floor(256 * component)) of every usable row."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("v"),
    )


class Codes:
    """One-bit codes of rotated vectors, and how far scores can be from what the codes say."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.bits = -(-CODE_FACTOR * dimensions // 64) * 64
        self.rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(self.bits, dimensions)))[0]

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """code (64-bit words), alignment and rest of each vector."""
        positive = vectors @ self.rotation.T >= 0
        direction = np.where(positive, 1.0, -1.0) @ self.rotation
        alignment = np.einsum("nd,nd->n", direction, vectors) / np.maximum(np.einsum("nd,nd->n", direction, direction), 1e-300)
        rest = np.linalg.norm(vectors - alignment[:, None] * direction, axis=1)
        return np.packbits(positive, axis=1).view("u8"), alignment, rest

    def planes(self, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
        """The bits of the rotated anchors, with the offset, step, sum and largest error of their rounded dimensions."""
        turned = anchors @ self.rotation.T
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**ANCHOR_BITS - 1), 1e-300)
        rounded = np.rint((turned - low) / step).astype("u1")
        bits = [np.packbits((rounded >> k) & 1 == 1, axis=1).view("u8") for k in range(ANCHOR_BITS)]
        error = np.abs(turned - low - rounded * step).sum(axis=1)
        return np.stack(bits), low[:, 0], step[:, 0], (low[:, 0] * self.bits + step[:, 0] * rounded.sum(axis=1)), error

    def intervals(self, rows: tuple[np.ndarray, ...], planes: tuple[np.ndarray, ...], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest possible score of every anchor (first axis) with every row."""
        code, alignment, rest = rows
        bits, low, step, total, error = planes
        ones = np.bitwise_count(code).sum(axis=1, dtype="i8")
        counted = np.zeros((bits.shape[1], len(code)))
        for k in range(ANCHOR_BITS):
            for word in range(code.shape[1]):
                counted += np.bitwise_count(bits[k, :, word, None] & code[None, :, word]) * float(1 << k)
        # The code's signs times the rotated anchor: twice the sum where the sign is positive, less the whole sum.
        signed = 2 * (low[:, None] * ones + step[:, None] * counted) - total[:, None]
        middle = signed * alignment
        width = (error[:, None] * np.abs(alignment) + lengths[:, None] * rest) * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1
        return middle - width, middle + width


def best_rows(vectors: DataFrame, requests: list[tuple[int, int, list[int], int, int]], k: int, same_label: bool) -> DataFrame:
    """request (its place in the list), score and vec_id of the ``k`` best rows of each request.

    A request is (anchor id, anchor label, anchor vector, least score, greatest
    score).  Rows have the anchor's label or another one; the anchor itself is left out.
    """
    spark = vectors.sparkSession
    dimensions = max(1, *(len(r[2]) for r in requests))
    places: dict[int, int] = {}
    of_anchor = [places.setdefault(r[0], len(places)) for r in requests]
    shared = spark.sparkContext.broadcast((requests, of_anchor))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests, of_anchor = shared.value
        of_anchor, codes = np.array(of_anchor), Codes(dimensions)
        anchor_ids, labels, least, most = (np.array([r[i] for r in requests], "i8") for i in (0, 1, 3, 4))
        asked = np.zeros((of_anchor.max() + 1, dimensions), "i8")
        for place, request in zip(of_anchor, requests):
            asked[place, : len(request[2])] = request[2]
        planes, lengths = codes.planes(asked.astype("f8")), np.linalg.norm(asked.astype("f8"), axis=1)
        found = np.zeros((0, 3), "i8")
        enough = np.full(len(requests), LOWEST)
        at_once = max(1, PAIRS_AT_ONCE // len(requests))
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                ids, row_labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                rows = np.zeros((part.num_rows, dimensions), "i8")
                lists = part.column(2)
                sizes = np.diff(lists.offsets.to_numpy())
                inside = np.arange(sizes.max(initial=0)) < sizes[:, None]
                line, column = np.nonzero(inside[:, :dimensions])
                rows[line, column] = lists.flatten().to_numpy()[(np.cumsum(sizes) - sizes)[line] + column]
                low, high = codes.intervals(codes.of(rows.astype("f8")), planes, lengths)
                possible = (high[of_anchor] >= np.maximum(least, enough)[:, None]) & (low[of_anchor] <= most[:, None])
                possible &= ((labels[:, None] == row_labels) == same_label) & (anchor_ids[:, None] != ids)
                request, row = np.nonzero(possible)
                score = np.zeros(len(row), "i8")
                for at in range(0, len(row), SCORED_AT_ONCE):
                    some = slice(at, at + SCORED_AT_ONCE)
                    score[some] = np.einsum("nd,nd->n", asked[of_anchor[request[some]]], rows[row[some]])
                fits = (score >= least[request]) & (score <= most[request])
                found = np.concatenate([found, np.stack([request[fits], score[fits], ids[row[fits]]], axis=1)])
                found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
                rank = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
                enough[found[rank == k - 1, 0]] = found[rank == k - 1, 1]
                found = found[rank < k]
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], ["request", "score", "vec_id"])

    best = Window.partitionBy("request").orderBy(F.desc("score"), "vec_id")
    rows = vectors.select("vec_id", "label", "v").mapInArrow(find, "request bigint, score bigint, vec_id bigint")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score, stored.

    Both tables have vec_id, label and v, as from ``integer_vectors``.
    """
    spark = vectors.sparkSession
    vectors = config.materialize(vectors, "integer_vectors")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    anchors = config.materialize(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "anchor_blocks")
    path, schema = config.run_folder(spark, "hard_negatives"), "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in range(blocks):
        some = [(r["vec_id"], r["label"], r["v"], LOWEST + 1, -(LOWEST + 1)) for r in anchors.where(F.col("block") == block).collect()]
        if not some:
            continue
        positives = best_rows(vectors, some, POSITIVES, same_label=True).collect()
        pairs = [(*some[r["request"]][:3], -(-LEAST_PERCENT * r["score"] // 100), MOST_PERCENT * r["score"] // 100) for r in positives]
        if not pairs:
            continue
        of_pair = spark.createDataFrame([(i, p[0], r["vec_id"], r["score"]) for i, (p, r) in enumerate(zip(pairs, positives))], "request bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        (
            best_rows(vectors, pairs, NEGATIVES, same_label=False)
            .withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(F.broadcast(of_pair), "request")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
            .write.mode("append")
            .parquet(path)
        )
    return spark.read.schema(schema).parquet(path)
