"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and those of its
neighbours, given the labels of the lines around it.  The marginal
probabilities of "good", weighted by line length, make the document's score.

The field is fitted on all lines of a bounded sample of labelled documents,
which carry the document's label; documents are scored over all their lines.
NULL and empty texts are one empty line.  Without usable labels every
document scores 0.5.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.text import whole_text

# Labelled documents in the training sample.
TRAINING_DOCUMENTS = 1500
THRESHOLD = 0.3
FOLDS = 5
SYMBOLS = "#*$%&|<>"
LINE_FEATURES = 6
FEATURES = 3 * LINE_FEATURES + 1


def line_features(line: str) -> tuple[float, ...]:
    """Shares of symbols, exclamation marks, capitals, repeated words and digits, and length."""
    words = line.split()
    n = len(words) or 1
    return (
        min(3.0, sum(map(line.count, SYMBOLS)) / n),
        min(3.0, line.count("!") / n),
        sum(map(str.isupper, words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isdigit, words)) / n,
        math.log1p(len(line)) / 10,
    )


def text_lines(text: str) -> list[str]:
    """The lines with words, or one empty line."""
    return [line for line in text.split("\n") if line.strip()] or [""]


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Each line's own features, those of the previous and next line, and a bias."""
    rows = np.zeros((len(own), FEATURES))
    rows[:, :LINE_FEATURES] = own
    rows[1:, LINE_FEATURES : 2 * LINE_FEATURES] = own[:-1]
    rows[:-1, 2 * LINE_FEATURES : -1] = own[1:]
    rows[:, -1] = 1
    return rows


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (own, previous and next line's, bias) and weight of every line with words."""
    lines = text_lines(text)
    return with_neighbours(np.array([line_features(line) for line in lines])), np.array([len(line) + 1.0 for line in lines])


def padded_batches(chains: list[np.ndarray], labels: list[int]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, labels and mask of the chains, in batches of similar length: less than half is padding."""
    alike = defaultdict(list)
    for rows, label in zip(chains, labels):
        alike[len(rows).bit_length()].append((rows, label))
    batches = []
    for group in alike.values():
        length = max(len(rows) for rows, _ in group)
        x, mask = np.zeros((len(group), length, FEATURES)), np.zeros((len(group), length), bool)
        for i, (rows, _) in enumerate(group):
            x[i, : len(rows)], mask[i, : len(rows)] = rows, True
        batches.append((x, np.array([label for _, label in group], float)[:, None] * mask, mask))
    return batches


def forward_backward(good: np.ndarray, switch: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of a batch of padded chains with labels bad (0) and good (1).

    ``good`` [chain, line] is the score of "good" over "bad", ``switch`` the
    2x2 scores of neighbouring labels, ``mask`` tells lines from padding.
    Returns the marginals of "good" [chain, line] and the expected label pairs [2, 2].
    """
    chains, length = good.shape
    emit = np.stack([1 / (1 + np.exp(good)), 1 / (1 + np.exp(-good))], axis=2)
    emit[~mask] = 1
    step = np.exp(switch - switch.max())
    ahead, behind = np.empty((length, chains, 2)), np.ones((length, chains, 2))
    for i in range(length):
        ahead[i] = emit[:, i] if i == 0 else np.where(mask[:, i, None], (ahead[i - 1] @ step) * emit[:, i], ahead[i - 1])
        ahead[i] /= ahead[i].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for i in range(length - 2, -1, -1):
        inside = mask[:, i + 1]
        after = emit[:, i + 1] * behind[i + 1]
        behind[i] = np.where(inside[:, None], after @ step.T, behind[i + 1])
        behind[i] /= behind[i].sum(axis=1, keepdims=True)
        both = ahead[i][:, :, None] * step * after[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True))[inside].sum(axis=0)
    joint = ahead * behind
    return (joint[:, :, 1] / joint.sum(axis=2)).T, pairs


class LineField:
    """Weights of the field: line features and the scores of neighbouring labels."""

    def __init__(self, weights: np.ndarray, switch: np.ndarray):
        self.weights, self.switch = weights, switch

    @classmethod
    def fit(cls, chains: list[np.ndarray], labels: list[int], steps: int = 200, rate: float = 0.2, decay: float = 1e-5) -> LineField:
        """Maximise the likelihood of the labels by Adam on the whole sample."""
        batches, lines = padded_batches(chains, labels), sum(map(len, chains))
        seen = np.zeros((2, 2))
        for label, rows in zip(labels, chains):
            seen[label, label] += len(rows) - 1
        theta, mean, spread = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
        for step in range(1, steps + 1):
            gradient = np.concatenate([np.zeros(FEATURES), seen.ravel()])
            for x, y, mask in batches:
                marginals, pairs = forward_backward(x @ theta[:FEATURES], theta[FEATURES:].reshape(2, 2), mask)
                gradient += np.concatenate([np.einsum("cl,clf->f", (y - marginals) * mask, x), -pairs.ravel()])
            gradient = gradient / lines - decay * theta
            mean = 0.9 * mean + 0.1 * gradient
            spread = 0.999 * spread + 0.001 * gradient**2
            theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        return cls(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))

    def marginals(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each line of one document is good.

        The log-odds of "good" are carried along the lines in both directions.
        """
        good = (rows @ self.weights).tolist()
        forth, back = _carrier(self.switch), _carrier(self.switch.T)
        ahead, behind = [good[0]], [0.0]
        for own in good[1:]:
            ahead.append(own + forth(ahead[-1]))
        for own in good[:0:-1]:
            behind.append(back(own + behind[-1]))
        return 1 / (1 + np.exp(-np.clip(np.array(ahead) + np.array(behind[::-1]), -700, 700)))

    def score(self, text: str) -> float:
        """Length-weighted probability that the text's lines are good."""
        rows, weights = document_features(text)
        return float(self.marginals(rows) @ weights / weights.sum())


def _carrier(switch: np.ndarray):
    """How the log-odds of one line bear on the next, through the label pair scores."""
    (bb, bg), (gb, gg) = np.exp(switch - switch.max()).tolist()

    def carry(odds: float) -> float:
        if odds > 0:
            w = math.exp(-odds)
            return math.log((bg * w + gg) / (bb * w + gb))
        w = math.exp(odds)
        return math.log((bg + gg * w) / (bb + gb * w))

    return carry


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document's label is kept from training: one fold in five, by the id's checksum."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> LineField | None:
    """Fit the field on all lines of a bounded sample of labelled documents outside the held-out fold.

    None when the sample lacks good or bad documents.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[x for line in text_lines(text) for x in line_features(line)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["quality", "x"])

    joined = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked), "doc_id").select(F.col("quality").cast("int").alias("quality"), "text")
    sample = joined.mapInArrow(features, "quality int, x array<double>").limit(TRAINING_DOCUMENTS).collect()
    found = [row["quality"] for row in sample]
    if len(set(found)) < 2:
        return None
    return LineField.fit([with_neighbours(np.array(row["x"]).reshape(-1, LINE_FEATURES)) for row in sample], found)


def score_documents(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good."""
    broadcast = docs.sparkSession.sparkContext.broadcast(field)

    @F.udf("double", useArrow=True)
    def score(text):
        return broadcast.value.score(text) if broadcast.value else 0.5

    return docs.withColumn("score", score(whole_text()))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score under the threshold; all columns are kept, whatever their names."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return score_documents(rows, train(docs, labels)).where(F.col("score") >= THRESHOLD).select("row.*")
