"""Phrases whose words occur together far more often than apart.

Texts are cut into pieces at punctuation and line breaks, and pieces into words.
A phrase of 2 to ``LONGEST`` words scores by how often it occurs against how
often its two parts do, at its weakest cut.

Only one kind of row is counted: the longest window that starts at each word,
with the following words in lead columns, padded with NULL where the piece
ends.  Every shorter phrase starts such a window, so a ROLLUP over the columns
gives all shorter counts, down to all words of a language.

Most long windows occur once.  A first pass therefore counts phrases of 1 to 3
words in hashed buckets.  A bucket under ``min_count`` holds no frequent phrase,
and windows are padded from there on.  Counts of frequent phrases stay exact;
a fuller bucket only means that a rare window is counted in vain.

NULL languages are ``und``, NULL texts empty.  Every row counts, repeated ones too.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm.text import whole_text

LONGEST = 4
MIN_COUNT = 30
# A candidate goes when a longer one holds this share of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
BREAK, GAP = b"\n", b" "
LETTERS = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r\t", string.ascii_lowercase.encode() + BREAK * 9 + GAP)
SEGMENT = 1 << 16
# One bucket for this many bytes of text, at most so many buckets: past that, more rare windows are shuffled.
BYTES_PER_BUCKET = 16
MOST_BUCKETS = 1 << 27
BYTES_AT_ONCE = 4 << 20
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Words:
    """The words of some texts as numbers, with their pieces and languages."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        data = BREAK.join(texts).translate(LETTERS) + BREAK
        marks = np.frombuffer(data, "u1")
        inside = np.concatenate([[False], (marks != BREAK[0]) & (marks != GAP[0])])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        ends = np.cumsum(end - start)
        offsets = np.concatenate([[0], ends]).astype("i4")
        body = data.translate(None, BREAK + GAP)
        words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(body)]).dictionary_encode()
        self.dictionary, self.ids = words.dictionary, words.indices.to_numpy()
        self.piece = np.cumsum(marks == BREAK[0], dtype="i4")[start]
        names = pa.array(langs, pa.string()).dictionary_encode()
        self.langs = names.dictionary
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.lang = names.indices.to_numpy()[np.searchsorted(text_ends, start, "right")]

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each start of a phrase of ``length`` words, whether one piece holds it, and its hash."""
        hashed = lambda values: np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values.to_pylist()), "u8", len(values))
        if not hasattr(self, "hashes"):
            self.hashes, self.lang_hashes = hashed(self.dictionary)[self.ids], hashed(self.langs)[self.lang]
        n = max(0, len(self.ids) - length + 1)
        total = self.lang_hashes[:n] + np.uint64(length)
        for k in range(length):
            total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[k : k + n]
        total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return self.piece[:n] == self.piece[length - 1 :][:n], total ^ (total >> np.uint64(32))


def _some_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of a few MB of texts at a time; a longer text comes alone."""
    langs, texts, held = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            langs.append(lang)
            texts.append(text.as_py())
            held += len(texts[-1])
            if held >= BYTES_AT_ONCE:
                yield Words(langs, texts)
                langs, texts, held = [], [], 0
    if texts:
        yield Words(langs, texts)


def frequent_buckets(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each hash bucket: whether it holds ``min_count`` phrases of up to ``LONGEST - 1`` words."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(MOST_BUCKETS, max(SEGMENT, 1 << (size // BYTES_PER_BUCKET).bit_length()))
    enough = min(min_count, 255)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, "u1")
        for words in _some_words(batches):
            for length in range(1, LONGEST):
                whole, hashes = words.phrases(length)
                at, n = np.unique((hashes[whole] & np.uint64(buckets - 1)).astype("u4"), return_counts=True)
                seen[at] = np.minimum(seen[at] + n, enough)
        for segment, part in enumerate(seen.reshape(-1, SEGMENT)):
            at = np.flatnonzero(part)
            if len(at):
                yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "at": [at.astype("<u2").tobytes()], "n": [part[at].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, at, n in zip(*(c.to_pylist() for c in batch.columns)):
                total, at = totals.setdefault(segment, np.zeros(SEGMENT, "u1")), np.frombuffer(at, "<u2")
                total[at] = np.minimum(total[at].astype("u2") + np.frombuffer(n, "u1"), enough)
        for segment, total in totals.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [np.packbits(total >= enough).tobytes()]})

    counted = texts.mapInArrow(count, "segment int, at binary, n binary").repartition("segment")
    bits = np.zeros(buckets // 8, "u1")
    for row in counted.mapInArrow(merge, "segment int, bits binary").toLocalIterator():
        bits[row["segment"] * SEGMENT // 8 :][: SEGMENT // 8] = np.frombuffer(row["bits"], "u1")
    return bits


def longest_windows(texts: DataFrame, min_count: int) -> DataFrame:
    """lang, w1 to w4 and n: how often each longest window occurs in a stretch of the texts."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_buckets(texts, min_count))

    def marked(words: Words, length: int) -> np.ndarray:
        """Whether each word starts a phrase of this length in one piece and in a full bucket."""
        whole, hashes = words.phrases(length)
        at = hashes & np.uint64(len(frequent.value) * 8 - 1)
        bits = frequent.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype("u1")
        return np.append(whole & (bits & 1 == 1), np.zeros(len(words.ids) - len(at), bool))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _some_words(batches):
            n = len(words.ids)
            columns, reached, before = {"lang": pa.array(words.lang)}, np.ones(n, bool), np.ones(n, bool)
            for length in range(1, LONGEST + 1):
                # The longest phrases have no buckets: they can be frequent only if both their shorter ends are.
                fits = marked(words, length) if length < LONGEST else before
                reached = reached & fits & np.append(before[1:], length == 1)[:n]
                before = fits
                ids = np.zeros(n, "i4")
                ids[: n - length + 1] = words.ids[length - 1 :]
                columns[WORDS[length - 1]] = pa.array(ids, mask=~reached)
            found = pa.table(columns).group_by(["lang", *WORDS], use_threads=False).aggregate([([], "count_all")])
            text = [words.dictionary.take(found[w].combine_chunks()).cast(pa.string()) for w in WORDS]
            yield from pa.table([words.langs.take(found["lang"].combine_chunks()), *text, found["count_all"]], ["lang", *WORDS, "n"]).to_batches(1 << 16)

    return texts.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n bigint")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, words (array), a: every phrase of up to ``LONGEST`` words found ``min_count`` times; no words: all of a language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.encode(whole_text(), "UTF-8").alias("text"))
    windows = longest_windows(texts, min_count).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    level = F.grouping_id()
    # Padding is no word: at each level, only windows that reach it count.
    reached = F.size(F.array_compact(F.array(*WORDS)))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("a"), level.alias("level"))
    depth = F.lit(LONGEST) - F.length(F.regexp_replace(F.conv(F.col("level").cast("string"), 10, 2), "0", ""))
    return (
        sums.where("lang IS NOT NULL")
        .where((depth == reached) & ((depth == 0) | (F.col("a") >= min_count)))
        .select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "a")
    )


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases.

    ``a``, ``l`` and ``r`` count the phrase and its parts at its weakest cut
    (the leftmost of equals), ``n`` all words of the language; ``score`` is
    2,000,000 * a / (l + r), rounded down.  Phrases mostly found inside one
    longer candidate are left out.
    """
    counts = config.materialize(phrase_counts(docs, min_count), "phrase_counts")
    counted = lambda name: counts.where("size(words) > 0").select("lang", _joined(F.col("words")).alias(f"{name}_part"), F.col("a").alias(name))
    phrases = counts.where("size(words) > 1")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang",
        _joined(F.col("words")).alias("phrase"),
        "a",
        "cut",
        _joined(F.slice("words", F.lit(1), F.col("cut"))).alias("l_part"),
        _joined(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))).alias("r_part"),
    )
    score = F.expr("cast(a AS decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    scored = (
        cuts.join(counted("l"), ["lang", "l_part"])
        .join(counted("r"), ["lang", "r_part"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
    )
    spans = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(n).alias("n")) for n in range(2, LONGEST) for at in range(1, LONGEST - n + 2)])
    inner = (
        phrases.where("size(words) > 2")
        .select("lang", "words", "a", F.explode(spans).alias("span"))
        .where("span.n < size(words) AND span.at + span.n - 1 <= size(words)")
        .groupBy("lang", _joined(F.slice("words", F.col("span.at"), F.col("span.n"))).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("size(words) = 0").select("lang", F.col("a").alias("n"))
    return (
        scored.join(inner, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "weakest.*")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
