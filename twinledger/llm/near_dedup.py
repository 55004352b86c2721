"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

Texts are compared as sets of shingles of ``shingle_words`` words, A-Z
lower-cased; a text of fewer words is one shingle and a text without words has
none and is linked with nothing.  Documents are linked when 100 * |A and B| >= 80 * |A or B|.

1. Each set gets a sketch of ``COORDINATES`` values.  In every round each
   shingle is hashed into one bin with a value, the smallest value wins, and
   later rounds fill only bins that are still empty; the last rounds aim at
   one bin each, so every bin fills, also for small sets.
2. Equal sets are merged.  Sets that agree on all rows of a band share a bucket.
3. In a bucket every set is compared with the most central one, which joins a
   large group at the cost of one pair per member.  After that only pairs
   whose components still differ are compared.
4. The sketches drop pairs that are clearly apart; all others are checked on
   their full sets.  Step 3's last pairs are checked while buckets are joined,
   so a large group of copies yields links, not pairs.

A pair at exactly the limit is missed with a probability of 3e-6 (no shared
band).  Rows with the same id and text are one document: they stay or go together.
NULL ids never name a component; a group without ids has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm.components import connected_components
from twinledger.llm.text import ascii_lower, whole_text, words

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
COORDINATES = 512
# Up to so many text keys (8 bytes each) are sent to all executors; more are joined by a shuffle.
MOST_KEYS_SENT = 2_000_000
BANDS = 32
BAND_ROWS = 5
# Four bits of each coordinate are kept.  At the limit 96 of the 512 differ on average; 136 is 4.5 deviations away.
MOST_CODES_APART = 136
# Of the lowest bits alone 51 differ on average; 82 is as far away.
MOST_BITS_APART = 82
EMPTY = np.iinfo("u8").max
SEEDS = np.random.default_rng(20).integers(1, 2**63, 2 * COORDINATES, dtype="u8") | np.uint64(1)
BAND_FACTORS = np.random.default_rng(21).integers(1, 2**63, BAND_ROWS, dtype="u8") | np.uint64(1)


def with_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with ``shingles``, 64-bit hashes of the text's shingles with repeats, in place of ``text``."""
    few = F.when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<bigint>"))
    window = lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, shingle_words)])
    many = F.slice(F.transform("_words", window), F.lit(1), F.greatest(F.size("_words") - (shingle_words - 1), F.lit(0)))
    return (
        docs.withColumn("_words", words(ascii_lower(F.col("text"))))
        .withColumn("shingles", F.when(F.size("_words") < shingle_words, few).otherwise(many))
        .drop("_words", "text")
    )


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The ``COORDINATES`` values of a non-empty set of 64-bit hashes.

    Values start with their round, so several rounds can be placed at once.
    """
    out = np.full(COORDINATES, EMPTY, "u8")
    at_once = max(1, 2 * COORDINATES // len(shingles))
    for turn in range(0, COORDINATES, at_once):
        rounds = np.arange(turn, min(turn + at_once, COORDINATES), dtype="u8")[:, None]
        hashes = _mixed(shingles * SEEDS[rounds])
        bins = ((hashes >> np.uint64(48)) * np.uint64(COORDINATES)) >> np.uint64(16)
        np.minimum.at(out, bins.ravel(), ((hashes & np.uint64(2**48 - 1)) | (rounds << np.uint64(48))).ravel())
        if out.max() < EMPTY:
            return out
    for place in np.flatnonzero(out == EMPTY):
        out[place] = _mixed(shingles * SEEDS[COORDINATES + place]).min() >> np.uint64(1)
    return out


def codes(values: np.ndarray) -> np.ndarray:
    """Four bits of every coordinate, packed into 64-bit integers."""
    small = (values & np.uint64(15)).astype("u1")
    return (small[::2] | (small[1::2] << 4)).view("u8")


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view("i8")


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key, bits, codes and bands of every row, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bits, packed, bands = [], [], [], [], []
            lists = batch.column(2)
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view("u8")
            for a, b in zip(ends[:-1], ends[1:]):
                distinct = np.unique(flat[a:b])
                counts.append(len(distinct))
                keys.append(hashlib.md5(distinct.tobytes()).digest())
                if not len(distinct):
                    bits.append([])
                    packed.append([])
                    bands.append([])
                    continue
                values = sketch(distinct)
                bits.append(_signed(np.packbits((values & np.uint64(1)).astype(bool)).view("u8")).tolist())
                packed.append(_signed(codes(values)).tolist())
                rows = values[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * BAND_FACTORS
                bands.append(_signed(_mixed(rows.sum(axis=1, dtype="u8") + np.arange(BANDS, dtype="u8"))).tolist())
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bits, longs), pa.array(packed, longs), pa.array(bands, longs)],
                ["doc_id", "text_key", "n_shingles", "set_key", "bits", "codes", "bands"],
            )

    schema = "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, bits array<bigint>, codes array<bigint>, bands array<bigint>"
    rows = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))
    return config.materialize(with_shingles(rows, shingle_words).mapInArrow(run, schema), "signatures")


def _sizes_close(a: str, b: str) -> Column:
    """Whether two sets of these sizes can be similar at all."""
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _bits_close(a: str, b: str) -> Column:
    """Whether few enough of the coordinates' lowest bits differ: a quick first test."""
    apart = [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(COORDINATES // 64)]
    return reduce(Column.__add__, apart) <= MOST_BITS_APART


def _codes_close(a: str, b: str) -> Column:
    """Whether few enough of the coordinates' four-bit codes differ."""

    def apart(x: Column, y: Column) -> Column:
        either = x.bitwiseXOR(y).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 1))
        return F.bit_count(either.bitwiseOR(F.shiftrightunsigned(either, 2)).bitwiseAND(F.lit(0x1111111111111111)))

    return F.aggregate(F.zip_with(a, b, apart), F.lit(0), lambda total, x: total + x) <= MOST_CODES_APART


def shingle_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """text_key and s, the full shingle set, of the texts in ``nodes`` (text_key), stored."""
    nodes = config.materialize(nodes.distinct(), "texts_to_compare")
    few = nodes.limit(MOST_KEYS_SENT + 1).count() <= MOST_KEYS_SENT
    texts = docs.select(F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text")).join(F.broadcast(nodes) if few else nodes, "text_key", "left_semi")
    sets = with_shingles(texts, shingle_words).select("text_key", F.array_distinct("shingles").alias("s"))
    return config.materialize(sets.groupBy("text_key").agg(F.first("s").alias("s")), "shingle_sets")


def _similar(a: str, b: str) -> Column:
    """Whether two full shingle sets are similar."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= SIMILAR_PERCENT * (F.size(a) + F.size(b) - both)


def similar_pairs(pairs: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """The pairs (a, b) of text keys whose full shingle sets are similar."""
    pairs = config.materialize(pairs.select("a", "b").distinct(), "candidate_pairs")
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("text_key")), shingle_words)
    of = lambda name: sets.select(F.col("text_key").alias(name), F.col("s").alias(f"s{name}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").where(_similar("sa", "sb")).select("a", "b")


def _common_buckets(sets: DataFrame) -> DataFrame:
    """bucket, node and first of every set in a bucket with others.

    ``first`` is the bucket's set that shares most buckets with most others:
    in a group of edited copies, the text that they were made from.
    """
    members = sets.select(F.explode("bands").alias("bucket"), "node")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = config.materialize(members.join(sizes, "bucket"), "shared_buckets")
    central = shared.groupBy("node").agg(F.sum("n").alias("met"))
    firsts = shared.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("first"))
    return config.materialize(shared.drop("n").join(firsts, "bucket"), "bucket_firsts")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id (smallest linked doc_id) and kept of every row."""
    rows = signatures(docs, shingle_words)
    sets = config.materialize(
        rows.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("text_key", "n_shingles", "bits", "codes", "bands")).alias("s"))
        .select("set_key", F.col("s.text_key").alias("node"), "s.n_shingles", "s.bits", "s.codes", "s.bands"),
        "shingle_set_classes",
    )
    buckets = _common_buckets(sets)
    sketches = lambda name: sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name}_n"), F.col("bits").alias(f"{name}_bits"), F.col("codes").alias(f"{name}_codes"), F.col("bands").alias(f"{name}_bands"))
    with_first = buckets.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    close = with_first.join(sketches("a"), "a").join(sketches("b"), "b").where(_sizes_close("a_n", "b_n") & _bits_close("a_bits", "b_bits") & _codes_close("a_codes", "b_codes"))
    links = config.materialize(similar_pairs(close, docs, shingle_words), "similar_pairs")

    found = connected_components(links)
    component = lambda name, of: found.select(F.col("node").alias(of), F.col("component").alias(name))
    labelled = config.materialize(
        buckets.join(component("c", "node"), "node", "left")
        .join(component("fc", "first"), "first", "left")
        .select("bucket", "node", F.coalesce("c", "node").alias("c"), F.coalesce("fc", "first").alias("fc"), (F.col("node") == F.col("first")).alias("is_first")),
        "labelled_buckets",
    )
    apart = labelled.where("c <> fc")
    others = labelled.where("NOT is_first").join(apart.select("bucket").distinct(), "bucket", "left_semi")
    full = shingle_sets(docs, apart.select("node").unionByName(others.select("node")).withColumnRenamed("node", "text_key"), shingle_words)
    side = lambda df, name: (
        df.select("bucket", F.col("node").alias(name), F.col("c").alias(f"{name}_c"), (F.col("c") != F.col("fc")).alias(f"{name}_apart"))
        .join(sketches(name), name)
        .join(full.select(F.col("text_key").alias(name), F.col("s").alias(f"{name}_s")), name)
    )
    # Every pair of sets in different components is compared in the first bucket that both share.
    rest = side(apart, "a").withColumnRenamed("bucket", "a_bucket").join(
        side(others, "b"),
        (F.col("a_bucket") == F.col("bucket"))
        & (F.col("a_c") != F.col("b_c"))
        & (~F.col("b_apart") | (F.col("a") < F.col("b")))
        & _sizes_close("a_n", "b_n")
        & _bits_close("a_bits", "b_bits")
        & (F.get(F.array_intersect("a_bands", "b_bands"), F.lit(0)) == F.col("bucket"))
        & _codes_close("a_codes", "b_codes")
        & _similar("a_s", "b_s"),
    )
    links = links.unionByName(rest.select("a", "b"))

    classes = sets.select("set_key", "node").join(connected_components(links), "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    rows = rows.drop("bits", "codes", "bands").join(config.materialize(classes, "set_components"), "set_key", "left")
    smallest = rows.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(config.materialize(smallest, "component_ids"), "component", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept, whatever their names."""
    gone = near_duplicates(docs, shingle_words).where("NOT kept").select("doc_id", "text_key").distinct()
    gone = config.materialize(gone, "near_duplicates").toDF("gone_id", "gone_key")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(whole_text()).alias("key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key"))
    return rows.join(gone, same, "left_anti").select("row.*")
