"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of equally many words.
Slot i belongs to the source whose share of the cumulative weights contains
the fractional part of i times the golden ratio, so every stretch of the mix
has the sources in their proportions.  The k-th slot of a source takes the
k-th block of its shuffled words; a source that needs more words than it has
starts again from its first block.

Sizes are words; NULL texts have none.  Targets share the sum of all sizes by
weight; a source is used at most ``MAX_REPEATS`` times and what it cannot take
is shared among the others.  NULL is a source of its own.  Reruns agree, and
identical rows share their words by their order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm.text import whole_text, words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
# A source is ordered in 2^RANGE_BITS ranges of its shuffle keys, so that a large one spreads over tasks.
RANGE_BITS = 10
SLOTS_PER_GROUP = 1 << 16
CELLS = 4096
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, source_size, weight and target of each source.

    Weights repeat over the sources by code point order, NULL last.  A source
    is full when its weighted share would exceed its limit.  Going through the
    sources by limit per weight, the first ones are full as long as the rest,
    shared by weight, gives them more than their limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * MAX_REPEATS
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(every)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    shared = F.min(F.when(limit >= F.col("weight") * F.col("level"), F.col("at"))).over(every)
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("level", level)
        .withColumn("at", F.row_number().over(by_limit))
        .withColumn("first_open", shared)
        .withColumn("open_level", F.max(F.when(F.col("at") == F.col("first_open"), F.col("level"))).over(every))
        .withColumn("target", F.when(F.col("at") < F.col("first_open"), limit.cast("double")).otherwise(F.col("weight") * F.col("open_level")))
        .select("source", "source_size", "weight", "target")
    )


def shuffle_key() -> Column:
    """A document's place in its source's shuffled order, from 0 to 2^63 - 1.

    Only rows with the same id and text share a place, so the order of the input does not matter.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col("doc_id"), whole_text()), 1)


def word_positions(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``first_word``, its place in its source's shuffled words.

    ``docs`` has doc_id, source, size and shuffle.  Words are summed per range
    of shuffle keys first, so no task orders a whole source.
    """
    keyed = docs.withColumn("range", F.shiftright("shuffle", 63 - RANGE_BITS))
    same = ["source", "range"]
    ranges = keyed.groupBy(*same).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    offsets = ranges.select(F.col("source").alias("_source"), F.col("range").alias("_range"), before.alias("offset"))
    in_range = Window.partitionBy(*same).orderBy("shuffle", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("in_range", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("first_word", F.col("offset") + F.col("in_range"))
        .drop("range", "in_range", "_source", "_range", "offset")
    )


def schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """slot, source, turn (0, 1, ... per source) and the words [start, end) of the source's stream.

    Sources that the points have left short of their target get their last
    slots at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = math.ceil(total / block)
    cell = lambda at: F.floor(at / total * CELLS) if total else F.lit(0).cast("long")
    high = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()))
    spans = targets.withColumn("high", high).where("target > 0").select(
        "source",
        (F.col("high") - F.col("target")).alias("low"),
        "high",
        F.round("target").cast("long").alias("words"),
        F.ceil(F.round("target") / block).alias("turns"),
    )
    # Spans and points meet in equal cells of the cumulative weights, then by their exact limits.
    in_cells = spans.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0 * total).alias("point"))
    placed = (
        points.withColumn("cell", cell(F.col("point")))
        .join(in_cells, "cell")
        .where("point >= low AND point < high")
        .withColumn("group", F.expr(f"slot div {SLOTS_PER_GROUP}"))
    )
    in_group = Window.partitionBy("source", "group").orderBy("slot")
    groups = placed.groupBy("source", "group").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("group")) - F.col("n")
    offsets = groups.select(F.col("source").alias("_source"), F.col("group").alias("_group"), earlier.alias("earlier"))
    ranked = (
        placed.withColumn("in_group", F.row_number().over(in_group) - 1)
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("group") == F.col("_group")))
        .select("slot", "source", (F.col("earlier") + F.col("in_group")).alias("turn"), "turns", "words")
        .where("turn < turns")
    )
    given = groups.groupBy("source").agg(F.sum("n").alias("given")).select(F.col("source").alias("_source"), "given")
    short = (
        spans.join(given, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("given", F.coalesce("given", F.lit(0).cast("long")))
        .where("given < turns")
        .select("source", F.explode(F.sequence(F.col("given"), F.col("turns") - 1)).alias("turn"), "turns", "words")
        .select((F.lit(slots) + F.col("turn")).alias("slot"), "source", "turn", "turns", "words")
    )
    start = F.col("turn") * block
    return ranked.unionByName(short).select("slot", "source", "turn", start.alias("start"), F.least(start + block, F.col("words")).alias("end"))


def repeated(docs: DataFrame) -> DataFrame:
    """``docs`` once for every ``pass`` through its source, with ``at``, its place in the repeated words."""
    passes = F.least(F.lit(MAX_REPEATS), F.ceil(F.col("target") / F.col("source_size"))).cast("int")
    return (
        docs.where("target > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), passes - 1)))
        .withColumn("at", F.col("pass") * F.col("source_size") + F.col("first_word"))
    )


def source_turns(docs: DataFrame, block: int) -> DataFrame:
    """slot, _source, _turn, start and end of the schedule for the sources of ``docs``."""
    targets = docs.groupBy("source").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    return schedule(targets, block).select("slot", F.col("source").alias("_source"), F.col("turn").alias("_turn"), "start", "end")


def mix(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix, one row per document part: slot, source, doc_id, row_no, pass, from_word, n_words.

    ``pass`` counts the repeats of the source, ``from_word`` is the place of
    the part in its document.  ``docs`` has doc_id, row_no, source, source_size,
    target, size and first_word.  Within a slot, parts follow their places.
    """
    used = repeated(docs.where("size > 0")).withColumn(
        "turn", F.explode(F.sequence(F.expr(f"at div {block}"), F.expr(f"(at + size - 1) div {block}")))
    )
    begin, stop = F.greatest("start", "at"), F.least(F.col("end"), F.col("at") + F.col("size"))
    return (
        used.join(source_turns(docs, block), F.col("source").eqNullSafe(F.col("_source")) & (F.col("turn") == F.col("_turn")))
        .where(stop > begin)
        .select("slot", "source", "doc_id", "row_no", "pass", (begin - F.col("at")).alias("from_word"), (stop - begin).alias("n_words"))
    )


def first_slots(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """row_no, slot and at of every pass that takes a document's first word.

    A document without words goes where the next word of its source does, or
    with the last one.
    """
    placed = repeated(docs.withColumn("first_word", F.least("first_word", F.col("source_size") - 1)))
    return (
        placed.withColumn("turn", F.expr(f"at div {block}"))
        .join(source_turns(docs, block), F.col("source").eqNullSafe(F.col("_source")) & (F.col("turn") == F.col("_turn")))
        .where("at < end")
        .select("row_no", "slot", "at")
    )


def sized_documents(docs: DataFrame, row_no: Column | None = None) -> DataFrame:
    """doc_id, row_no, source, size, source_size, target and first_word of every row, stored.

    Rows are numbered here unless ``row_no`` tells their numbers.
    """
    row_no = F.monotonically_increasing_id() if row_no is None else row_no
    sizes = config.materialize(
        docs.select("doc_id", row_no.alias("row_no"), "source", F.size(words(whole_text())).cast("long").alias("size"), shuffle_key().alias("shuffle")),
        "document_sizes",
    )
    targets = config.materialize(source_targets(sizes), "source_targets").withColumnRenamed("source", "_source").drop("weight")
    placed = word_positions(sizes).join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return config.materialize(placed, "placed_documents")


def words_taken(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken (words in the mix, repeats counted) of every row."""
    placed = sized_documents(docs)
    taken = mix(placed).groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def mixed_documents(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix as whole documents, in its order: each row once for every pass that takes its first word.

    All columns are kept.  A document stands in the slot of its first word;
    partitions are consecutive stretches of the mix, each sorted.  Each
    source's words differ from its target by less than one document.
    """
    # Stored, so that a row keeps its number when it is read again.
    numbered = config.materialize(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_no")), "numbered_documents")
    sized = sized_documents(numbered.select("row.doc_id", "row.source", "row.text", "row_no"), F.col("row_no"))
    slots = config.materialize(first_slots(sized, block), "document_slots")
    return numbered.join(slots, "row_no").repartitionByRange("slot").sortWithinPartitions("slot", "at").select("row.*")
