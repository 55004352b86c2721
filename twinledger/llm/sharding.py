"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots.  Bytes are summed per slot,
and a versioned map says which shard owns each slot.  Rebalancing edits the
map: records never change their slot, only slots change their shard.

Every record gets a shard: NULL texts count as empty, NULL and repeated ids
are hashed like any other value, identical rows are counted before they are
shuffled.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinledger import config
from twinledger.llm.text import whole_text

SLOTS = 4096


def record_digests(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus one), text_crc32 and virtual_slot of each record."""
    text = whole_text()
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(slots)).cast("int"))


def slot_bytes(digests: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes of every slot, empty slots included: exactly ``slots`` rows."""
    used = digests.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = digests.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def _fill(slots_in_order: Column, loads: Column) -> Column:
    """Give each slot in turn to the shard with the fewest bytes so far."""
    target = lambda acc: (F.array_position(acc["loads"], F.array_min(acc["loads"])) - 1).cast("int")

    def place(acc: Column, slot: Column) -> Column:
        add = lambda load, i: load + F.when(i == target(acc), slot["bytes"]).otherwise(F.lit(0))
        return F.struct(
            F.transform(acc["loads"], add).alias("loads"),
            F.concat(acc["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), target(acc).alias("shard")))).alias("placed"),
        )

    start = F.struct(loads.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))
    return F.aggregate(slots_in_order, start, place, lambda acc: acc["placed"])


def first_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the slot map: largest slots first, each to the lightest shard.

    The map has one row per slot, a fixed number, so it is made in one row.
    """
    largest_first = F.reverse(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot"))))
    return (
        sizes.agg(largest_first.alias("slots"))
        .select(F.explode(_fill(F.col("slots"), F.array_repeat(F.lit(0).cast("long"), shards))).alias("s"))
        .select(F.lit(1).alias("version"), "s.virtual_slot", "s.shard")
    )


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of a slot map for ``shards`` shards, moving as few bytes as it can.

    A shard keeps its slots, largest first, while they fit its even share;
    the rest, and the slots of shards that no longer exist, go to the
    lightest shards.
    """
    sized = slot_map.join(sizes, "virtual_slot")
    every = Window.partitionBy("version")  # the map's fixed number of rows
    running = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    marked = (
        sized.withColumn("all_bytes", F.sum("bytes").over(every))
        .withColumn("so_far", F.sum("bytes").over(running))
        .withColumn("stays", (F.col("shard") < shards) & (F.col("so_far") <= F.ceil(F.col("all_bytes") / shards)))
    )
    shard_load = lambda s: F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == s), F.col("bytes"))), F.lit(0))
    kept = F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", "shard")))
    moving = F.reverse(F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot")))))
    return (
        marked.agg(F.max("version").alias("old"), kept.alias("kept"), moving.alias("moving"), F.array(*[shard_load(s) for s in range(shards)]).alias("loads"))
        .select((F.col("old") + 1).alias("version"), F.explode(F.concat("kept", _fill(F.col("moving"), F.col("loads")))).alias("s"))
        .select("version", "s.virtual_slot", "s.shard")
    )


def assign_shards(docs: DataFrame, shards: int = 8, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Every record with its shard and its gapless place in that shard.

    The slot map is stored at ``map_path`` (default: a new folder in the shared
    folder), partitioned by version.  Returns doc_id, size, text_crc32,
    virtual_slot, shard, slot (0, 1, ... within the shard).  Places are counted
    within virtual slots and shifted by the slots before them in the shard, so
    no task handles a whole shard.
    """
    spark = docs.sparkSession
    digests = config.materialize(record_digests(docs, slots), "shard_digests")
    map_path = map_path or config.run_folder(spark, "slot_map")
    first_map(slot_bytes(digests, slots), shards).write.partitionBy("version").parquet(map_path)
    slot_map = spark.read.parquet(map_path).where("version = 1").select("virtual_slot", "shard")

    same = digests.groupBy("virtual_slot", "doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
    counts = digests.groupBy("virtual_slot").agg(F.count("*").alias("records"))
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot")
    offsets = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", (F.sum("records").over(in_shard) - F.col("records")).alias("first")
    )
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (
        same.withColumn("before", F.sum("copies").over(in_slot) - F.col("copies"))
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("before") + F.col("copy")).alias("slot"))
    )
