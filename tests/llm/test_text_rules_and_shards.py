"""Quality rules and sharding against plain Python on small rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from twinledger.llm import quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(odd_docs, odd_rows):
    got = quality_rules.rule_ledger(odd_docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    want = [(row[0], *plain_measures(row[1])) for row in odd_rows]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_policies_read_the_failure_bits(spark):
    bit = quality_rules.BIT
    bits = [0, bit["few_words"], bit["symbols"], bit["symbols"] | bit["capitals"], bit["long_words"]]
    ledger = spark.createDataFrame([(i, b) for i, b in enumerate(bits)], "doc_id bigint, failed_rules int")
    rows = {r["doc_id"]: (r["base_failed"], r["kept"], r["only_rule"]) for r in quality_rules.apply_policy(ledger, 2).collect()}
    assert rows == {0: (False, True, None), 1: (True, False, "few_words"), 2: (False, False, "symbols"), 3: (False, False, None), 4: (False, True, None)}
    ablation = {r["rule"]: (r["rejected"], r["rejected_alone"], r["kept_without"]) for r in quality_rules.ablation(ledger, 2).collect()}
    assert ablation == {"few_words": (1, 1, 3), "repeated_windows": (0, 0, 2), "symbols": (2, 1, 3), "capitals": (1, 0, 2)}


def test_every_record_gets_a_gapless_place_in_a_shard_of_equal_bytes(spark, odd_docs, odd_rows):
    rows = sharding.assign_shards(odd_docs, shards=3, slots=64).collect()
    digest = lambda text: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter((row[0], *digest(row[1])) for row in odd_rows)
    for shard in range(3):
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))
    even = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 50).cast("int")).alias("text"))
    loads = [r["b"] for r in sharding.assign_shards(even, shards=8, slots=512).groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * sum(loads) / 8


def test_rebalancing_moves_few_slots_and_empties_lost_shards(spark):
    sizes = spark.range(200).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % 10 + 1).alias("bytes"))
    before = sharding.first_map(sizes, 4)
    for shards in (5, 3):
        after = sharding.rebalance(before, sizes, shards)
        rows = after.withColumnRenamed("shard", "now").drop("version").join(before, "virtual_slot").join(sizes, "virtual_slot").collect()
        assert len(rows) == 200 and {r["now"] for r in rows} == set(range(shards))
        assert {r["version"] for r in after.collect()} == {2}
        loads = [sum(r["bytes"] for r in rows if r["now"] == s) for s in range(shards)]
        assert max(loads) - min(loads) <= 10
        assert sum(r["bytes"] for r in rows if r["now"] != r["shard"]) <= 1100 / max(shards, 4) + 50


def test_empty_tables(no_docs):
    assert quality_rules.apply_policy(quality_rules.rule_ledger(no_docs)).count() == 0
    assert sharding.assign_shards(no_docs).count() == 0
