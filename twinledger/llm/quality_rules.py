"""Quality rules with a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the
measurements and one failure bit per rule; a policy is a versioned set of
rules that reject, so changing a policy, or asking what a rule contributes,
reads the narrow ledger and never the texts.

NULL and empty texts have no words and fail ``few_words``.  Rows are kept one
for one: repeated rows and NULL ids stay, other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.llm.text import WORD_GAPS, WORD_PATTERN, count_of, whole_text, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 3

# Rule name -> when a document fails it.  A rule's bit is its place here, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BIT = {name: 1 << i for i, name in enumerate(RULES)}

# Policy version -> the rules that reject a document.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "capitals"),
}
BASE_POLICY = 1
CURRENT_POLICY = 2


def mask(policy: int) -> int:
    """The failure bits that reject a document under a policy."""
    return sum(BIT[name] for name in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """One row of measurements per document.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    at least twice in the text, first occurrences included.  Windows are
    compared by 64-bit hash and sorted within the row, so a long text costs
    n log n and no shuffle.
    """
    text = F.col("_text")
    has_word = lambda line: line.rlike(WORD_PATTERN)
    window = lambda w, i: F.when(
        i < F.size("_words") - (WINDOW - 1), F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, WINDOW)])
    )
    twice = lambda x, i: (x["h"] == F.get("_order", i - 1)["h"]) | (x["h"] == F.get("_order", i + 1)["h"])
    reach = lambda start, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - start, F.lit(WINDOW)))
    return (
        docs.select("doc_id", whole_text().alias("_text"))
        .select(
            "doc_id",
            words(text).alias("_words"),
            F.filter(F.split(text, "\n"), has_word).alias("_lines"),
            (F.length(text) - count_of(text, WORD_GAPS)).cast("long").alias("word_chars"),
            count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            count_of(text, CAPITALS).cast("long").alias("n_capitals"),
        )
        .withColumn("_windows", F.array_compact(F.transform("_words", window)))
        .withColumn(
            "_order",
            F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
            ).otherwise(F.array().cast("array<struct<h:bigint,at:int>>")),
        )
        .withColumn("_starts", F.sort_array(F.transform(F.filter("_order", twice), lambda x: x["at"])))
        .select(
            "doc_id",
            F.size("_words").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            "n_capitals",
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(F.transform("_starts", reach), F.lit(0), lambda a, x: a + x).cast("long").alias("n_repeat_words"),
        )
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed_rules`` (bit i set: rule i of ``RULES`` failed) per document."""
    failed: Column = F.lit(0)
    for name, condition in RULES.items():
        failed = failed.bitwiseOR(F.when(F.expr(condition), BIT[name]).otherwise(0))
    return measure(docs).withColumn("failed_rules", failed)


def apply_policy(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """The ledger with the verdicts of a policy.

    ``base_failed``: a rule of the base policy failed.  ``kept``: no rule of
    the base policy or of ``policy`` failed.  ``only_rule`` names the rule
    that alone rejects the document, NULL where none or several do.
    """
    base, all_bits = mask(BASE_POLICY), mask(BASE_POLICY) | mask(policy)
    rejecting = F.col("failed_rules").bitwiseAND(F.lit(all_bits))
    alone = F.coalesce(*[F.when(rejecting == bit, name) for name, bit in BIT.items()])
    return (
        ledger.withColumn("base_failed", F.col("failed_rules").bitwiseAND(F.lit(base)) != 0)
        .withColumn("kept", rejecting == 0)
        .withColumn("only_rule", alone)
    )


def ablation(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: documents it rejects, and those it alone rejects.

    ``kept_without`` is how many documents the policy keeps when the rule is
    left out.  Documents are first counted per combination of failure bits,
    so everything after the partial aggregation is at most 2^rules rows.
    """
    combinations = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(BIT[n]).alias("bit")) for n in POLICIES[policy]]))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    bits, bit = F.col("bits"), F.col("r.bit")
    return (
        combinations.withColumn("r", rules)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            total(bits.bitwiseAND(bit) != 0).alias("rejected"),
            total(bits == bit).alias("rejected_alone"),
            total((bits == bit) | (bits == 0)).alias("kept_without"),
        )
    )
