"""Segmented scans: running state along ordered lines, without one task per file.

Many file operators need state carried down a file in line order: a line
number, the number of section starts so far, the key of the last header.  A
window partitioned by file would put each file in one task, and one output
file can hold a large share of all lines.  ``segmented_scan`` instead cuts
each sequence into chunks of at most ``chunk`` consecutive ``order`` values:

1. one aggregation (partial, before the shuffle) gives each chunk's totals
   and last (or first) non-NULL values;
2. a window over that chunk table, which holds one row per chunk, turns
   them into the state carried into each chunk;
3. the carried state joins the lines as one more row at the edge of its
   chunk, and
4. a window per (sequence, chunk) adds each line's running state, starting
   from that row.

Chunks bound the size of every window; the lines are shuffled once, by
(sequence, chunk), and only the chunk table (rows = lines / chunk) is
windowed by sequence.  Results do not depend on the chunk size.  A scan may
reuse the chunk column of an earlier one (``keep_chunk``/``chunk_column``),
so chained scans keep one partitioning.

A task sorts all chunks dealt to it.  Spark sizes tasks by compressed bytes,
and slim rows of state compress so well that one task can get millions of
them.  ``deal`` sizes tasks by rows instead, for scans of known length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.config import scan_chunk_lines

_CHUNK = "_scan_chunk"
# Rows that one task sorts at a time: some 100 MB of memory if they hold whole lines.
TASK_ROWS = 1 << 18


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks sort ``rows`` rows at about ``TASK_ROWS`` each, at least one for every core."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle the ``rows`` rows of ``df`` by ``keys`` to so many tasks that each sorts about ``TASK_ROWS``."""
    return df.repartition(tasks_for(df.sparkSession, rows), *keys)


def segmented_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    counts: Mapping[str, Column] | None = None,
    carries: Mapping[str, Column] | None = None,
    prior_carries: Mapping[str, Column] | None = None,
    next_carries: Mapping[str, Column] | None = None,
    row_number: str | None = None,
    chunk: int | None = None,
    chunk_column: str | None = None,
    keep_chunk: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add running columns along ``order`` within each ``keys`` sequence.

    Args:
        keys: columns identifying one sequence (e.g. side and file path).
        order: a non-NULL integer column giving the order within a sequence.
        counts: name -> integer column; the running sum at or before the row.
        carries: name -> nullable column; its last non-NULL value at or before the row.
        prior_carries: as ``carries``, strictly before the row.
        next_carries: name -> nullable column; its first non-NULL value at or after the row.
        row_number: name of a consecutive 1-based position column, if wanted.
        chunk: span of ``order`` values per chunk; default from the session
            setting ``twinledger.scan.chunkLines``.
        chunk_column: an existing integer column to use as the chunk instead,
            ascending with ``order`` (e.g. the byte offset of a file split, or
            the chunk kept by an earlier scan, which avoids a second shuffle).
        keep_chunk: name under which to keep the chunk column in the output,
            so a following scan can pass it as ``chunk_column``.
        rows: about how many rows ``df`` has, if known: tasks are then sized by it.
    """
    counts = dict(counts or {})
    carries = dict(carries or {})
    prior_carries = dict(prior_carries or {})
    next_carries = dict(next_carries or {})
    spark: SparkSession = df.sparkSession
    size = chunk or scan_chunk_lines(spark)
    keys = list(keys)

    if chunk_column:
        ck = chunk_column
        d = df
    else:
        ck = keep_chunk or _CHUNK
        d = df.withColumn(ck, F.floor(F.col(order) / F.lit(size)).cast("bigint"))
    values: dict[str, Column] = {}
    for group, prefix in ((counts, "c"), (carries, "v"), (prior_carries, "p"), (next_carries, "n")):
        for name, expr in group.items():
            values[f"_in_{prefix}_{name}"] = expr
    if values:
        d = d.withColumns(values)

    part = [*keys, ck]

    # 1. Chunk summaries straight from the input (partial aggregation, no sort).
    def last_in_chunk(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))

    def first_in_chunk(c: str) -> Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))

    summary_aggs: list[Column] = []
    for name in counts:
        summary_aggs.append(F.sum(F.col(f"_in_c_{name}")).alias(f"_s_c_{name}"))
    for name in carries:
        summary_aggs.append(last_in_chunk(f"_in_v_{name}").alias(f"_s_v_{name}"))
    for name in prior_carries:
        summary_aggs.append(last_in_chunk(f"_in_p_{name}").alias(f"_s_p_{name}"))
    for name in next_carries:
        summary_aggs.append(first_in_chunk(f"_in_n_{name}").alias(f"_s_n_{name}"))
    if row_number:
        summary_aggs.append(F.count(F.lit(1)).alias("_s_rn"))
    if not summary_aggs:
        return df
    summary = d.groupBy(*part).agg(*summary_aggs)

    # 2. State carried into each chunk: a window over the chunk table (one row per chunk).
    earlier = Window.partitionBy(*keys).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col(ck).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry: dict[str, Column] = {}
    for name in counts:
        carry[f"_in_c_{name}"] = F.coalesce(F.sum(f"_s_c_{name}").over(earlier), F.lit(0))
    for name in carries:
        carry[f"_in_v_{name}"] = F.last(f"_s_v_{name}", ignorenulls=True).over(earlier)
    for name in prior_carries:
        carry[f"_in_p_{name}"] = F.last(f"_s_p_{name}", ignorenulls=True).over(earlier)
    if row_number:
        carry["_in_rn"] = F.coalesce(F.sum("_s_rn").over(earlier), F.lit(0))
        d = d.withColumn("_in_rn", F.lit(1))
    for name in next_carries:
        carry[f"_in_n_{name}"] = F.last(f"_s_n_{name}", ignorenulls=True).over(later)
    carried = summary.select(*part, *[v.alias(k) for k, v in carry.items()])

    # 3. The carried state as a row before the chunk's lines, and one after them for
    # values that come from later lines; 4. the local windows run over lines and edges.
    edges = F.explode(F.array(F.lit(-1), F.lit(1))) if next_carries else F.lit(-1)
    d = d.withColumn("_edge", F.lit(0)).unionByName(carried.withColumn("_edge", edges), allowMissingColumns=True)
    if rows is not None:
        d = deal(d, rows, *part)
    forward = Window.partitionBy(*part).orderBy("_edge", order)
    run = forward.rowsBetween(Window.unboundedPreceding, 0)
    before = forward.rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy(*part).orderBy(F.col("_edge").desc(), F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    final: dict[str, Column] = {}
    for name in counts:
        final[name] = F.sum(f"_in_c_{name}").over(run).cast("bigint")
    for name in carries:
        final[name] = F.last(f"_in_v_{name}", ignorenulls=True).over(run)
    for name in prior_carries:
        final[name] = F.last(f"_in_p_{name}", ignorenulls=True).over(before)
    for name in next_carries:
        final[name] = F.last(f"_in_n_{name}", ignorenulls=True).over(back)
    if row_number:
        final[row_number] = F.sum("_in_rn").over(run).cast("bigint")
    out = d.withColumns({f"_out_{name}": value for name, value in final.items()}).where(F.col("_edge") == 0)
    out = out.withColumns({name: F.col(f"_out_{name}") for name in final})
    extra = [keep_chunk] if keep_chunk and keep_chunk not in df.columns else []
    return out.select(*df.columns, *[c for c in final if c not in df.columns], *extra)
