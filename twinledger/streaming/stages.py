"""How long the stages of a replay take, followed live.

Each run day of a replay passes three stages: input loads, net-fare jobs and
regular jobs, each with a time limit.  The stream remembers for every load and
job when it was first seen, when it first reached a final state and what its
state is now; after each micro-batch these are summed up per day and stage.
Times are those at which the rows arrived, since the replayed system's own
clock is set back to the run day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators.status import INPUT_FINAL_STATES
from twinledger.streaming.monitor import arriving_tables, run_monitor, status_rows

# Stage kinds in the order in which a day passes them, with their time limits.
TIME_LIMITS = {"input": dt.timedelta(hours=2), "netfare": dt.timedelta(hours=1), "job": dt.timedelta(hours=4)}


def item_times(input_files: DataFrame, jobs: DataFrame) -> DataFrame:
    """kind, item, run_date, final, first_seen and settled (first seen in a final state) of every load and job.

    An item that leaves its final state again is pending.  Works on streaming
    and batch DataFrames alike.
    """
    rows = status_rows(input_files, jobs).withColumn("final", F.greatest(*INPUT_FINAL_STATES) == 1)
    latest = F.max_by(F.struct("run_date", "final"), F.struct("arrived", "final"))
    return rows.groupBy("kind", "item").agg(
        latest.alias("latest"),
        F.min("arrived").alias("first_seen"),
        F.min(F.when(F.col("final"), F.col("arrived"))).alias("settled"),
    ).select("kind", "item", "latest.*", "first_seen", "settled")


def stage_times(items: DataFrame, limits: dict[str, dt.timedelta] | None = None, now: Column | None = None) -> DataFrame:
    """One row per run day and stage: items, pending, started, finished, deadline and in_time.

    ``finished`` is NULL while items are pending.  ``in_time`` is false as soon
    as the deadline has passed without an end, and NULL while that is open.
    """
    limits = limits or TIME_LIMITS
    now = F.current_timestamp() if now is None else now
    limit = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(value)) for kind, value in limits.items()])
    stages = items.groupBy("run_date", "kind").agg(
        F.count("*").alias("items"),
        F.count_if(~F.col("final")).alias("pending"),
        F.min("first_seen").alias("started"),
        F.max("settled").alias("settled"),
    )
    return (
        stages.withColumn("finished", F.when(F.col("pending") == 0, F.col("settled")))
        .withColumn("deadline", F.col("started") + limit)
        .withColumn("in_time", F.when(F.col("finished").isNotNull(), F.col("finished") <= F.col("deadline")).when(now > F.col("deadline"), False))
        .select("run_date", F.col("kind").alias("stage"), "items", "pending", "started", "finished", "deadline", "in_time")
    )


def follow_stages(
    spark: SparkSession, input_files_dir: str, jobs_dir: str, table_path: str, checkpoint_path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the table of stage times up to date with every file that has arrived in the two folders.

    Like ``monitor_status``, each call continues from the checkpoint, so times
    seen in earlier calls stay as they were.
    """
    items = item_times(*arriving_tables(spark, input_files_dir, jobs_dir, files_per_trigger))
    run_monitor(items, table_path, checkpoint_path, summarize=stage_times).awaitTermination()
    return spark.read.parquet(table_path)
