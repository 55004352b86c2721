"""Live status counts with Structured Streaming.

Instead of polling the status queries every few seconds until a day is done,
a streaming aggregation keeps the last known state of every load and job as
rows arrive: a row that arrives again with a new status replaces the old one.
The states are then counted per market and day.  There is no watermark,
because a late load must never be dropped; the state holds one row per load
and job of the campaign.

``run_monitor`` writes the complete counts after every micro-batch with
``foreachBatch`` (each batch replaces the table, so a replayed batch after a
restart cannot count a row twice) and keeps its progress in a checkpoint
folder that the caller places on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators.status import (
    INPUT_FINAL_STATES,
    JOB_FINAL_STATES,
    netfare_jobs,
    regular_jobs,
)
from twinledger.sources.tables import CANDIDATE

STATUS_COLUMNS = ("kind", "bsp_code", "run_date", "completed", "rejected", "failed", "unloaded", "numbers", "diff")


def _flags(df: DataFrame, kind: str, key: str, status_col: str, ts_col: str, states: dict[str, str]) -> DataFrame:
    cols = [
        F.lit(kind).alias("kind"),
        F.col(key).alias("item"),
        F.current_timestamp().alias("arrived"),
        F.col("bsp_code"),
        F.to_date(F.col(ts_col)).alias("run_date"),
    ]
    for name in INPUT_FINAL_STATES:
        if name in states:
            cols.append(F.when(F.col(status_col) == states[name], 1).otherwise(0).cast("bigint").alias(name))
        else:
            cols.append(F.lit(None).cast("bigint").alias(name))
    return df.select(*cols)


def status_rows(input_files: DataFrame, jobs: DataFrame) -> DataFrame:
    """kind (input, job or netfare), item, arrival time and final-state flags of every arriving row."""
    loads = input_files.where(
        (F.col("side") == CANDIDATE) & F.col("bsp_code").isNotNull() & F.col("start_datetime").isNotNull()
    )
    job = ("job_seq", "job_status", "expected_starttime", JOB_FINAL_STATES)
    return (
        _flags(loads, "input", "inputfile_log_seq", "file_status", "start_datetime", INPUT_FINAL_STATES)
        .unionByName(_flags(regular_jobs(jobs), "job", *job))
        .unionByName(_flags(netfare_jobs(jobs), "netfare", *job))
    )


def latest_states(input_files: DataFrame, jobs: DataFrame) -> DataFrame:
    """kind, item and final-state flags of every load and job, as last seen.

    Works on streaming and batch DataFrames alike.  Of rows that arrive
    together a final state counts as the later one.
    """
    rows = status_rows(input_files, jobs)
    state = F.struct("bsp_code", "run_date", *INPUT_FINAL_STATES)
    order = F.struct("arrived", F.greatest(*INPUT_FINAL_STATES))
    return rows.groupBy("kind", "item").agg(F.max_by(state, order).alias("state")).select("kind", "item", "state.*")


def count_states(states: DataFrame) -> DataFrame:
    """Counts per (kind, bsp_code, run_date) of ``latest_states``.

    The counts are those of ``input_file_status``, ``job_status`` and
    ``netfare_status``; columns a kind lacks (rejected and unloaded for jobs) are NULL.
    """
    agg = states.groupBy("kind", "bsp_code", "run_date").agg(
        *[F.sum(n).alias(n) for n in INPUT_FINAL_STATES], F.count(F.lit(1)).alias("numbers")
    )
    pending = F.col("numbers")
    for n in INPUT_FINAL_STATES:
        pending = pending - F.coalesce(F.col(n), F.lit(0))
    return agg.withColumn("diff", pending.cast("bigint")).select(*STATUS_COLUMNS)


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream of arriving files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def arriving_tables(
    spark: SparkSession, input_files_dir: str, jobs_dir: str, files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The load and job folders as streams, with the schemas of the files that are there."""
    folders = input_files_dir, jobs_dir
    return tuple(read_stream(spark, path, spark.read.parquet(path).schema, files_per_trigger) for path in folders)


def run_monitor(states: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True, summarize: Callable[[DataFrame], DataFrame] = count_states):
    """Sum the streaming states up in a Parquet table, replaced after each micro-batch.

    With ``available_now`` the query processes what has arrived and stops
    (a scheduled run); otherwise it keeps running and the caller stops it.
    Returns the ``StreamingQuery``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(table_path)

    writer = (
        states.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def monitor_status(
    spark: SparkSession,
    input_files_dir: str,
    jobs_dir: str,
    table_path: str,
    checkpoint_path: str,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Bring the counts table up to date with every file that has arrived in the two folders.

    Each run of this function is one scheduled pass: it starts the stream from
    its checkpoint, processes the files that arrived since the last pass (one
    micro-batch per file with ``files_per_trigger=1``), stops, and returns
    the counts table.
    """
    states = latest_states(*arriving_tables(spark, input_files_dir, jobs_dir, files_per_trigger))
    run_monitor(states, table_path, checkpoint_path).awaitTermination()
    return spark.read.parquet(table_path)


def _sql_kind(kind: str, status_sql: str, has_input_states: bool) -> str:
    extra = "rejected, unloaded" if has_input_states else "CAST(NULL AS BIGINT) AS rejected, CAST(NULL AS BIGINT) AS unloaded"
    return (
        f"SELECT '{kind}' AS kind, bsp_code, run_date, completed, {extra}, failed, numbers, diff "
        f"FROM ({status_sql}) s"
    )


def _status_union_sql() -> str:
    from twinledger.operators.status import INPUT_FILE_STATUS_SQL, JOB_STATUS_SQL, NETFARE_STATUS_SQL

    parts = [
        _sql_kind("input", INPUT_FILE_STATUS_SQL, True),
        _sql_kind("job", JOB_STATUS_SQL, False),
        _sql_kind("netfare", NETFARE_STATUS_SQL, False),
    ]
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT kind, bsp_code, run_date, completed, rejected, failed, unloaded, numbers, diff FROM (\n"
        + body + "\n) u"
    )


STATUS_UNION_SQL = _status_union_sql()
