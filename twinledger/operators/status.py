"""Processing status of the candidate system: input loads and scheduled jobs.

Each status table counts, per market and run day, the items that reached a
final state and how many are still pending; ``completion_gate`` turns the
three tables into one done flag per day.  A run day is the calendar date of
the item's start time, so an item starting after midnight belongs to the next
day.  Status values compare exactly and case-sensitively.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.sources.tables import CANDIDATE

# Final load states counted by input_file_status, as output column -> status value.
INPUT_FINAL_STATES = {
    "completed": "COMPLETE",
    "rejected": "REJECTED",
    "failed": "FAILED",
    "unloaded": "UNLOADED",
}
# Final job states counted by job_status and netfare_status.
JOB_FINAL_STATES = {"completed": "COMPLETED", "failed": "FAILED"}
# A regular job excluded from the job gate by name.
EXCLUDED_JOB_NAME = "GL-ASBSCONT"
NET_FARE_JOB_TYPE = "PROCESS_NET_FARE"
AD_HOC = "AD_HOC"


def _status_counts(df: DataFrame, status_col: str, ts_col: str, states: dict[str, str]) -> DataFrame:
    counts = [
        F.count_if(F.col(status_col) == F.lit(v)).cast("bigint").alias(k) for k, v in states.items()
    ]
    agg = df.groupBy("bsp_code", F.to_date(F.col(ts_col)).alias("run_date")).agg(
        *counts, F.count(F.lit(1)).cast("bigint").alias("numbers")
    )
    pending = F.col("numbers")
    for k in states:
        pending = pending - F.col(k)
    return agg.withColumn("diff", pending.cast("bigint"))


def _in_markets(df: DataFrame, markets: Sequence[str] | None) -> DataFrame:
    return df if markets is None else df.where(F.col("bsp_code").isin(*markets))


def input_file_status(input_files: DataFrame, markets: Sequence[str] | None = None) -> DataFrame:
    """Candidate input loads per market and day: counts by final status, total, and pending (diff)."""
    rows = input_files.where(
        (F.col("side") == CANDIDATE)
        & F.col("bsp_code").isNotNull()
        & F.col("start_datetime").isNotNull()
    )
    return _status_counts(_in_markets(rows, markets), "file_status", "start_datetime", INPUT_FINAL_STATES)


def regular_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs the job gate watches: not ad hoc, not net-fare, not the excluded job.

    The three tests are plain ``!=``, so a NULL in any of them excludes the row.
    """
    return jobs.where(
        F.col("expected_starttime").isNotNull()
        & F.coalesce(
            (F.col("job_name") != EXCLUDED_JOB_NAME)
            & (F.col("frequency_type") != AD_HOC)
            & (F.col("job_type") != NET_FARE_JOB_TYPE),
            F.lit(False),
        )
    )


def netfare_jobs(jobs: DataFrame) -> DataFrame:
    """Net-fare processing jobs with a start time (ad hoc ones included)."""
    return jobs.where(
        (F.col("job_type") == NET_FARE_JOB_TYPE) & F.col("expected_starttime").isNotNull()
    )


def job_status(jobs: DataFrame, markets: Sequence[str] | None = None) -> DataFrame:
    """Regular jobs per market and day: completed, failed, total, pending (diff)."""
    return _status_counts(
        _in_markets(regular_jobs(jobs), markets), "job_status", "expected_starttime", JOB_FINAL_STATES
    )


def netfare_status(jobs: DataFrame, markets: Sequence[str] | None = None) -> DataFrame:
    """Net-fare jobs per market and day: completed, failed, total, pending (diff)."""
    return _status_counts(
        _in_markets(netfare_jobs(jobs), markets), "job_status", "expected_starttime", JOB_FINAL_STATES
    )


def day_range(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per day of an inclusive range: (run_date)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))).alias("run_date")
    )


def gate(status: DataFrame, name: str) -> DataFrame:
    """Per run day, true when every status row of the day has nothing pending."""
    return status.groupBy("run_date").agg(F.bool_and(F.col("diff") == 0).alias(name))


def completion_gate(
    days: DataFrame,
    inputs: DataFrame,
    jobs: DataFrame,
    netfare: DataFrame,
) -> DataFrame:
    """Per day: inputs_done, jobs_done, netfare_done and all_done.

    Failures and rejections count as finished; a day without rows for a gate
    is done.  The inputs are status tables already restricted to the markets
    of interest.
    """
    out = days
    for name, status in (("inputs_done", inputs), ("jobs_done", jobs), ("netfare_done", netfare)):
        out = out.join(gate(status, name), "run_date", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(True))
        )
    return out.withColumn(
        "all_done", F.col("inputs_done") & F.col("jobs_done") & F.col("netfare_done")
    ).select("run_date", "inputs_done", "jobs_done", "netfare_done", "all_done")


INPUT_FILE_STATUS_SQL = """
SELECT bsp_code, CAST(start_datetime AS DATE) AS run_date,
       CAST(count(*) FILTER (WHERE file_status = 'COMPLETE') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE file_status = 'REJECTED') AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE file_status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE file_status = 'UNLOADED') AS BIGINT) AS unloaded,
       CAST(count(*) AS BIGINT) AS numbers,
       CAST(count(*) - count(*) FILTER (WHERE file_status IN ('COMPLETE', 'REJECTED', 'FAILED', 'UNLOADED'))
            AS BIGINT) AS diff
FROM input_files
WHERE side = 'candidate' AND bsp_code IS NOT NULL AND start_datetime IS NOT NULL
GROUP BY bsp_code, CAST(start_datetime AS DATE)
"""

JOB_STATUS_SQL = """
SELECT bsp_code, CAST(expected_starttime AS DATE) AS run_date,
       CAST(count(*) FILTER (WHERE job_status = 'COMPLETED') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE job_status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) AS BIGINT) AS numbers,
       CAST(count(*) - count(*) FILTER (WHERE job_status IN ('COMPLETED', 'FAILED')) AS BIGINT) AS diff
FROM jobs
WHERE expected_starttime IS NOT NULL AND job_name <> 'GL-ASBSCONT'
  AND frequency_type <> 'AD_HOC' AND job_type <> 'PROCESS_NET_FARE'
GROUP BY bsp_code, CAST(expected_starttime AS DATE)
"""

NETFARE_STATUS_SQL = """
SELECT bsp_code, CAST(expected_starttime AS DATE) AS run_date,
       CAST(count(*) FILTER (WHERE job_status = 'COMPLETED') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE job_status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) AS BIGINT) AS numbers,
       CAST(count(*) - count(*) FILTER (WHERE job_status IN ('COMPLETED', 'FAILED')) AS BIGINT) AS diff
FROM jobs
WHERE job_type = 'PROCESS_NET_FARE' AND expected_starttime IS NOT NULL
GROUP BY bsp_code, CAST(expected_starttime AS DATE)
"""

COMPLETION_GATE_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '2026-03-02', DATE '2026-03-29', INTERVAL 1 DAY) g(d)),
i AS (SELECT run_date, bool_and(diff = 0) AS ok FROM ({INPUT_FILE_STATUS_SQL}) s
      WHERE bsp_code IN ('QX', 'ZV', 'KT', 'NR', 'WB', 'HJ') GROUP BY run_date),
j AS (SELECT run_date, bool_and(diff = 0) AS ok FROM ({JOB_STATUS_SQL}) s
      WHERE bsp_code IN ('QX', 'ZV', 'KT', 'NR', 'WB', 'HJ') GROUP BY run_date),
n AS (SELECT run_date, bool_and(diff = 0) AS ok FROM ({NETFARE_STATUS_SQL}) s
      WHERE bsp_code IN ('QX', 'ZV', 'KT', 'NR', 'WB', 'HJ') GROUP BY run_date)
SELECT days.run_date, coalesce(i.ok, true) AS inputs_done, coalesce(j.ok, true) AS jobs_done,
       coalesce(n.ok, true) AS netfare_done,
       coalesce(i.ok, true) AND coalesce(j.ok, true) AND coalesce(n.ok, true) AS all_done
FROM days LEFT JOIN i USING (run_date) LEFT JOIN j USING (run_date) LEFT JOIN n USING (run_date)
"""
