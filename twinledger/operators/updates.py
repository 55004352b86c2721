"""Table updates expressed as transformations that return the new table.

Setting columns on matching rows, filling a column from a keyed lookup and
adding columns with defaults are the patch steps a replay needs before the
candidate system runs again.  Each returns every input row, one per input
row, so the result can be written in place of the old table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.operators.status import AD_HOC, NET_FARE_JOB_TYPE

SCHEDULED = "SCHEDULED"
RESET_FLAG = "1"


def conditional_update(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``where`` holds; an unknown condition leaves a row unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns(
        {
            name: F.when(hit, value.cast(df.schema[name].dataType)).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def _midnight(day: dt.date) -> Column:
    return F.to_timestamp_ntz(F.lit(day.strftime("%Y-%m-%d 00:00:00")))


def reschedule_jobs(jobs: DataFrame, markets: Sequence[str], day: dt.date) -> DataFrame:
    """Move the day's still scheduled regular jobs of ``markets`` to midnight and flag them reset."""
    where = (
        F.col("bsp_code").isin(*markets)
        & (F.col("job_status") == SCHEDULED)
        & (F.col("frequency_type") != AD_HOC)
        & (F.col("job_type") != NET_FARE_JOB_TYPE)
        & (F.to_date(F.col("expected_starttime")) == F.lit(day))
    )
    return conditional_update(
        jobs, where, {"expected_starttime": _midnight(day), "quartz_reseted": F.lit(RESET_FLAG)}
    )


def reschedule_netfare_jobs(jobs: DataFrame, markets: Sequence[str], day: dt.date) -> DataFrame:
    """Move the day's still scheduled net-fare jobs of ``markets`` to midnight and flag them reset."""
    where = (
        F.col("bsp_code").isin(*markets)
        & (F.col("job_status") == SCHEDULED)
        & (F.col("job_type") == NET_FARE_JOB_TYPE)
        & (F.to_date(F.col("expected_starttime")) == F.lit(day))
    )
    return conditional_update(
        jobs, where, {"expected_starttime": _midnight(day), "quartz_reseted": F.lit(RESET_FLAG)}
    )


def flag_scheduled_jobs(jobs: DataFrame) -> DataFrame:
    """Flag every still scheduled job as reset, on any market and day."""
    return conditional_update(jobs, F.col("job_status") == SCHEDULED, {"quartz_reseted": F.lit(RESET_FLAG)})


def backfill_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    column: str,
    audit: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Fill ``column`` of every row from ``lookup`` by ``key`` and stamp ``audit`` columns.

    A row without a match gets NULL (the column is replaced, as a correlated
    ``update ... set c = (select ...)`` does).  A key found more than once in
    the lookup makes the job fail rather than pick one value.  The lookup is
    aggregated to one row per key before the join, so a repeated key cannot
    multiply rows.
    """
    per_key = lookup.groupBy(key).agg(
        F.count(F.lit(1)).alias("_matches"), F.first(F.col(column)).alias("_value")
    )
    filled = df.drop(column).join(per_key, key, "left")
    value = F.when(
        F.col("_matches") > 1,
        F.raise_error(F.concat(F.lit(f"{key} matches more than one lookup row: "), F.col(key).cast("string"))),
    ).otherwise(F.col("_value"))
    filled = filled.withColumn(column, value.cast(df.schema[column].dataType))
    if audit:
        filled = filled.withColumns(
            {name: v.cast(df.schema[name].dataType) if name in df.columns else v for name, v in audit.items()}
        )
    return filled.select(*df.columns, *[c for c in (audit or {}) if c not in df.columns])


@dataclass(frozen=True)
class ColumnSpec:
    """A column added to a table: name, SQL type, default value and description."""

    name: str
    data_type: str
    default: object = None
    comment: str = ""


def add_columns(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Add columns with a default value and a description (kept as column metadata)."""
    out = df
    for s in specs:
        value = F.lit(s.default).cast(s.data_type)
        out = out.withColumn(s.name, value).withMetadata(s.name, {"comment": s.comment})
    return out


RESCHEDULED_JOBS_SQL = """
SELECT job_seq, bsp_code, job_name, job_type, job_status, frequency_type,
       CASE WHEN hit THEN '1' ELSE quartz_reseted END AS quartz_reseted,
       CASE WHEN hit THEN TIMESTAMP '2026-03-16 00:00:00' ELSE expected_starttime END AS expected_starttime
FROM (
  SELECT *, coalesce(bsp_code IN ('QX', 'ZV', 'KT', 'NR', 'WB', 'HJ') AND job_status = 'SCHEDULED'
                     AND frequency_type <> 'AD_HOC' AND job_type <> 'PROCESS_NET_FARE'
                     AND CAST(expected_starttime AS DATE) = DATE '2026-03-16', false) AS hit
  FROM jobs)
"""

RESCHEDULED_NETFARE_JOBS_SQL = """
SELECT job_seq, bsp_code, job_name, job_type, job_status, frequency_type,
       CASE WHEN hit THEN '1' ELSE quartz_reseted END AS quartz_reseted,
       CASE WHEN hit THEN TIMESTAMP '2026-03-16 00:00:00' ELSE expected_starttime END AS expected_starttime
FROM (
  SELECT *, coalesce(bsp_code IN ('QX', 'ZV', 'KT', 'NR', 'WB', 'HJ') AND job_status = 'SCHEDULED'
                     AND job_type = 'PROCESS_NET_FARE'
                     AND CAST(expected_starttime AS DATE) = DATE '2026-03-16', false) AS hit
  FROM jobs)
"""

FLAGGED_JOBS_SQL = """
SELECT job_seq, bsp_code, job_name, job_type, job_status, frequency_type,
       CASE WHEN job_status = 'SCHEDULED' THEN '1' ELSE quartz_reseted END AS quartz_reseted,
       expected_starttime
FROM jobs
"""
