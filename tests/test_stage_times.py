"""Times of replay stages; all loads and jobs are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from twinledger.streaming.stages import follow_stages, stage_times

DAY = dt.date(2026, 3, 16)
ITEMS = "kind string, item bigint, run_date date, final boolean, first_seen timestamp, settled timestamp"
LOADS = "inputfile_log_seq bigint, side string, bsp_code string, file_status string, start_datetime timestamp_ntz"
JOBS = "job_seq bigint, bsp_code string, job_name string, job_type string, job_status string, frequency_type string, expected_starttime timestamp_ntz"


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, 1, hour, minute)


def test_limits_count_from_the_first_item_of_a_stage(spark):
    items = [
        ("input", 1, DAY, True, at(8), at(9)),
        ("input", 2, DAY, True, at(9), at(10)),
        ("netfare", 3, DAY, True, at(8), at(9, 1)),
        ("job", 4, DAY, True, at(8), at(9)),
        ("job", 5, DAY, False, at(9), at(9)),
    ]
    states = spark.createDataFrame(items, ITEMS)

    def stages(now: dt.datetime) -> dict:
        return {r["stage"]: (r["items"], r["pending"], r["finished"], r["in_time"]) for r in stage_times(states, now=F.lit(now)).collect()}

    early = stages(at(12))
    assert early == {"input": (2, 0, at(10), True), "netfare": (1, 0, at(9, 1), False), "job": (2, 1, None, None)}
    assert stages(at(12, 1)) == early | {"job": (2, 1, None, False)}


def test_times_stay_when_more_rows_arrive(spark, tmp_path):
    start = dt.datetime(2026, 3, 16, 9)
    root = str(tmp_path)

    def arrive(loads: list, jobs: list) -> dict:
        spark.createDataFrame(loads, LOADS).write.mode("append").parquet(f"{root}/loads")
        spark.createDataFrame(jobs, JOBS).write.mode("append").parquet(f"{root}/jobs")
        table = follow_stages(spark, f"{root}/loads", f"{root}/jobs", f"{root}/times", f"{root}/checkpoint")
        return {r["stage"]: r for r in table.collect()}

    first = arrive([(1, "candidate", "QX", "COMPLETE", start)], [(1, "QX", "A", "REPORT", "RUNNING", "DAILY", start)])
    assert first["input"]["pending"] == 0 and first["input"]["in_time"]
    assert first["job"]["finished"] is None and first["job"]["in_time"] is None
    second = arrive([(1, "candidate", "QX", "COMPLETE", start)], [(1, "QX", "A", "REPORT", "FAILED", "DAILY", start)])
    assert second["input"] == first["input"]
    assert second["job"]["started"] == first["job"]["started"] < second["job"]["finished"]
