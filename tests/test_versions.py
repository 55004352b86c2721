"""Versioned tables: updates build on each other and earlier results stay readable."""

from __future__ import annotations

import datetime as dt

import pytest

from twinledger.config import DEFAULT_RUN
from twinledger.plans import tabular
from twinledger.sources.versions import VersionedTable


def test_both_reschedules_are_in_the_table(spark, tmp_path):
    # Made-up jobs: a regular one and a net-fare one that are both due on the replayed day, and one that is done.
    due = dt.datetime.combine(DEFAULT_RUN.day, dt.time(9))
    jobs = [(1, "QX", "a", "LOAD", "SCHEDULED", "DAILY", "0", due), (2, "QX", "b", "PROCESS_NET_FARE", "SCHEDULED", "DAILY", "0", due), (3, "QX", "c", "LOAD", "COMPLETED", "DAILY", "0", due)]
    columns = "job_seq bigint, bsp_code string, job_name string, job_type string, job_status string, frequency_type string, quartz_reseted string, expected_starttime timestamp_ntz"
    spark.createDataFrame(jobs, columns).write.parquet(f"{tmp_path}/jobs.parquet")
    path = str(tmp_path / "replayed")
    moved = lambda df: {r["job_seq"] for r in df.collect() if r["quartz_reseted"] == "1" and r["expected_starttime"].hour == 0}
    first = tabular.reschedule_jobs_job(spark, str(tmp_path), path=path)
    second = tabular.reschedule_netfare_jobs_job(spark, str(tmp_path), path=path)
    assert (moved(first), moved(second)) == ({1}, {1, 2})
    assert moved(tabular.reschedule_netfare_jobs_job(spark, str(tmp_path))) == {2}
    assert VersionedTable(spark, path).version() == 3 and second.count() == 3


def test_a_lost_race_leaves_the_table_as_it_was(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(ValueError):
        table.read()
    table.commit(spark.range(3))
    table.update(lambda df: df.where("id > 0"))
    with pytest.raises(Exception, match="(?i)exists"):
        table.commit(spark.range(9), after=1)
    assert table.version() == 2 and table.read().count() == 2 and table.read(1).count() == 3
