"""Day reports: a rerun replaces the days it ran and no others."""

from __future__ import annotations

import datetime as dt

from twinledger.sources.sinks import write_day_reports

SCHEMA = "bsp_code string, run_date date, file_name string, baseline_value string, comment string"
FIRST, SECOND = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def test_rerun_replaces_only_its_days(spark, tmp_path):
    path = str(tmp_path / "reports")
    scopes = lambda *days: spark.createDataFrame([("QX", d) for d in days], "bsp_code string, run_date date")
    report = lambda *rows: spark.createDataFrame([("QX", d, "f", v, None) for d, v in rows], SCHEMA)
    read = lambda: {(r["run_date"], r["baseline_value"], r["comment"]) for r in spark.read.option("header", "true").csv(path).collect()}

    write_day_reports(report((FIRST, "a"), (SECOND, "b")), scopes(FIRST, SECOND), path, ["file_name"])
    assert read() == {(FIRST, "a", None), (SECOND, "b", None)}
    write_day_reports(report((SECOND, "c")), scopes(SECOND), path, ["file_name"])
    assert read() == {(FIRST, "a", None), (SECOND, "c", None)}
    write_day_reports(report(), scopes(SECOND), path, ["file_name"])
    assert read() == {(FIRST, "a", None)}
    (empty,) = (tmp_path / "reports" / "bsp_code=QX" / f"run_date={SECOND}").glob("part-*")
    assert empty.read_text() == "file_name,baseline_value,comment\n"
