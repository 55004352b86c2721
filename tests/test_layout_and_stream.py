"""XML layouts, layout checks, and the streaming status monitor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from twinledger.operators import status
from twinledger.sources.layout import NO_PLACE, UNREADABLE, load_layout, parse_layouts, validate_layout
from twinledger.streaming.monitor import count_states, latest_states, monitor_status

LAYOUT_XML = """<?xml version="1.0" encoding="UTF-8"?>
<contents>
  <content name="BKS24" checkcanx="true" elementname="TRNC" comment="D_HOT_18" commentdesc="CANX">
    <elements>
      <element name="SMSG" position="1" length="3" output="N" />
      <element name="COTP" position="4" length="6" output="Y" oldvalue="      " newvalue="PSC   "
               comment="D_HOT_5 PSC" />
      <element name="TRNC" position="10" length="4" docnum="false" airline="true" />
    </elements>
  </content>
  <content name="BAR64" comment="D_HOT_3">
    <elements>
      <element name="FARE" position="1" length="12" />
    </elements>
  </content>
</contents>
"""


def test_load_layout_keeps_blank_guards_and_parses_booleans(spark, tmp_path):
    path = tmp_path / "layout.xml"
    path.write_text(LAYOUT_XML)
    rows = {(r["record_type"], r["field"]): r for r in load_layout(spark, str(path), "HOT").collect()}
    assert len(rows) == 4
    smsg, cotp, trnc = rows[("BKS24", "SMSG")], rows[("BKS24", "COTP")], rows[("BKS24", "TRNC")]
    assert smsg["compare"] is False and cotp["compare"] is True and trnc["compare"] is True
    assert cotp["old_value"] == "      " and cotp["new_value"] == "PSC   "
    assert trnc["is_doc_num"] is False and trnc["is_airline"] is True
    assert smsg["check_canx"] is True and smsg["canx_field"] == "TRNC"
    assert (smsg["record_comment"], smsg["record_comment_desc"]) == ("D_HOT_18", "CANX")
    fare = rows[("BAR64", "FARE")]
    assert fare["check_canx"] is False and fare["old_value"] is None and fare["record_comment"] == "D_HOT_3"


def test_whole_layout_files_with_odd_flags_and_broken_parts(spark):
    # Made-up layout files: flags as 1 and 0, a field without a place, a file that is cut off.
    good = """<file type="hot"><formats><format name="default"><contents>
      <content name="BKT06" group="1" groupend="0" checkcanx="1">
        <elements>
          <!-- <element name="OLD" position="1" length="2"/> -->
          <element length="3" position="1" name="A" agent="1" airline="0" docnum="true" csidate="false" oldvalue="" newvalue=" &lt; "/>
          <element name="B" output="N"/>
        </elements>
      </content></contents></format></formats></file>"""
    files = spark.createDataFrame([("good", good), ("cut", good[:300]), ("blank", "")], "layout_name string, content string")
    rows = {(r["layout_name"], r["field"]): r for r in parse_layouts(files).collect()}
    assert set(rows) == {("good", "A"), ("good", "B"), ("cut", None), ("blank", None)}
    a, b = rows["good", "A"], rows["good", "B"]
    assert (a["format"], a["dialect"], a["record_type"], a["position"], a["length"], a["problem"]) == ("HOT", "default", "BKT06", 1, 3, None)
    assert [a[c] for c in ("is_agent", "is_airline", "is_doc_num", "is_date", "check_canx", "in_group", "starts_group")] == [True, False, True, False, True, True, False]
    assert (a["old_value"], a["new_value"], b["old_value"]) == ("", " < ", None)
    assert b["compare"] is False and b["problem"] == NO_PLACE
    assert rows["cut", None]["problem"] == rows["blank", None]["problem"] == UNREADABLE


def test_validate_layout_finds_each_problem(spark):
    fields = spark.createDataFrame(
        [
            ("CSI", "XYZ", "RTYP", 1, 3),
            ("CSI", "XYZ", "A", 10, 5),
            ("CSI", "XYZ", "B", 12, 2),
            ("CSI", "XYZ", "A", 20, 4),
            ("CSI", "XYZ", "C", 160, 12),
        ],
        "format string, record_type string, field string, position int, length int",
    )
    got = sorted(
        (r["problem"], r["field"], r["start_pos"], r["end_pos"]) for r in validate_layout(spark, fields).collect()
    )
    assert got == sorted([
        ("gap", None, 4, 9), ("gap", None, 15, 19), ("gap", None, 24, 159),
        ("overlap", "A/B", 12, 13),
        ("beyond_width", "C", 169, 171),
        ("duplicate_name", "A", 20, 23),
    ])


LOG = (
    "inputfile_log_seq bigint, side string, bsp_code string, orig_filename string, file_status string, "
    "file_type string, bill_period string, start_datetime timestamp_ntz"
)
JOBS = (
    "job_seq bigint, bsp_code string, job_name string, job_type string, job_status string, "
    "frequency_type string, quartz_reseted string, expected_starttime timestamp_ntz"
)
DAY = dt.datetime(2026, 3, 16, 10, 0)


def test_monitor_counts_late_rows_once_across_restarts(spark, tmp_path):
    root = str(tmp_path)
    loads = [
        (1, "candidate", "QX", "F1", "COMPLETE", "RET", "P1", DAY),
        (2, "candidate", "QX", "F2", "LOADING", "RET", "P1", DAY),
        (3, "baseline", "QX", "F1", "COMPLETE", "RET", "P1", DAY),
    ]
    late = [(4, "candidate", "QX", "F3", "REJECTED", "RET", "P1", DAY)]
    jobs = [
        (1, "QX", "A", "REPORT", "COMPLETED", "DAILY", "0", DAY),
        (2, "QX", "B", "PROCESS_NET_FARE", "RUNNING", "AD_HOC", "0", DAY),
    ]
    spark.createDataFrame(loads, LOG).write.mode("append").parquet(f"{root}/loads")
    spark.createDataFrame(jobs, JOBS).write.mode("append").parquet(f"{root}/jobs")
    args = (f"{root}/loads", f"{root}/jobs", f"{root}/counts", f"{root}/checkpoint")
    first = {r["kind"]: r for r in monitor_status(spark, *args).collect()}
    assert (first["input"]["completed"], first["input"]["numbers"], first["input"]["diff"]) == (1, 2, 1)
    assert first["job"]["rejected"] is None and first["netfare"]["diff"] == 1
    spark.createDataFrame(late, LOG).write.mode("append").parquet(f"{root}/loads")
    second = {r["kind"]: r for r in monitor_status(spark, *args).collect()}
    assert (second["input"]["rejected"], second["input"]["numbers"], second["input"]["diff"]) == (1, 3, 1)
    third = {r["kind"]: r for r in monitor_status(spark, *args).collect()}
    assert third["input"]["numbers"] == 3
    # A job and a load arrive again with new states.
    spark.createDataFrame([jobs[1][:4] + ("COMPLETED", *jobs[1][5:])], JOBS).write.mode("append").parquet(f"{root}/jobs")
    spark.createDataFrame([loads[1][:4] + ("COMPLETE", *loads[1][5:])], LOG).write.mode("append").parquet(f"{root}/loads")
    last = {r["kind"]: r for r in monitor_status(spark, *args).collect()}
    assert [last["netfare"][c] for c in ("completed", "numbers", "diff")] == [1, 1, 0]
    assert [last["input"][c] for c in ("completed", "numbers", "diff")] == [2, 3, 0]


def test_stream_counts_equal_batch_status(spark, data_root):
    folder = f"{data_root}/sf0.001"
    inputs = spark.read.parquet(f"{folder}/input_files.parquet")
    jobs = spark.read.parquet(f"{folder}/jobs.parquet")
    counts = count_states(latest_states(inputs, jobs))
    batch = status.input_file_status(inputs).withColumn("kind", F.lit("input"))
    got = sorted(tuple(r) for r in counts.where(F.col("kind") == "input").drop("kind").collect())
    want = sorted(
        tuple(r) for r in batch.select(
            "bsp_code", "run_date", "completed", "rejected", "failed", "unloaded", "numbers", "diff"
        ).collect()
    )
    assert got == want
