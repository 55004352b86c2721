"""Hand-built cases for the balance report, the result table, status gates and job updates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from twinledger import config
from twinledger.operators import status, updates
from twinledger.sources.sinks import read_scoped_table, write_scoped_table

LOG = (
    "inputfile_log_seq bigint, side string, bsp_code string, orig_filename string, file_status string, "
    "file_type string, bill_period string, start_datetime timestamp_ntz"
)
START = dt.datetime(2026, 3, 16, 9, 30)


def logs(spark):
    return spark.createDataFrame(
        [
            (1, "baseline", "QX", "RET1", "COMPLETE", "RET", "P1", START),
            (2, "candidate", "QX", "RET1", "COMPLETE", "RET", "P1", START),
            (3, "candidate", "QX", "RET2", "complete", "RET", "P1", START),
        ],
        LOG,
    )


def tickets(spark, data_root, changes_b: dict, changes_c: dict, extra_candidate=False):
    """Two tickets (one per side) built on the real ticket schema, every value NULL unless given."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/tickets.parquet").schema
    keys = {"bsp_code": "QX", "trnn": "000001", "doc_num": "1234567890", "trnc": "TKTT", "sequence": 1}

    def row(seq, side, log_seq, changes):
        values = {f.name: None for f in schema.fields}
        values.update(keys, ticket_seq=seq, side=side, inputfile_log_seq=log_seq, **changes)
        return tuple(values[f.name] for f in schema.fields)

    rows = [row(1, "baseline", 1, changes_b), row(2, "candidate", 2, changes_c)]
    if extra_candidate:
        rows.append(row(3, "candidate", 3, {**changes_c, "bal_pay": D("9.00")}))
    return spark.createDataFrame(rows, schema)


def test_scoped_table_rerun_replaces_only_its_scope_even_when_empty(spark, tmp_path):
    path = str(tmp_path / "results")
    schema = "bsp_code string, run_date date, value int"
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    scopes = spark.createDataFrame([("QX", d1), ("QX", d2)], "bsp_code string, run_date date")
    first = spark.createDataFrame([("QX", d1, 1), ("QX", d1, 2), ("QX", d2, 3)], schema)
    write_scoped_table(first, path, ["bsp_code", "run_date"], scopes)
    empty = spark.createDataFrame([], schema)
    one = spark.createDataFrame([("QX", d1)], "bsp_code string, run_date date")
    write_scoped_table(empty, path, ["bsp_code", "run_date"], one)
    got = sorted((r["run_date"], r["value"]) for r in read_scoped_table(spark, path).collect())
    assert got == [(d2, 3)]
    again = spark.createDataFrame([("QX", d2, 7)], schema)
    write_scoped_table(again, path, ["bsp_code", "run_date"], spark.createDataFrame([("QX", d2)], "bsp_code string, run_date date"))
    got = sorted((r["run_date"], r["value"]) for r in read_scoped_table(spark, path).collect())
    assert got == [(d2, 7)]


JOBS = (
    "job_seq bigint, bsp_code string, job_name string, job_type string, job_status string, "
    "frequency_type string, quartz_reseted string, expected_starttime timestamp_ntz"
)


def jobs(spark):
    t = dt.datetime(2026, 3, 16, 14, 0)
    late = dt.datetime(2026, 3, 17, 0, 30)
    return spark.createDataFrame(
        [
            (1, "QX", "A", "REPORT", "COMPLETED", "DAILY", "0", t),
            (2, "QX", "B", "REPORT", "SCHEDULED", None, "0", t),
            (3, "QX", "C", "REPORT", "SCHEDULED", "DAILY", "0", t),
            (4, "QX", "D", "PROCESS_NET_FARE", "SCHEDULED", "AD_HOC", "0", t),
            (5, "QX", "E", "REPORT", "FAILED", "WEEKLY", None, late),
            (6, "ZV", "F", "REPORT", "SCHEDULED", "DAILY", "0", t),
            (7, "QX", "GL-ASBSCONT", "REPORT", "RUNNING", "DAILY", "0", t),
            (8, "QX", "H", "REPORT", None, "DAILY", "0", t),
        ],
        JOBS,
    )


def test_job_status_excludes_unknown_frequency_and_counts_late_starts_next_day(spark):
    got = {(r["bsp_code"], r["run_date"]): r for r in status.job_status(jobs(spark)).collect()}
    qx = got[("QX", dt.date(2026, 3, 16))]
    assert (qx["completed"], qx["failed"], qx["numbers"], qx["diff"]) == (1, 0, 3, 2)
    assert got[("QX", dt.date(2026, 3, 17))]["failed"] == 1


def test_completion_gate_treats_failures_and_empty_days_as_done(spark):
    days = status.day_range(spark, dt.date(2026, 3, 16), dt.date(2026, 3, 18))
    j = jobs(spark).where(F.col("job_status").isin("COMPLETED", "FAILED"))
    empty_inputs = spark.createDataFrame([], LOG)
    out = status.completion_gate(
        days, status.input_file_status(empty_inputs), status.job_status(j), status.netfare_status(j)
    ).collect()
    assert all(r["all_done"] for r in out) and len(out) == 3


def test_reschedule_moves_only_matching_scheduled_jobs(spark):
    out = {r["job_seq"]: r for r in updates.reschedule_jobs(jobs(spark), ["QX"], dt.date(2026, 3, 16)).collect()}
    midnight = dt.datetime(2026, 3, 16, 0, 0)
    assert out[3]["expected_starttime"] == midnight and out[3]["quartz_reseted"] == "1"
    assert out[2]["quartz_reseted"] == "0"
    assert out[4]["quartz_reseted"] == "0"
    assert out[6]["quartz_reseted"] == "0"
    assert len(out) == 8
    net = {r["job_seq"]: r for r in updates.reschedule_netfare_jobs(jobs(spark), ["QX"], dt.date(2026, 3, 16)).collect()}
    assert net[4]["expected_starttime"] == midnight and net[3]["quartz_reseted"] == "0"


def test_flag_scheduled_jobs_leaves_null_status_alone(spark):
    out = {r["job_seq"]: r["quartz_reseted"] for r in updates.flag_scheduled_jobs(jobs(spark)).collect()}
    assert out == {1: "0", 2: "1", 3: "1", 4: "1", 5: None, 6: "1", 7: "0", 8: "0"}


def test_backfill_fills_by_key_and_fails_on_repeated_keys(spark):
    fund = spark.createDataFrame([(1, None, "NEW"), (2, "X", "NEW")], "agent_seq bigint, ins_cal_method string, last_act_typ string")
    master = spark.createDataFrame([(1, "A")], "agent_seq bigint, ins_cal_method string")
    out = {r["agent_seq"]: r for r in updates.backfill_from_lookup(
        fund, master, "agent_seq", "ins_cal_method", {"last_act_typ": F.lit("MOD")}
    ).collect()}
    assert out[1]["ins_cal_method"] == "A" and out[2]["ins_cal_method"] is None
    assert {r["last_act_typ"] for r in out.values()} == {"MOD"}
    twice = master.unionByName(master)
    try:
        updates.backfill_from_lookup(fund, twice, "agent_seq", "ins_cal_method").collect()
    except Exception as e:
        assert "more than one" in str(e)
    else:
        raise AssertionError("a repeated lookup key must fail")


def test_added_columns_carry_default_and_description(spark):
    df = spark.createDataFrame([(1,)], "id int")
    out = updates.add_columns(df, [updates.ColumnSpec("bop_flag", "string", "N", "BOP flag")])
    assert out.collect()[0]["bop_flag"] == "N"
    assert out.schema["bop_flag"].metadata["comment"] == "BOP flag"


def test_shared_dir_comes_from_the_session(spark):
    assert config.shared_dir(spark) == spark.conf.get(config.OUTPUT_DIR_CONF)
