"""The summary of file differences, on small made-up reports."""

from __future__ import annotations

import datetime as dt

from twinledger.plans.summary import difference_summary

FIRST, SECOND = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def test_unexplained_differences_come_first(spark):
    hot = spark.createDataFrame(
        [("QX", FIRST, "BKS24", "TDNR", None), ("QX", FIRST, "BKS24", "TDNR", None), ("ZV", SECOND, "BKS24", "TDNR", None), ("QX", FIRST, None, None, "CANX")],
        "bsp_code string, run_date date, record_type string, field string, comment string",
    )
    csi = spark.createDataFrame(
        [("QX", SECOND, "CBT and more", None, None), *[("QX", SECOND, None, None, "D_CSI_pymt")] * 5],
        "bsp_code string, run_date date, record_name string, field string, error_type string",
    )
    assert [tuple(r) for r in difference_summary(hot, csi).collect()] == [
        ("HOT", "BKS24", "TDNR", None, False, 3, 2, FIRST, SECOND),
        ("CSI", "CBT", None, None, False, 1, 1, SECOND, SECOND),
        ("CSI", None, None, "D_CSI_pymt", True, 5, 1, SECOND, SECOND),
        ("HOT", None, None, "CANX", True, 1, 1, FIRST, FIRST),
    ]
