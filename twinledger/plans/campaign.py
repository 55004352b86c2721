"""The whole regression run: every comparison of every market and day, with all reports written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger import config
from twinledger.config import DEFAULT_RUN, RunConfig
from twinledger.operators import balance, billing
from twinledger.plans import csi, hot, tabular
from twinledger.sources.sinks import write_day_reports
from twinledger.sources.tables import read_table

DAY = ["bsp_code", "run_date"]


def _counted(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*DAY).agg(F.count(F.lit(1)).alias(name))


def regression_run(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """Run all comparisons of a campaign, write their reports and count the differences per market and day.

    Nine reports go under ``out_dir``, each partitioned by market and day: six
    ``billing/<report>`` and ``balance`` without header, ``csi`` and ``hot``
    with one.  Each comparison runs once for all markets and days.  A billing
    report compares a period once and is written for each day of the period.
    A rerun with a smaller ``run`` replaces the reports of its own markets and
    days only, also when they are now empty.

    Returns bsp_code, run_date, finished (whether the day's loads and jobs
    were done), bill_period, billing_diffs, balance_diffs, csi_diffs and
    hot_diffs.  A day that no billing period covers has NULL for the two
    billing columns, and all other reports.
    """
    out_dir = out_dir or f"{config.shared_dir(spark)}/regression"
    scopes = config.materialize(billing.campaign_scopes(spark, run), "run_days")
    periods = config.materialize(
        billing.resolve_billing_period(scopes, read_table(spark, tables_dir, "bill_periods")).select(*DAY, "bill_period"), "run_periods"
    )
    covered = periods.where(F.col("bill_period").isNotNull())
    found = covered.select(*DAY, F.lit(0).cast("long").alias("n"))
    for report, (_, _, order) in billing.BILLING_REPORTS.items():
        rows = tabular.period_differences(spark, tables_dir, report, covered)
        daily = F.broadcast(covered).join(rows, ["bsp_code", "bill_period"])
        write_day_reports(daily.select(*DAY, *[c for c in rows.columns if c != "bsp_code"]), scopes, f"{out_dir}/billing/{report}", order, header=False)
        per_period = rows.groupBy("bsp_code", "bill_period").agg(F.count(F.lit(1)).alias("n"))
        found = found.unionByName(covered.join(per_period, ["bsp_code", "bill_period"]).select(*DAY, "n"))
    billing_diffs = found.groupBy(*DAY).agg(F.sum("n").alias("billing_diffs"))

    tickets = balance.balance_report(read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "input_files"))
    tickets = config.materialize(tickets.join(F.broadcast(scopes), DAY, "left_semi"), "balance_differences")
    write_day_reports(tickets, scopes, f"{out_dir}/balance", [c for c in tickets.columns if c not in DAY][:6], header=False)

    csi_rows = csi.csi_report_job(spark, tables_dir, run, f"{out_dir}/csi")
    hot_rows = hot.hot_report_job(spark, tables_dir, run, f"{out_dir}/hot")
    gate = tabular.completion_gate_job(spark, tables_dir, run).select("run_date", F.col("all_done").alias("finished"))
    out = scopes.join(gate, "run_date", "left").join(periods, DAY, "left").join(billing_diffs, DAY, "left")
    counts = {"balance_diffs": tickets, "csi_diffs": csi_rows, "hot_diffs": hot_rows}
    for name, rows in counts.items():
        out = out.join(_counted(rows, name), DAY, "left")
    return out.select(*DAY, "finished", "bill_period", "billing_diffs", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("balance_diffs", "csi_diffs", "hot_diffs")])
