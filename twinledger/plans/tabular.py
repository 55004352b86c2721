"""Ready-made jobs over a table folder: billing, balance, status and patches.

Each job takes ``(spark, tables_dir)`` plus an optional ``RunConfig`` and
returns a DataFrame; jobs whose report is a file also write it under the
session's shared folder (see ``config.shared_dir``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger import config
from twinledger.config import DEFAULT_RUN, RunConfig
from twinledger.operators import balance, billing, patterns, status, updates
from twinledger.operators.billing import campaign_scopes
from twinledger.operators.reconcile import order_report
from twinledger.sources.sinks import (
    read_scoped_table,
    write_report_csv,
    write_scoped_table,
)
from twinledger.sources.tables import read_scope_pair, read_table, split_sides
from twinledger.sources.versions import VersionedTable


def _billing_job(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    table, fn, sort_cols = billing.BILLING_REPORTS[report]
    df = config.materialize(fn(read_table(spark, tables_dir, table)), f"billing_{report}")
    path = f"{config.shared_dir(spark)}/billing/all/{report}"
    write_report_csv(order_report(df, sort_cols), path)
    return df


def billing_settle_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement totals per airline group that differ, over every market and period."""
    return _billing_job(spark, tables_dir, "settle_summary")


def billing_settle_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed totals per airline and agent that differ, over every market and period."""
    return _billing_job(spark, tables_dir, "settle_detail")


def billing_remit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed and remitted totals per agent group that differ, over every market and period."""
    return _billing_job(spark, tables_dir, "remit_summary")


def billing_air_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue and cancellation counts per airline group that differ."""
    return _billing_job(spark, tables_dir, "air_statis")


def billing_agent_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant money measures per agent that differ."""
    return _billing_job(spark, tables_dir, "agent_summary")


def billing_airline_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant money measures per airline that differ."""
    return _billing_job(spark, tables_dir, "airline_summary")


def read_scope_pair_job(
    spark: SparkSession, tables_dir: str, bsp_code: str = config.DEFAULT_MARKET,
    bill_period: str = config.DEFAULT_PERIOD,
) -> DataFrame:
    """Both sides' air statistics rows of one market and billing period."""
    return read_scope_pair(read_table(spark, tables_dir, "air_statis"), bsp_code, bill_period)


def resolve_billing_period_job(
    spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """The billing period of every market and day of the campaign."""
    return billing.resolve_billing_period(
        campaign_scopes(spark, run), read_table(spark, tables_dir, "bill_periods")
    )


def billing_compare_day(
    spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN, out_dir: str | None = None
) -> DataFrame:
    """Run the six billing reports for one market and day and write them as CSV files.

    Fails when no period covers the day.  Files go to
    ``<out_dir>/<market>_<yyyymmdd>_<report>`` and a rerun replaces them.
    Returns one row per report with its number of rows.
    """
    scope = billing.run_days(spark, [run.market], run.day, run.day)
    period_row = billing.resolve_billing_period(
        scope, read_table(spark, tables_dir, "bill_periods")
    ).first()
    if period_row is None or period_row["bill_period"] is None:
        raise ValueError(f"no billing period covers {run.market} on {run.day.isoformat()}")
    period = period_row["bill_period"]
    out_dir = out_dir or f"{config.shared_dir(spark)}/billing/days"
    stamp = run.day.strftime("%Y%m%d")
    counts = []
    for report, (table, fn, sort_cols) in billing.BILLING_REPORTS.items():
        src = read_table(spark, tables_dir, table).where(
            (F.col("bsp_code") == run.market) & (F.col("bill_period") == period)
        )
        rows = config.materialize(fn(src), f"billing_{report}")
        write_report_csv(order_report(rows, sort_cols), f"{out_dir}/{run.market}_{stamp}_{report}")
        counts.append(
            rows.agg(F.count(F.lit(1)).alias("diff_rows")).select(
                F.lit(report).alias("report"),
                F.lit(run.market).alias("bsp_code"),
                F.lit(period).alias("bill_period"),
                F.col("diff_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def balance_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticket balance differences of every market and run day."""
    return balance.balance_report(
        read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "input_files")
    )


def match_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline and candidate tickets of completed sales loads, paired on the ticket keys."""
    return balance.match_tickets(
        read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "input_files")
    )


def missing_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets of completed sales loads that only one run has."""
    return balance.missing_tickets(
        read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "input_files")
    )


def change_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing tickets grouped by the balance columns that changed together."""
    return patterns.change_patterns(
        read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "input_files")
    )


def _campaign_balance(spark: SparkSession, tables_dir: str, run: RunConfig) -> DataFrame:
    df = balance.balance_report(
        read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "input_files")
    )
    return df.where(
        F.col("bsp_code").isin(*run.markets) & F.col("run_date").between(F.lit(run.first_day), F.lit(run.last_day))
    )


def store_balance_results(
    spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN, path: str | None = None
) -> DataFrame:
    """Store the balance report of every market and day, then rerun one scope as a restart.

    The result table is partitioned by bsp_code and run_date; writing a scope
    replaces exactly that scope, also when its new result is empty.  Returns
    the stored rows per scope after both runs (0 included).
    """
    path = path or config.run_folder(spark, "balance_results")
    scopes = campaign_scopes(spark, run)
    write_scoped_table(_campaign_balance(spark, tables_dir, run), path, ["bsp_code", "run_date"], scopes)
    again = balance.balance_report(
        read_table(spark, tables_dir, "tickets"), read_table(spark, tables_dir, "input_files"),
        bsp_code=run.market, run_date=run.day,
    )
    one = billing.run_days(spark, [run.market], run.day, run.day)
    write_scoped_table(again, path, ["bsp_code", "run_date"], one)
    stored = read_scoped_table(spark, path).groupBy("bsp_code", "run_date").agg(
        F.count(F.lit(1)).alias("stored_rows")
    )
    return scopes.join(stored, ["bsp_code", "run_date"], "left").select(
        "bsp_code", "run_date", F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows")
    )


def period_differences(spark: SparkSession, tables_dir: str, report: str, periods: DataFrame) -> DataFrame:
    """A billing report's rows for the markets and periods in ``periods``, stored.

    Other periods are left out before anything is summed.  ``periods`` has at
    most one row for each market and day of a campaign, so it is broadcast.
    """
    table, fn, _ = billing.BILLING_REPORTS[report]
    wanted = F.broadcast(periods.select("bsp_code", "bill_period").distinct())
    source = read_table(spark, tables_dir, table).join(wanted, ["bsp_code", "bill_period"], "left_semi")
    return config.materialize(fn(source), f"billing_{report}")


def reconcile_scopes(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Difference counts per market, day and report for the whole campaign.

    Billing reports run once over all resolved periods; their row counts
    per (market, period) are joined to each day's resolved period, so the
    campaign is one plan per report rather than one job per scope.  The
    balance report is counted per market and run day.  Days without a period
    have no billing rows.
    """
    scopes = campaign_scopes(spark, run)
    periods = billing.resolve_billing_period(scopes, read_table(spark, tables_dir, "bill_periods"))
    with_period = config.materialize(
        periods.where(F.col("bill_period").isNotNull()).select("bsp_code", "run_date", "bill_period"), "run_periods"
    )
    parts = []
    for report in billing.BILLING_REPORTS:
        counts = period_differences(spark, tables_dir, report, with_period).groupBy("bsp_code", "bill_period").agg(F.count(F.lit(1)).alias("diff_rows"))
        parts.append(
            with_period.join(counts, ["bsp_code", "bill_period"], "left").select(
                "bsp_code", "run_date", "bill_period", F.lit(report).alias("report"),
                F.coalesce(F.col("diff_rows"), F.lit(0)).cast("bigint").alias("diff_rows"),
            )
        )
    bal = _campaign_balance(spark, tables_dir, run).groupBy("bsp_code", "run_date").agg(
        F.count(F.lit(1)).alias("diff_rows")
    )
    parts.append(
        scopes.join(bal, ["bsp_code", "run_date"], "left").select(
            "bsp_code", "run_date", F.lit(None).cast("string").alias("bill_period"),
            F.lit("balance").alias("report"),
            F.coalesce(F.col("diff_rows"), F.lit(0)).cast("bigint").alias("diff_rows"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def _campaign_sql() -> str:
    from twinledger.operators.billing import RESOLVED_PERIODS_SQL, _REPORT_NAMES_SQL, _report_counts_sql

    return f"""
WITH periods AS ({RESOLVED_PERIODS_SQL}),
counts AS ({_report_counts_sql()}),
bal AS (SELECT bsp_code, run_date, count(*) AS n FROM ({balance.BALANCE_DIFFERENCES_SQL}) b
        GROUP BY bsp_code, run_date)
SELECT p.bsp_code, p.run_date, p.bill_period, names.report, CAST(coalesce(counts.n, 0) AS BIGINT) AS diff_rows
FROM periods p CROSS JOIN {_REPORT_NAMES_SQL}
LEFT JOIN counts ON counts.report = names.report AND counts.bsp_code = p.bsp_code
 AND counts.bill_period = p.bill_period
WHERE p.bill_period IS NOT NULL
UNION ALL
SELECT p.bsp_code, p.run_date, CAST(NULL AS VARCHAR), 'balance', CAST(coalesce(bal.n, 0) AS BIGINT)
FROM periods p LEFT JOIN bal ON bal.bsp_code = p.bsp_code AND bal.run_date = p.run_date
"""


CAMPAIGN_COUNTS_SQL = _campaign_sql()


def input_file_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate input load counts per market and day."""
    return status.input_file_status(read_table(spark, tables_dir, "input_files"))


def job_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular job counts per market and day."""
    return status.job_status(read_table(spark, tables_dir, "jobs"))


def netfare_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net-fare job counts per market and day."""
    return status.netfare_status(read_table(spark, tables_dir, "jobs"))


def completion_gate_job(spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Whether loads, regular jobs and net-fare jobs of the campaign's markets are final, per day."""
    inputs = read_table(spark, tables_dir, "input_files")
    jobs = read_table(spark, tables_dir, "jobs")
    return status.completion_gate(
        status.day_range(spark, run.first_day, run.last_day),
        status.input_file_status(inputs, run.markets),
        status.job_status(jobs, run.markets),
        status.netfare_status(jobs, run.markets),
    )


def _job_table(spark: SparkSession, tables_dir: str, path: str | None) -> VersionedTable:
    """The replay's own job table at ``path`` (default: a new one), first filled from the given jobs."""
    table = VersionedTable(spark, path or config.run_folder(spark, "jobs"))
    if table.version() == 0:
        table.commit(read_table(spark, tables_dir, "jobs"))
    return table


def reschedule_jobs_job(
    spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN, path: str | None = None
) -> DataFrame:
    """The job table with the day's scheduled regular jobs moved to midnight and flagged.

    Updates with the same ``path`` build on each other.
    """
    return _job_table(spark, tables_dir, path).update(lambda jobs: updates.reschedule_jobs(jobs, run.markets, run.day))


def reschedule_netfare_jobs_job(
    spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN, path: str | None = None
) -> DataFrame:
    """The job table with the day's scheduled net-fare jobs moved to midnight and flagged (see ``reschedule_jobs_job``)."""
    return _job_table(spark, tables_dir, path).update(lambda jobs: updates.reschedule_netfare_jobs(jobs, run.markets, run.day))


def backfill_agent_methods(spark: SparkSession, tables_dir: str, user: str = "PATCH", at: dt.datetime | None = None) -> DataFrame:
    """Trust funds with the calculation method of their agent, stamped as changed by ``user`` at ``at`` (default: now)."""
    stamp = F.lit(at).cast("timestamp_ntz") if at else F.localtimestamp()
    # Agents that are listed twice with the same method are one agent.
    agents = read_table(spark, tables_dir, "agents").select("agent_seq", "ins_cal_method").distinct()
    return updates.backfill_from_lookup(
        read_table(spark, tables_dir, "trust_fund_agents"), agents, "agent_seq", "ins_cal_method",
        {"last_act_typ": F.lit("MOD"), "last_act_user": F.lit(user), "last_act_date": stamp},
    )


def flag_scheduled_jobs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job table with every still scheduled job flagged as reset."""
    return updates.flag_scheduled_jobs(read_table(spark, tables_dir, "jobs"))


# Columns the newer schema of the settlement summary has and the baseline lacks.
SETTLE_SUMMARY_NEW_COLUMNS = (
    updates.ColumnSpec("bop_flag", "string", "N", "BOP flag: 'Y' or 'N'."),
    updates.ColumnSpec("fsqn_curr_code", "string", None, "Currency code"),
)


def add_default_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline settlement summary rows with the newer schema's added columns and defaults."""
    baseline, _ = split_sides(read_table(spark, tables_dir, "settle_summary"))
    return updates.add_columns(baseline, SETTLE_SUMMARY_NEW_COLUMNS)
