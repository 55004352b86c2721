"""Ticket differences grouped by the columns that changed together.

One cause, such as a new commission rule, often changes thousands of tickets
in the same columns.  ``change_patterns`` shows each such set of columns as
one row, so that a reader looks at causes instead of tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.operators.balance import TRIGGER_AMOUNTS, paired_tickets

NO_METHOD = "0"


def _changed(column: str) -> Column:
    """Whether a column of a pair differs: amounts with NULL as 0, texts with empty as NULL."""
    baseline, candidate = F.col(f"b_{column}"), F.col(f"c_{column}")
    if column in TRIGGER_AMOUNTS:
        return F.coalesce(baseline, F.lit(0)) != F.coalesce(candidate, F.lit(0))
    baseline, candidate = F.nullif(baseline, F.lit("")), F.nullif(candidate, F.lit(""))
    if column == "nr_method":
        return F.coalesce(baseline, F.lit(NO_METHOD)) != F.coalesce(candidate, F.lit(NO_METHOD))
    return baseline != candidate


COMPARED = sorted([*TRIGGER_AMOUNTS, "nr_method", "reject_flag"])


def change_patterns(tickets: DataFrame, input_files: DataFrame) -> DataFrame:
    """One row per set of columns that differ together, the most frequent first.

    ``pattern`` names the columns; a reject flag differs only where both runs
    set one.  ``tickets`` counts the pairs, ``agents`` the agents of their
    candidate tickets; ``balance_delta`` is what the change adds to the
    balances, and ``example_ticket_seq`` a candidate ticket to look at.

    Pairs are counted per agent first, so a pattern or an agent that holds most
    of them costs one row per task in the shuffle.
    """
    pairs = paired_tickets(tickets, input_files, [*COMPARED, "agent_code"])
    delta = F.coalesce("c_bal_pay", F.lit(0)) - F.coalesce("b_bal_pay", F.lit(0))
    per_agent = (
        pairs.withColumn("pattern", F.concat_ws(",", *[F.when(_changed(c), c) for c in COMPARED]))
        .where("pattern != ''")
        .groupBy("pattern", "c_bsp_code", "c_agent_code")
        .agg(
            F.count("*").alias("tickets"),
            F.min("c_start_datetime").alias("first"),
            F.max("c_start_datetime").alias("last"),
            F.sum(delta).alias("delta"),
            F.min("c_ticket_seq").alias("example"),
        )
    )
    return per_agent.groupBy("pattern").agg(
        F.sum("tickets").alias("tickets"),
        F.count("*").alias("agents"),
        F.to_date(F.min("first")).alias("first_date"),
        F.to_date(F.max("last")).alias("last_date"),
        F.sum("delta").cast("decimal(28,2)").alias("balance_delta"),
        F.min("example").alias("example_ticket_seq"),
    ).orderBy(F.desc("tickets"), "pattern")


CHANGE_PATTERNS_SQL = """
WITH t AS (
  SELECT t.* REPLACE (nullif(t.nr_method, '') AS nr_method, nullif(t.reject_flag, '') AS reject_flag),
         l.orig_filename, l.bill_period, CAST(l.start_datetime AS DATE) AS run_date
  FROM tickets t JOIN input_files l ON t.inputfile_log_seq = l.inputfile_log_seq AND t.side = l.side
  WHERE l.file_status = 'COMPLETE' AND l.file_type = 'RET'),
pairs AS (
  SELECT c.bsp_code, c.agent_code, c.run_date, c.ticket_seq, coalesce(c.bal_pay, 0) - coalesce(b.bal_pay, 0) AS delta,
         concat_ws(',',
           CASE WHEN coalesce(b.agt_markup, 0) <> coalesce(c.agt_markup, 0) THEN 'agt_markup' END,
           CASE WHEN coalesce(b.air_cc_pymt, 0) <> coalesce(c.air_cc_pymt, 0) THEN 'air_cc_pymt' END,
           CASE WHEN coalesce(b.bal_pay, 0) <> coalesce(c.bal_pay, 0) THEN 'bal_pay' END,
           CASE WHEN coalesce(b.cmfa, 0) <> coalesce(c.cmfa, 0) THEN 'cmfa' END,
           CASE WHEN coalesce(b.eff_cms_a, 0) <> coalesce(c.eff_cms_a, 0) THEN 'eff_cms_a' END,
           CASE WHEN coalesce(b.eff_cms_r, 0) <> coalesce(c.eff_cms_r, 0) THEN 'eff_cms_r' END,
           CASE WHEN coalesce(b.net_fare, 0) <> coalesce(c.net_fare, 0) THEN 'net_fare' END,
           CASE WHEN coalesce(b.nr_method, '0') <> coalesce(c.nr_method, '0') THEN 'nr_method' END,
           CASE WHEN b.reject_flag <> c.reject_flag THEN 'reject_flag' END,
           CASE WHEN coalesce(b.std_cms_a, 0) <> coalesce(c.std_cms_a, 0) THEN 'std_cms_a' END,
           CASE WHEN coalesce(b.std_cms_r, 0) <> coalesce(c.std_cms_r, 0) THEN 'std_cms_r' END,
           CASE WHEN coalesce(b.sup_cms_a, 0) <> coalesce(c.sup_cms_a, 0) THEN 'sup_cms_a' END,
           CASE WHEN coalesce(b.sup_cms_r, 0) <> coalesce(c.sup_cms_r, 0) THEN 'sup_cms_r' END,
           CASE WHEN coalesce(b.tax_ca, 0) <> coalesce(c.tax_ca, 0) THEN 'tax_ca' END,
           CASE WHEN coalesce(b.tax_credit, 0) <> coalesce(c.tax_credit, 0) THEN 'tax_credit' END,
           CASE WHEN coalesce(b.ticket_ca, 0) <> coalesce(c.ticket_ca, 0) THEN 'ticket_ca' END,
           CASE WHEN coalesce(b.ticket_credit, 0) <> coalesce(c.ticket_credit, 0) THEN 'ticket_credit' END) AS pattern
  FROM t b JOIN t c
    ON b.bsp_code = c.bsp_code AND b.orig_filename = c.orig_filename AND b.bill_period = c.bill_period
   AND b.trnn = c.trnn AND b.doc_num = c.doc_num AND b.trnc = c.trnc AND b.sequence = c.sequence
  WHERE b.side = 'baseline' AND c.side = 'candidate')
SELECT pattern, count(*) AS tickets, count(DISTINCT {'b': bsp_code, 'a': agent_code}) AS agents,
       min(run_date) AS first_date, max(run_date) AS last_date, CAST(sum(delta) AS DECIMAL(28, 2)) AS balance_delta,
       min(ticket_seq) AS example_ticket_seq
FROM pairs WHERE pattern <> '' GROUP BY pattern
"""
