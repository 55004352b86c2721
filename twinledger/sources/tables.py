"""Table readers.

Tables are Parquet datasets named ``<dir>/<name>.parquet``.  Tables that hold
both runs carry a ``side`` column whose values are ``baseline`` and
``candidate``.  Readers stay lazy: scope filters written here are pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASELINE = "baseline"
CANDIDATE = "candidate"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def side_of(df: DataFrame, side: str) -> DataFrame:
    """Rows of one run, ``side`` column dropped."""
    return df.where(F.col("side") == side).drop("side")


def split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(baseline rows, candidate rows) of a two-sided table."""
    return side_of(df, BASELINE), side_of(df, CANDIDATE)


def scope_filter(bsp_code: str | None = None, bill_period: str | None = None) -> Column:
    """Exact-match filter on market and billing period (either may be omitted)."""
    cond = F.lit(True)
    if bsp_code is not None:
        cond = cond & (F.col("bsp_code") == F.lit(bsp_code))
    if bill_period is not None:
        cond = cond & (F.col("bill_period") == F.lit(bill_period))
    return cond


def read_table_pair(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    bsp_code: str | None = None,
    bill_period: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read one table from both runs, restricted to a market and period."""
    df = read_table(spark, tables_dir, name).where(scope_filter(bsp_code, bill_period))
    return split_sides(df)


def read_scope_pair(df: DataFrame, bsp_code: str, bill_period: str) -> DataFrame:
    """Every row of either side in one market and period, columns unchanged.

    Codes compare exactly (no trimming or case folding) and repeated rows are
    kept as often as they occur.
    """
    return df.where(scope_filter(bsp_code, bill_period))
