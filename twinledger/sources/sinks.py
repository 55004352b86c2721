"""Writers for reports and result tables.

* ``write_report_csv``: one report as CSV, padding preserved.
* ``write_scoped_table``: a result table partitioned by scope columns where
  rewriting a scope replaces exactly that scope, also when the new result
  for it is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column that tells result rows from the one marker row each written scope gets.
ROW_KIND = "row_kind"


def write_report_csv(df: DataFrame, path: str, header: bool = False) -> str:
    """Write ``df`` as CSV at ``path`` (replacing it), keeping leading and trailing blanks.

    Spark's CSV writer trims values by default; fixed-width values must keep
    their padding, and empty strings stay empty rather than quoted.
    Row order is ``df``'s order: sort before calling for a sorted report.
    """
    (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )
    return path


def write_day_reports(report: DataFrame, scopes: DataFrame, path: str, order: Sequence[str], header: bool = True) -> None:
    """Replace the reports of the markets and days in ``scopes``; all others stay.

    Reports are CSV folders by bsp_code and run_date.  The report of a day
    without differences holds its header alone, or an empty line without one;
    it also replaces an older report of that day.
    """
    day = ["bsp_code", "run_date"]
    columns = [c for c in report.columns if c not in day]
    empty = scopes.select(*day).distinct().join(report.select(*day).distinct(), day, "left_anti")
    writer = lambda rows: rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*day)
    (
        writer(report.select(*columns, *day).repartitionByRange(*day, *order).sortWithinPartitions(*day, *order))
        .option("header", str(header).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .csv(path)
    )
    writer(empty.select(F.lit(",".join(columns) if header else "").alias("value"), *day).coalesce(1)).text(path)


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by ``write_report_csv`` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_scoped_table(
    df: DataFrame,
    path: str,
    scope_columns: Sequence[str],
    scopes: DataFrame,
) -> None:
    """Replace the scopes listed in ``scopes`` of a partitioned table with ``df``'s rows.

    ``df`` holds the new rows of every scope in ``scopes`` (a DataFrame of the
    scope columns); other scopes of the table keep what they held.  Dynamic
    partition overwrite replaces exactly the partitions a write produces, so
    each listed scope also gets one marker row (``row_kind = 'scope'``): an
    empty new result still replaces the scope's old rows.  Readers use
    ``read_scoped_table``, which drops the markers.
    """
    scope_columns = list(scope_columns)
    payload = [c for c in df.columns if c not in scope_columns]
    rows = df.select(*payload, *scope_columns).withColumn(ROW_KIND, F.lit("row"))
    markers = scopes.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in payload],
        *[F.col(c).cast(df.schema[c].dataType).alias(c) for c in scope_columns],
    ).distinct().withColumn(ROW_KIND, F.lit("scope"))
    (
        rows.unionByName(markers)
        .repartitionByRange(*scope_columns, *payload[:4])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*scope_columns)
        .parquet(path)
    )


def read_scoped_table(spark: SparkSession, path: str) -> DataFrame:
    """Result rows of a table written by ``write_scoped_table``."""
    df = spark.read.parquet(path)
    return df.where(F.col(ROW_KIND) == "row").drop(ROW_KIND)


def read_scope_markers(spark: SparkSession, path: str, scope_columns: Sequence[str]) -> DataFrame:
    """The scopes a table written by ``write_scoped_table`` holds."""
    df = spark.read.parquet(path)
    return df.where(F.col(ROW_KIND) == "scope").select(*scope_columns)
