"""One summary over the HOT and CSI difference reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.plans import csi, hot


def difference_summary(hot_report: DataFrame, csi_report: DataFrame) -> DataFrame:
    """File differences counted by report, record type, field and known-difference tag.

    ``scopes`` counts the markets and days that a difference occurs in.
    Untagged differences come first, the most frequent at the top, so that a
    reader starts with what nobody has explained yet.
    """
    rows = hot_report.select(
        F.lit("HOT").alias("report"), "record_type", "field", F.col("comment").alias("tag"), "bsp_code", "run_date"
    ).unionByName(
        csi_report.select(
            F.lit("CSI").alias("report"), F.substring("record_name", 1, 3).alias("record_type"), "field",
            F.col("error_type").alias("tag"), "bsp_code", "run_date",
        )
    )
    key = ["report", "record_type", "field", "tag"]
    per_scope = rows.groupBy(*key, "bsp_code", "run_date").agg(F.count("*").alias("n"))
    return per_scope.groupBy(*key).agg(
        F.sum("n").alias("differences"), F.count("*").alias("scopes"),
        F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date"),
    ).select(
        *key, F.col("tag").isNotNull().alias("explained"), "differences", "scopes", "first_date", "last_date"
    ).orderBy("explained", F.desc("differences"), *key)


def difference_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both file comparisons of every market and day, summed up."""
    return difference_summary(hot.hot_report_job(spark, tables_dir), csi.csi_report_job(spark, tables_dir))
