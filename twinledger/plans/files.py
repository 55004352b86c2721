"""Ready-made jobs over output file lines: reading, typing, slicing, selecting files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.config import DEFAULT_RUN, RunConfig
from twinledger.operators import records
from twinledger.sources import layout as layouts
from twinledger.sources import manifest
from twinledger.sources.lines import read_record_lines
from twinledger.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_lines")


def _layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_layout")


def read_record_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank output line of both sides, numbered per file."""
    return read_record_lines(_lines(spark, tables_dir))


def classify_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record type, file kind and layout coverage of every line."""
    return records.classify_records(_lines(spark, tables_dir), _layout(spark, tables_dir))


def truncate_at_sentinel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HOT lines before each file's first 'A' line."""
    return records.truncate_at_sentinel(_lines(spark, tables_dir))


def parse_fixed_width_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank line sliced into its layout fields."""
    return records.parse_fixed_width(_lines(spark, tables_dir), _layout(spark, tables_dir))


def detect_file_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dialect of every CSI file."""
    return records.detect_file_format(_lines(spark, tables_dir))


def derive_csi_file_attrs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card acceptor and airline of every CSI file name."""
    return records.derive_csi_file_attrs(records.detect_file_format(_lines(spark, tables_dir)))


def select_hot_outputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HOT outputs the comparison takes, per market and day."""
    return manifest.select_hot_outputs(read_table(spark, tables_dir, "report_log"))


def select_csi_outputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSI outputs of acceptors with a CSI format in effect on their day, per market and day."""
    log = read_table(spark, tables_dir, "report_log")
    return manifest.select_acceptor_outputs(log, read_table(spark, tables_dir, "acceptor_formats"))


def pair_baseline_paths_job(
    spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Selected HOT outputs with their baseline paths and which files exist."""
    outputs = manifest.select_hot_outputs(read_table(spark, tables_dir, "report_log"))
    return manifest.pair_baseline_paths(outputs, _lines(spark, tables_dir), run)


def diff_file_presence_job(
    spark: SparkSession, tables_dir: str, run: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Output files found on one side only."""
    return manifest.diff_file_presence(_lines(spark, tables_dir), run)


def validate_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, overlaps, overruns and repeated names in the record layout."""
    return layouts.validate_layout(spark, _layout(spark, tables_dir))
