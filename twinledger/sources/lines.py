"""Record lines of output files.

Two entry points produce the same ``(side, file_path, line_no, line)`` shape:

* ``read_text_lines`` reads real text files (a directory tree per side);
* a ``file_lines`` table already holds them.

``read_record_lines`` then drops blank lines and numbers the rest 1, 2, ...
per file.  Numbering is a segmented scan (``operators.scan``), so one huge
file is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.functions.text import base_name, is_blank_line
from twinledger.operators.scan import segmented_scan


def read_text_lines(spark: SparkSession, root: str, side: str) -> DataFrame:
    """Every line of every file under ``root`` as ``(side, file_path, line_no, line)``.

    Text files carry no row index, so line order is rebuilt from the split a
    line was read from (its byte offset in the file) and the read order
    within that split; each split is one chunk of the numbering scan, which
    keeps the order exact when a file spans many splits.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_read_id"),
            F.col("value").alias("line"),
        )
    )
    numbered = segmented_scan(
        raw, ["file_path"], "_read_id", row_number="line_no", chunk_column="_block"
    )
    return numbered.select(
        F.lit(side).alias("side"),
        F.regexp_replace("file_path", "^file:", "").alias("file_path"),
        "line_no",
        "line",
    )


def non_blank(file_lines: DataFrame) -> DataFrame:
    """Lines that hold something besides spaces, tabs and carriage returns."""
    return file_lines.where(~is_blank_line(F.col("line")))


def read_record_lines(file_lines: DataFrame, chunk: int | None = None) -> DataFrame:
    """Non-blank lines numbered 1, 2, ... per side and file in line order, with the file's base name."""
    numbered = segmented_scan(
        non_blank(file_lines), ["side", "file_path"], "line_no", row_number="_position", chunk=chunk
    )
    return numbered.select(
        "side",
        "file_path",
        base_name(F.col("file_path")).alias("file_name"),
        F.col("_position").alias("line_no"),
        "line",
    )


RECORD_LINES_SQL = """
SELECT side, file_path, regexp_extract(file_path, '[^/]*$', 0) AS file_name,
       row_number() OVER (PARTITION BY side, file_path ORDER BY line_no) AS line_no, line
FROM file_lines
WHERE NOT regexp_matches(line, '^[ \\t\\r]*$')
"""
