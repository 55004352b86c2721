"""Record-level operators on output file lines.

Lines come as ``(side, file_path, line_no, line)``.  A file is a HOT file
when its base name contains 'HOT', otherwise a CSI file.  Record types are
characters 1-3 plus 12-13 for HOT and characters 1-3 for CSI.

Per-file results (sentinel positions, first lines, formats) are computed with
partial aggregation, so a huge file costs one row per map task.  They hold
one row per file and are stored before they are joined back, so the planner
knows their size and can choose the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger import config
from twinledger.functions.text import (
    SCOPE_MARK,
    base_name,
    field_slice,
    file_kind,
    is_blank_line,
    record_type_for,
)

UNKNOWN_FIELD = "_line"
CAP = "cap"
DISH = "dish"


def with_record_type(lines: DataFrame) -> DataFrame:
    """Add ``format`` (HOT or CSI, from the file name) and ``record_type``."""
    kind = file_kind(F.col("file_path"))
    return lines.withColumn("format", kind).withColumn(
        "record_type", record_type_for(F.col("format"), F.col("line"))
    )


def layout_types(layout: DataFrame) -> DataFrame:
    """Distinct (format, record_type) of a layout."""
    return layout.select("format", "record_type").distinct()


def classify_records(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Record type, file kind and whether the layout knows the type, for every line (blank ones too)."""
    types = config.materialize(layout_types(layout).withColumn("known", F.lit(True)))
    typed = with_record_type(lines)
    return typed.join(types, ["format", "record_type"], "left").select(
        "side", "file_path", "line_no", "format", "record_type",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def hot_lines(lines: DataFrame) -> DataFrame:
    return lines.where(base_name(F.col("file_path")).contains("HOT"))


def csi_lines(lines: DataFrame) -> DataFrame:
    return lines.where(~base_name(F.col("file_path")).contains("HOT"))


def truncate_at_sentinel(lines: DataFrame, prefix: str = "A") -> DataFrame:
    """Cut each HOT file before its first line starting with ``prefix``.

    That line and all after it are dropped; a file without one is kept whole.
    Lines of CSI files are not returned.
    """
    hot = hot_lines(lines)
    sentinels = hot.where(F.col("line").startswith(prefix)).groupBy("side", "file_path").agg(
        F.min("line_no").alias("_sentinel")
    )
    cut = hot.join(config.materialize(sentinels), ["side", "file_path"], "left")
    return cut.where(
        F.col("_sentinel").isNull() | (F.col("line_no") < F.col("_sentinel"))
    ).select("side", "file_path", "line_no", "line")


def parse_fixed_width(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per layout field of each non-blank line, sliced by its record type's layout.

    Values keep their padding and are filled with spaces where the line is
    short.  A line of a type the layout lacks gives one ``_line`` row holding
    the whole line.
    """
    fields = config.materialize(
        layout.select("format", "record_type", "field", "position", "length")
    )
    typed = with_record_type(lines.where(~is_blank_line(F.col("line"))))
    joined = typed.join(fields, ["format", "record_type"], "left")
    return joined.select(
        "side", "file_path", "line_no", "format", "record_type",
        F.coalesce(F.col("field"), F.lit(UNKNOWN_FIELD)).alias("field"),
        F.when(F.col("field").isNull(), F.col("line"))
        .otherwise(field_slice(F.col("line"), F.col("position"), F.col("length")))
        .alias("value"),
    )


def detect_file_format(lines: DataFrame) -> DataFrame:
    """Dialect of each CSI file from its first line: 'cap' (TFH), 'dish' (CFH) or NULL."""
    first = csi_lines(lines).groupBy("side", "file_path").agg(
        F.min_by("line", "line_no").alias("_first")
    )
    fmt = (
        F.when(F.col("_first").startswith("TFH"), F.lit(CAP))
        .when(F.col("_first").startswith("CFH"), F.lit(DISH))
    )
    return first.select("side", "file_path", fmt.alias("format"))


def derive_csi_file_attrs(formats: DataFrame) -> DataFrame:
    """Card acceptor and airline of each CSI file name, from the name and dialect.

    ``formats`` is ``detect_file_format`` output; a name's format is taken
    from its baseline copy, else from the candidate's.  Rules, first match
    wins: 'cap' is acceptor AMEX; a name starting with 'c' has no acceptor
    and its last three characters are the airline; names of 7, 8 or 13
    characters have their first two as acceptor; a 12-character name has
    characters 5-8 when it ends in 1 or 2, else its first two.
    """
    named = formats.withColumn("file_name", base_name(F.col("file_path")))
    # Names may be preceded by their market and day (see ``manifest.with_scoped_names``).
    per_name = named.groupBy("file_name").agg(
        F.max(F.when(F.col("side") == "baseline", F.col("format"))).alias("_b"),
        F.max(F.when(F.col("side") == "candidate", F.col("format"))).alias("_c"),
        F.max(F.when(F.col("side") == "baseline", F.lit(True))).alias("_has_b"),
    )
    fmt = F.when(F.col("_has_b"), F.col("_b")).otherwise(F.col("_c"))
    name = F.substring_index("file_name", SCOPE_MARK, -1)
    n = F.length(name)
    acceptor = (
        F.when(F.col("format") == CAP, F.lit("AMEX"))
        .when(name.startswith("c"), F.lit(None).cast("string"))
        .when(n.isin(7, 8, 13), F.substring(name, 1, 2))
        .when(
            n == 12,
            F.when(name.endswith("1") | name.endswith("2"), F.substring(name, 5, 4)).otherwise(
                F.substring(name, 1, 2)
            ),
        )
    )
    airline = F.when(
        ~F.coalesce(F.col("format") == CAP, F.lit(False)) & name.startswith("c"), F.substring(name, -3, 3)
    )
    return per_name.withColumn("format", fmt).select(
        "file_name", "format", acceptor.alias("acceptor"), airline.alias("airline")
    )


CLASSIFIED_RECORDS_SQL = """
WITH t AS (
  SELECT side, file_path, line_no,
         CASE WHEN regexp_extract(file_path, '[^/]*$', 0) LIKE '%HOT%' THEN 'HOT' ELSE 'CSI' END AS format,
         line
  FROM file_lines),
r AS (
  SELECT side, file_path, line_no, format,
         CASE WHEN format = 'HOT' THEN substr(line, 1, 3) || substr(line, 12, 2) ELSE substr(line, 1, 3) END
           AS record_type
  FROM t)
SELECT r.side, r.file_path, r.line_no, r.format, r.record_type,
       EXISTS (SELECT 1 FROM record_layout l WHERE l.format = r.format AND l.record_type = r.record_type)
         AS known
FROM r
"""

TRUNCATED_LINES_SQL = """
WITH hot AS (
  SELECT * FROM file_lines WHERE regexp_extract(file_path, '[^/]*$', 0) LIKE '%HOT%'),
s AS (
  SELECT side, file_path, min(line_no) AS sentinel FROM hot WHERE line LIKE 'A%' GROUP BY side, file_path)
SELECT h.side, h.file_path, h.line_no, h.line
FROM hot h LEFT JOIN s USING (side, file_path)
WHERE s.sentinel IS NULL OR h.line_no < s.sentinel
"""

PARSED_FIELDS_SQL = """
WITH t AS (
  SELECT side, file_path, line_no, line,
         CASE WHEN regexp_extract(file_path, '[^/]*$', 0) LIKE '%HOT%' THEN 'HOT' ELSE 'CSI' END AS format
  FROM file_lines WHERE NOT regexp_matches(line, '^[ \\t\\r]*$')),
r AS (
  SELECT *, CASE WHEN format = 'HOT' THEN substr(line, 1, 3) || substr(line, 12, 2)
                 ELSE substr(line, 1, 3) END AS record_type
  FROM t)
SELECT r.side, r.file_path, r.line_no, r.format, r.record_type,
       coalesce(l.field, '_line') AS field,
       CASE WHEN l.field IS NULL THEN r.line
            ELSE rpad(substr(r.line, l.position, l.length), l.length, ' ') END AS value
FROM r LEFT JOIN record_layout l ON l.format = r.format AND l.record_type = r.record_type
"""

FILE_FORMATS_SQL = """
SELECT side, file_path,
       CASE WHEN arg_min(line, line_no) LIKE 'TFH%' THEN 'cap'
            WHEN arg_min(line, line_no) LIKE 'CFH%' THEN 'dish' END AS format
FROM file_lines
WHERE regexp_extract(file_path, '[^/]*$', 0) NOT LIKE '%HOT%'
GROUP BY side, file_path
"""

CSI_FILE_ATTRS_SQL = f"""
WITH f AS ({FILE_FORMATS_SQL}),
n AS (
  SELECT regexp_extract(file_path, '[^/]*$', 0) AS file_name,
         max(CASE WHEN side = 'baseline' THEN format END) AS b,
         max(CASE WHEN side = 'candidate' THEN format END) AS c,
         bool_or(side = 'baseline') AS has_b
  FROM f GROUP BY 1),
g AS (SELECT file_name, CASE WHEN has_b THEN b ELSE c END AS format FROM n)
SELECT file_name, format,
       CASE WHEN format = 'cap' THEN 'AMEX'
            WHEN file_name LIKE 'c%' THEN NULL
            WHEN length(file_name) IN (7, 8, 13) THEN substr(file_name, 1, 2)
            WHEN length(file_name) = 12 THEN
              CASE WHEN right(file_name, 1) IN ('1', '2') THEN substr(file_name, 5, 4)
                   ELSE substr(file_name, 1, 2) END
       END AS acceptor,
       CASE WHEN coalesce(format, '') <> 'cap' AND file_name LIKE 'c%' THEN right(file_name, 3) END AS airline
FROM g
"""
