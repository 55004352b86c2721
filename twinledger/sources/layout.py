"""Record layouts: which fields a record type has, where, and the rules on them.

A layout is a small DataFrame with one row per field:

    format, record_type, field, position, length, compare,
    old_value, new_value, comment, comment_desc,
    is_agent, is_airline, is_doc_num, is_date,
    check_canx, canx_field, in_group, starts_group,
    record_comment, record_comment_desc

``position`` is 1-based.  ``compare`` false marks fields that are never
compared (record type, sequence numbers).  Field rules: ``comment`` tags a
difference, guarded by ``old_value``/``new_value`` (NULL = no guard, blank =
a real value).  Record rules: ``check_canx``/``canx_field`` name the
cancellation field, ``record_comment`` tags one-sided records, and
``starts_group``/``in_group`` cut CSI payment groups.

``parse_layouts`` reads XML layout files (file > formats > format > contents >
content > elements > element) from a table of texts, ``load_layout`` from a path.  ``validate_layout`` checks a layout for gaps, overlaps, fields past
the record width and repeated names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinledger.config import RECORD_WIDTH
from twinledger.sources.tables import read_table


def collect_layout(layout: DataFrame, columns) -> list:
    """The layout's rows (selected columns).

    A layout describes the fields of two fixed-width record formats; its size
    does not depend on the data that is compared.
    """
    return layout.select(*columns).collect()


LAYOUT_COLUMNS = (
    "format", "record_type", "field", "position", "length", "compare", "old_value", "new_value",
    "comment", "comment_desc", "is_agent", "is_airline", "is_doc_num", "is_date", "check_canx",
    "canx_field", "in_group", "starts_group", "record_comment", "record_comment_desc",
)


_ELEMENT = ("name", "position", "length", "output", "oldvalue", "newvalue", "comment", "commentdesc", "agent", "airline", "docnum", "csidate")
_CONTENT = ("name", "checkcanx", "elementname", "group", "groupend", "comment", "commentdesc")


def _struct(attributes, *children: str) -> str:
    return f"struct<{', '.join([f'_{a}: string' for a in attributes] + list(children))}>"


_CONTENTS = f"content: array<{_struct(_CONTENT, f'elements: struct<element: array<{_struct(_ELEMENT)}>>')}>"
_FILE = f"_type string, formats struct<format: array<struct<_name: string, contents: struct<{_CONTENTS}>>>>, {_CONTENTS.replace(':', '', 1)}, unreadable string"

UNREADABLE = "unreadable file"
NO_PLACE = "field without position or length"


def _flag(c) -> F.Column:
    """XML booleans: 'true' and '1' are true, all else and no value false."""
    return F.coalesce(F.lower(F.trim(c)).isin("true", "1"), F.lit(False))


def parse_layouts(files: DataFrame) -> DataFrame:
    """One row per field of each layout file: layout_name, dialect, the layout table's columns, and problem.

    ``files`` has layout_name and content, the whole XML text.  Each
    ``content`` element is a record type and each ``element`` a field.
    Attribute values keep their blanks (a blank guard is a real value), a
    field is compared unless ``output="N"``, and the content's ``comment`` and
    ``commentdesc`` become the record rule.

    ``problem`` is NULL for a usable field.  A file that cannot be read, such
    as one cut off in the middle, gives one row that says so and no fields; a
    field without a position or length is kept and marked.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable", "attributePrefix": "_", "ignoreSurroundingSpaces": "false"}
    # Some files hold the record types alone, without the file and format around them.
    parsed = files.select("layout_name", F.from_xml("content", _FILE, options).alias("x"))
    whole = F.transform("x.formats.format", lambda f: F.struct(f["_name"].alias("dialect"), f["contents"]["content"].alias("content")))
    bare = F.array(F.struct(F.lit(None).cast("string").alias("dialect"), F.col("x.content").alias("content")))
    unreadable = F.col("x").isNull() | F.col("x.unreadable").isNotNull()
    records = (
        parsed.select("layout_name", F.upper("x._type").alias("format"), unreadable.alias("unreadable"), F.explode_outer(F.when(~unreadable, F.coalesce(whole, bare))).alias("f"))
        .select("layout_name", "format", "unreadable", "f.dialect", F.explode_outer("f.content").alias("c"))
        .select("layout_name", "format", "unreadable", "dialect", "c", F.explode_outer("c.elements.element").alias("e"))
        .where("unreadable OR e IS NOT NULL")
    )
    position, length = F.expr("try_cast(e._position AS int)"), F.expr("try_cast(e._length AS int)")
    known = lambda c: F.when(~F.col("unreadable"), c)
    return records.select(
        "layout_name",
        "dialect",
        "format",
        F.col("c._name").alias("record_type"),
        F.col("e._name").alias("field"),
        position.alias("position"),
        length.alias("length"),
        known(F.coalesce(F.col("e._output") != "N", F.lit(True))).alias("compare"),
        F.col("e._oldvalue").alias("old_value"),
        F.col("e._newvalue").alias("new_value"),
        F.col("e._comment").alias("comment"),
        F.col("e._commentdesc").alias("comment_desc"),
        known(_flag(F.col("e._agent"))).alias("is_agent"),
        known(_flag(F.col("e._airline"))).alias("is_airline"),
        known(_flag(F.col("e._docnum"))).alias("is_doc_num"),
        known(_flag(F.col("e._csidate"))).alias("is_date"),
        known(_flag(F.col("c._checkcanx"))).alias("check_canx"),
        F.col("c._elementname").alias("canx_field"),
        known(_flag(F.col("c._group"))).alias("in_group"),
        known(_flag(F.col("c._groupend"))).alias("starts_group"),
        F.col("c._comment").alias("record_comment"),
        F.col("c._commentdesc").alias("record_comment_desc"),
        F.when(F.col("unreadable"), UNREADABLE).when(position.isNull() | length.isNull(), NO_PLACE).alias("problem"),
    )


def load_layout(spark: SparkSession, path: str, format_name: str) -> DataFrame:
    """The usable fields of the layout file, or folder of files, at ``path`` as a layout of ``format_name`` (HOT or CSI)."""
    texts = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("layout_name"), F.col("value").alias("content"))
    fields = parse_layouts(texts).where("problem IS NULL")
    return fields.withColumn("format", F.lit(format_name)).select(*LAYOUT_COLUMNS)


def load_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of all given layout files, with what is wrong with some of them."""
    return parse_layouts(read_table(spark, tables_dir, "layout_files"))


def record_rules(layout: DataFrame) -> DataFrame:
    """One row per (format, record_type) with its record-level rules.

    A record rule holds for the type when any of the type's field rows states it.
    """
    return layout.groupBy("format", "record_type").agg(
        F.max("check_canx").alias("check_canx"),
        F.max("canx_field").alias("canx_field"),
        F.max("in_group").alias("in_group"),
        F.max("starts_group").alias("starts_group"),
        F.max("record_comment").alias("record_comment"),
        F.max("record_comment_desc").alias("record_comment_desc"),
    )


def canx_fields(layout: DataFrame) -> DataFrame:
    """Cancellation-checked record types with the slice of their cancellation field and tag.

    Columns: format, record_type, canx_position, canx_length, canx_tag.  The
    tag is the record comment followed by a space and its description.
    """
    rules = record_rules(layout).where(F.col("check_canx")).select(
        "format", "record_type", F.col("canx_field").alias("field"),
        F.concat_ws(" ", F.col("record_comment"), F.col("record_comment_desc")).alias("canx_tag"),
    )
    fields = layout.select("format", "record_type", "field", "position", "length")
    return fields.join(rules, ["format", "record_type", "field"], "inner").select(
        "format", "record_type",
        F.col("position").alias("canx_position"), F.col("length").alias("canx_length"), "canx_tag",
    ).dropDuplicates(["format", "record_type"])


def validate_layout(spark: SparkSession, layout: DataFrame) -> DataFrame:
    """Findings per format and record type: gap, overlap, beyond_width, duplicate_name.

    Record width is 136 for HOT and 168 for CSI.  'gap' rows are maximal runs
    of uncovered positions (field NULL); 'overlap' rows name both fields,
    'a/b' in order of position then name, with the shared range;
    'beyond_width' rows give the excess range of a field; 'duplicate_name'
    rows give the range of each later use of a name.
    """
    widths = spark.createDataFrame(list(RECORD_WIDTH.items()), "format string, width int")
    f = layout.select("format", "record_type", "field", "position", "length").join(
        F.broadcast(widths), "format"
    ).withColumn("end_pos", F.col("position") + F.col("length") - 1)

    types = f.select("format", "record_type", "width").distinct()
    all_pos = types.select(
        "format", "record_type", F.explode(F.sequence(F.lit(1), F.col("width"))).alias("pos")
    )
    covered = f.select(
        "format", "record_type",
        F.explode(F.sequence(F.col("position"), F.greatest(F.col("position"), F.col("end_pos")))).alias("pos"),
    ).distinct()
    free = all_pos.join(covered, ["format", "record_type", "pos"], "left_anti")
    island = F.col("pos") - F.row_number().over(Window.partitionBy("format", "record_type").orderBy("pos"))
    gaps = free.withColumn("_island", island).groupBy("format", "record_type", "_island").agg(
        F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos")
    ).select(
        "format", "record_type", F.lit("gap").alias("problem"), F.lit(None).cast("string").alias("field"),
        "start_pos", "end_pos",
    )

    a = f.alias("a")
    b = f.alias("b")
    first_is_a = (F.col("a.position") < F.col("b.position")) | (
        (F.col("a.position") == F.col("b.position")) & (F.col("a.field") < F.col("b.field"))
    )
    overlaps = a.join(
        b,
        (F.col("a.format") == F.col("b.format"))
        & (F.col("a.record_type") == F.col("b.record_type"))
        & (F.col("a.position") <= F.col("b.end_pos"))
        & (F.col("b.position") <= F.col("a.end_pos"))
        & first_is_a,
    ).select(
        F.col("a.format").alias("format"), F.col("a.record_type").alias("record_type"),
        F.lit("overlap").alias("problem"),
        F.concat_ws("/", F.col("a.field"), F.col("b.field")).alias("field"),
        F.greatest(F.col("a.position"), F.col("b.position")).alias("start_pos"),
        F.least(F.col("a.end_pos"), F.col("b.end_pos")).alias("end_pos"),
    )

    beyond = f.where(F.col("end_pos") > F.col("width")).select(
        "format", "record_type", F.lit("beyond_width").alias("problem"), "field",
        F.greatest(F.col("position"), F.col("width") + 1).alias("start_pos"), "end_pos",
    )

    use = Window.partitionBy("format", "record_type", "field").orderBy("position", "length")
    dups = f.withColumn("_use", F.row_number().over(use)).where(F.col("_use") > 1).select(
        "format", "record_type", F.lit("duplicate_name").alias("problem"), "field",
        F.col("position").alias("start_pos"), "end_pos",
    )
    out = gaps.unionByName(overlaps).unionByName(beyond).unionByName(dups)
    return out.select(
        "format", "record_type", "problem", "field",
        F.col("start_pos").cast("int"), F.col("end_pos").cast("int"),
    )


LAYOUT_FINDINGS_SQL = """
WITH f AS (
  SELECT l.format, l.record_type, l.field, l.position, l.length, l.position + l.length - 1 AS end_pos,
         CASE l.format WHEN 'HOT' THEN 136 WHEN 'CSI' THEN 168 END AS width
  FROM record_layout l),
t AS (SELECT DISTINCT format, record_type, width FROM f),
p AS (SELECT t.format, t.record_type, g.pos FROM t, generate_series(1, t.width) g(pos)),
free AS (
  SELECT p.* FROM p
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.format = p.format AND f.record_type = p.record_type
                      AND p.pos BETWEEN f.position AND f.end_pos)),
isl AS (
  SELECT format, record_type, pos,
         pos - row_number() OVER (PARTITION BY format, record_type ORDER BY pos) AS island
  FROM free)
SELECT format, record_type, 'gap' AS problem, CAST(NULL AS VARCHAR) AS field,
       CAST(min(pos) AS INTEGER) AS start_pos, CAST(max(pos) AS INTEGER) AS end_pos
FROM isl GROUP BY format, record_type, island
UNION ALL
SELECT a.format, a.record_type, 'overlap', a.field || '/' || b.field,
       CAST(greatest(a.position, b.position) AS INTEGER), CAST(least(a.end_pos, b.end_pos) AS INTEGER)
FROM f a JOIN f b ON a.format = b.format AND a.record_type = b.record_type
 AND a.position <= b.end_pos AND b.position <= a.end_pos
 AND (a.position < b.position OR (a.position = b.position AND a.field < b.field))
UNION ALL
SELECT format, record_type, 'beyond_width', field, CAST(greatest(position, width + 1) AS INTEGER),
       CAST(end_pos AS INTEGER)
FROM f WHERE end_pos > width
UNION ALL
SELECT format, record_type, 'duplicate_name', field, CAST(position AS INTEGER), CAST(end_pos AS INTEGER)
FROM (SELECT *, row_number() OVER (PARTITION BY format, record_type, field ORDER BY position, length) AS u
      FROM f) WHERE u > 1
"""
