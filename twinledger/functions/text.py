"""String helpers for fixed-width records and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Stands between market, day and name where file names must be told apart by all three.
SCOPE_MARK = "|"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (only ' '; tabs are kept).

    Spark's ``trim`` trims the space character alone, which is the rule the
    reports use for codes padded with blanks.
    """
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trimmed value, or NULL when nothing but spaces is left."""
    return F.nullif(F.trim(c), F.lit(""))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def file_kind(path: Column) -> Column:
    """'HOT' when the file's base name contains 'HOT' (case-sensitive), else 'CSI'."""
    return F.when(base_name(path).contains("HOT"), F.lit("HOT")).otherwise(F.lit("CSI"))


def hot_record_type(line: Column) -> Column:
    """HOT record type: characters 1-3 followed by characters 12-13."""
    return F.concat(F.substring(line, 1, 3), F.substring(line, 12, 2))


def record_type_for(kind: Column, line: Column) -> Column:
    """Record type of a line of a file of the given kind ('HOT' or 'CSI')."""
    return F.when(kind == "HOT", hot_record_type(line)).otherwise(F.substring(line, 1, 3))


def field_slice(line: Column, position: Column | int, length: Column | int) -> Column:
    """Characters ``position``..``position+length-1`` (1-based), space-padded to ``length``.

    A line shorter than the field yields the present characters padded with
    spaces, so stripped trailing blanks do not show up as differences.
    """
    pos = position if isinstance(position, Column) else F.lit(position)
    ln = length if isinstance(length, Column) else F.lit(length)
    return F.rpad(F.substring(line, pos, ln), ln, " ")


def is_blank_line(line: Column) -> Column:
    """True for an empty line or one holding only spaces, tabs or carriage returns."""
    # Most lines start with a visible character, which settles it without the pattern.
    return (line < "!") & line.rlike("^[ \\t\\r]*$")
