"""Column helpers shared by the operators.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from twinledger.functions.text import (
    base_name,
    blank_to_null,
    field_slice,
    file_kind,
    hot_record_type,
    is_blank_line,
    record_type_for,
    strip_spaces,
)

__all__ = [
    "base_name",
    "blank_to_null",
    "field_slice",
    "file_kind",
    "hot_record_type",
    "is_blank_line",
    "record_type_for",
    "strip_spaces",
]
