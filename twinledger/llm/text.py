"""Column helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but blanks, tabs and the line and page breaks.
WORD_GAPS = " \t\n\x0b\x0c\r"
WORD_GAP_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text(column: str | Column = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, WORD_GAP_PATTERN), "")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))
