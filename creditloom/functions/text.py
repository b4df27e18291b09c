"""Helpers for cleaning and measuring text that mixes Chinese and Latin script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName

# Padding characters used by the source systems: space, tab and full-width space.
PADDING_CHARS = " \t\u3000"

# Double-width code points: CJK blocks, compatibility ideographs, full-width forms, planes 2-3.
WIDE_CHAR_PATTERN = (
    r"[\x{2E80}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF01}-\x{FF60}\x{20000}-\x{3FFFF}]"
)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def strip_padding(text: ColumnOrName, padding: str = PADDING_CHARS) -> Column:
    """Trim leading and trailing padding characters."""
    return F.btrim(text, F.lit(padding))


def clean_text(text: ColumnOrName, padding: str = PADDING_CHARS) -> Column:
    """Trim leading and trailing padding, returning null if the result is empty."""
    return empty_to_null(strip_padding(text, padding))


def clean_code(text: ColumnOrName) -> Column:
    """Normalize a code by trimming it and converting it to uppercase."""
    return F.upper(clean_text(text))


def display_width(text: ColumnOrName) -> Column:
    """Return the display width: 2 per CJK or full-width character, 1 per other, 0 for null."""
    return F.coalesce(
        F.length(text) + F.regexp_count(text, F.lit(WIDE_CHAR_PATTERN)), F.lit(0)
    )
