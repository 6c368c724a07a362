"""The lake's character allow-list cleaner.

The lake keeps ASCII letters, digits, space, comma, period, backslash, double
quote and single quote, and deletes every other character (hyphens, tabs,
line breaks, accented and non-Latin letters).  It does not trim or change
case.  NULL is first turned into the text ``None``, as the original cleaner
stringified its input, so silver tables hold no NULL strings.

Both steps are native expressions, so they stay inside whole-stage codegen
instead of round-tripping rows through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex matching one character outside the allow-list: ASCII letters,
# digits, space, comma, period, backslash, double quote, single quote.
ALLOWED_PATTERN = "[^A-Za-z0-9 ,.\\\\\"']"

NULL_TEXT = "None"


def null_to_text(col: Column, text: str = NULL_TEXT) -> Column:
    """Replace NULL with a fixed text."""
    return F.coalesce(col, F.lit(text))


def clean_text(col: Column, null_text: str | None = NULL_TEXT) -> Column:
    """Delete characters outside the allow-list.

    ``null_text`` replaces NULL before cleaning; pass ``None`` to keep NULLs.
    """
    source = col if null_text is None else null_to_text(col, null_text)
    return F.regexp_replace(source, ALLOWED_PATTERN, "")
