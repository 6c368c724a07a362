"""Lenient numeric casts that never raise.

With ANSI mode on, ``CAST('70-75' AS FLOAT)`` raises.  The jobs instead want
the older lenient reading: text that is not a number gives NULL.  A number is
an optionally signed decimal with an optional exponent, with surrounding
white space ignored; ``nan``, ``inf`` and ``infinity`` in any case give the
special values.  Java type suffixes such as ``70f`` are not numbers here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number under the lenient rule, padded by optional white space: an
# optionally signed decimal with optional fraction and exponent, or one of
# the special spellings nan, inf and infinity in any case.
NUMBER_PATTERN = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*\z"
# A whole number with optional sign, padded by optional white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"


def numeric_text(col: Column) -> Column:
    """True when a text reads as a number under the lenient rule."""
    return col.cast("string").rlike(NUMBER_PATTERN)


def _lenient(col: Column, type_name: str) -> Column:
    text = col.cast("string")
    return F.when(numeric_text(text), text.try_cast(type_name))


def lenient_float(col: Column) -> Column:
    """Read a value as a 32-bit float; non-numbers give NULL, NaN stays NaN."""
    return _lenient(col, "float")


def lenient_double(col: Column) -> Column:
    """Read a value as a double; non-numbers give NULL, NaN stays NaN."""
    return _lenient(col, "double")


def integer_literal(col: Column) -> Column:
    """Read an integer literal as bigint; '123.0', '1e2' and overflow give NULL."""
    text = col.cast("string")
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
