"""JSON encoding and decoding of result messages.

A result message is one JSON object per result row.  Encoding leaves NULL
fields out and writes integers and booleans as JSON numbers and booleans.
Decoding reads the eleven declared fields as nullable text: a JSON number or
boolean gives its JSON text as written (``1.50``), names match case-sensitively,
other fields are ignored, and a NULL, malformed or non-object payload gives
eleven NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The fields of a result row, in table order.
RESULT_FIELDS = (
    "edition",
    "edition_id",
    "country_noc",
    "sport",
    "event",
    "result_id",
    "athlete",
    "athlete_id",
    "pos",
    "medal",
    "isTeamSport",
)


def result_fields_schema(fields: tuple[str, ...] = RESULT_FIELDS) -> StructType:
    """The message schema: every field a nullable string."""
    return StructType([StructField(name, StringType(), True) for name in fields])


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def encode_row_json(df: DataFrame, alias: str = "value") -> DataFrame:
    """One JSON object per row, NULL fields omitted."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(alias))


STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def single_object(text: Column, kind: str) -> Column:
    """The text as ``kind`` if it is exactly one JSON object, else NULL.

    A parser stops at the end of the first value it reads.  Inside brackets
    the whole text has to parse, and more than one value shows.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", STRICT_JSON)
    only = F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))


# Pieces of JSON text.  A number counts only where a value ends after it, so
# replacing numbers never turns broken text into an object.  The quantifiers are
# possessive: long texts are matched in one pass without backtracking.
QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
WHOLE_NUMBER = r"-?+(?:0|[1-9][0-9]*+)"
VALUE_END = r"(?=[ \t\r\n]*+[,}\]])"
FRACTION_OR_EXPONENT = r"(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++)"
# Text that may hold a field with a number which a parser would write in another way.
RESPELT = r":[ \t\r\n]*+(?:-0|-?+[0-9]++[.eE])"


def quote_numbers(text: Column) -> Column:
    """JSON text with every number as a string of the same characters."""
    number = f"{WHOLE_NUMBER}{FRACTION_OR_EXPONENT}?+"
    return F.regexp_replace(text, rf'\G((?:[^"0-9-]++|{QUOTED})*+)({number}){VALUE_END}', '$1"$2"')


def even_fractions(text: Column) -> Column:
    """JSON text with 0.5 for every number that is written with a fraction or exponent.

    A parser may read ``3.0`` as an integer; it never does so with 0.5.
    """
    skipped = rf'[^"0-9-]++|{QUOTED}|{WHOLE_NUMBER}{VALUE_END}'
    number = f"{WHOLE_NUMBER}{FRACTION_OR_EXPONENT}"
    return F.regexp_replace(text, rf"\G((?:{skipped})*+){number}{VALUE_END}", "$1 0.5")


def decode_results(text: Column, fields: tuple[str, ...] = RESULT_FIELDS) -> Column:
    """Parse message text into a struct of nullable strings.

    Pass only the fields a job uses to parse less of each message.  Spark's parser
    rewrites numbers such as ``1.50``; messages that may hold one are parsed again
    with their numbers quoted.  Nested objects and arrays keep the parser's text.
    """
    kind = result_fields_schema(fields).simpleString()
    parsed = F.struct(
        single_object(text, kind).alias("plain"),
        F.when(text.rlike(RESPELT), single_object(quote_numbers(text), kind)).alias("quoted"),
    )

    def as_written(found: Column) -> Column:
        plain, quoted = found["plain"], found["quoted"]
        nested = lambda name: plain[name].startswith("{") | plain[name].startswith("[")
        each = [F.when(nested(name), plain[name]).otherwise(quoted[name]).alias(name) for name in fields]
        return F.when(plain.isNull() | quoted.isNull(), plain).otherwise(F.struct(*each))

    return F.get(F.transform(F.array(parsed), as_written), F.lit(0))
