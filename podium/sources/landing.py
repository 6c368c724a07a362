"""Landed CSV extracts.

The landing folder is held as a table of lines: ``(path, line_no, line)``,
one row per line of each extract, the header on line 1.  Parsing lines with
``from_csv`` keeps the work fully parallel: no file has to be read by one
task, and a file's lines can sit in any number of partitions.

Parsing is lenient, as a permissive CSV read is: comma separator, ``"``
quote, backslash escape, missing trailing fields NULL, extra fields dropped,
empty lines skipped, empty fields NULL, a trailing carriage return ignored,
values not trimmed.  Types are inferred from every value of every file of a
kind in one aggregation pass: ``int`` if every non-NULL value is a 32-bit
integer, ``bigint`` if 64-bit, ``double`` for decimals or exactly ``NaN``,
``boolean`` for true/false in any case, ``string`` otherwise or when a column
has no values.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parser settings of the landed extracts.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "mode": "PERMISSIVE",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Value patterns of the inference rule.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
BOOLEAN_PATTERN = r"(?i)^(true|false)\z"


@dataclass(frozen=True)
class LandedColumn:
    position: int
    name: str
    type: str


def kind_of(path: Column, root: str = "landing") -> Column:
    """The extract kind: the folder after ``<root>/`` in a landed path."""
    return F.regexp_extract(path, f"^{root}/([^/]+)/", 1)


def without_cr(line: Column) -> Column:
    """A line without its trailing carriage return (only the last character, if it is one)."""
    return F.regexp_replace(line, "\r\\z", "")


def field_count(line: Column) -> Column:
    """Fields of a CSV line, splitting on commas outside ``"`` quotes; 0 when empty."""
    text = without_cr(line)
    unquoted = F.regexp_replace(F.regexp_replace(text, '"[^"]*"', ""), '"[^"]*\\z', "")
    commas = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", ""))
    return F.when(text == "", F.lit(0)).otherwise(commas + 1).cast("int")


def split_header(header: str) -> list[str]:
    """Column names of a header line (one short line, parsed on the driver).

    A leading byte-order mark, as some exporters write, is not part of the
    first name.
    """
    text = header[:-1] if header.endswith("\r") else header
    text = text.removeprefix("\ufeff")
    return next(csv.reader([text], delimiter=",", quotechar='"', escapechar="\\"))


def lines_of_kind(lines: DataFrame, kind: str, root: str = "landing") -> DataFrame:
    """The landed lines of one extract kind."""
    return lines.where(F.col("path").startswith(f"{root}/{kind}/"))


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when the scan gives fewer splits than cores.

    CSV parsing is CPU-bound.  A large landing table is already split by
    Parquet row groups and passes through unchanged; a table of a single row
    group would otherwise be parsed by one task.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores)


def _ddl(names: list[str]) -> str:
    return ", ".join(f"`{n}` STRING" for n in names)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Parse landed lines into string columns named by their file headers.

    Files with different headers are parsed separately and unioned by name.
    Only the distinct header lines reach the driver.
    """
    headers = [
        r[0]
        for r in lines.where(F.col("line_no") == 1)
        .select(without_cr(F.col("line")).alias("h"))
        .distinct()
        .collect()
    ]
    data = spread_for_parsing(
        lines.where(F.col("line_no") > 1).select("path", without_cr(F.col("line")).alias("line")).where(
            F.col("line") != ""
        )
    )
    if not headers:
        return data.select().limit(0), []
    header_of = lines.where(F.col("line_no") == 1).select(
        "path", without_cr(F.col("line")).alias("header")
    )
    names: list[str] = []
    parts = []
    for header in sorted(headers):
        columns = split_header(header)
        for c in columns:
            if c not in names:
                names.append(c)
        rows = data
        if len(headers) > 1:
            paths = header_of.where(F.col("header") == header).select("path")
            rows = data.join(paths, "path", "left_semi")
        parsed = rows.select(F.from_csv("line", _ddl(columns), CSV_OPTIONS).alias("r"))
        parts.append(parsed.select("r.*"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result.select(*[F.col(f"`{n}`") for n in names]), names


def type_flags(c: Column) -> list[Column]:
    """Aggregates of a text column: whether it has values, and whether all can be int, bigint, double and boolean."""
    absent, is_int = c.isNull(), c.rlike(INT_PATTERN)
    return [
        F.count(c) > 0,
        F.bool_and(absent | (is_int & c.try_cast("int").isNotNull())),
        F.bool_and(absent | (is_int & c.try_cast("bigint").isNotNull())),
        F.bool_and(absent | c.rlike(DOUBLE_PATTERN)),
        F.bool_and(absent | c.rlike(BOOLEAN_PATTERN)),
    ]


def type_of_flags(has_values: Column, as_int: Column, as_long: Column, as_double: Column, as_boolean: Column) -> Column:
    """The type that :func:`type_flags` allow."""
    return (
        F.when(~has_values, "string").when(as_int, "int").when(as_long, "bigint")
        .when(as_double, "double").when(as_boolean, "boolean").otherwise("string")
    )


def infer_types(parsed: DataFrame) -> list[LandedColumn]:
    """Infer one Spark type per column from all its values, in one pass."""
    if not parsed.columns:
        return []
    types = parsed.agg(*[type_of_flags(*type_flags(F.col(f"`{name}`"))) for name in parsed.columns]).first()
    return [LandedColumn(i, name, found) for i, (name, found) in enumerate(zip(parsed.columns, types), 1)]


def apply_types(parsed: DataFrame, columns: list[LandedColumn]) -> DataFrame:
    """Cast the parsed text columns to their inferred types."""
    projected = []
    for column in columns:
        c = F.col(f"`{column.name}`")
        if column.type == "boolean":
            typed = F.when(c.isNotNull(), F.lower(c) == "true")
        elif column.type == "string":
            typed = c
        else:
            typed = c.try_cast(column.type)
        projected.append(typed.alias(column.name))
    return parsed.select(*projected)


def parse_landed(lines: DataFrame, kind: str, root: str = "landing") -> tuple[DataFrame, list[LandedColumn]]:
    """Parse and type the landed extracts of one kind."""
    parsed, _ = parse_lines(lines_of_kind(lines, kind, root))
    columns = infer_types(parsed)
    return apply_types(parsed, columns), columns


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Scan CSV files that have a header row, as a file-based landing folder holds them.

    Without ``schema`` the types are inferred, which costs one extra pass
    over the files; with a DDL ``schema`` the scan is a single pass.
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)
