"""Checks of the landed CSV extracts before they are loaded.

Field counts split on commas outside ``"`` quotes; a line's count is
compared with its own file's header.  Lines are first reduced to counts per
(file, field count), so the join to the headers moves a few rows per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from podium.sources.landing import field_count, infer_types, kind_of, lines_of_kind, parse_lines


FILE_PARTS = 32


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select("path", field_count(F.col("line")).alias("expected"))


def landing_row_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines, non-empty data rows, and rows with too few or too many fields."""
    per_count = (
        lines.where(F.col("line_no") > 1)
        .select("path", field_count(F.col("line")).alias("fields"))
        .groupBy("path", "fields")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    compared = per_count.join(_headers(lines), "path", "left")
    non_empty = F.col("fields") > 0
    stats = compared.groupBy("path").agg(
        F.sum(F.when(non_empty, F.col("n"))).alias("rows"),
        F.sum(F.when(non_empty & (F.col("fields") < F.col("expected")), F.col("n"))).alias("short_rows"),
        F.sum(F.when(non_empty & (F.col("fields") > F.col("expected")), F.col("n"))).alias("long_rows"),
    )
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    return files.join(stats, "path", "left").select(
        "path",
        "lines",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "short_rows", "long_rows")],
    )


def landing_bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that are empty or whose field count differs from their file's header."""
    data = lines.where(F.col("line_no") > 1).select(
        "path", "line_no", "line", field_count(F.col("line")).alias("fields")
    )
    # A file may hold most lines: they are spread by line number, and each
    # file's header count is copied to every part.
    headers = _headers(lines).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))))
    spread = data.withColumn("part", F.pmod(F.col("line_no"), F.lit(FILE_PARTS)).cast("int"))
    checked = spread.join(headers, ["path", "part"], "left")
    return checked.where((F.col("fields") == 0) | (F.col("fields") != F.col("expected"))).select(
        "path", "line_no", "line", "fields", F.col("expected").cast("int")
    )


SCHEMA_REPORT = StructType(
    [
        StructField("kind", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("name", StringType(), False),
        StructField("type", StringType(), False),
    ]
)


def landing_schema_report(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Column names and inferred types of every extract kind, in header order."""
    kinds = sorted(
        r[0]
        for r in lines.select(kind_of(F.col("path")).alias("kind")).where(F.col("kind") != "").distinct().collect()
    )
    rows = []
    for kind in kinds:
        parsed, _ = parse_lines(lines_of_kind(lines, kind))
        rows += [(kind, c.position, c.name, c.type) for c in infer_types(parsed)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


# Reference SQL (DuckDB, tables as views under their names).  FIELDS(line) is
# written out: drop a trailing carriage return, remove quoted sections (and an
# unclosed one), count the commas left, plus one; 0 for an empty line.

LANDING_ROW_COUNTS_SQL = """
WITH l AS (
  SELECT path, line_no,
         regexp_replace(line, '\\r$', '') AS text
  FROM landing_csv
), f AS (
  SELECT path, line_no,
         CASE WHEN text = '' THEN 0 ELSE
           length(regexp_replace(regexp_replace(regexp_replace(text, '"[^"]*"', '', 'g'), '"[^"]*$', ''), '[^,]', '', 'g')) + 1
         END AS fields
  FROM l
), h AS (SELECT path, fields AS expected FROM f WHERE line_no = 1)
SELECT f.path, count(*) AS lines,
       count(*) FILTER (WHERE line_no > 1 AND fields > 0) AS rows,
       count(*) FILTER (WHERE line_no > 1 AND fields > 0 AND fields < expected) AS short_rows,
       count(*) FILTER (WHERE line_no > 1 AND fields > 0 AND fields > expected) AS long_rows
FROM f LEFT JOIN h ON f.path = h.path
GROUP BY f.path
"""

LANDING_BAD_LINES_SQL = """
WITH f AS (
  SELECT path, line_no, line,
         CASE WHEN regexp_replace(line, '\\r$', '') = '' THEN 0 ELSE
           length(regexp_replace(regexp_replace(regexp_replace(regexp_replace(line, '\\r$', ''),
             '"[^"]*"', '', 'g'), '"[^"]*$', ''), '[^,]', '', 'g')) + 1
         END AS fields
  FROM landing_csv
), h AS (SELECT path, fields AS expected FROM f WHERE line_no = 1)
SELECT f.path, f.line_no, f.line, CAST(f.fields AS INTEGER) AS fields, CAST(h.expected AS INTEGER) AS expected
FROM f LEFT JOIN h ON f.path = h.path
WHERE f.line_no > 1 AND (f.fields = 0 OR f.fields <> h.expected)
"""
