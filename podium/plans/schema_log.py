"""The schema of each extract kind as extracts arrive.

What a file's values allow each column to be is read once and stored, a few flags
per file and column.  Flags of several files combine to those of all their
values, so a new file can widen a type without earlier files being read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.sources.landing import CSV_OPTIONS, kind_of, split_header, spread_for_parsing, type_flags, type_of_flags, without_cr

FLAGS = ("has_values", "as_int", "as_long", "as_double", "as_boolean")
LOG = f"path string, column string, {', '.join(f'{f} boolean' for f in FLAGS)}"


def file_flags(lines: DataFrame) -> DataFrame:
    """One row per file and column of landed lines; see :data:`LOG`.

    Columns are those that the file's header names.  Only distinct headers reach
    the driver.
    """
    headers = lines.where("line_no = 1").select("path", without_cr(F.col("line")).alias("header"))
    data = lines.where("line_no > 1").select("path", without_cr(F.col("line")).alias("line")).where("line <> ''")
    parts = [lines.sparkSession.createDataFrame([], LOG)]
    for header in sorted(row.header for row in headers.select("header").distinct().collect()):
        names = split_header(header)
        paths = headers.where(F.col("header") == header).select("path").distinct()
        # Fields go by place, as two columns could share a name.
        fields = ", ".join(f"_{i} STRING" for i in range(len(names)))
        parsed = spread_for_parsing(data).join(paths, "path", "left_semi").select("path", F.from_csv("line", fields, CSV_OPTIONS).alias("row"))
        flags = parsed.groupBy("path").agg(
            *[F.struct(*[f.alias(n) for f, n in zip(type_flags(F.col(f"row._{i}")), FLAGS)]).alias(f"_{i}") for i in range(len(names))]
        )
        listed = F.explode(F.array(*[F.struct(F.lit(name).alias("column"), F.col(f"_{i}").alias("flags")) for i, name in enumerate(names)]))
        # A file without rows has its columns all the same, and they can be anything.
        rows = paths.join(flags, "path", "left").select("path", listed.alias("found"))
        parts.append(
            rows.select(
                "path", "found.column", *[F.coalesce(F.col(f"found.flags.{f}"), F.lit(f != "has_values")).alias(f) for f in FLAGS]
            )
        )
    return reduce(DataFrame.unionByName, parts)


def log_new_files(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Add the files that the log at ``path`` doesn't know yet, and return the whole log."""
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(path)
    known = spark.read.schema(LOG).parquet(path).select("path").distinct()
    file_flags(lines.join(known, "path", "left_anti")).write.mode("append").parquet(path)
    return spark.read.schema(LOG).parquet(path)


def schema_changes(log: DataFrame) -> DataFrame:
    """Columns that appeared, went missing, returned or changed type with an extract.

    An extract is all files of one kind and date.  ``type`` is what all values up
    to the extract allow, ``previous_type`` what those before it did.
    """
    merged = [F.bool_or("has_values").alias("has_values"), *[F.bool_and(f).alias(f) for f in FLAGS[1:]]]
    date = F.regexp_extract("path", "^[^/]+/[^/]+/([^/]+)/", 1)
    found = log.select("*", kind_of(F.col("path")).alias("kind"), date.alias("extract_date")).where("kind <> '' AND extract_date <> ''")
    held = found.groupBy("kind", "extract_date", "column").agg(*merged)
    # Every column of a kind at every extract: a few rows per extract, however large it is.
    extracts, columns = held.select("kind", "extract_date").distinct(), held.select("kind", "column").distinct()
    grid = extracts.join(columns, "kind").join(held.withColumn("here", F.lit(True)), ["kind", "extract_date", "column"], "left")
    in_order = Window.partitionBy("kind", "column").orderBy("extract_date")
    so_far, before = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(Window.unboundedPreceding, -1)

    def type_over(window) -> Column:
        return type_of_flags(F.bool_or("has_values").over(window), *[F.bool_and(f).over(window) for f in FLAGS[1:]])

    seen = grid.select(
        "kind", "extract_date", "column",
        F.coalesce("here", F.lit(False)).alias("here"),
        F.coalesce(F.lag("here").over(in_order), F.lit(False)).alias("was_here"),
        F.coalesce(F.bool_or("here").over(before), F.lit(False)).alias("known"),
        type_over(so_far).alias("type"),
        type_over(before).alias("earlier_type"),
    )
    changes = {
        "appeared": "here AND NOT known",
        "missing": "was_here AND NOT here",
        "returned": "here AND known AND NOT was_here",
        "retyped": "known AND type <> earlier_type",
    }
    change = F.explode(F.array_compact(F.array(*[F.when(F.expr(rule), name) for name, rule in changes.items()])))
    return seen.select(
        "kind", "extract_date", "column", change.alias("change"), "type", F.when(F.col("known"), F.col("earlier_type")).alias("previous_type")
    )
