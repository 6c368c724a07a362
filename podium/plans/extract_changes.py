"""What changes between one full extract of a table and the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.landing import CSV_OPTIONS, lines_of_kind, split_header, spread_for_parsing, without_cr
from podium.sources.tables import stage


def extract_rows(lines: DataFrame) -> tuple[DataFrame, dict[str, set[str]]]:
    """(extract_date, fields) rows, with a row's values by column, and each extract's columns.

    Of several files of one date only columns that all headers name count.  Only
    distinct headers reach the driver.
    """
    dated = lines.withColumn("extract_date", F.regexp_extract("path", "^[^/]+/[^/]+/([^/]+)/", 1)).where("extract_date <> ''")
    headers = dated.where("line_no = 1").select("path", "extract_date", without_cr(F.col("line")).alias("header"))
    data = dated.where("line_no > 1").select("path", "extract_date", without_cr(F.col("line")).alias("line")).where("line <> ''")
    columns: dict[str, set[str]] = {}
    parts = [lines.sparkSession.createDataFrame([], "extract_date string, fields map<string, string>")]
    found = headers.groupBy("header").agg(F.collect_set("extract_date").alias("dates")).collect()
    for header, dates in sorted(found):
        names = split_header(header)
        for date in dates:
            columns[date] = columns.get(date, set(names)) & set(names)
        fields = ", ".join(f"_{i} STRING" for i in range(len(names)))
        rows = spread_for_parsing(data).join(headers.where(F.col("header") == header).select("path").distinct(), "path", "left_semi")
        parsed = rows.select("extract_date", F.from_csv("line", fields, CSV_OPTIONS).alias("row"))
        # Of two columns with one name the first counts.
        first = {name: i for i, name in reversed(list(enumerate(names)))}
        by_name = F.create_map(*[part for name, i in first.items() for part in (F.lit(name), F.col(f"row._{i}"))])
        parts.append(parsed.select("extract_date", by_name.alias("fields")))
    return reduce(DataFrame.unionByName, parts), columns


def extract_changes(lines: DataFrame, kind: str, key: str) -> DataFrame:
    """``extract_date``, the key, ``change`` and ``changed_columns`` for each key that an extract changes.

    Each extract is compared with the one dated before it, in the columns that
    both have; the first one adds everything.  A key's rows are a set: repeats and
    order don't matter.  ``changed_columns`` is given for changed keys only.
    """
    parsed, columns = extract_rows(lines_of_kind(lines, kind))
    # Each extract is read for two comparisons, but parsed once.
    rows = stage(parsed, run_dir(lines.sparkSession, "extract-rows"))
    dates = sorted(columns)
    compared = {date: sorted(columns[date] & columns[before] if before else columns[date]) for before, date in zip([None, *dates], dates)}
    sides = []
    for side, against in (("now", dict(zip(dates, dates))), ("before", dict(zip(dates, dates[1:])))):
        for date, target in against.items():
            values = F.array(*[F.col("fields")[name] for name in compared[target]]).cast("array<string>")
            sides.append(
                rows.where(F.col("extract_date") == date).select(
                    F.lit(target).alias("extract_date"), F.col("fields")[key].alias(key), F.lit(side).alias("side"), values.alias("row")
                )
            )
    schema = f"extract_date string, {key} string, side string, row array<string>"
    both = reduce(DataFrame.unionByName, sides, lines.sparkSession.createDataFrame([], schema)).where(F.col(key).isNotNull())
    states = (
        both.distinct()
        .groupBy("extract_date", key)
        .agg(*[F.array_sort(F.collect_list(F.when(F.col("side") == side, F.col("row")))).alias(side) for side in ("before", "now")])
        .where("before <> now")
    )
    change = F.when(F.size("before") == 0, "added").when(F.size("now") == 0, "removed").otherwise("changed")
    names = F.create_map(*[part for date, found in compared.items() for part in (F.lit(date), F.array(*map(F.lit, found)))]) if dates else F.lit(None)
    sets = lambda side, i: F.array_sort(F.array_distinct(F.transform(side, lambda row: F.get(row, i))))
    differing = F.filter(
        F.transform(names[F.col("extract_date")] if dates else F.array().cast("array<string>"),
                    lambda name, i: F.when(~sets("before", i).eqNullSafe(sets("now", i)), name)),
        lambda name: name.isNotNull(),
    )
    return states.select("extract_date", key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns"))
