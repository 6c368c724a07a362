"""Data-quality profiles and column rewrites of the athlete tables.

Profiles compute every count in a single aggregation pass and unpivot the
one-row result, so each costs one scan of the table.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from podium.functions.casts import lenient_float
from podium.functions.nulls import sentinel_to_null
from podium.functions.text import clean_text
from podium.operators.columns import filter_required, map_string_columns

log = logging.getLogger(__name__)

# Text with only Unicode white space, or nothing.
BLANK_PATTERN = r"(?U)^\s*\z"
# A plain decimal number, optional sign and fraction, after trimming.
PLAIN_NUMBER_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
# Weight text forms, checked in order on the trimmed value.
NUMBER = r"[0-9]+(\.[0-9]+)?"
WEIGHT_FORMS = (
    ("number", f"^{NUMBER}\\z"),
    ("range", f"^{NUMBER}-{NUMBER}\\z"),
    ("list", f"^{NUMBER}(\\s*,\\s*{NUMBER})+\\z"),
)


def clean_string_columns(df: DataFrame) -> DataFrame:
    """Apply the lake's allow-list cleaner to every string column, keeping all rows."""
    return map_string_columns(df, clean_text)


def bio_measures_float(bio: DataFrame) -> DataFrame:
    """Height and weight as 32-bit floats under the lenient cast of the gold stage."""

    def as_float(name: str) -> Column:
        if isinstance(bio.schema[name].dataType, NumericType):
            return F.col(name).cast("float")
        return lenient_float(F.col(name))

    return bio.select("athlete_id", as_float("height").alias("height_f"), as_float("weight").alias("weight_f"))


def bio_required_measures(bio: DataFrame) -> DataFrame:
    """Bio rows with both measures present, logging the counts around the filter."""
    row = bio.agg(
        F.count(F.lit(1)).alias("before"),
        F.count(F.when(F.col("height").isNotNull() & F.col("weight").isNotNull(), 1)).alias("after"),
    ).first()
    log.info("bio rows before the measure filter: %d, after: %d", row.before, row.after)
    return filter_required(bio, ["height", "weight"])


def bio_completeness_report(bio: DataFrame) -> DataFrame:
    """Missing and unusable values per bio column, from one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    names = []
    for i, field in enumerate(bio.schema.fields):
        c = F.col(f"`{field.name}`")
        is_string = isinstance(field.dataType, StringType)
        blanks = F.count(F.when(c.rlike(BLANK_PATTERN), 1)) if is_string else F.lit(0)
        if field.name == "height":
            nans = F.count(F.when(F.isnan(c), 1))
            not_numeric = nans
        elif field.name == "weight":
            nans = F.lit(0)
            not_numeric = F.count(F.when(c.isNotNull() & ~c.rlike(PLAIN_NUMBER_PATTERN), 1))
        else:
            nans = F.lit(0)
            not_numeric = F.lit(0)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
            blanks.cast("bigint").alias(f"b{i}"),
            nans.cast("bigint").alias(f"x{i}"),
            not_numeric.cast("bigint").alias(f"u{i}"),
        ]
        names.append(field.name)
    one_row = bio.agg(*aggs)
    entries = ", ".join(
        f"'{name.replace(chr(39), chr(39) * 2)}', n{i}, b{i}, x{i}, u{i}" for i, name in enumerate(names)
    )
    return one_row.selectExpr(
        "rows",
        f"stack({len(names)}, {entries}) AS (column, nulls, blanks, nans, not_numeric)",
    ).select("column", "rows", "nulls", "blanks", "nans", "not_numeric")


def weight_form(weight: Column) -> Column:
    """The form of a weight text: null, empty, nan, number, range, list or other."""
    trimmed = F.trim(weight)
    form = F.when(weight.isNull(), "null").when(trimmed == "", "empty").when(F.lower(trimmed) == "nan", "nan")
    for name, pattern in WEIGHT_FORMS:
        form = form.when(trimmed.rlike(pattern), name)
    return form.otherwise("other")


def weight_text_forms(bio: DataFrame) -> DataFrame:
    """Rows and distinct athletes per weight text form."""
    return (
        bio.select(weight_form(F.col("weight")).alias("form"), "athlete_id")
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("athlete_id").alias("athletes"))
    )


def medal_value_profile(results: DataFrame) -> DataFrame:
    """Each distinct medal spelling with its count and its value under each report's rule."""
    return results.groupBy("medal").agg(F.count(F.lit(1)).alias("rows")).select(
        "medal",
        "rows",
        sentinel_to_null(F.col("medal")).alias("topic_value"),
        clean_text(F.col("medal")).alias("lake_value"),
    )


def sex_value_profile(bio: DataFrame) -> DataFrame:
    """Each distinct sex spelling with its bio rows and athletes, and its value under each report's rule.

    The topic job groups the text as it is; the lake groups it after the
    allow-list cleaner, which keeps a leading space and maps NULL to 'None'.
    """
    return bio.groupBy("sex").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("athlete_id").alias("athletes")
    ).select("sex", "rows", "athletes", F.col("sex").alias("topic_value"), clean_text(F.col("sex")).alias("lake_value"))


# Reference SQL (DuckDB, tables as views under their names) for the profiles above.
# CLEAN(x) is written out as regexp_replace(coalesce(x, 'None'), '[^A-Za-z0-9 ,.\x22\x27\x5C]', '', 'g').

CLEAN_STRING_COLUMNS_BIO_SQL = """
SELECT athlete_id,
       regexp_replace(coalesce(name, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS name,
       regexp_replace(coalesce(sex, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS sex,
       regexp_replace(coalesce(born, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS born,
       height,
       regexp_replace(coalesce(weight, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS weight,
       regexp_replace(coalesce(country, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS country,
       regexp_replace(coalesce(country_noc, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS country_noc,
       regexp_replace(coalesce(description, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS description,
       regexp_replace(coalesce(special_notes, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS special_notes
FROM athlete_bio
"""

CLEAN_STRING_COLUMNS_RESULTS_SQL = """
SELECT regexp_replace(coalesce(edition, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS edition,
       edition_id,
       regexp_replace(coalesce(country_noc, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS country_noc,
       regexp_replace(coalesce(sport, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS sport,
       regexp_replace(coalesce(event, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS event,
       result_id,
       regexp_replace(coalesce(athlete, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS athlete,
       athlete_id,
       regexp_replace(coalesce(pos, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS pos,
       regexp_replace(coalesce(medal, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS medal,
       isTeamSport
FROM athlete_event_results
"""

CLEAN_DEDUP_RESULTS_TABLE_SQL = f"SELECT DISTINCT * FROM ({CLEAN_STRING_COLUMNS_RESULTS_SQL})"

CLEAN_TEXT_DOCUMENTS_SQL = """
SELECT doc_id,
       regexp_replace(coalesce(text, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS text,
       regexp_replace(coalesce(lang, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS lang,
       regexp_replace(coalesce(source, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS source,
       n_chars
FROM documents
"""

BIO_MEASURES_FLOAT_SQL = """
SELECT athlete_id, CAST(height AS FLOAT) AS height_f,
       CASE WHEN regexp_full_match(weight, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                 OR regexp_full_match(lower(weight), '\\s*[+-]?(nan|inf|infinity)\\s*')
            THEN TRY_CAST(trim(weight) AS FLOAT) END AS weight_f
FROM athlete_bio
"""

BIO_REQUIRED_MEASURES_SQL = "SELECT * FROM athlete_bio WHERE height IS NOT NULL AND weight IS NOT NULL"

WEIGHT_TEXT_FORMS_SQL = """
WITH f AS (
  SELECT athlete_id,
         CASE WHEN weight IS NULL THEN 'null'
              WHEN trim(weight) = '' THEN 'empty'
              WHEN lower(trim(weight)) = 'nan' THEN 'nan'
              WHEN regexp_full_match(trim(weight), '[0-9]+(\\.[0-9]+)?') THEN 'number'
              WHEN regexp_full_match(trim(weight), '[0-9]+(\\.[0-9]+)?-[0-9]+(\\.[0-9]+)?') THEN 'range'
              WHEN regexp_full_match(trim(weight), '[0-9]+(\\.[0-9]+)?(\\s*,\\s*[0-9]+(\\.[0-9]+)?)+') THEN 'list'
              ELSE 'other' END AS form
  FROM athlete_bio
)
SELECT form, count(*) AS rows, count(DISTINCT athlete_id) AS athletes FROM f GROUP BY form
"""

MEDAL_VALUE_PROFILE_SQL = """
SELECT medal, count(*) AS rows, nullif(medal, 'nan') AS topic_value,
       regexp_replace(coalesce(medal, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS lake_value
FROM athlete_event_results GROUP BY medal
"""

BIO_COMPLETENESS_REPORT_SQL = """
WITH t AS (SELECT count(*) AS rows FROM athlete_bio)
SELECT 'athlete_id' AS column, rows, (SELECT count(*) FROM athlete_bio WHERE athlete_id IS NULL) AS nulls,
       0 AS blanks, 0 AS nans, 0 AS not_numeric FROM t
UNION ALL
SELECT 'height', rows, (SELECT count(*) FROM athlete_bio WHERE height IS NULL), 0,
       (SELECT count(*) FILTER (WHERE CAST(height AS VARCHAR) = 'nan') FROM athlete_bio),
       (SELECT count(*) FILTER (WHERE CAST(height AS VARCHAR) = 'nan') FROM athlete_bio) FROM t
UNION ALL
SELECT 'weight', rows, (SELECT count(*) FROM athlete_bio WHERE weight IS NULL),
       (SELECT count(*) FROM athlete_bio WHERE regexp_full_match(weight, '\\s*')),
       0,
       (SELECT count(*) FROM athlete_bio WHERE weight IS NOT NULL
          AND NOT regexp_full_match(weight, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')) FROM t
UNION ALL
SELECT c.name, t.rows, c.nulls, c.blanks, 0, 0
FROM t, (
  SELECT 'name' AS name, count(*) FILTER (WHERE name IS NULL) AS nulls,
         count(*) FILTER (WHERE regexp_full_match(name, '\\s*')) AS blanks FROM athlete_bio
  UNION ALL SELECT 'sex', count(*) FILTER (WHERE sex IS NULL),
         count(*) FILTER (WHERE regexp_full_match(sex, '\\s*')) FROM athlete_bio
  UNION ALL SELECT 'born', count(*) FILTER (WHERE born IS NULL),
         count(*) FILTER (WHERE regexp_full_match(born, '\\s*')) FROM athlete_bio
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL),
         count(*) FILTER (WHERE regexp_full_match(country, '\\s*')) FROM athlete_bio
  UNION ALL SELECT 'country_noc', count(*) FILTER (WHERE country_noc IS NULL),
         count(*) FILTER (WHERE regexp_full_match(country_noc, '\\s*')) FROM athlete_bio
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL),
         count(*) FILTER (WHERE regexp_full_match(description, '\\s*')) FROM athlete_bio
  UNION ALL SELECT 'special_notes', count(*) FILTER (WHERE special_notes IS NULL),
         count(*) FILTER (WHERE regexp_full_match(special_notes, '\\s*')) FROM athlete_bio
) c
"""

SEX_VALUE_PROFILE_SQL = """
SELECT sex, count(*) AS rows, count(DISTINCT athlete_id) AS athletes, sex AS topic_value,
       regexp_replace(coalesce(sex, 'None'), '[^A-Za-z0-9 ,.\\x22\\x27\\x5C]', '', 'g') AS lake_value
FROM athlete_bio GROUP BY sex
"""
