"""Body-measure reports built on the same pair-weighted averages.

Both use the topic job's measure reading (height as a double, weight text
read leniently as a double) but keep only values that an athlete can have.  Every (result, bio) pair with equal athlete id is one value, as
in the group averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.casts import lenient_double
from podium.operators.aggregates import grouped_distinct_counts, mean_of, pair_group_means
from podium.plans.results import medal_kind


# Plausible measures of an athlete, bounds included.
HEIGHT_CM = (100, 250)
WEIGHT_KG = (20, 300)


def plausible(value: Column, bounds: tuple[int, int]) -> Column:
    return F.when(value.between(*bounds), value)


def _measures(bio: DataFrame) -> DataFrame:
    height = plausible(F.col("height").cast("double"), HEIGHT_CM)
    weight = plausible(lenient_double(F.col("weight")), WEIGHT_KG)
    return bio.select(
        "athlete_id",
        "sex",
        height.alias("height"),
        weight.alias("weight"),
        (weight / ((height / 100) * (height / 100))).alias("bmi"),
    )


def bmi_by_sport_sex(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Mean body-mass index (kg/m²) per result sport and athlete sex over matched pairs."""
    sums = pair_group_means(results.select("athlete_id", "sport"), _measures(bio).where(F.col("bmi").isNotNull()), "athlete_id", ["sport"], ["sex"], ["bmi"])
    return sums.where(F.col("bmi_n") > 0).select(
        "sport",
        "sex",
        F.col("bmi_n").alias("pairs"),
        F.col("keys").alias("athletes"),
        mean_of("bmi").alias("avg_bmi"),
    )


def medalist_height_gap(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Mean height of medal-winning and other entries per sport and sex, and their difference."""
    facts = results.select("athlete_id", "sport", medal_kind(F.col("medal")).isNotNull().alias("medal"))
    sums = pair_group_means(facts, _measures(bio), "athlete_id", ["sport", "medal"], ["sex"], ["height"])
    means = sums.select("sport", "sex", "medal", mean_of("height").alias("h"), F.col("height_n").alias("n"))
    wide = means.groupBy("sport", "sex").agg(
        F.max(F.when(F.col("medal"), F.col("h"))).alias("medalist_height"),
        F.max(F.when(~F.col("medal"), F.col("h"))).alias("other_height"),
        F.coalesce(F.max(F.when(F.col("medal"), F.col("n"))), F.lit(0)).alias("medalist_values"),
        F.coalesce(F.max(F.when(~F.col("medal"), F.col("n"))), F.lit(0)).alias("other_values"),
    )
    return wide.withColumn("gap", F.col("medalist_height") - F.col("other_height"))


def athlete_profile(results: DataFrame, bio: DataFrame) -> DataFrame:
    """One row per athlete id of the bio table: identity, usable measures and result counts.

    Name, sex and country come from one of the athlete's bio rows, the first by
    name (NULL last), so versions are never mixed; ``height`` and ``weight`` average
    the athlete's plausible values.  Both tables are reduced to one row per
    athlete before the single join.
    """
    measures = _measures(bio)
    identity = ("name", "sex", "country_noc")
    known_first = F.struct(*[part for c in identity for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    people = (
        bio.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.min(known_first).alias("who"), F.count(F.lit(1)).alias("bio_rows"))
        .select("athlete_id", *[f"who.{c}" for c in identity], "bio_rows")
    )
    body = measures.where(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.avg("height").alias("height"), F.avg("weight").alias("weight")
    )
    kind = medal_kind(F.col("medal"))
    careers = grouped_distinct_counts(
        results.where(F.col("athlete_id").isNotNull()),
        ["athlete_id"],
        [F.count(F.lit(1)).alias("result_rows")],
        {
            "sports": F.col("sport"),
            "editions": F.col("edition_id"),
            "medals": F.when(kind.isNotNull(), F.struct("result_id", kind)),
        },
    )
    joined = people.join(body, "athlete_id", "left").join(careers, "athlete_id", "left")
    return joined.select(
        "athlete_id",
        "name",
        "sex",
        "country_noc",
        "bio_rows",
        "height",
        "weight",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("result_rows", "sports", "editions", "medals")],
    )


# Reference SQL (DuckDB, tables as views under their names).

_MEASURES_SQL = f"""
SELECT athlete_id, sex,
       CASE WHEN height BETWEEN {HEIGHT_CM[0]} AND {HEIGHT_CM[1]} AND CAST(height AS VARCHAR) <> 'nan' THEN height END AS h,
       CASE WHEN regexp_full_match(weight, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                 AND TRY_CAST(trim(weight) AS DOUBLE) BETWEEN {WEIGHT_KG[0]} AND {WEIGHT_KG[1]}
            THEN TRY_CAST(trim(weight) AS DOUBLE) END AS w
FROM athlete_bio
"""

BMI_BY_SPORT_SEX_SQL = f"""
WITH b AS (SELECT athlete_id, sex, w / ((h / 100) * (h / 100)) AS bmi FROM ({_MEASURES_SQL}))
SELECT r.sport, b.sex, count(b.bmi) AS pairs, count(DISTINCT r.athlete_id) AS athletes, avg(b.bmi) AS avg_bmi
FROM athlete_event_results r JOIN b ON r.athlete_id = b.athlete_id AND b.bmi IS NOT NULL
GROUP BY r.sport, b.sex
"""

MEDALIST_HEIGHT_GAP_SQL = f"""
WITH b AS ({_MEASURES_SQL}),
p AS (
  SELECT r.sport, b.sex, coalesce(lower(trim(r.medal)) IN ('gold', 'silver', 'bronze'), false) AS medal, b.h
  FROM athlete_event_results r JOIN b ON r.athlete_id = b.athlete_id
)
SELECT sport, sex,
       avg(h) FILTER (WHERE medal) AS medalist_height,
       avg(h) FILTER (WHERE NOT medal) AS other_height,
       count(h) FILTER (WHERE medal) AS medalist_values,
       count(h) FILTER (WHERE NOT medal) AS other_values,
       avg(h) FILTER (WHERE medal) - avg(h) FILTER (WHERE NOT medal) AS gap
FROM p GROUP BY sport, sex
"""

ATHLETE_PROFILE_SQL = f"""
WITH p AS (
  SELECT athlete_id, count(*) AS bio_rows,
         first(name ORDER BY name NULLS LAST, sex NULLS LAST, country_noc NULLS LAST) AS name,
         first(sex ORDER BY name NULLS LAST, sex NULLS LAST, country_noc NULLS LAST) AS sex,
         first(country_noc ORDER BY name NULLS LAST, sex NULLS LAST, country_noc NULLS LAST) AS country_noc
  FROM athlete_bio WHERE athlete_id IS NOT NULL GROUP BY athlete_id
), m AS (
  SELECT athlete_id, avg(h) AS height, avg(w) AS weight FROM ({_MEASURES_SQL})
  WHERE athlete_id IS NOT NULL GROUP BY athlete_id
), k AS (
  SELECT athlete_id, sport, edition_id, result_id,
         CASE WHEN lower(trim(medal)) IN ('gold', 'silver', 'bronze') THEN lower(trim(medal)) END AS kind
  FROM athlete_event_results WHERE athlete_id IS NOT NULL
), c AS (
  SELECT athlete_id, count(*) AS result_rows, count(DISTINCT sport) AS sports,
         count(DISTINCT edition_id) AS editions,
         count(DISTINCT CASE WHEN kind IS NOT NULL THEN coalesce(result_id::VARCHAR, '-') || '|' || kind END) AS medals
  FROM k GROUP BY athlete_id
)
SELECT p.athlete_id, name, sex, country_noc, bio_rows, height, weight,
       coalesce(result_rows, 0) AS result_rows, coalesce(sports, 0) AS sports,
       coalesce(editions, 0) AS editions, coalesce(medals, 0) AS medals
FROM p LEFT JOIN m ON p.athlete_id = m.athlete_id LEFT JOIN c ON p.athlete_id = c.athlete_id
"""
