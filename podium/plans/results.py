"""Reports over the result table and its join to the athlete table.

Every report is a grouped aggregation that Spark runs with map-side partial
aggregation, so a hot athlete or country is combined inside each task
before the shuffle.  Joins between the two tables first collapse each side
to per-id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.operators.aggregates import grouped_distinct_counts, row_copies

MEDAL_KINDS = ("gold", "silver", "bronze")


def medal_kind(medal: Column) -> Column:
    """'gold', 'silver' or 'bronze' when the medal text, trimmed and case-folded, is one; else NULL."""
    folded = F.lower(F.trim(medal))
    return F.when(folded.isin(*MEDAL_KINDS), folded)


def _kind_counts(kind: Column) -> list[Column]:
    counts = [F.count(F.when(kind == k, 1)).alias(k) for k in MEDAL_KINDS]
    return counts + [F.count(kind).alias("total")]


def medal_table(results: DataFrame) -> DataFrame:
    """Medals per edition and country; a team's medal counts once."""
    medals = (
        results.select("edition_id", "country_noc", "result_id", medal_kind(F.col("medal")).alias("kind"))
        .where(F.col("kind").isNotNull() & F.col("country_noc").isNotNull())
        .distinct()
    )
    return medals.groupBy("edition_id", "country_noc").agg(*_kind_counts(F.col("kind")))


def athlete_medal_totals(results: DataFrame) -> DataFrame:
    """Each athlete's medals; repeated rows of one medal count once."""
    rows = results.select(
        "athlete_id", "result_id", "edition_id", medal_kind(F.col("medal")).alias("kind")
    ).where(F.col("kind").isNotNull() & F.col("athlete_id").isNotNull())
    medals = rows.select("athlete_id", "result_id", "kind").distinct()
    counts = medals.groupBy("athlete_id").agg(*_kind_counts(F.col("kind")))
    editions = rows.groupBy("athlete_id").agg(F.countDistinct("edition_id").alias("editions"))
    return counts.join(editions, "athlete_id").select(
        "athlete_id", *MEDAL_KINDS, "total", "editions"
    )


def edition_participation(results: DataFrame) -> DataFrame:
    """Entries, distinct athletes and events per edition and country."""
    return grouped_distinct_counts(
        results,
        ["edition_id", "country_noc"],
        [F.min("edition").alias("edition"), F.count(F.lit(1)).alias("entries")],
        {"athletes": F.col("athlete_id"), "events": F.col("result_id")},
    ).select("edition_id", "country_noc", "edition", "entries", "athletes", "events")


def event_entry_counts(results: DataFrame) -> DataFrame:
    """Entrants, athletes and countries of each event result."""
    return grouped_distinct_counts(
        results,
        ["result_id"],
        [F.min("sport").alias("sport"), F.count(F.lit(1)).alias("entries"), F.max("isTeamSport").alias("team")],
        {"athletes": F.col("athlete_id"), "countries": F.col("country_noc")},
    ).select("result_id", "sport", "entries", "athletes", "countries", "team")


def team_sport_share(results: DataFrame) -> DataFrame:
    """Share of each sport's flagged rows that belong to team events."""
    grouped = results.groupBy("sport").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("isTeamSport").alias("flagged"),
        F.count(F.when(F.col("isTeamSport"), 1)).alias("team_rows"),
    )
    return grouped.withColumn(
        "team_share",
        F.when(F.col("flagged") > 0, F.col("team_rows") / F.col("flagged")),
    )


def multi_sport_athletes(results: DataFrame) -> DataFrame:
    """Athletes with results in at least two sports."""
    rows = results.where(F.col("athlete_id").isNotNull() & F.col("sport").isNotNull())
    return (
        grouped_distinct_counts(
            rows,
            ["athlete_id"],
            [
                F.count(F.lit(1)).alias("entries"),
                F.min("edition_id").alias("first_edition_id"),
                F.max("edition_id").alias("last_edition_id"),
            ],
            {"sports": F.col("sport"), "editions": F.col("edition_id")},
        )
        .where(F.col("sports") >= 2)
        .select("athlete_id", "sports", "entries", "editions", "first_edition_id", "last_edition_id")
    )


def busiest_athletes(results: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` athletes with the most result rows, ties to the smaller id.

    ``share`` divides by all table rows, NULL ids included.  The top-k is a
    distributed take-ordered: each partition keeps its own best ``k``.
    """
    total = results.select(F.count(F.lit(1))).scalar()
    top = (
        results.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("result_rows"))
        .orderBy(F.col("result_rows").desc(), F.col("athlete_id").asc())
        .limit(k)
    )
    ranked = Window.orderBy(F.col("result_rows").desc(), F.col("athlete_id").asc())
    return top.select(
        F.row_number().over(ranked).alias("rank"),
        "athlete_id",
        "result_rows",
        (F.col("result_rows") / total).alias("share"),
    )


def dedup_results_exact(results: DataFrame) -> DataFrame:
    """Distinct result rows, text compared exactly."""
    return results.distinct()


def results_repeated_rows(results: DataFrame) -> DataFrame:
    """Result rows that occur more than once, with their number of copies."""
    return row_copies(results).where(F.col("copies") >= 2)


def unmatched_result_athletes(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Result rows whose athlete has no bio row, per athlete id (NULL ids together).

    Results are first counted per (athlete, sport), so a hot athlete is one
    row per sport when it reaches the anti-join.
    """
    ids = bio.select("athlete_id").where(F.col("athlete_id").isNotNull())
    per_sport = results.groupBy("athlete_id", "sport").agg(F.count(F.lit(1)).alias("n"))
    unmatched = per_sport.join(ids, "athlete_id", "left_anti")
    return unmatched.groupBy("athlete_id").agg(
        F.sum("n").alias("result_rows"),
        F.count("sport").alias("sports"),
    )


def country_code_mismatch(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Joined pairs whose result country differs from the bio country."""
    r = (
        results.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", F.col("country_noc").alias("result_noc"))
        .agg(F.count(F.lit(1)).alias("r"))
    )
    b = (
        bio.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", F.col("country_noc").alias("bio_noc"))
        .agg(F.count(F.lit(1)).alias("b"))
    )
    pairs = r.join(b, "athlete_id").where(~F.col("result_noc").eqNullSafe(F.col("bio_noc")))
    return pairs.groupBy("result_noc", "bio_noc").agg(
        F.sum(F.col("r") * F.col("b")).alias("rows"),
        F.count(F.lit(1)).alias("athletes"),
    )


def bio_result_coverage(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Per bio country: athletes, those with results, with both measures, and both."""
    athletes = (
        bio.where(F.col("athlete_id").isNotNull())
        .groupBy("country_noc", "athlete_id")
        .agg(F.max(F.col("height").isNotNull() & F.col("weight").isNotNull()).alias("measured"))
    )
    with_results = (
        results.where(F.col("athlete_id").isNotNull())
        .select("athlete_id")
        .distinct()
        .withColumn("has_results", F.lit(True))
    )
    flagged = athletes.join(with_results, "athlete_id", "left").withColumn(
        "has_results", F.coalesce(F.col("has_results"), F.lit(False))
    )
    return flagged.groupBy("country_noc").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.count(F.when(F.col("has_results"), 1)).alias("with_results"),
        F.count(F.when(F.col("measured"), 1)).alias("with_measures"),
        F.count(F.when(F.col("has_results") & F.col("measured"), 1)).alias("usable"),
    )


def bio_conflicting_ids(bio: DataFrame) -> DataFrame:
    """Athlete ids held by more than one bio row: copies, distinct versions and values."""
    versions = row_copies(bio.where(F.col("athlete_id").isNotNull()))
    return (
        versions.groupBy("athlete_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("height").alias("heights"),
            F.countDistinct("weight").alias("weights"),
        )
        .where(F.col("copies") > 1)
        .select(
            "athlete_id",
            "copies",
            "versions",
            (F.col("versions") > 1).alias("conflicting"),
            "heights",
            "weights",
        )
    )


# Reference SQL (DuckDB, tables as views under their names) for the reports above.

MEDAL_TABLE_SQL = """
WITH m AS (
  SELECT DISTINCT edition_id, country_noc, result_id, lower(trim(medal)) AS kind
  FROM athlete_event_results
  WHERE lower(trim(medal)) IN ('gold', 'silver', 'bronze') AND country_noc IS NOT NULL
)
SELECT edition_id, country_noc,
       count(*) FILTER (WHERE kind = 'gold') AS gold,
       count(*) FILTER (WHERE kind = 'silver') AS silver,
       count(*) FILTER (WHERE kind = 'bronze') AS bronze,
       count(*) AS total
FROM m GROUP BY edition_id, country_noc
"""

ATHLETE_MEDAL_TOTALS_SQL = """
WITH r AS (
  SELECT athlete_id, result_id, edition_id, lower(trim(medal)) AS kind
  FROM athlete_event_results
  WHERE athlete_id IS NOT NULL AND lower(trim(medal)) IN ('gold', 'silver', 'bronze')
), m AS (SELECT DISTINCT athlete_id, result_id, kind FROM r),
c AS (
  SELECT athlete_id,
         count(*) FILTER (WHERE kind = 'gold') AS gold,
         count(*) FILTER (WHERE kind = 'silver') AS silver,
         count(*) FILTER (WHERE kind = 'bronze') AS bronze,
         count(*) AS total
  FROM m GROUP BY athlete_id
), e AS (SELECT athlete_id, count(DISTINCT edition_id) AS editions FROM r GROUP BY athlete_id)
SELECT c.athlete_id, gold, silver, bronze, total, editions FROM c JOIN e USING (athlete_id)
"""

EDITION_PARTICIPATION_SQL = """
SELECT edition_id, country_noc, min(edition) AS edition, count(*) AS entries,
       count(DISTINCT athlete_id) AS athletes, count(DISTINCT result_id) AS events
FROM athlete_event_results GROUP BY edition_id, country_noc
"""

EVENT_ENTRY_COUNTS_SQL = """
SELECT result_id, min(sport) AS sport, count(*) AS entries, count(DISTINCT athlete_id) AS athletes,
       count(DISTINCT country_noc) AS countries, bool_or(isTeamSport) AS team
FROM athlete_event_results GROUP BY result_id
"""

TEAM_SPORT_SHARE_SQL = """
SELECT sport, count(*) AS rows, count(isTeamSport) AS flagged,
       count(*) FILTER (WHERE isTeamSport) AS team_rows,
       CASE WHEN count(isTeamSport) > 0
            THEN count(*) FILTER (WHERE isTeamSport) / count(isTeamSport) END AS team_share
FROM athlete_event_results GROUP BY sport
"""

MULTI_SPORT_ATHLETES_SQL = """
SELECT athlete_id, count(DISTINCT sport) AS sports, count(*) AS entries,
       count(DISTINCT edition_id) AS editions, min(edition_id) AS first_edition_id,
       max(edition_id) AS last_edition_id
FROM athlete_event_results
WHERE athlete_id IS NOT NULL AND sport IS NOT NULL
GROUP BY athlete_id HAVING count(DISTINCT sport) >= 2
"""

BUSIEST_ATHLETES_SQL = """
WITH c AS (
  SELECT athlete_id, count(*) AS result_rows FROM athlete_event_results
  WHERE athlete_id IS NOT NULL GROUP BY athlete_id
), r AS (
  SELECT row_number() OVER (ORDER BY result_rows DESC, athlete_id) AS rank, athlete_id, result_rows FROM c
)
SELECT CAST(rank AS INTEGER) AS rank, athlete_id, result_rows,
       result_rows / (SELECT count(*) FROM athlete_event_results) AS share
FROM r WHERE rank <= 20
"""

DEDUP_RESULTS_EXACT_SQL = "SELECT DISTINCT * FROM athlete_event_results"

RESULTS_REPEATED_ROWS_SQL = """
SELECT edition, edition_id, country_noc, sport, event, result_id, athlete, athlete_id, pos, medal,
       isTeamSport, count(*) AS copies
FROM athlete_event_results
GROUP BY edition, edition_id, country_noc, sport, event, result_id, athlete, athlete_id, pos, medal, isTeamSport
HAVING count(*) >= 2
"""

UNMATCHED_RESULT_ATHLETES_SQL = """
SELECT athlete_id, count(*) AS result_rows, count(DISTINCT sport) AS sports
FROM athlete_event_results
WHERE athlete_id IS NULL
   OR athlete_id NOT IN (SELECT athlete_id FROM athlete_bio WHERE athlete_id IS NOT NULL)
GROUP BY athlete_id
"""

COUNTRY_CODE_MISMATCH_SQL = """
SELECT r.country_noc AS result_noc, b.country_noc AS bio_noc, count(*) AS rows,
       count(DISTINCT r.athlete_id) AS athletes
FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
WHERE r.country_noc IS DISTINCT FROM b.country_noc
GROUP BY 1, 2
"""

BIO_RESULT_COVERAGE_SQL = """
WITH a AS (
  SELECT country_noc, athlete_id, bool_or(height IS NOT NULL AND weight IS NOT NULL) AS measured
  FROM athlete_bio WHERE athlete_id IS NOT NULL GROUP BY country_noc, athlete_id
), r AS (SELECT DISTINCT athlete_id FROM athlete_event_results WHERE athlete_id IS NOT NULL)
SELECT a.country_noc, count(*) AS athletes,
       count(*) FILTER (WHERE r.athlete_id IS NOT NULL) AS with_results,
       count(*) FILTER (WHERE measured) AS with_measures,
       count(*) FILTER (WHERE measured AND r.athlete_id IS NOT NULL) AS usable
FROM a LEFT JOIN r ON a.athlete_id = r.athlete_id
GROUP BY a.country_noc
"""

BIO_CONFLICTING_IDS_SQL = """
WITH v AS (
  SELECT athlete_id, name, sex, born, height, weight, country, country_noc, description, special_notes,
         count(*) AS c
  FROM athlete_bio WHERE athlete_id IS NOT NULL
  GROUP BY athlete_id, name, sex, born, height, weight, country, country_noc, description, special_notes
)
SELECT athlete_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions, count(*) > 1 AS conflicting,
       count(DISTINCT height) AS heights, count(DISTINCT weight) AS weights
FROM v GROUP BY athlete_id HAVING sum(c) > 1
"""
