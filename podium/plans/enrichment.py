"""The topic enrichment job and the topic-rule averages.

The job replays result rows as JSON messages on the results topic, reads the
whole topic back, decodes the messages, joins them to athletes that have
both measures, and publishes one average row per (sport, medal, sex,
country) to an aggregate topic and an append-only aggregate table.

Its rules differ from the lake's on purpose:

* the country is the result row's, not the athlete's;
* only athletes with non-NULL height and weight take part;
* repeated rows are counted, text is not cleaned;
* a medal of exactly ``nan`` means no medal (NULL);
* weight text is read as a double, so ``70-75`` is skipped, not 7075;
* an average that would be NaN is published as NULL.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.casts import integer_literal, lenient_double
from podium.functions.json import RESULT_FIELDS, decode_results, encode_row_json, payload_text
from podium.functions.nulls import nan_to_null, sentinel_to_null
from podium.functions.time import as_of_literal
from podium.operators.aggregates import mean_of, observe_rows, pair_group_means
from podium.operators.columns import filter_required
from podium.sources.jdbc import AppendTable
from podium.sources.tables import stage
from podium.sources.topics import Topic

log = logging.getLogger(__name__)

GROUPS = ("sport", "medal", "sex", "country_noc")
MEASURES = ("height", "weight")


def valid_bio(bio: DataFrame) -> DataFrame:
    """Athlete rows whose height and weight are both present (NaN and text pass)."""
    return filter_required(bio, MEASURES)


def measure_dims(bio: DataFrame) -> DataFrame:
    """Bio rows with both measures, measures read as doubles under the topic rule."""
    return valid_bio(bio).select(
        "athlete_id",
        "sex",
        F.col("height").cast("double").alias("height"),
        lenient_double(F.col("weight")).alias("weight"),
    )


def decode_messages(
    messages: DataFrame,
    fields: tuple[str, ...] = RESULT_FIELDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode message payloads into result fields as nullable text; medal 'nan' becomes NULL.

    ``keep`` names record columns (such as ``offset``) to carry alongside.
    The parsed struct comes out of a one-row ``inline`` generator: filters
    on decoded fields (such as the join's ``athlete_id IS NOT NULL``) then
    stop at the generator instead of being pushed below it with a second
    copy of ``from_json``, so each payload is parsed once.
    """
    parsed = F.struct(decode_results(payload_text(F.col("value")), fields).alias("m"), *[F.col(k) for k in keep])
    decoded = messages.select(F.inline(F.array(parsed))).select("m.*", *keep)
    if "medal" in fields:
        decoded = decoded.withColumn("medal", sentinel_to_null(F.col("medal")))
    return decoded


def result_facts(results: DataFrame) -> DataFrame:
    """Result rows as join facts under the topic rule."""
    return results.select(
        "athlete_id", "sport", sentinel_to_null(F.col("medal")).alias("medal"), "country_noc"
    )


def message_facts(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages as join facts; only the four fields used are parsed."""
    decoded = decode_messages(messages, ("country_noc", "sport", "athlete_id", "medal"), keep)
    return decoded.select(
        integer_literal(F.col("athlete_id")).alias("athlete_id"), "sport", "medal", "country_noc", *keep
    )


def topic_averages(
    facts: DataFrame, bio: DataFrame, at: datetime | None = None, copies: str | None = None
) -> DataFrame:
    """Average height and weight per sport, medal, sex and result country.

    Each (fact, bio) pair with equal ``athlete_id`` is one value, or as many as
    the fact's column ``copies`` says.  An average is NULL when it has no value
    or when any value is NaN.
    """
    sums = pair_group_means(
        facts, measure_dims(bio), "athlete_id", ["sport", "medal", "country_noc"], ["sex"], MEASURES, copies
    )
    return sums.select(
        "sport",
        "medal",
        "sex",
        "country_noc",
        nan_to_null(mean_of("height")).alias("avg_height"),
        nan_to_null(mean_of("weight")).alias("avg_weight"),
        as_of_literal(at).alias("timestamp"),
    )


def results_group_avg(results: DataFrame, bio: DataFrame, at: datetime | None = None) -> DataFrame:
    """Topic-rule averages straight from the relational result table."""
    return topic_averages(result_facts(results), bio, at)


def topic_enrichment_avg(messages: DataFrame, bio: DataFrame, at: datetime | None = None) -> DataFrame:
    """Topic-rule averages over decoded messages.

    A message matches a bio row when its ``athlete_id`` text is an integer
    literal of the same value; ``123.0`` and NULL never match.
    """
    return topic_averages(message_facts(messages), bio, at)


def sport_sex_avg(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Topic-rule averages per sport and sex, with matched pairs and athletes."""
    sums = pair_group_means(
        result_facts(results), measure_dims(bio), "athlete_id", ["sport"], ["sex"], MEASURES
    )
    return sums.select(
        "sport",
        "sex",
        F.col("pairs").alias("entries"),
        F.col("keys").alias("athletes"),
        nan_to_null(mean_of("height")).alias("avg_height"),
        nan_to_null(mean_of("weight")).alias("avg_weight"),
    )


def group_avg_per_athlete(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Topic-rule averages where each athlete's bio version counts once per group.

    A version is a distinct (athlete_id, height, weight) among the athlete's
    valid bio rows.  ``entries`` counts the group's matched result rows and
    ``athletes`` its distinct athletes.
    """
    facts = (
        result_facts(results)
        .where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", "sport", "medal", "country_noc")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    versions = (
        valid_bio(bio)
        .where(F.col("athlete_id").isNotNull())
        .select("athlete_id", "sex", F.col("height").cast("double").alias("h"), F.col("weight").alias("w_text"))
        .dropDuplicates(["athlete_id", "sex", "h", "w_text"])
        .select("athlete_id", "sex", "h", lenient_double(F.col("w_text")).alias("w"))
    )
    per_athlete = versions.groupBy("athlete_id", "sex").agg(
        F.sum("h").alias("h_sum"),
        F.count("h").alias("h_n"),
        F.sum("w").alias("w_sum"),
        F.count("w").alias("w_n"),
    )
    joined = facts.join(per_athlete, "athlete_id")
    grouped = joined.groupBy(*GROUPS).agg(
        F.count(F.lit(1)).alias("athletes"),
        F.sum("rows").alias("entries"),
        F.sum("h_sum").alias("h_sum"),
        F.sum("h_n").alias("h_n"),
        F.sum("w_sum").alias("w_sum"),
        F.sum("w_n").alias("w_n"),
    )
    return grouped.select(
        *GROUPS,
        "athletes",
        "entries",
        nan_to_null(F.when(F.col("h_n") > 0, F.col("h_sum") / F.col("h_n"))).alias("avg_height"),
        nan_to_null(F.when(F.col("w_n") > 0, F.col("w_sum") / F.col("w_n"))).alias("avg_weight"),
    )


def pair_facts(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded messages with an athlete id, ready to be joined to bio rows."""
    decoded = decode_messages(messages, ("country_noc", "sport", "athlete_id", "medal"), keep)
    return decoded.select(
        F.col("athlete_id").alias("athlete_id_text"),
        integer_literal(F.col("athlete_id")).alias("athlete_id"),
        "sport",
        "medal",
        "country_noc",
        *keep,
    ).where(F.col("athlete_id").isNotNull())


def pair_dims(bio: DataFrame) -> DataFrame:
    """Bio rows with both measures, as the enriched pairs show them."""
    return valid_bio(bio).select("athlete_id", "sex", "height", "weight")


def pair_columns(joined: DataFrame) -> DataFrame:
    """The columns of the enriched pairs."""
    return joined.select(
        F.col("athlete_id_text").alias("athlete_id"), "sport", "medal", "sex", "country_noc", "height", "weight"
    )


def enriched_pairs(messages: DataFrame, bio: DataFrame) -> DataFrame:
    """Decoded messages joined to valid bio rows, one row per matching pair.

    The pairs are the output, so nothing can be aggregated away first.
    Adaptive execution splits the join partitions of athletes that hold a large
    share of the messages, so every message is read and parsed once.
    """
    return pair_columns(pair_facts(messages).join(pair_dims(bio), "athlete_id"))


def table_to_topic(results: DataFrame, topic: Topic) -> int | None:
    """Publish every result row as one keyless JSON message; returns the row count."""
    messages, observation = observe_rows(encode_row_json(results), "published")
    topic.publish(messages)
    published = observation.get.get("rows")
    log.info("published %s messages to %s", published, topic.name)
    return published


def publish_averages(averages: DataFrame, staging_path: str, agg_topic: Topic, agg_table: AppendTable) -> DataFrame:
    """Fan one result out to the aggregate topic and the aggregate table.

    The result is written once to a staging folder and both sinks read that
    copy, so they receive identical rows and timestamps and a lost executor
    does not recompute the join.  The two sinks are not one transaction.
    """
    staged = stage(averages, staging_path)
    agg_topic.publish(encode_row_json(staged))
    agg_table.append(staged)
    return staged


def log_bio_counts(bio: DataFrame) -> tuple[int, int]:
    """Count and log bio rows loaded and kept by the measure filter, in one pass."""
    row = bio.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count(F.when(F.col("height").isNotNull() & F.col("weight").isNotNull(), 1)).alias("kept"),
    ).first()
    log.info("bio rows loaded: %d, kept after the measure filter: %d", row.loaded, row.kept)
    return row.loaded, row.kept


def run_topic_enrichment(
    spark: SparkSession,
    results_topic: Topic,
    bio: DataFrame,
    agg_topic: Topic,
    agg_table: AppendTable,
    staging_path: str,
    at: datetime | None = None,
) -> DataFrame:
    """Read the whole results topic, average it and publish the averages."""
    log_bio_counts(bio)
    messages = results_topic.read(spark)
    averages = topic_enrichment_avg(messages, bio, at)
    return publish_averages(averages, staging_path, agg_topic, agg_table)


def replay_and_enrich(
    spark: SparkSession,
    results: DataFrame,
    results_topic: Topic,
    bio: DataFrame,
    agg_topic: Topic,
    agg_table: AppendTable,
    staging_path: str,
    at: datetime | None = None,
) -> DataFrame:
    """Append the result table to the topic, then run the enrichment over the whole topic."""
    log.info("result rows loaded: %s", table_to_topic(results, results_topic))
    return run_topic_enrichment(spark, results_topic, bio, agg_topic, agg_table, staging_path, at)


def topic_stage_counts(messages: DataFrame, bio: DataFrame) -> DataFrame:
    """Row counts at each stage of the enrichment job, as (stage, rows)."""
    bio_counts = bio.agg(
        F.count(F.lit(1)).alias("bio_loaded"),
        F.count(F.when(F.col("height").isNotNull() & F.col("weight").isNotNull(), 1)).alias("bio_valid"),
    )
    decoded = decode_messages(messages)
    any_field = F.lit(False)
    for name in RESULT_FIELDS:
        any_field = any_field | F.col(name).isNotNull()
    message_counts = decoded.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count(F.when(any_field, 1)).alias("messages_decoded"),
    )
    sums = pair_group_means(
        message_facts(messages), measure_dims(bio), "athlete_id", ["sport", "medal", "country_noc"], ["sex"], MEASURES
    )
    joined_counts = sums.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("joined"),
        F.count(F.lit(1)).alias("groups"),
    )
    out = None
    for frame, names in (
        (bio_counts, ("bio_loaded", "bio_valid")),
        (message_counts, ("messages_read", "messages_decoded")),
        (joined_counts, ("joined", "groups")),
    ):
        part = unpivot_counts(frame, names)
        out = part if out is None else out.unionByName(part)
    return out


def unpivot_counts(frame: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Turn a one-row frame of named counts into (stage, rows) rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return frame.selectExpr(f"stack({len(names)}, {pairs}) AS (stage, rows)")


# Reference SQL (DuckDB, tables as views under their names).  DECODED is the
# results topic decoded into the eleven fields, medal 'nan' as NULL; W(weight)
# is the lenient double reading of weight text.

DECODED_MESSAGES_SQL = """
WITH t AS (SELECT "offset", decode(value) AS txt FROM result_messages),
j AS (SELECT "offset", CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS o FROM t)
SELECT json_extract_string(o, '$.edition') AS edition,
       json_extract_string(o, '$.edition_id') AS edition_id,
       json_extract_string(o, '$.country_noc') AS country_noc,
       json_extract_string(o, '$.sport') AS sport,
       json_extract_string(o, '$.event') AS event,
       json_extract_string(o, '$.result_id') AS result_id,
       json_extract_string(o, '$.athlete') AS athlete,
       json_extract_string(o, '$.athlete_id') AS athlete_id,
       json_extract_string(o, '$.pos') AS pos,
       nullif(json_extract_string(o, '$.medal'), 'nan') AS medal,
       json_extract_string(o, '$.isTeamSport') AS isTeamSport,
       "offset"
FROM j
"""

TOPIC_READ_DECODE_SQL = f"""
SELECT edition, edition_id, country_noc, sport, event, result_id, athlete, athlete_id, pos, medal, isTeamSport
FROM ({DECODED_MESSAGES_SQL})
"""

VALID_BIO_SQL = """
SELECT athlete_id, sex, height, weight,
       CASE WHEN regexp_full_match(weight, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                 OR regexp_full_match(lower(weight), '\\s*[+-]?(nan|inf|infinity)\\s*')
            THEN TRY_CAST(trim(weight) AS DOUBLE) END AS w
FROM athlete_bio WHERE height IS NOT NULL AND weight IS NOT NULL
"""

ENRICHED_RESULTS_EXPORT_SQL = f"""
WITH m AS ({DECODED_MESSAGES_SQL}), b AS ({VALID_BIO_SQL})
SELECT m.athlete_id, m.sport, m.medal, b.sex, m.country_noc, b.height, b.weight
FROM m JOIN b ON CASE WHEN regexp_full_match(m.athlete_id, '\\s*[+-]?[0-9]+\\s*')
                      THEN TRY_CAST(trim(m.athlete_id) AS BIGINT) END = b.athlete_id
"""

# Topic-rule averages over result rows (athlete_id, sport, medal, country_noc) in FACTS.
_TOPIC_AVERAGES_SQL = """
WITH f AS ({facts}), b AS ({bio})
SELECT f.sport, f.medal, b.sex, f.country_noc,
       CASE WHEN bool_or(CAST(b.height AS VARCHAR) = 'nan') THEN NULL ELSE avg(b.height) END AS avg_height,
       CASE WHEN bool_or(CAST(b.w AS VARCHAR) = 'nan') THEN NULL ELSE avg(b.w) END AS avg_weight
FROM f JOIN b ON f.athlete_id = b.athlete_id
GROUP BY f.sport, f.medal, b.sex, f.country_noc
"""

RESULTS_GROUP_AVG_SQL = _TOPIC_AVERAGES_SQL.format(
    facts="SELECT athlete_id, sport, nullif(medal, 'nan') AS medal, country_noc FROM athlete_event_results",
    bio=VALID_BIO_SQL,
)

TOPIC_ENRICHMENT_AVG_SQL = _TOPIC_AVERAGES_SQL.format(
    facts=f"""SELECT CASE WHEN regexp_full_match(athlete_id, '\\s*[+-]?[0-9]+\\s*')
                          THEN TRY_CAST(trim(athlete_id) AS BIGINT) END AS athlete_id,
                     sport, medal, country_noc FROM ({DECODED_MESSAGES_SQL})""",
    bio=VALID_BIO_SQL,
)

SPORT_SEX_AVG_SQL = f"""
WITH b AS ({VALID_BIO_SQL})
SELECT r.sport, b.sex, count(*) AS entries, count(DISTINCT r.athlete_id) AS athletes,
       CASE WHEN bool_or(CAST(b.height AS VARCHAR) = 'nan') THEN NULL ELSE avg(b.height) END AS avg_height,
       CASE WHEN bool_or(CAST(b.w AS VARCHAR) = 'nan') THEN NULL ELSE avg(b.w) END AS avg_weight
FROM athlete_event_results r JOIN b ON r.athlete_id = b.athlete_id
GROUP BY r.sport, b.sex
"""

GROUP_AVG_PER_ATHLETE_SQL = f"""
WITH r AS (
  SELECT athlete_id, sport, nullif(medal, 'nan') AS medal, country_noc, count(*) AS n
  FROM athlete_event_results WHERE athlete_id IS NOT NULL
  GROUP BY athlete_id, sport, nullif(medal, 'nan'), country_noc
), v AS (SELECT DISTINCT athlete_id, sex, height, weight, w FROM ({VALID_BIO_SQL})),
j AS (SELECT r.sport, r.medal, v.sex, r.country_noc, r.athlete_id, r.n, v.height, v.w
      FROM r JOIN v ON r.athlete_id = v.athlete_id),
e AS (SELECT sport, medal, sex, country_noc, athlete_id, max(n) AS n FROM j
      GROUP BY sport, medal, sex, country_noc, athlete_id),
a AS (SELECT sport, medal, sex, country_noc, count(*) AS athletes, CAST(sum(n) AS BIGINT) AS entries FROM e
      GROUP BY sport, medal, sex, country_noc),
m AS (SELECT sport, medal, sex, country_noc,
             CASE WHEN bool_or(CAST(height AS VARCHAR) = 'nan') THEN NULL ELSE avg(height) END AS avg_height,
             CASE WHEN bool_or(CAST(w AS VARCHAR) = 'nan') THEN NULL ELSE avg(w) END AS avg_weight
      FROM j GROUP BY sport, medal, sex, country_noc)
SELECT a.sport, a.medal, a.sex, a.country_noc, athletes, entries, avg_height, avg_weight
FROM a JOIN m ON a.sport IS NOT DISTINCT FROM m.sport AND a.medal IS NOT DISTINCT FROM m.medal
  AND a.sex IS NOT DISTINCT FROM m.sex AND a.country_noc IS NOT DISTINCT FROM m.country_noc
"""

TOPIC_STAGE_COUNTS_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
j AS ({ENRICHED_RESULTS_EXPORT_SQL}),
g AS ({TOPIC_ENRICHMENT_AVG_SQL})
SELECT 'bio_loaded' AS stage, count(*) AS rows FROM athlete_bio
UNION ALL SELECT 'bio_valid', count(*) FROM athlete_bio WHERE height IS NOT NULL AND weight IS NOT NULL
UNION ALL SELECT 'messages_read', count(*) FROM result_messages
UNION ALL SELECT 'messages_decoded', count(*) FROM d
  WHERE coalesce(edition, edition_id, country_noc, sport, event, result_id, athlete, athlete_id, pos, medal,
                 isTeamSport) IS NOT NULL
UNION ALL SELECT 'joined', count(*) FROM j
UNION ALL SELECT 'groups', count(*) FROM g
"""
# NaN tests in the SQL compare the text form: DuckDB folds isnan() on Parquet
# columns from column statistics, which leave NaN out.
