"""Athlete versions from the keyed topic of athlete changes.

A message's key is the athlete id and its value the athlete's whole new row,
or NULL when the athlete was deleted.  Changes are ordered by timestamp, then
offset; of several changes of an athlete at one timestamp only the last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.casts import lenient_double
from podium.functions.json import decode_results, payload_text
from podium.functions.nulls import nan_to_null
from podium.operators.timelines import carried
from podium.plans.enrichment import GROUPS, message_facts

ATHLETE_FIELDS = ("name", "sex", "height", "weight", "country", "country_noc")


def read_changes(messages: DataFrame) -> DataFrame:
    """Messages with ``athlete_id``, ``deleted`` and ``row``, the athlete's new row.

    ``usable`` is false where the key isn't an id in decimal digits or the
    value is neither NULL nor a single JSON object.
    """
    key = payload_text(F.col("key"))
    parsed = F.struct(
        F.when(key.rlike(r"^[0-9]+\z"), key.try_cast("bigint")).alias("athlete_id"),
        F.col("value").isNull().alias("deleted"),
        decode_results(payload_text(F.col("value")), ATHLETE_FIELDS).alias("row"),
        *messages.columns,
    )
    # A one-row generator keeps filters from parsing each value a second time.
    read = messages.select(F.inline(F.array(parsed)))
    height = lenient_double(F.col("row.height"))
    return read.withColumn(
        "usable", F.col("athlete_id").isNotNull() & (F.col("deleted") | F.col("row").isNotNull())
    ).withColumn("row", F.when(F.col("row").isNotNull(), F.col("row").withField("height", height)))


def usable_changes(messages: DataFrame) -> DataFrame:
    """``athlete_id, timestamp, offset, state`` of usable changes; ``state`` is (deleted, row)."""
    return read_changes(messages).where("usable").select(
        "athlete_id", "timestamp", "offset", F.struct("deleted", "row").alias("state")
    )


def unusable_changes(messages: DataFrame) -> DataFrame:
    """Messages that name no athlete or hold no athlete row, as they came."""
    return read_changes(messages).where(~F.col("usable")).select(*messages.columns)


def states(messages: DataFrame) -> DataFrame:
    """The state each athlete was left in at each timestamp of a change."""
    return usable_changes(messages).groupBy("athlete_id", "timestamp").agg(F.max_by("state", "offset").alias("state"))


def newest_changes(changes: DataFrame) -> DataFrame:
    """Each athlete's change with the largest timestamp, then the largest offset."""
    whole = F.struct("timestamp", "offset", "state")
    newest = changes.groupBy("athlete_id").agg(F.max_by(whole, F.struct("timestamp", "offset")).alias("newest"))
    return newest.select("athlete_id", "newest.*")


def current_athletes(newest: DataFrame) -> DataFrame:
    """The athletes whose newest change isn't a deletion, with that change's columns and time."""
    return newest.where(~F.col("state.deleted")).select(
        "athlete_id", "state.row.*", F.col("timestamp").alias("changed_at")
    )


def hour(timestamp: str) -> Column:
    return F.date_trunc("hour", timestamp)


def version_history(known: DataFrame) -> DataFrame:
    """One row per athlete version with the period in which it held, from :func:`states`.

    A change that leaves every column as it was starts no version, unless the
    athlete had been deleted.  ``valid_to`` is NULL for versions still in force.
    """
    changes = known.withColumn("hour", hour("timestamp"))
    turns = carried(changes, "athlete_id", "hour", "timestamp", "state", "before").where(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    ended = carried(turns, "athlete_id", "hour", "timestamp", "timestamp", "valid_to", backwards=True)
    return ended.where(~F.col("state.deleted")).select(
        "athlete_id", "state.row.*", F.col("timestamp").alias("valid_from"), "valid_to"
    )


def averages_as_of(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Average measures per sport, medal, sex and result country, as they were when each message was made.

    ``known`` holds the athletes' :func:`states`.  A message counts if its athlete had a height and a weight at that time.
    """
    results = message_facts(messages, ("timestamp",)).where(F.col("athlete_id").isNotNull())
    # At equal timestamps the change comes before the message.
    events = known.withColumn("at", F.struct("timestamp", F.lit(0).alias("turn"))).unionByName(
        results.withColumn("at", F.struct("timestamp", F.lit(1).alias("turn"))), allowMissingColumns=True
    )
    dated = carried(events.withColumn("hour", hour("timestamp")), "athlete_id", "hour", "at", "state", "then")
    counted = dated.where("at.turn = 1 AND then.row.height IS NOT NULL AND then.row.weight IS NOT NULL").select(
        "sport",
        "medal",
        F.col("then.row.sex").alias("sex"),
        "country_noc",
        F.col("then.row.height").alias("height"),
        lenient_double(F.col("then.row.weight")).alias("weight"),
    )
    return counted.groupBy(*GROUPS).agg(
        F.count(F.lit(1)).alias("entries"),
        nan_to_null(F.avg("height")).alias("avg_height"),
        nan_to_null(F.avg("weight")).alias("avg_weight"),
    )


VERSION_HISTORY_SQL = r"""
WITH m AS (
  SELECT try_cast(decode("key") AS BIGINT) AS athlete_id, "timestamp", "offset", value IS NULL AS deleted,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM bio_changes WHERE regexp_full_match(decode("key"), '[0-9]+')
), c AS (
  SELECT athlete_id, CAST("timestamp" AS TIMESTAMP) AS ts, "offset", deleted, j ->> '$.name' AS name,
         j ->> '$.sex' AS sex, try_cast(j ->> '$.height' AS DOUBLE) AS height, j ->> '$.weight' AS weight,
         j ->> '$.country' AS country, j ->> '$.country_noc' AS country_noc
  FROM m WHERE deleted OR json_type(j) = 'OBJECT'
), l AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY athlete_id, ts ORDER BY "offset" DESC) = 1
), s AS (
  SELECT *, row(deleted, name, sex, height, weight, country, country_noc) AS state FROM l
), t AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY athlete_id ORDER BY ts)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
), v AS (
  SELECT *, lead(ts) OVER (PARTITION BY athlete_id ORDER BY ts) AS valid_to FROM t
)
SELECT athlete_id, name, sex, height, weight, country, country_noc, ts AS valid_from, valid_to FROM v WHERE NOT deleted
"""

CURRENT_ATHLETES_SQL = r"""
WITH c AS (
  SELECT try_cast(decode("key") AS BIGINT) AS athlete_id, "timestamp", "offset",
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j, value IS NULL AS deleted
  FROM bio_changes WHERE regexp_full_match(decode("key"), '[0-9]+')
), l AS (
  SELECT * FROM c WHERE deleted OR json_type(j) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY "timestamp" DESC, "offset" DESC) = 1
)
SELECT athlete_id, j ->> '$.name' AS name, j ->> '$.sex' AS sex, try_cast(j ->> '$.height' AS DOUBLE) AS height,
       j ->> '$.weight' AS weight, j ->> '$.country' AS country, j ->> '$.country_noc' AS country_noc,
       CAST("timestamp" AS TIMESTAMP) AS changed_at
FROM l WHERE NOT deleted
"""

AVERAGES_AS_OF_SQL = rf"""
WITH versions AS ({VERSION_HISTORY_SQL}), p AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j, CAST("timestamp" AS TIMESTAMP) AS ts
  FROM result_messages
), m AS (
  SELECT CASE WHEN regexp_full_match(trim(j ->> '$.athlete_id'), '[+-]?[0-9]+')
              THEN try_cast(trim(j ->> '$.athlete_id') AS BIGINT) END AS athlete_id,
         j ->> '$.sport' AS sport, nullif(j ->> '$.medal', 'nan') AS medal, j ->> '$.country_noc' AS country_noc, ts
  FROM p WHERE json_type(j) = 'OBJECT'
), f AS (
  SELECT m.sport, m.medal, v.sex, m.country_noc, v.height AS h, try_cast(v.weight AS DOUBLE) AS w
  FROM m JOIN versions v ON m.athlete_id = v.athlete_id AND v.valid_from <= m.ts
                        AND (v.valid_to IS NULL OR m.ts < v.valid_to)
  WHERE v.height IS NOT NULL AND v.weight IS NOT NULL
)
SELECT sport, medal, sex, country_noc, count(*) AS entries,
       CASE WHEN bool_or(h::VARCHAR = 'nan') THEN NULL ELSE avg(h) END AS avg_height,
       CASE WHEN bool_or(w::VARCHAR = 'nan') THEN NULL ELSE avg(w) END AS avg_weight
FROM f GROUP BY ALL
"""
