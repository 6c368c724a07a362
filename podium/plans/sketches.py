"""Distinct counts, frequent events and quantiles in bounded memory per task.

* distinct athletes use HyperLogLog++ (``approx_count_distinct``), whose
  per-group sketch has a fixed size however many rows a sport holds;
* frequent events come from a frequent-items sketch (``approx_top_k``) of a
  fixed number of counters, whatever the number of distinct events;
* height quartiles are exact: matched pairs are reduced to a weighted
  histogram of distinct heights per group before a window walks it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.aggregates import weighted_quantiles

# Counters of the frequent-items sketch; a count is off by at most about 3.5
# rows in this many, and exact while there are fewer distinct events.
TRACKED_EVENTS = 10_000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def approx_distinct_athletes_by_sport(results: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct athletes per sport."""
    return results.groupBy("sport").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("athlete_id", relative_error).cast("double").alias("athletes_estimate"),
    )


def approx_frequent_events(results: DataFrame, share: float = 0.02) -> DataFrame:
    """Events, as (sport, event), holding at least ``share`` of all result rows.

    No more than ``1 / share`` events can; twice as many candidates leave room
    for the sketch's error.  NULL is a value like any other.
    """
    event = F.to_json(F.struct("sport", "event"))
    sketch = F.call_function("approx_top_k", event, F.lit(math.ceil(2 / share)), F.lit(TRACKED_EVENTS))
    found = results.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    return (
        found.select("total", F.inline("top"))
        .where(F.col("count") >= F.lit(share) * F.col("total"))
        .select(F.from_json("item", "sport string, event string").alias("e"), F.col("count").cast("double").alias("rows_estimate"))
        .select("e.*", "rows_estimate")
    )


def approx_height_quantiles(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Quartiles of bio height per result sport and bio sex over matched pairs."""
    facts = (
        results.where(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", "sport")
        .agg(F.count(F.lit(1)).alias("r"))
    )
    heights = (
        bio.where(F.col("athlete_id").isNotNull() & F.col("height").isNotNull() & ~F.isnan("height"))
        .groupBy("athlete_id", "sex", "height")
        .agg(F.count(F.lit(1)).alias("b"))
    )
    values = facts.join(heights, "athlete_id").select(
        "sport", "sex", "height", (F.col("r") * F.col("b")).alias("w")
    )
    quantiles = weighted_quantiles(values, ["sport", "sex"], "height", "w", QUARTILES)
    return quantiles.select("sport", "sex", F.col("n").cast("bigint"), "p25", "p50", "p75")


# Reference SQL (DuckDB, tables as views under their names).  It states exact
# counts, which the sketch gives too while it has a counter for every event.

APPROX_FREQUENT_EVENTS_SQL = """
SELECT sport, event, CAST(count(*) AS DOUBLE) AS rows_estimate
FROM athlete_event_results GROUP BY sport, event
HAVING count(*) >= 0.02 * (SELECT count(*) FROM athlete_event_results)
"""

APPROX_HEIGHT_QUANTILES_SQL = """
WITH v AS (
  SELECT r.sport, b.sex, b.height
  FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
  WHERE b.height IS NOT NULL AND NOT CAST(b.height AS VARCHAR) = 'nan'
), h AS (SELECT sport, sex, height, count(*) AS w FROM v GROUP BY sport, sex, height),
c AS (
  SELECT sport, sex, height,
         sum(w) OVER (PARTITION BY sport, sex ORDER BY height ROWS UNBOUNDED PRECEDING) AS cum,
         sum(w) OVER (PARTITION BY sport, sex) AS n
  FROM h
)
SELECT sport, sex, CAST(max(n) AS BIGINT) AS n,
       min(height) FILTER (WHERE cum >= 0.25 * n) AS p25,
       min(height) FILTER (WHERE cum >= 0.5 * n) AS p50,
       min(height) FILTER (WHERE cum >= 0.75 * n) AS p75
FROM c GROUP BY sport, sex
"""
