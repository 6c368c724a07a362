"""Reports over the append-only aggregate table.

Every enrichment run appends one row per group it saw, stamped with the
run's processing time; at-least-once delivery can append a run twice.
Groups are (sport, medal, sex, country_noc) with NULL equal to NULL.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.sources.jdbc import AppendTable

GROUPS = ("sport", "medal", "sex", "country_noc")
COLUMNS = (*GROUPS, "avg_height", "avg_weight", "timestamp")


def history_dedup(history: DataFrame) -> DataFrame:
    """Drop rows that a repeated delivery wrote twice."""
    return history.select(*COLUMNS).distinct()


def history_latest_snapshot(history: DataFrame) -> DataFrame:
    """The latest row of each group.

    Computed as a grouped maximum of (timestamp, avg_height, avg_weight), so
    ties at the latest timestamp go to the larger height, then weight, with
    NULL below any number; it is a partial aggregation, not a sort of each
    group's history.
    """
    latest = history.groupBy(*GROUPS).agg(
        F.max(F.struct("timestamp", "avg_height", "avg_weight")).alias("latest")
    )
    return latest.select(
        *GROUPS,
        F.col("latest.avg_height").alias("avg_height"),
        F.col("latest.avg_weight").alias("avg_weight"),
        F.col("latest.timestamp").alias("timestamp"),
    )


def history_run_summary(history: DataFrame) -> DataFrame:
    """Rows, groups, repeats and NULL averages of each run (timestamp)."""
    return (
        history.groupBy("timestamp")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct(*GROUPS)).alias("groups"),
            F.count(F.when(F.col("avg_height").isNull(), 1)).alias("null_heights"),
            F.count(F.when(F.col("avg_weight").isNull(), 1)).alias("null_weights"),
        )
        .select(
            "timestamp",
            "rows",
            "groups",
            (F.col("rows") > F.col("groups")).alias("repeated"),
            "null_heights",
            "null_weights",
        )
    )


def history_group_drift(history: DataFrame) -> DataFrame:
    """Change of each group's averages between consecutive runs that reported it.

    Exact repeats are dropped first; several rows of one group at one
    timestamp are averaged.  The window holds one row per run of a group.
    """
    per_run = (
        history_dedup(history)
        .groupBy(*GROUPS, "timestamp")
        .agg(F.avg("avg_height").alias("h"), F.avg("avg_weight").alias("w"))
    )
    order = Window.partitionBy(*GROUPS).orderBy("timestamp")
    with_prev = per_run.select(
        *GROUPS,
        F.lag("timestamp").over(order).alias("prev_timestamp"),
        "timestamp",
        (F.col("h") - F.lag("h").over(order)).alias("delta_height"),
        (F.col("w") - F.lag("w").over(order)).alias("delta_weight"),
    )
    return with_prev.where(F.col("prev_timestamp").isNotNull())


def append_run(table: AppendTable, run_rows: DataFrame) -> None:
    """Append one run's rows; earlier rows stay."""
    table.append(run_rows.select(*COLUMNS))


def append_and_snapshot(spark, table: AppendTable, run_rows: DataFrame) -> DataFrame:
    """Append a run and return the table's latest row per group."""
    append_run(table, run_rows)
    return history_latest_snapshot(table.read(spark))


def later_than(history: DataFrame, at: datetime) -> datetime:
    """``at``, moved just past the table's latest timestamp if it is not later already."""
    latest = history.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    start = datetime(1970, 1, 1, tzinfo=timezone.utc)
    if latest is not None and start + timedelta(microseconds=latest) >= at.astimezone(timezone.utc):
        return (start + timedelta(microseconds=latest, milliseconds=1)).astimezone(at.tzinfo)
    return at


# Reference SQL (DuckDB, tables as views under their names) for the reports above.

HISTORY_DEDUP_SQL = """
SELECT DISTINCT sport, medal, sex, country_noc, avg_height, avg_weight, CAST("timestamp" AS TIMESTAMP) AS "timestamp"
FROM aggregated_history
"""

HISTORY_LATEST_SNAPSHOT_SQL = """
SELECT sport, medal, sex, country_noc, avg_height, avg_weight, CAST("timestamp" AS TIMESTAMP) AS "timestamp" FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sport, medal, sex, country_noc
    ORDER BY "timestamp" DESC, avg_height DESC NULLS LAST, avg_weight DESC NULLS LAST) AS rn
  FROM aggregated_history
) WHERE rn = 1
"""

HISTORY_RUN_SUMMARY_SQL = """
WITH r AS (
  SELECT "timestamp", count(*) AS rows, count(*) FILTER (WHERE avg_height IS NULL) AS null_heights,
         count(*) FILTER (WHERE avg_weight IS NULL) AS null_weights
  FROM aggregated_history GROUP BY "timestamp"
), g AS (
  SELECT "timestamp", count(*) AS groups FROM (
    SELECT DISTINCT "timestamp", sport, medal, sex, country_noc FROM aggregated_history
  ) GROUP BY "timestamp"
)
SELECT CAST(r."timestamp" AS TIMESTAMP) AS "timestamp", rows, groups, rows > groups AS repeated, null_heights,
       null_weights
FROM r JOIN g ON r."timestamp" = g."timestamp"
"""

HISTORY_GROUP_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT * FROM aggregated_history),
p AS (
  SELECT sport, medal, sex, country_noc, "timestamp", avg(avg_height) AS h, avg(avg_weight) AS w
  FROM d GROUP BY sport, medal, sex, country_noc, "timestamp"
), l AS (
  SELECT sport, medal, sex, country_noc,
         CAST(lag("timestamp") OVER win AS TIMESTAMP) AS prev_timestamp, CAST("timestamp" AS TIMESTAMP) AS "timestamp",
         h - lag(h) OVER win AS delta_height, w - lag(w) OVER win AS delta_weight
  FROM p WINDOW win AS (PARTITION BY sport, medal, sex, country_noc ORDER BY "timestamp")
)
SELECT * FROM l WHERE prev_timestamp IS NOT NULL
"""
