"""The lake refresh: landing CSV to bronze, bronze to silver, silver to gold.

* **bronze** is a typed copy of each landed extract kind;
* **silver** has every text column cleaned by the allow-list and repeated
  rows removed, so rows that differed only in removed characters merge;
* **gold** (``avg_stats``) averages athlete height and weight, read as 32-bit
  floats, per result sport and medal and athlete sex and country.

Each layer is replaced on every run.  Stages share nothing but the layer
folders, so each can also run on its own.  A failed stage raises and the
stages after it do not run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.casts import lenient_float
from podium.functions.text import clean_text
from podium.functions.time import as_of_literal
from podium.operators.aggregates import (
    dedup_rows,
    mean_of,
    observe_rows,
    pair_group_means,
)
from podium.operators.columns import map_string_columns
from podium.sources.landing import parse_landed, read_csv_files, without_cr
from podium.sources.tables import overwrite_parquet, read_layer

log = logging.getLogger(__name__)

BIO = "athlete_bio"
RESULTS = "athlete_event_results"
GOLD_TABLE = "avg_stats"


@dataclass(frozen=True)
class Lake:
    """Folder layout of the lake: ``<root>/<layer>/<table>``."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def bronze(self, table: str) -> str:
        return self.path("bronze", table)

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    @property
    def gold(self) -> str:
        return self.path("gold", GOLD_TABLE)


def landing_to_bronze(spark: SparkSession, lines: DataFrame, table: str, lake: Lake) -> DataFrame:
    """Parse the landed extracts of ``table`` into the bronze layer.

    Logs the inferred schema and the number of rows written; the row count
    comes from an observation on the write, not from another scan.
    """
    typed, columns = parse_landed(lines, table)
    for column in columns:
        log.info("bronze %s column %d %s %s", table, column.position, column.name, column.type)
    observed, observation = observe_rows(typed, f"bronze_{table}")
    overwrite_parquet(observed, lake.bronze(table))
    log.info("bronze %s: read %s rows", table, observation.get.get("rows"))
    return read_layer(spark, f"{lake.root}/bronze", table)


def files_to_bronze(
    spark: SparkSession, csv_path: str, table: str, lake: Lake, schema: str | None = None
) -> DataFrame:
    """Load landed CSV files (header row) into the bronze layer.

    This is the file-based form of :func:`landing_to_bronze` for a landing
    folder holding the extracts as files.  Without ``schema`` Spark's CSV
    reader infers the types in its own pass over the files; with a DDL
    ``schema`` the load reads the files once.
    """
    df = read_csv_files(spark, csv_path, schema)
    log.info("bronze %s schema: %s", table, df.schema.simpleString())
    observed, observation = observe_rows(df, f"bronze_files_{table}")
    overwrite_parquet(observed, lake.bronze(table))
    log.info("bronze %s: read %s rows", table, observation.get.get("rows"))
    return read_layer(spark, f"{lake.root}/bronze", table)


def clean_and_dedup(df: DataFrame) -> DataFrame:
    """Clean every string column, then keep one copy of equal rows."""
    return dedup_rows(map_string_columns(df, clean_text))


def bronze_to_silver(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Clean and deduplicate one bronze table into the silver layer."""
    silver = clean_and_dedup(read_layer(spark, f"{lake.root}/bronze", table))
    observed, observation = observe_rows(silver, f"silver_{table}")
    overwrite_parquet(observed, lake.silver(table))
    log.info("silver %s: wrote %s rows", table, observation.get.get("rows"))
    return read_layer(spark, f"{lake.root}/silver", table)


def gold_sums(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Sums and counts of float32 height and weight per result sport and medal, bio sex and country.

    Every (result, bio) pair with equal non-NULL ``athlete_id`` is one value.
    """
    facts = results.select("athlete_id", "sport", "medal")
    dims = bio.select(
        "athlete_id",
        "sex",
        "country_noc",
        lenient_float(F.col("height")).alias("height"),
        lenient_float(F.col("weight")).alias("weight"),
    )
    return pair_group_means(
        facts, dims, "athlete_id", ["sport", "medal"], ["sex", "country_noc"], ["height", "weight"]
    )


def gold_averages(results: DataFrame, bio: DataFrame, at: datetime | None = None) -> DataFrame:
    """The averages of :func:`gold_sums`.

    An average is NULL when its group has no number and NaN when any value
    is NaN.  ``calculation_ts`` is one instant for all rows.
    """
    return gold_sums(results, bio).select(
        "sport",
        "medal",
        "sex",
        "country_noc",
        mean_of("weight").alias("avg_weight"),
        mean_of("height").alias("avg_height"),
        as_of_literal(at).alias("calculation_ts"),
    )


def silver_to_gold(
    spark: SparkSession, lake: Lake, at: datetime | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Build the gold ``avg_stats`` table from the silver layer.

    ``partition_by`` (for example ``["sport"]``) lays the table out in
    folders so readers filtering on those columns skip the rest.
    """
    results = read_layer(spark, f"{lake.root}/silver", RESULTS)
    bio = read_layer(spark, f"{lake.root}/silver", BIO)
    gold = gold_averages(results, bio, at)
    observed, observation = observe_rows(gold, "gold")
    overwrite_parquet(observed, lake.gold, partition_by)
    log.info("gold: wrote %s rows", observation.get.get("rows"))
    return spark.read.parquet(lake.gold)


def lake_refresh(spark: SparkSession, lines: DataFrame, lake: Lake, at: datetime | None = None) -> DataFrame:
    """Run every stage in order and return the gold table."""
    for table in (BIO, RESULTS):
        landing_to_bronze(spark, lines, table, lake)
    for table in (BIO, RESULTS):
        bronze_to_silver(spark, lake, table)
    return silver_to_gold(spark, lake, at)


def joined_pairs(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Number of (result, bio) pairs with equal non-NULL ``athlete_id``.

    Counted from per-id row counts on each side, so no pair is materialised.
    """
    r = results.where(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("r")
    )
    b = bio.where(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("b")
    )
    return r.join(b, "athlete_id").agg(F.coalesce(F.sum(F.col("r") * F.col("b")), F.lit(0)).alias("rows"))


def stage_counts(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Row counts of a finished refresh: landing, bronze, silver, joined, gold."""

    def count(df: DataFrame, stage: str, kind: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(kind).alias("kind"), "rows"
        )

    data_lines = lines.where((F.col("line_no") > 1) & (without_cr(F.col("line")) != ""))
    parts = []
    for table in (BIO, RESULTS):
        parts.append(count(data_lines.where(F.col("path").startswith(f"landing/{table}/")), "landing", table))
        parts.append(count(read_layer(spark, f"{lake.root}/bronze", table), "bronze", table))
        parts.append(count(read_layer(spark, f"{lake.root}/silver", table), "silver", table))
    silver_results = read_layer(spark, f"{lake.root}/silver", RESULTS)
    silver_bio = read_layer(spark, f"{lake.root}/silver", BIO)
    parts.append(
        joined_pairs(silver_results, silver_bio).select(
            F.lit("joined").alias("stage"), F.lit("gold").alias("kind"), F.col("rows").cast("bigint")
        )
    )
    parts.append(count(spark.read.parquet(lake.gold), "gold", "gold"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
