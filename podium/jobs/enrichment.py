"""Topic enrichment jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.jobs import inputs
from podium.plans import enrichment, profiles, versions
from podium.session import run_dir
from podium.sources.jdbc import AppendTable
from podium.sources.tables import overwrite_parquet, stage
from podium.sources.topics import Topic

AGGREGATE_TOPIC = "athlete_aggregates"


def results_group_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Topic-rule averages straight from the relational tables."""
    return enrichment.results_group_avg(inputs.results(spark, folder), inputs.bio(spark, folder))


def sport_sex_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Topic-rule averages per sport and sex."""
    return enrichment.sport_sex_avg(inputs.results(spark, folder), inputs.bio(spark, folder))


def group_avg_per_athlete(spark: SparkSession, folder: str) -> DataFrame:
    """Topic-rule averages counting each athlete version once per group."""
    return enrichment.group_avg_per_athlete(inputs.results(spark, folder), inputs.bio(spark, folder))


def topic_read_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every results-topic message decoded into the eleven fields."""
    return enrichment.decode_messages(inputs.messages(spark, folder))


def enriched_results_export(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages joined to athletes with both measures, one row per pair."""
    return enrichment.enriched_pairs(inputs.messages(spark, folder), inputs.bio(spark, folder))


def topic_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the enrichment job."""
    return enrichment.topic_stage_counts(inputs.messages(spark, folder), inputs.bio(spark, folder))


def bio_required_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Bio rows with both measures present."""
    return profiles.bio_required_measures(inputs.bio(spark, folder))


def topic_enrichment_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Average the whole results topic and publish to the aggregate topic and table."""
    base = run_dir(spark, "enrichment")
    return enrichment.run_topic_enrichment(
        spark,
        inputs.results_topic(spark, folder),
        inputs.bio(spark, folder),
        Topic(AGGREGATE_TOPIC, path=f"{base}/topics/{AGGREGATE_TOPIC}"),
        AppendTable(path=f"{base}/tables/aggregated_athlete_results"),
        f"{base}/staging/averages",
    )


def table_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every result row to a results topic and return the published values as text."""
    topic = Topic(inputs.RESULTS, path=f"{run_dir(spark, 'replay')}/topics/{inputs.RESULTS}")
    enrichment.table_to_topic(inputs.results(spark, folder), topic)
    return topic.read(spark).select(F.col("value").cast("string").alias("value"))


def bio_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every athlete version with its period; changes that can't be used go to a table of their own."""
    base, changes = run_dir(spark, "athlete-versions"), inputs.changes(spark, folder)
    overwrite_parquet(versions.unusable_changes(changes), f"{base}/unusable")
    return stage(versions.version_history(stage(versions.states(changes), f"{base}/states")), f"{base}/history")


def topic_enrichment_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Averages over the results topic with the measures each athlete had when the message was made."""
    known = stage(versions.states(inputs.changes(spark, folder)), run_dir(spark, "athlete-states"))
    return versions.averages_as_of(inputs.messages(spark, folder), known)
