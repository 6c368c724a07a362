"""Reporting and profiling jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.jobs import inputs
from podium.plans import (
    comparison,
    history,
    identity,
    impute,
    lake,
    physique,
    profiles,
    results,
    sketches,
    topic_quality,
)
from podium.session import run_dir
from podium.sources.tables import overwrite_parquet


def medal_table(spark: SparkSession, folder: str) -> DataFrame:
    """Medals per edition and country; a team's medal counts once."""
    return results.medal_table(inputs.results(spark, folder))


def athlete_medal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each athlete's medals; repeated rows of one medal count once."""
    return results.athlete_medal_totals(inputs.results(spark, folder))


def edition_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, distinct athletes and events per edition and country."""
    return results.edition_participation(inputs.results(spark, folder))


def event_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entrants, athletes and countries of each event result."""
    return results.event_entry_counts(inputs.results(spark, folder))


def team_sport_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each sport's flagged rows that belong to team events."""
    return results.team_sport_share(inputs.results(spark, folder))


def multi_sport_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes with results in at least two sports."""
    return results.multi_sport_athletes(inputs.results(spark, folder))


def busiest_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` athletes with the most result rows, ties to the smaller id."""
    return results.busiest_athletes(inputs.results(spark, folder))


def dedup_results_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct result rows, text compared exactly."""
    return results.dedup_results_exact(inputs.results(spark, folder))


def results_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows that occur more than once, with their number of copies."""
    return results.results_repeated_rows(inputs.results(spark, folder))


def clean_dedup_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every string column, then keep one copy of equal rows."""
    return lake.clean_and_dedup(inputs.results(spark, folder))


def unmatched_result_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows whose athlete has no bio row, per athlete id (NULL ids together)."""
    return results.unmatched_result_athletes(inputs.results(spark, folder), inputs.bio(spark, folder))


def country_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs whose result country differs from the bio country."""
    return results.country_code_mismatch(inputs.results(spark, folder), inputs.bio(spark, folder))


def bio_result_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per bio country: athletes, those with results, with both measures, and both."""
    return results.bio_result_coverage(inputs.results(spark, folder), inputs.bio(spark, folder))


def bio_conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Athlete ids held by more than one bio row: copies, distinct versions and values."""
    return results.bio_conflicting_ids(inputs.bio(spark, folder))


def clean_string_columns_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the lake's allow-list cleaner to every string column, keeping all rows."""
    return profiles.clean_string_columns(inputs.bio(spark, folder))


def clean_string_columns_results(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the lake's allow-list cleaner to every string column, keeping all rows."""
    return profiles.clean_string_columns(inputs.results(spark, folder))


def clean_text_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the lake's allow-list cleaner to every string column, keeping all rows."""
    return profiles.clean_string_columns(inputs.documents(spark, folder))


def bio_measures_float(spark: SparkSession, folder: str) -> DataFrame:
    """Height and weight as 32-bit floats under the lenient cast of the gold stage."""
    return profiles.bio_measures_float(inputs.bio(spark, folder))


def bio_completeness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unusable values per bio column, from one pass over the table."""
    return profiles.bio_completeness_report(inputs.bio(spark, folder))


def weight_text_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct athletes per weight text form."""
    return profiles.weight_text_forms(inputs.bio(spark, folder))


def medal_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct medal spelling with its count and its value under each report's rule."""
    return profiles.medal_value_profile(inputs.results(spark, folder))


def history_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest row of each group."""
    return history.history_latest_snapshot(inputs.history(spark, folder))


def history_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows that a repeated delivery wrote twice."""
    return history.history_dedup(inputs.history(spark, folder))


def history_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, groups, repeats and NULL averages of each run (timestamp)."""
    return history.history_run_summary(inputs.history(spark, folder))


def history_group_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each group's averages between consecutive runs that reported it."""
    return history.history_group_drift(inputs.history(spark, folder))


def topic_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields and JSON types found in object messages, flagged against the replay schema."""
    return topic_quality.topic_field_profile(inputs.messages(spark, folder))


def topic_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: messages created earlier than some message before them in offset order."""
    return topic_quality.topic_lateness_report(inputs.messages(spark, folder))


def topic_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unusable messages into their own table."""
    path = f"{run_dir(spark, 'quarantine')}/result_messages"
    overwrite_parquet(topic_quality.topic_malformed_messages(inputs.messages(spark, folder)), path)
    return spark.read.parquet(path)


def topic_distinct_results(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct decoded rows with their number of copies and first offset."""
    return topic_quality.topic_distinct_results(inputs.messages(spark, folder))


def topic_table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row contents whose copy counts differ between the result table and the topic."""
    return topic_quality.topic_table_reconciliation(inputs.messages(spark, folder), inputs.results(spark, folder))


def results_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each result row with the JSON text the topic would carry for it."""
    return topic_quality.results_to_json(inputs.results(spark, folder))


def approx_distinct_athletes_by_sport(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an estimate of distinct athletes per sport."""
    return sketches.approx_distinct_athletes_by_sport(inputs.results(spark, folder))


def approx_frequent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events, as (sport, event), holding at least ``share`` of all result rows."""
    return sketches.approx_frequent_events(inputs.results(spark, folder))


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of bio height per result sport and bio sex over matched pairs."""
    return sketches.approx_height_quantiles(inputs.results(spark, folder), inputs.bio(spark, folder))


def report_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Groups where the topic-rule and lake-rule averages differ or only one side has the group."""
    return comparison.report_disagreement(inputs.results(spark, folder), inputs.bio(spark, folder))


def athlete_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (entity, source, athlete_id, name) with the rows it stands for."""
    return identity.athlete_identity_resolution(inputs.bio(spark, folder), inputs.results(spark, folder))


def impute_missing_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every bio row with usable or filled height and weight and where each came from."""
    return impute.impute_missing_measures(inputs.bio(spark, folder), inputs.results(spark, folder))


def bmi_by_sport_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Mean body-mass index (kg/m²) per result sport and athlete sex over matched pairs."""
    return physique.bmi_by_sport_sex(inputs.results(spark, folder), inputs.bio(spark, folder))


def medalist_height_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Mean height of medal-winning and other entries per sport and sex, and their difference."""
    return physique.medalist_height_gap(inputs.results(spark, folder), inputs.bio(spark, folder))


def sex_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sex spelling with its bio rows and athletes, and its value under each report's rule."""
    return profiles.sex_value_profile(inputs.bio(spark, folder))


def athlete_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per athlete id of the bio table: identity, usable measures and result counts."""
    return physique.athlete_profile(inputs.results(spark, folder), inputs.bio(spark, folder))
