"""Lake refresh jobs over the landed extract lines of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.jobs import inputs
from podium.plans import extract_changes, lake, landing_quality, outliers, schema_log
from podium.session import run_dir
from podium.sources.tables import overwrite_parquet


def _bronze(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, lake.Lake]:
    layout = lake.Lake(run_dir(spark, "lake"))
    bronze = lake.landing_to_bronze(spark, inputs.landing_lines(spark, folder), table, layout)
    return bronze, layout


def landing_to_bronze_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed athlete bio extracts into the bronze layer."""
    return _bronze(spark, folder, lake.BIO)[0]


def landing_to_bronze_results(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed result extracts into the bronze layer."""
    return _bronze(spark, folder, lake.RESULTS)[0]


def bronze_to_silver_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze athlete bio, then clean and deduplicate it into silver."""
    _, layout = _bronze(spark, folder, lake.BIO)
    return lake.bronze_to_silver(spark, layout, lake.BIO)


def bronze_to_silver_results(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze results, then clean and deduplicate them into silver."""
    _, layout = _bronze(spark, folder, lake.RESULTS)
    return lake.bronze_to_silver(spark, layout, lake.RESULTS)


def silver_to_gold_avg_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run the lake up to silver, then build the gold avg_stats table."""
    return lake_refresh(spark, folder)


def lake_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Landing to bronze to silver to gold; returns the gold table."""
    layout = lake.Lake(run_dir(spark, "lake"))
    return lake.lake_refresh(spark, inputs.landing_lines(spark, folder), layout)


def lake_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh and report the row count of every layer."""
    lines = inputs.landing_lines(spark, folder)
    layout = lake.Lake(run_dir(spark, "lake"))
    lake.lake_refresh(spark, lines, layout)
    return lake.stage_counts(spark, lines, layout)


def landing_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred column types of each landed extract kind."""
    return landing_quality.landing_schema_report(spark, inputs.landing_lines(spark, folder))


def landing_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, rows and malformed rows of every landed file."""
    return landing_quality.landing_row_counts(inputs.landing_lines(spark, folder))


def landing_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine empty and wrongly sized landed lines into their own table."""
    path = f"{run_dir(spark, 'quarantine')}/landing_bad_lines"
    overwrite_parquet(landing_quality.landing_bad_lines(inputs.landing_lines(spark, folder)), path)
    return spark.read.parquet(path)


def lake_measure_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver heights and weights far outside the usual range, which distort the gold averages."""
    bio, results = bronze_to_silver_bio(spark, folder), bronze_to_silver_results(spark, folder)
    return outliers.measure_outliers(bio, results)


def landing_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Log what the columns of every dated extract can hold, and report how each kind's schema changed."""
    log = schema_log.log_new_files(spark, inputs.extract_lines(spark, folder), f"{run_dir(spark, 'schema-log')}/files")
    return schema_log.schema_changes(log)


def bio_extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which athletes each full extract adds, changes or removes."""
    return extract_changes.extract_changes(inputs.extract_lines(spark, folder), lake.BIO, "athlete_id")
