"""Loading the named input tables of a tables folder.

Each loader checks that the table has the columns the jobs read, so a
misnamed or partial table fails at once with the missing names instead of
deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.json import RESULT_FIELDS
from podium.sources.tables import read_table, table_path
from podium.sources.topics import Topic, topic_over_table

BIO = "athlete_bio"
RESULTS = "athlete_event_results"
MESSAGES = "result_messages"
CHANGES = "bio_changes"
LANDING = "landing_csv"
EXTRACTS = "landing_extracts"
HISTORY = "aggregated_history"
DOCUMENTS = "documents"

# Columns each table must have for the jobs that read it.
REQUIRED = {
    BIO: ("athlete_id", "name", "sex", "born", "height", "weight", "country_noc"),
    RESULTS: RESULT_FIELDS,
    MESSAGES: ("partition", "offset", "timestamp", "value"),
    CHANGES: ("partition", "offset", "timestamp", "key", "value"),
    LANDING: ("path", "line_no", "line"),
    EXTRACTS: ("path", "line_no", "line"),
    HISTORY: ("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp"),
    DOCUMENTS: ("doc_id",),
}


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise if it lacks a column the jobs need."""
    missing = [c for c in REQUIRED.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}; it has {df.columns}")
    return df


def _load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return require_columns(read_table(spark, folder, name), name)


def bio(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, BIO)


def results(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, RESULTS)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, LANDING)


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of dated extracts, each in a folder of its kind and date."""
    return _load(spark, folder, EXTRACTS)


def history(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, HISTORY)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, DOCUMENTS)


def results_topic(spark: SparkSession, folder: str) -> Topic:
    """The results topic as its record table in the tables folder."""
    return topic_over_table(spark, RESULTS, table_path(folder, MESSAGES))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return require_columns(results_topic(spark, folder).read(spark), MESSAGES)


def changes_topic(spark: SparkSession, folder: str) -> Topic:
    """The topic of athlete changes as its record table in the tables folder."""
    return topic_over_table(spark, CHANGES, table_path(folder, CHANGES))


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return require_columns(changes_topic(spark, folder).read(spark), CHANGES)


def landing_path(folder: str) -> str:
    """Where the landed lines are, for streams over them."""
    return table_path(folder, LANDING)
