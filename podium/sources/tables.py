"""Parquet tables by name, and the overwrite sink of the lake layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a named Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_layer(spark: SparkSession, layer_root: str, table: str) -> DataFrame:
    """Scan a lake layer table such as ``<root>/silver/athlete_bio``."""
    return spark.read.parquet(f"{layer_root.rstrip('/')}/{table}")


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table with the rows of ``df``.

    The committer publishes the new files only when the job succeeds, so a
    failed write does not leave half a table behind.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame over the written files.

    Used before fanning one result out to several sinks, so every sink gets
    identical rows, the lineage is cut and a lost executor does not force a
    recomputation of the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
