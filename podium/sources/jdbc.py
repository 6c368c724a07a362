"""Relational tables over JDBC, and the append-only aggregate table.

Reads split the table into ranges of a numeric column so that every
executor fetches a slice; Spark's range predicates leave the lowest range
open below (with ``IS NULL`` rows) and the highest open above, so no row is
lost or read twice whatever the bounds.  Writes append in parallel batches.

Where no database is configured, an :class:`AppendTable` is a Parquet folder
that only ever receives appends.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcTable:
    """A table in a relational database; credentials come from the caller."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        options = {"url": self.url, "dbtable": self.table}
        options.update(self.properties)
        return options


def range_read_options(
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options that split a JDBC read into ``num_partitions`` ranges of a column."""
    if upper_bound < lower_bound:
        raise ValueError("upper_bound must not be below lower_bound")
    return {
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(max(1, num_partitions)),
        "fetchsize": str(fetch_size),
    }


def jdbc_scan(
    spark: SparkSession,
    source: JdbcTable,
    partition_column: str | None = None,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole table, split by ranges of ``partition_column`` when given.

    Without ``bounds`` the column's minimum and maximum are fetched first;
    with aggregate pushdown the database computes them, so no id column is
    pulled into Spark for it.
    """
    reader = spark.read.format("jdbc").options(**source.options())
    if partition_column and num_partitions > 1:
        if bounds is None:
            row = (
                spark.read.format("jdbc")
                .options(**source.options())
                .option("pushDownAggregate", "true")
                .load()
                .agg(F.min(partition_column), F.max(partition_column))
                .first()
            )
            bounds = (int(row[0] or 0), int(row[1] or 0))
        reader = reader.options(
            **range_read_options(partition_column, bounds[0], bounds[1], num_partitions)
        )
    return reader.load()


def jdbc_append(df: DataFrame, target: JdbcTable, batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a database table; earlier rows stay."""
    if num_partitions:
        df = df.coalesce(num_partitions)
    (
        df.write.format("jdbc")
        .options(**target.options())
        .option("batchsize", str(batch_size))
        .mode("append")
        .save()
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table: a database table when ``jdbc`` is set, else a Parquet folder."""

    path: str | None = None
    jdbc: JdbcTable | None = None

    def append(self, df: DataFrame) -> None:
        if self.jdbc is not None:
            jdbc_append(df, self.jdbc)
        else:
            df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc is not None:
            return spark.read.format("jdbc").options(**self.jdbc.options()).load()
        return spark.read.parquet(self.path)
