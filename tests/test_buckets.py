"""The bucketed table: what a version writes, repeats and failures."""

import pytest
from pyspark.sql import functions as F

from podium.plans.enrichment import topic_enrichment_avg
from podium.session import run_dir
from podium.sources.buckets import BucketTable
from podium.sources.tables import read_table
from podium.sources.topics import matching_paths
from podium.streaming import athletes

SCHEMA = "k long, n long"


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n")).where("n <> 0")


def rows_of(table, spark, **version):
    return sorted(map(tuple, table.read(spark, **version).collect()))


def test_a_version_writes_only_the_buckets_it_touches(spark):
    table = BucketTable(f"{run_dir(spark, 'test-buckets')}/t", ("k",), SCHEMA, buckets=16)
    rows = lambda *pairs: spark.createDataFrame(pairs, SCHEMA)
    assert rows_of(table, spark) == []
    assert len(table.update(spark, rows(*[(k, 1) for k in range(100)]), 0, summed)) == 16
    assert len(table.update(spark, rows((7, 5), (None, 2)), 1, summed)) <= 2
    assert len(matching_paths(spark, f"{table.path}/rows/version=1/_bucket=*")) <= 2
    # Made-up second delivery of version 1: it starts from version 0 again.
    table.update(spark, rows((7, 5), (None, 2)), 1, summed)
    found = {r.k: r.n for r in table.read(spark).collect()}
    assert found == {k: 1 for k in range(100)} | {7: 6, None: 2}
    # A key that goes leaves nothing behind.
    table.update(spark, rows((7, -6)), 2, summed)
    assert table.matching(spark, rows((7, 0), (8, 0)).select("k")).collect() == [(8, 1)]


def test_a_version_that_fails_midway_changes_nothing(spark):
    table = BucketTable(f"{run_dir(spark, 'test-buckets')}/t", ("k",), SCHEMA, buckets=4)
    rows = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], SCHEMA)
    table.update(spark, rows, 0, summed)

    def failing(all_rows):
        return summed(all_rows).withColumn("n", F.when(F.col("k") == 3, F.raise_error(F.lit("lost"))).otherwise(F.col("n")))

    with pytest.raises(Exception, match="lost"):
        table.update(spark, rows, 1, failing)
    assert rows_of(table, spark) == [(1, 1), (2, 1), (3, 1)]
    table.update(spark, rows, 1, summed)
    assert rows_of(table, spark) == [(1, 2), (2, 2), (3, 2)]


def small_change_athletes(loads, small):
    return loads.where(small).select("key").distinct().count()
