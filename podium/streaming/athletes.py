"""Streaming jobs over the keyed topic of athlete changes.

The tables lie in buckets by key, and a micro-batch rewrites only those that it
touches.  Each batch reads the newest version before it and writes its own, so
a batch that runs again after a failure counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.time import as_of_literal
from podium.plans.enrichment import GROUPS, MEASURES, measure_dims, message_facts
from podium.plans.versions import current_athletes, newest_changes, unusable_changes, usable_changes
from podium.session import run_dir
from podium.sources.buckets import BucketTable
from podium.sources.tables import stage
from podium.sources.topics import Topic
from podium.streaming.jobs import StreamRun, batch_partition, run_available, topic_stream

ATHLETE_ROW = "name string, sex string, height double, weight string, country string, country_noc string"
ATHLETES = f"athlete_id long, timestamp timestamp, offset long, state struct<deleted: boolean, row: struct<{ATHLETE_ROW}>>"
FACTS = ("sport", "medal", "country_noc")
COUNTS = "athlete_id long, sport string, medal string, country_noc string, copies long"
# Sums of measures are exact, so what was added can be taken away again.
EXACT = "decimal(24, 12)"
TOTALS = ("copies", *[f"{m}_{part}" for m in MEASURES for part in ("sum", "n", "odd")])
SUMS = ", ".join(
    [f"{c} string" for c in GROUPS]
    + [f"{c} {'decimal(38, 12)' if c.endswith('_sum') else 'long'}" for c in TOTALS]
    + ["timestamp timestamp"]
)


def athlete_table(path: str, buckets: int = 256) -> BucketTable:
    """Each athlete's newest change.

    Deletions stay in it as changes, so that an older change that arrives
    late doesn't bring an athlete back.
    """
    return BucketTable(path, ("athlete_id",), ATHLETES, buckets)


def count_table(path: str, buckets: int = 256) -> BucketTable:
    """Results counted by athlete, sport, medal and country."""
    return BucketTable(path, ("athlete_id",), COUNTS, buckets)


def sum_table(path: str, buckets: int = 256) -> BucketTable:
    """Sums of the measures of each group's results; see :func:`revised_averages`."""
    return BucketTable(path, GROUPS, SUMS, buckets)


def stream_athletes(
    spark: SparkSession, changes: Topic, table: BucketTable, unusable_path: str, run: StreamRun
) -> StreamingQuery:
    """Keep every athlete's newest change, and put unusable messages apart."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.update(batch.sparkSession, usable_changes(batch), batch_id, newest_changes)
        batch_partition(unusable_path)(unusable_changes(batch), batch_id)

    return run_available(topic_stream(spark, changes, run).writeStream.foreachBatch(handle), run)


def added_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("athlete_id", *FACTS).agg(F.sum("copies").alias("copies"))


def group_totals(counts: DataFrame, newest: DataFrame, sign: int) -> DataFrame:
    """What counted results add to the sums of their groups (``sign`` 1) or take away (-1).

    A measure that is NaN, or of a trillion or more, counts as odd.
    """
    dims = measure_dims(current_athletes(newest))
    joined = counts.join(dims, "athlete_id").withColumn("copies", F.col("copies") * sign)

    def parts(measure: str) -> list[Column]:
        value, copies = F.col(measure), F.col("copies")
        exact = F.when(~F.isnan(value), value).try_cast(EXACT)
        return [
            F.sum(exact * copies.cast("decimal(13, 0)")).try_cast("decimal(38, 12)").alias(f"{measure}_sum"),
            F.sum(F.when(exact.isNotNull(), copies).otherwise(0)).alias(f"{measure}_n"),
            F.sum(F.when(value.isNotNull() & exact.isNull(), copies).otherwise(0)).alias(f"{measure}_odd"),
        ]

    return joined.groupBy(*GROUPS).agg(F.sum("copies").alias("copies"), *[p for m in MEASURES for p in parts(m)])


def added_totals(totals: DataFrame) -> DataFrame:
    """Totals per group, with the time of the last change; groups left without results go."""
    summed = totals.groupBy(*GROUPS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(totals.schema[c].dataType).alias(c) for c in TOTALS],
        F.max("timestamp").alias("timestamp"),
    )
    return summed.where("copies > 0")


def revised_averages(sums: DataFrame) -> DataFrame:
    """The averages of a :func:`sum_table`: NULL without a value or with an odd one."""
    mean = lambda m: F.when(
        (F.col(f"{m}_n") > 0) & (F.col(f"{m}_odd") == 0), F.col(f"{m}_sum").cast("double") / F.col(f"{m}_n")
    ).alias(f"avg_{m}")
    return sums.select(*GROUPS, *[mean(m) for m in MEASURES], "timestamp")


def stream_revised_averages(
    spark: SparkSession,
    results: Topic,
    changes: Topic,
    counts: BucketTable,
    athletes: BucketTable,
    sums: BucketTable,
    run: StreamRun,
) -> StreamingQuery:
    """Keep the sums behind group averages current while results and athletes both change.

    Both topics feed one query, whose checkpoint covers them together.  A batch
    looks up the athletes that it names, takes away what their results added to
    their groups before, and adds what they add now.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, staged = batch.sparkSession, lambda df, name: stage(df, run_dir(spark, name))
        facts = message_facts(batch.where("is_result")).where(F.col("athlete_id").isNotNull())
        new_counts = staged(added_counts(facts.withColumn("copies", F.lit(1).cast("long"))), "new-counts")
        new_changes = staged(newest_changes(usable_changes(batch.where("NOT is_result"))), "new-changes")
        named = staged(new_counts.select("athlete_id").union(new_changes.select("athlete_id")).distinct(), "named")

        def totals(before: int, sign: int) -> DataFrame:
            return group_totals(
                counts.matching(session, named, before), athletes.matching(session, named, before), sign
            )

        earlier = totals(batch_id, -1)
        counts.update(session, new_counts, batch_id, added_counts)
        athletes.update(session, new_changes, batch_id, newest_changes)
        moved = earlier.unionByName(totals(batch_id + 1, 1)).groupBy(*GROUPS).agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS]
        )
        differs = " OR ".join(f"{c} <> 0" for c in TOTALS)
        stamped = moved.where(differs).withColumn("timestamp", as_of_literal())
        typed = stamped.select(*[F.col(f.name).cast(f.dataType) for f in sums.read(session, []).schema])
        sums.update(session, typed, batch_id, added_totals)

    both = topic_stream(spark, results, run).withColumn("is_result", F.lit(True)).unionByName(
        topic_stream(spark, changes, run).withColumn("is_result", F.lit(False))
    )
    return run_available(both.writeStream.foreachBatch(handle), run)
