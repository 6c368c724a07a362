"""Results joined to athlete changes while both arrive.

A result takes the measures that its athlete had at its time.  If the athlete
had none yet, it waits for the first that come, two days at most.  Time is that
of the records: whatever the order of arrival, the same rows come out, as a late
change decides again about the results that it concerns and about no others.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.casts import integer_literal
from podium.operators.timelines import carried
from podium.plans.enrichment import decode_messages
from podium.plans.topic_quality import malformed_reason
from podium.plans.versions import hour, usable_changes, version_history
from podium.session import run_dir
from podium.sources.buckets import BucketTable
from podium.sources.tables import stage
from podium.sources.topics import Topic
from podium.streaming.athletes import ATHLETE_ROW
from podium.streaming.jobs import StreamRun, batch_partition, run_available, topic_stream

WAIT_HOURS = 48
RESULT = "partition int, offset long, timestamp timestamp, athlete_id string, sport string, medal string, country_noc string"
MATCH = "sex string, height double, weight string, valid_from timestamp, status string"
FACTS = [column.split()[0] for column in RESULT.split(", ")]
MATCHED = [column.split()[0] for column in MATCH.split(", ")]


@dataclass(frozen=True)
class WaitingTables:
    """Where the job keeps what has arrived.  ``buckets`` splits each table."""

    path: str
    buckets: int = 256

    @property
    def history(self) -> BucketTable:
        """The state of each athlete at each of its changes."""
        state = f"athlete long, timestamp timestamp, state struct<deleted: boolean, row: struct<{ATHLETE_ROW}>>, offset long"
        return BucketTable(f"{self.path}/history", ("athlete",), state, self.buckets)

    @property
    def days(self) -> BucketTable:
        """The days on which each athlete has results."""
        return BucketTable(f"{self.path}/days", ("athlete",), "athlete long, day date", self.buckets)

    @property
    def results(self) -> BucketTable:
        """Results with what they are joined to; an athlete with many results is split by day."""
        return BucketTable(f"{self.path}/results", ("athlete", "day"), f"{RESULT}, athlete long, day date, {MATCH}", self.buckets)

    @property
    def unnamed(self) -> str:
        """Results that name no athlete, which wait for nobody."""
        return f"{self.path}/unnamed"


def joined_results(results: DataFrame, history: DataFrame) -> DataFrame:
    """Results with the athlete version of their time (status ``known``), the next within the wait (``waited``) or none."""
    versions = version_history(history.select(F.col("athlete").alias("athlete_id"), "timestamp", "state")).where(
        "height IS NOT NULL AND weight IS NOT NULL"
    )
    version = F.struct("valid_from", "valid_to", "sex", "height", "weight")
    # At equal times the version comes before the result.
    place = lambda time, turn, *more: F.struct(F.col(time).alias("time"), F.lit(turn).alias("turn"), *more)
    events = versions.select(
        F.col("athlete_id").alias("athlete"), version.alias("version"), hour("valid_from").alias("hour"),
        place("valid_from", 0, F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset")).alias("at"),
    ).unionByName(
        results.withColumn("hour", hour("timestamp")).withColumn("at", place("timestamp", 1, "partition", "offset")),
        allowMissingColumns=True,
    )
    around = carried(
        carried(events, "athlete", "hour", "at", "version", "before"), "athlete", "hour", "at", "version", "after", backwards=True
    ).where("at.turn = 1")
    holds = F.col("before").isNotNull() & (F.col("before.valid_to").isNull() | (F.col("timestamp") < F.col("before.valid_to")))
    comes = F.col("after.valid_from") <= F.col("timestamp") + F.expr(f"INTERVAL {WAIT_HOURS} HOURS")
    found = F.when(holds, F.col("before")).when(comes, F.col("after"))
    status = F.when(holds, "known").when(comes, "waited").otherwise("unmatched")
    return around.select(
        *FACTS, "athlete", "day", *[found[c].alias(c) for c in MATCHED[:-1]], status.alias("status")
    )


def usable_results(messages: DataFrame) -> DataFrame:
    """Decoded results of well-formed messages, with the ``athlete`` they name as a number."""
    formed = messages.where(malformed_reason(F.col("value")).isNull())
    decoded = decode_messages(formed, ("athlete_id", "sport", "medal", "country_noc"), ("partition", "offset", "timestamp"))
    return decoded.select(*FACTS, integer_literal(F.col("athlete_id")).alias("athlete"), F.to_date("timestamp").alias("day"))


def changed_states(messages: DataFrame) -> DataFrame:
    """Usable athlete changes as rows of the history."""
    return last_states(usable_changes(messages).withColumnRenamed("athlete_id", "athlete"))


def last_states(history: DataFrame) -> DataFrame:
    """Of several changes of an athlete at one time, the one with the largest offset."""
    newest = F.max_by(F.struct("state", "offset"), "offset").alias("newest")
    return history.groupBy("athlete", "timestamp").agg(newest).select("athlete", "timestamp", "newest.*")


def stream_waiting(
    spark: SparkSession, results: Topic, changes: Topic, tables: WaitingTables, run: StreamRun
) -> StreamingQuery:
    """Join results to athlete changes as either arrives; see :func:`enriched_results`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = lambda df, name: stage(df, run_dir(session, name))
        arrived = staged(usable_results(batch.where("is_result")), "arrived")
        batch_partition(tables.unnamed)(arrived.where("athlete IS NULL").select(*FACTS), batch_id)
        named = arrived.where("athlete IS NOT NULL")
        changed = staged(changed_states(batch.where("NOT is_result")), "changed")
        tables.history.update(session, changed, batch_id, last_states)
        tables.days.update(session, named.select("athlete", "day").distinct(), batch_id, DataFrame.distinct)
        # A change concerns the results since it, and those that may have waited for it.
        since = changed.groupBy("athlete").agg(
            F.to_date(F.min("timestamp") - F.expr(f"INTERVAL {WAIT_HOURS} HOURS")).alias("since")
        )
        known_days = tables.days.matching(session, since.select("athlete"))
        again = known_days.join(since, "athlete").where("day >= since").select("athlete", "day")
        decided = staged(again.union(named.select("athlete", "day")).distinct(), "decided")
        history = tables.history.matching(session, decided.select("athlete").distinct())

        def decide(rows: DataFrame) -> DataFrame:
            open_rows = rows.join(decided, ["athlete", "day"], "left_semi").select(*FACTS, "athlete", "day")
            return rows.join(decided, ["athlete", "day"], "left_anti").unionByName(joined_results(open_rows, history))

        empty = [F.lit(None).cast(column.split()[1]).alias(column.split()[0]) for column in MATCH.split(", ")]
        tables.results.update(session, named.select("*", *empty), batch_id, decide, decided)

    both = topic_stream(spark, results, run).withColumn("is_result", F.lit(True)).unionByName(
        topic_stream(spark, changes, run).withColumn("is_result", F.lit(False))
    )
    return run_available(both.writeStream.foreachBatch(handle), run)


def enriched_results(spark: SparkSession, tables: WaitingTables, clock: datetime | None = None) -> DataFrame:
    """Every result with its status and what it is joined to.

    With ``clock``, the time that both topics have reached, results that still
    wait at that time are left out.  Without, nothing more is to come.
    """
    unnamed = spark.read.schema(RESULT).parquet(tables.unnamed).withColumn("status", F.lit("unmatched"))
    rows = tables.results.read(spark).unionByName(unnamed, allowMissingColumns=True)
    if clock is not None:
        over = F.col("timestamp") + F.expr(f"INTERVAL {WAIT_HOURS} HOURS") <= F.lit(clock)
        rows = rows.where((F.col("status") != "unmatched") | F.col("athlete").isNull() | over)
    return rows.select("partition", "offset", *FACTS[3:], *MATCHED)
