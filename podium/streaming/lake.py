"""Incremental lake refresh: each micro-batch loads the extract files that are new.

Every layer gains one ``batch_id`` partition per refresh, which a refresh that
runs again after a failure replaces.  Silver takes only rows that it doesn't
hold yet, which an index of row digests tells, so earlier rows are neither read
nor moved.  Silver never loses rows, so gold's sums only grow: a refresh adds
the sums of the pairs that its new rows make, and earlier pairs are not joined
again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.casts import integer_literal
from podium.operators.aggregates import mean_of
from podium.plans.enrichment import GROUPS
from podium.plans.lake import BIO, RESULTS, Lake, clean_and_dedup, gold_sums
from podium.session import run_dir
from podium.sources.landing import lines_of_kind, parse_lines
from podium.sources.tables import stage
from podium.sources.topics import segments_of
from podium.streaming.jobs import StreamRun, batch_partition, run_available

# The columns of each table.  Types are declared, since a later file can't change them.
COLUMNS = {
    BIO: {"athlete_id": "bigint"}
    | dict.fromkeys(("name", "sex", "born", "height", "weight", "country", "country_noc", "special_notes"), "string"),
    RESULTS: {
        "edition": "string",
        "edition_id": "bigint",
        "country_noc": "string",
        "sport": "string",
        "event": "string",
        "result_id": "bigint",
        "athlete": "string",
        "athlete_id": "bigint",
        "pos": "string",
        "medal": "string",
        "isTeamSport": "boolean",
    },
}
SUMS = ("height_sum", "height_n", "weight_sum", "weight_n")
GOLD_SUMS = "avg_stats_sums"
GOLD_SCHEMA = ", ".join(
    [f"{c} string" for c in GROUPS] + [f"{c} {'long' if c.endswith('_n') else 'double'}" for c in SUMS] + ["calculation_ts timestamp"]
)


def typed(text: Column, kind: str) -> Column:
    """A landed value as its declared type, NULL where it doesn't fit."""
    if kind == "bigint":
        return integer_literal(text)
    if kind == "boolean":
        return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")
    return text


def schema_of(table: str) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in COLUMNS[table].items())


def new_rows(lines: DataFrame, table: str) -> DataFrame:
    """The rows of a table in landed lines, with its declared columns; absent ones are NULL."""
    parsed, names = parse_lines(lines_of_kind(lines, table))
    if not names:
        return lines.sparkSession.createDataFrame([], schema_of(table))
    return parsed.select(
        *[(typed(F.col(c), kind) if c in names else F.lit(None).cast(kind)).alias(c) for c, kind in COLUMNS[table].items()]
    )


def parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A layer's table with the ``batch_id`` of each row; creates an empty one if there is none."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    return spark.read.schema(f"{schema}, batch_id long").parquet(path)


def digested(rows: DataFrame) -> DataFrame:
    """Rows with their 128-bit ``digest``, in which NULL differs from every text."""
    whole = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return rows.withColumn("digest", F.unhex(F.md5(whole)))


def unseen(rows: DataFrame, index: DataFrame) -> DataFrame:
    """The digested rows whose digest isn't in the index.

    The index is narrowed to these rows first.  Of a small load Spark then sends
    the digests to the index, which stays where it is.
    """
    seen = index.join(rows.select("digest"), "digest", "left_semi")
    return rows.join(seen, "digest", "left_anti")


def refresh(lines: DataFrame, batch_id: int, lake: Lake) -> None:
    """Load the files of one batch into every layer."""
    spark = lines.sparkSession
    earlier, added = {}, {}
    for table in (BIO, RESULTS):
        schema = schema_of(table)
        parts(spark, lake.bronze(table), schema)
        batch_partition(lake.bronze(table))(new_rows(lines, table), batch_id)
        landed = parts(spark, lake.bronze(table), schema).where(F.col("batch_id") == batch_id).drop("batch_id")
        index = parts(spark, lake.path("index", table), "digest binary").where(F.col("batch_id") < batch_id)
        cleaned = stage(digested(clean_and_dedup(landed)), run_dir(spark, "cleaned"))
        batch_partition(lake.silver(table))(unseen(cleaned, index).select(*landed.columns), batch_id)
        silver = parts(spark, lake.silver(table), schema)
        earlier[table] = silver.where(F.col("batch_id") < batch_id).drop("batch_id")
        added[table] = silver.where(F.col("batch_id") == batch_id).drop("batch_id")
        batch_partition(lake.path("index", table))(digested(added[table]).select("digest"), batch_id)
    # New results meet all athletes, earlier results only the new ones; others are left out before they are counted.
    returning = earlier[RESULTS].join(added[BIO].select("athlete_id").distinct(), "athlete_id", "left_semi")
    pairs = [
        gold_sums(added[RESULTS], earlier[BIO].unionByName(added[BIO])),
        gold_sums(returning, added[BIO]),
    ]
    sums = reduce(DataFrame.unionByName, pairs).select(*GROUPS, *SUMS, F.current_timestamp().alias("calculation_ts"))
    path = lake.path("gold", GOLD_SUMS)
    parts(spark, path, GOLD_SCHEMA)
    batch_partition(path)(sums, batch_id)
    gold_table(spark, lake).write.mode("overwrite").parquet(lake.gold)


def gold_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """Averages from the sums of all refreshes, stamped with the last one that touched the group."""
    totals = parts(spark, lake.path("gold", GOLD_SUMS), GOLD_SCHEMA).groupBy(*GROUPS).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.max("calculation_ts").alias("calculation_ts")
    )
    return totals.select(
        *GROUPS, mean_of("weight").alias("avg_weight"), mean_of("height").alias("avg_height"), "calculation_ts"
    )


def stream_lake(spark: SparkSession, landing_path: str, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Refresh the lake with every landed file that the checkpoint doesn't know yet.

    ``landing_path`` is the table of landed lines.  All lines of a file land together.
    """
    folder, name_filter = segments_of(spark, landing_path)
    reader = spark.readStream.schema("path string, line_no long, line string")
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if run.max_segments_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(run.max_segments_per_trigger))
    lines = reader.parquet(folder)
    return run_available(lines.writeStream.foreachBatch(lambda batch, n: refresh(batch, n, lake)), run)
