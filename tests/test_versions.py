"""Athlete versions, and the jobs that follow changes, on small hand-made topics."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from podium.plans import lake as lake_plans
from podium.plans import outliers, versions
from podium.session import run_dir
from podium.sources.tables import stage
from podium.sources.topics import RECORD_SCHEMA
from podium.streaming import athletes
from podium.streaming import lake as lake_stream

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def message(offset, hours, key, value):
    """A made-up topic record; ``value`` is text, a dict to encode, or None for a deletion."""
    text = json.dumps(value) if isinstance(value, dict) else value
    raw = None if text is None else bytearray(text.encode())
    return (None if key is None else bytearray(key.encode()), raw, "t", 0, offset, START + timedelta(hours=hours), 0)


# Athlete 1 is repeated unchanged, deleted and loaded again; athlete 2 changes late.
CHANGES = [
    message(0, 0, "1", {"sex": "Male", "height": 180.0, "weight": "70"}),
    message(1, 5, "1", {"sex": "Male", "height": 180.0, "weight": "70"}),
    message(2, 30, "1", None),
    message(3, 60, "1", {"sex": "Male", "height": 180.0, "weight": "70"}),
    message(4, 1, "2", {"sex": "Female", "height": 160.0, "weight": "50"}),
    message(5, 1, "2", {"sex": "Female", "height": 170.0, "weight": "50"}),
    message(6, 2, "athlete-3", {"sex": "Male"}),
    message(7, 2, "4", "[]"),
]
RESULTS = [
    message(0, 1, None, {"athlete_id": 1, "sport": "Judo"}),
    message(1, 40, None, {"athlete_id": 1, "sport": "Judo"}),
    message(2, 1, None, {"athlete_id": 2, "sport": "Judo"}),
]


def test_history_has_one_row_per_version(spark):
    changes = spark.createDataFrame(CHANGES, RECORD_SCHEMA)
    hours = lambda c: ((F.col(c).cast("long") - int(START.timestamp())) / 3600).cast("int")
    history = versions.version_history(versions.states(changes)).select(
        "athlete_id", "height", hours("valid_from"), hours("valid_to")
    )
    assert sorted(map(tuple, history.collect())) == [(1, 180.0, 0, 30), (1, 180.0, 60, None), (2, 170.0, 1, None)]
    assert sorted(r.offset for r in versions.unusable_changes(changes).collect()) == [6, 7]


def test_averages_use_the_measures_of_the_time(spark):
    known = versions.states(spark.createDataFrame(CHANGES, RECORD_SCHEMA))
    rows = versions.averages_as_of(spark.createDataFrame(RESULTS, RECORD_SCHEMA), known).collect()
    assert sorted((r.sex, r.entries, r.avg_height) for r in rows) == [("Female", 1, 170.0), ("Male", 1, 180.0)]


def test_refresh_that_runs_again_repeats_nothing(spark):
    """Made-up failure: the second refresh stops before gold, then runs again."""
    lake = lake_plans.Lake(f"{run_dir(spark, 'test-again')}/lake")
    header = "athlete_id,name,sex,born,height,weight,country,country_noc,special_notes"
    entry = "edition,edition_id,country_noc,sport,event,result_id,athlete,athlete_id,pos,medal,isTeamSport"

    def lines(*files):
        rows = [(f"landing/{kind}/{n}.csv", i, line) for n, (kind, *text) in enumerate(files) for i, line in enumerate(text, 1)]
        return spark.createDataFrame(rows, "path string, line_no long, line string")

    people = ("athlete_bio", header, "1,a,Male,,180.0,70,A,AAA,", "1,a,Male,,180.0,70,A,AAA,")
    more = ("athlete_bio", header, "1,a,Male,,180.0,70,A,AAA,", "2,b,Male,,170.0,None,A,AAA,", "2,b,Male,,170.0,,A,AAA,")
    results = ("athlete_event_results", entry, "e,1,AAA,Judo,x,1,a,1,1,Gold,False", "e,1,AAA,Judo,x,1,b,2,2,Gold,False")
    lake_stream.refresh(lines(people, results), 0, lake)
    for _ in range(2):
        lake_stream.refresh(lines(more, results), 1, lake)
    held = spark.read.parquet(lake.silver(lake_plans.BIO))
    # Silver writes NULL as None, so the last two rows are one.
    assert sorted((r.athlete_id, r.batch_id) for r in held.collect()) == [(1, 0), (2, 1)]
    assert spark.read.parquet(lake.silver(lake_plans.RESULTS)).count() == 2
    assert [(r.avg_height, r.avg_weight) for r in spark.read.parquet(lake.gold).collect()] == [(175.0, 70.0)]


def test_known_rows_are_found_without_moving_the_index(spark):
    base = run_dir(spark, "test-digests")
    rows = stage(lake_stream.digested(spark.createDataFrame([(1, "a"), (2, None), (3, "")], "k long, t string")), f"{base}/r")
    known = spark.range(5000).selectExpr("id AS k", "IF(id = 2, NULL, 'a') AS t")
    index = stage(lake_stream.digested(known).select("digest"), f"{base}/i")
    found = lake_stream.unseen(rows, index)
    assert [r.k for r in found.collect()] == [3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_outliers_lie_three_ranges_outside_the_quartiles(spark):
    people = [(i, "Male", str(170 + i), "70") for i in range(9)] + [(9, "Male", "7075", None), (None, None, "180", "nan")]
    bio = spark.createDataFrame(people, "athlete_id int, sex string, height string, weight string")
    results = spark.createDataFrame([(9,), (9,), (1,)], "athlete_id int")
    found = outliers.measure_outliers(bio, results).collect()
    # Ten heights: quartiles at 172.25 and 176.75.
    assert [tuple(r) for r in found] == [(9, "Male", "height", 7075.0, 158.75, 190.25, 2)]
