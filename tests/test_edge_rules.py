"""Rules that only unusual rows bring out, with expected values worked out by hand."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from podium.plans import history, identity, impute, landing_quality, physique, results, sketches
from podium.sources.remote import mounted_path

# Made-up payloads; only the first two are one JSON object.
PAYLOADS = {
    1: '{"athlete_id": "1"}',
    2: ' {"athlete_id": 2, "x": [1]} ',
    3: "{'athlete_id': '3'}",
    4: '{"athlete_id": "4"} trailing',
    5: '{"athlete_id": 5}{"athlete_id": 5}',
    6: '{"athlete_id": 6},{"athlete_id": 6}',
    7: '{"athlete_id": NaN}',
    8: '[{"athlete_id": 8}]',
    9: "9",
    10: "",
}


def test_measures_are_filled_for_every_sex(spark):
    bio = spark.createDataFrame(
        [(1, "Male", 180.0, "80"), (2, "Male", 170.0, "70"), (3, "Male", None, None), (4, "Female", 165.0, None),
         (5, "Female", None, None), (6, None, 150.0, "50"), (7, None, None, None)],
        "athlete_id long, sex string, height double, weight string",
    )
    events = spark.createDataFrame([(1, "Judo"), (3, "Judo")], "athlete_id long, sport string")
    got = {r.athlete_id: r for r in impute.impute_missing_measures(bio, events).collect()}
    assert {k: r.sex for k, r in got.items()} == {1: "Male", 2: "Male", 3: "Male", 4: "Female", 5: "Female", 6: None, 7: None}
    assert (got[3].height, got[3].height_source) == (180.0, "sport_mean")
    assert (got[5].height, got[5].height_source, got[5].weight) == (165.0, "sport_mean", None)
    assert (got[7].height, got[7].weight) == (150.0, 50.0)


def test_filled_measures_are_ones_that_an_athlete_can_have(spark):
    # Made-up athletes: 3 has a height in the wrong unit, 4 and 5 lie far outside the fitted line.
    bio = spark.createDataFrame(
        [(1, "Male", 180.0, "80"), (2, "Male", 170.0, "60"), (3, "Male", 20.0, None), (4, "Male", 135.0, None),
         (5, "Male", None, "290"), (6, "Male", 175.0, "0.5"), (7, "Male", float("nan"), "60-80")],
        "athlete_id long, sex string, height double, weight string",
    )
    events = spark.createDataFrame([(1, "Judo")], "athlete_id long, sport string")
    got = {r.athlete_id: r for r in impute.impute_missing_measures(bio, events).collect()}
    assert all(100 <= r.height <= 250 and 20 <= r.weight <= 300 for r in got.values())
    assert (got[3].height_source, got[4].weight_source, got[5].height_source) == ("sport_mean", "sport_mean", "sport_mean")
    assert (got[6].weight, got[6].weight_source) == (70.0, "regression")
    assert (got[7].height, got[7].weight_source) == (175.0, "range_mean")


def test_people_with_one_name_and_other_birthdays_stay_apart(spark):
    people = [
        (1, "John Smith", "4 May 1951"), (2, "John Smith", "12 November 1951"), (3, "Smith John", "1951-05-04"),
        (4, "John Smith", "in 1951"), (5, "Joséph Roy", "c. 1880"), (6, "Joséph Roy", "3 May 1880"),
    ]
    bio = spark.createDataFrame(people, "athlete_id long, name string, born string")
    none = spark.createDataFrame([], "athlete_id long, athlete string")
    got = {r.athlete_id: r.entity_id for r in identity.athlete_identity_resolution(bio, none).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5, 6: 5}


def test_new_run_is_later_than_history_in_any_time_zone(spark):
    table = spark.sql("SELECT timestamp_millis(1740823200000) AS timestamp")  # 2025-03-01 10:00 UTC
    latest = datetime(2025, 3, 1, 10, tzinfo=timezone.utc)
    west = timezone(timedelta(hours=-5))
    assert history.later_than(table, datetime(2025, 3, 1, 4, tzinfo=west)) > latest
    later = datetime(2025, 3, 1, 6, tzinfo=west)
    assert history.later_than(table, later) == later


def test_downloads_refuse_a_folder_that_is_not_mounted():
    assert mounted_path("file:///data/landing") == mounted_path("/data/landing") == "/data/landing"
    with pytest.raises(ValueError):
        mounted_path("hdfs://store/landing")


def test_bad_lines_of_a_long_file(spark):
    lines = [("landing/a/f.csv", 1, "x,y")] + [("landing/a/f.csv", i, "1,2" if i % 50 else "1") for i in range(2, 201)]
    df = spark.createDataFrame(lines, "path string, line_no long, line string")
    got = sorted((r.line_no, r.fields, r.expected) for r in landing_quality.landing_bad_lines(df).collect())
    assert got == [(50, 1, 2), (100, 1, 2), (150, 1, 2), (200, 1, 2)]


def test_athletes_without_a_body_mass_index_are_not_counted(spark):
    bio = spark.createDataFrame(
        [(1, "Male", 200.0, "80"), (2, "Male", None, "70")], "athlete_id long, sex string, height double, weight string"
    )
    events = spark.createDataFrame([(1, "Judo"), (2, "Judo")], "athlete_id long, sport string")
    row = physique.bmi_by_sport_sex(events, bio).first()
    assert (row.pairs, row.athletes, row.avg_bmi) == (1, 1, 20.0)


def test_impossible_measures_are_left_out_and_versions_not_mixed(spark):
    bio = spark.createDataFrame(
        [(1, "Ann", "Male", 1.0, "80", "FRA"), (1, "Bea", "Female", 180.0, "7075", None), (1, None, "Female", None, None, "AUT")],
        "athlete_id long, name string, sex string, height double, weight string, country_noc string",
    )
    events = spark.createDataFrame([(1, "Judo", 1, 1, None)], "athlete_id long, sport string, edition_id long, result_id long, medal string")
    row = physique.athlete_profile(events, bio).first()
    assert (row.name, row.sex, row.country_noc, row.height, row.weight) == ("Ann", "Male", "FRA", 180.0, 80.0)
    assert physique.bmi_by_sport_sex(events, bio).count() == 0


def test_frequent_events_with_more_events_than_counters(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TRACKED_EVENTS", 200)
    rows = spark.range(10_000).select(
        F.when(F.col("id") % 10 != 0, "Judo").alias("sport"),
        F.when(F.col("id") % 10 < 9, F.col("id").cast("string")).alias("event"),
    )
    (found,) = sketches.approx_frequent_events(rows).collect()
    assert (found.sport, found.event) == ("Judo", None)
    assert abs(found.rows_estimate - 1000) < 200


def test_team_medal_counts_once_in_the_medal_table(spark):
    events = [(1, "FRA", 10, 1, "Gold"), (1, "FRA", 10, 2, "Gold"), (1, "FRA", 11, 1, " Silver"), (1, "GER", 10, 3, "nan"), (2, "FRA", 12, 1, "gold")]
    df = spark.createDataFrame(events, "edition_id long, country_noc string, result_id long, athlete_id long, medal string")
    df = df.select("*", F.lit("Judo").alias("sport"), F.lit("Team").alias("event"))
    got = {(r.edition_id, r.country_noc): (r.gold, r.silver, r.bronze, r.total) for r in results.medal_table(df).collect()}
    assert {k: v for k, v in got.items() if v[3]} == {(1, "FRA"): (1, 1, 0, 2), (2, "FRA"): (1, 0, 0, 1)}
