"""A hand-worked case on which the two reports disagree in every documented way."""

import math

from podium.plans.enrichment import results_group_avg
from podium.plans.lake import clean_and_dedup, gold_averages

BIO = [
    (1, "Male", 180.0, "80", "FRA"),
    (2, "Male", 190.0, "90", "FRA"),
    (3, "Female", 170.0, "70-75", "USA"),
    (4, "Female", None, "60", "USA"),
    (5, "Male", float("nan"), "68, 72", "UKR"),
    (6, "Female", 160.0, None, "GER"),
    (7, "Male", 175.0, "75", "UKR"),
    (8, "Male", 200.0, "100", "NOR"),
]
RESULTS = [
    (10, 1, "Rowing", "Gold", "FRA"),
    (10, 1, "Rowing", "Gold", "FRA"),
    (11, 2, "Rowing", "Gold", "FRA"),
    (12, 3, "Judo", "nan", "USA"),
    (13, 3, "Judo", None, "USA"),
    (14, 4, "Judo", None, "USA"),
    (15, 5, "Cross-Country", "Silver", "UKR"),
    (16, 7, "Cross-Country", "Silver", "UKR"),
    (17, 7, "Boxing", "Bronze", "POL"),
    (18, 6, "Judo", None, "GER"),
    (19, 99, "Judo", "Gold", "USA"),
    (20, None, "Judo", "Gold", "USA"),
]


def _frames(spark):
    bio = spark.createDataFrame(BIO, "athlete_id int, sex string, height double, weight string, country_noc string")
    results = spark.createDataFrame(
        RESULTS, "result_id int, athlete_id int, sport string, medal string, country_noc string"
    )
    return results, bio


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-9


def test_topic_rules(spark):
    results, bio = _frames(spark)
    got = {
        (r.sport, r.medal, r.sex, r.country_noc): (r.avg_height, r.avg_weight)
        for r in results_group_avg(results, bio).collect()
    }
    expected = {
        ("Rowing", "Gold", "Male", "FRA"): (550 / 3, 250 / 3),
        ("Judo", None, "Female", "USA"): (170.0, None),
        ("Cross-Country", "Silver", "Male", "UKR"): (None, 75.0),
        ("Boxing", "Bronze", "Male", "POL"): (175.0, 75.0),
    }
    assert set(got) == set(expected)
    for key, (h, w) in expected.items():
        assert _same(got[key][0], h) and _same(got[key][1], w), key


def test_lake_rules(spark):
    results, bio = _frames(spark)
    got = {
        (r.sport, r.medal, r.sex, r.country_noc): (r.avg_weight, r.avg_height)
        for r in gold_averages(clean_and_dedup(results), clean_and_dedup(bio)).collect()
    }
    expected = {
        ("Rowing", "Gold", "Male", "FRA"): (85.0, 185.0),
        ("Judo", "nan", "Female", "USA"): (7075.0, 170.0),
        ("Judo", "None", "Female", "USA"): (3567.5, 170.0),
        ("Judo", "None", "Female", "GER"): (None, 160.0),
        ("CrossCountry", "Silver", "Male", "UKR"): (75.0, float("nan")),
        ("Boxing", "Bronze", "Male", "UKR"): (75.0, 175.0),
    }
    assert set(got) == set(expected)
    for key, (w, h) in expected.items():
        assert _same(got[key][0], w) and _same(got[key][1], h), key
