"""Queries without reference SQL, checked against plain Python or by round trip."""

import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from podium.jobs import enrichment as ej
from podium.jobs import lake as lj
from podium.jobs import reports as rj
from podium.plans.enrichment import decode_messages
from podium.plans.identity import birth_year, name_key
from podium.plans.impute import impute_missing_measures
from tests import brute


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_results_to_json_round_trips(spark, sf01):
    rows = rj.results_to_json(spark, sf01).collect()
    table = _table(sf01, "athlete_event_results")
    assert len(rows) == len(table)
    parsed = sorted((json.dumps(json.loads(r.json), sort_keys=True) for r in rows))
    expected = sorted(json.dumps({k: v for k, v in t.items() if v is not None}, sort_keys=True) for t in table)
    assert parsed == expected


def test_table_to_topic_decodes_back_to_table_text(spark, sf01):
    values = ej.table_to_topic(spark, sf01)
    decoded = decode_messages(values.select(F.col("value").cast("binary").alias("value")))
    table = _table(sf01, "athlete_event_results")

    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    expected = [tuple(None if (k == "medal" and v == "nan") else text(v) for k, v in t.items()) for t in table]
    got = [tuple(r) for r in decoded.collect()]

    def key(t):
        return tuple((v is None, v or "") for v in t)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_distinct_estimate_within_five_percent(spark, sf01):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for t in _table(sf01, "athlete_event_results"):
        rows[t["sport"]] += 1
        if t["athlete_id"] is not None:
            exact[t["sport"]].add(t["athlete_id"])
    for r in rj.approx_distinct_athletes_by_sport(spark, sf01).collect():
        assert r.rows == rows[r.sport]
        truth = len(exact[r.sport])
        assert abs(r.athletes_estimate - truth) <= 0.05 * truth


def test_report_disagreement_matches_plain_python(spark, sf001):
    results = _table(sf001, "athlete_event_results")
    bio = _table(sf001, "athlete_bio")
    topic = brute.topic_means(
        [dict(r, medal=None if r["medal"] == "nan" else r["medal"]) for r in results], bio
    )
    text_columns = {"name", "sex", "born", "weight", "country", "country_noc", "description", "special_notes",
                    "edition", "sport", "event", "athlete", "pos", "medal"}

    def clean(rows):
        return {tuple(brute.clean(v) if k in text_columns else v for k, v in r.items()) for r in rows}

    r_cols, b_cols = list(results[0]), list(bio[0])
    silver_r = [dict(zip(r_cols, t)) for t in clean(results)]
    silver_b = [dict(zip(b_cols, t)) for t in clean(bio)]
    lake = {k: (h, w) for k, (w, h) in brute.gold(silver_r, silver_b).items()}

    def differ(a, b):
        if (a is None) != (b is None):
            return True
        if a is None:
            return False
        if math.isnan(a) != math.isnan(b):
            return True
        return not math.isnan(a) and abs(a - b) > 1e-6 * max(abs(a), abs(b))

    expected = set()
    for key in set(topic) | set(lake):
        if key not in topic or key not in lake:
            expected.add(key)
        elif differ(topic[key][0], lake[key][0]) or differ(topic[key][1], lake[key][1]):
            expected.add(key)
    got = {(r.sport, r.medal, r.sex, r.country_noc) for r in rj.report_disagreement(spark, sf001).collect()}
    assert got == expected


def test_schema_report_and_stage_counts(spark, sf001):
    raw = [(r["path"], r["line_no"], r["line"]) for r in _table(sf001, "landing_csv")]
    report = {(r.kind, r.position): (r.name, r.type) for r in lj.landing_schema_report(spark, sf001).collect()}
    for kind in ("athlete_bio", "athlete_event_results"):
        names, types, rows = brute.parse_landed(raw, kind)
        assert [report[(kind, i + 1)] for i in range(len(names))] == list(zip(names, types))
    counts = {(r.stage, r.kind): r.rows for r in lj.lake_stage_counts(spark, sf001).collect()}
    names, types, rows = brute.parse_landed(raw, "athlete_bio")
    assert counts[("landing", "athlete_bio")] == len(rows) == counts[("bronze", "athlete_bio")]


def test_identity_helpers(spark):
    # Made-up names and dates for the test.
    df = spark.createDataFrame(
        [("Jean-François  Dupont", "4 May 1951"), ("dupont JEAN francois", "1951-05-04"), ("—", "c. 1880"), (None, "in 1963")],
        "name string, born string",
    )
    rows = df.select(name_key(F.col("name")), birth_year(F.col("born"))).collect()
    assert rows[0][0] == rows[1][0] == "dupont francois jean"
    assert [r[1] for r in rows] == [1951, 1951, 1880, 1963]
    assert rows[2][0] is None and rows[3][0] is None


def test_identity_merges_one_person_loaded_under_two_ids(spark):
    # Made-up athletes: ids 1 and 2 are one person spelled two ways; 3 shares the name but not the year.
    bio = spark.createDataFrame(
        [(1, "Ana Ruiz", "4 May 1951"), (2, "ana  ruíz", "1951-05-04"), (3, "Ana Ruiz", "1960"), (4, "Bo Li", None)],
        "athlete_id long, name string, born string",
    )
    results = spark.createDataFrame(
        [(1, "Ana Ruiz"), (2, "Ana Ruiz"), (None, "Bo Li"), (None, "Ana Ruiz")], "athlete_id long, athlete string"
    )
    from podium.plans.identity import athlete_identity_resolution

    out = athlete_identity_resolution(bio, results).collect()
    entity = {(r.source, r.athlete_id, r.name): r.entity_id for r in out}
    assert entity[("bio", 1, "Ana Ruiz")] == entity[("bio", 2, "ana  ruíz")] == 1
    assert entity[("bio", 3, "Ana Ruiz")] == 3
    assert entity[("result", None, "Bo Li")] == 4
    assert entity[("result", None, "Ana Ruiz")] is None


def test_imputation_beats_the_overall_mean_on_held_out_weights(spark, sf01):
    bio = spark.read.parquet(os.path.join(sf01, "athlete_bio.parquet"))
    results = spark.read.parquet(os.path.join(sf01, "athlete_event_results.parquet"))
    usable = bio.where(F.col("weight").rlike(r"^[0-9]+(\.[0-9]+)?$") & (F.col("height") > 0))
    held_out = usable.where(F.abs(F.hash("athlete_id")) % 5 == 0).select(
        "athlete_id", F.col("weight").cast("double").alias("truth")
    ).distinct()
    hidden = bio.join(held_out.select("athlete_id"), "athlete_id", "left_anti").unionByName(
        bio.join(held_out.select("athlete_id"), "athlete_id").withColumn("weight", F.lit(None).cast("string"))
    )
    filled = impute_missing_measures(hidden, results).join(held_out, "athlete_id")
    mean_weight = usable.agg(F.avg(F.col("weight").cast("double"))).first()[0]
    errors = filled.agg(
        F.avg(F.abs(F.col("weight") - F.col("truth"))).alias("model"),
        F.avg(F.abs(F.lit(mean_weight) - F.col("truth"))).alias("baseline"),
        F.count(F.when(F.col("weight_source") == "regression", 1)).alias("regressed"),
    ).first()
    assert errors.regressed > 0
    assert errors.model < errors.baseline


def test_identity_follows_chains_of_links(spark):
    from podium.plans.identity import athlete_identity_resolution

    # Made-up rows: 10-11 share a name and year, 11-12 share another spelling and year, and so on.
    rows = []
    for i in range(6):
        rows.append((10 + i, f"Name{i}", f"{1900 + i}"))
        rows.append((11 + i, f"Name{i}", f"{1900 + i}"))
    bio = spark.createDataFrame(rows, "athlete_id long, name string, born string")
    results = spark.createDataFrame([(16, "Name5")], "athlete_id long, athlete string")
    out = athlete_identity_resolution(bio, results).collect()
    assert {r.entity_id for r in out} == {10}
