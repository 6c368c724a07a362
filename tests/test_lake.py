import math
import os

import pyarrow.parquet as pq

from podium.plans.lake import BIO, RESULTS, Lake, clean_and_dedup, lake_refresh, stage_counts
from podium.session import run_dir
from tests import brute


def _lines(folder):
    table = pq.read_table(os.path.join(folder, "landing_csv.parquet")).to_pylist()
    return [(r["path"], r["line_no"], r["line"]) for r in table]


def test_lake_refresh_matches_plain_python(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "landing_csv.parquet"))
    lake = Lake(run_dir(spark, "test-lake"))
    gold = lake_refresh(spark, lines, lake).collect()

    raw = _lines(sf001)
    silver = {}
    for kind in (BIO, RESULTS):
        names, types, rows = brute.parse_landed(raw, kind)
        bronze = spark.read.parquet(lake.bronze(kind))
        assert bronze.columns == names
        spark_types = [f.dataType.simpleString() for f in bronze.schema.fields]
        assert spark_types == types
        cleaned = {
            tuple(brute.clean(v) if t == "string" else v for v, t in zip(r, types)) for r in rows
        }
        silver[kind] = [dict(zip(names, r)) for r in cleaned]
        written = {tuple(r) for r in spark.read.parquet(lake.silver(kind)).collect()}
        assert written == cleaned

    expected = brute.gold(silver[RESULTS], silver[BIO])
    got = {(r.sport, r.medal, r.sex, r.country_noc): (r.avg_weight, r.avg_height) for r in gold}
    assert set(got) == set(expected)
    for key, (w, h) in expected.items():
        assert brute.close(got[key][0], w), key
        assert brute.close(got[key][1], h), key
    assert len({r.calculation_ts for r in gold}) == 1


def test_rerun_replaces_layers(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "landing_csv.parquet"))
    lake = Lake(run_dir(spark, "test-lake-twice"))
    first = lake_refresh(spark, lines, lake).drop("calculation_ts").collect()
    second = lake_refresh(spark, lines, lake).drop("calculation_ts").collect()

    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(key, first)) == sorted(map(key, second))
    counts = {(r.stage, r.kind): r.rows for r in stage_counts(spark, lines, lake).collect()}
    raw = _lines(sf001)
    silver = {}
    for kind in (BIO, RESULTS):
        names, types, rows = brute.parse_landed(raw, kind)
        assert counts[("landing", kind)] == counts[("bronze", kind)] == len(rows)
        cleaned = {tuple(brute.clean(v) if t == "string" else v for v, t in zip(r, types)) for r in rows}
        assert counts[("silver", kind)] == len(cleaned)
        silver[kind] = [dict(zip(names, r)) for r in cleaned]
    per_bio = {}
    for b in silver[BIO]:
        if b["athlete_id"] is not None:
            per_bio[b["athlete_id"]] = per_bio.get(b["athlete_id"], 0) + 1
    pairs = sum(per_bio.get(r["athlete_id"], 0) for r in silver[RESULTS] if r["athlete_id"] is not None)
    assert counts[("joined", "gold")] == pairs
    assert counts[("gold", "gold")] == len(second)


def test_clean_and_dedup_merges_rows_differing_in_removed_characters(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame(
        [("Men!", 1, None), ("Men", 1, None), ("Jean-François", 2, float("nan")), ("JeanFranois", 2, float("nan"))],
        "event string, id int, x double",
    )
    out = sorted(clean_and_dedup(df).collect(), key=lambda r: r.id)
    assert [(r.event, r.id) for r in out] == [("Men", 1), ("JeanFranois", 2)]
    assert out[0].x is None and math.isnan(out[1].x)


def test_failed_stage_stops_later_stages(spark, sf001, monkeypatch):
    from podium.plans import lake as lake_module

    lines = spark.read.parquet(os.path.join(sf001, "landing_csv.parquet"))
    lake = Lake(run_dir(spark, "test-lake-fail"))
    called = []

    def broken(*args, **kwargs):
        raise RuntimeError("silver stage failed")

    monkeypatch.setattr(lake_module, "bronze_to_silver", broken)
    monkeypatch.setattr(lake_module, "silver_to_gold", lambda *a, **k: called.append("gold"))
    try:
        lake_module.lake_refresh(spark, lines, lake)
    except RuntimeError:
        pass
    else:
        raise AssertionError("the refresh should fail")
    assert called == []
    assert spark.read.parquet(lake.bronze(BIO)).count() > 0
    assert not os.path.exists(lake.gold)


def test_gold_can_be_partitioned(spark, sf001):
    from podium.plans.lake import bronze_to_silver, landing_to_bronze, silver_to_gold

    lines = spark.read.parquet(os.path.join(sf001, "landing_csv.parquet"))
    lake = Lake(run_dir(spark, "test-lake-partitioned"))
    for table in (BIO, RESULTS):
        landing_to_bronze(spark, lines, table, lake)
        bronze_to_silver(spark, lake, table)
    gold = silver_to_gold(spark, lake, partition_by=["sport"])
    assert any(name.startswith("sport=") for name in os.listdir(lake.gold))
    assert gold.count() == lake_refresh(spark, lines, Lake(run_dir(spark, "test-lake-flat"))).count()
