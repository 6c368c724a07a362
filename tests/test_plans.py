"""The physical plans keep work in the JVM, push filters to the scan and read only needed columns."""

import contextlib
import io
import os

from podium.plans.enrichment import results_group_avg, topic_enrichment_avg
from podium.plans.lake import clean_and_dedup
from podium.plans.profiles import bio_required_measures


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_silver_cleaning_runs_without_python(spark, sf001):
    bio = spark.read.parquet(os.path.join(sf001, "athlete_bio.parquet"))
    plan = _plan(clean_and_dedup(bio))
    assert "EvalPython" not in plan
    assert "regexp_replace" in plan


def test_measure_filter_reaches_the_scan(spark, sf001):
    bio = spark.read.parquet(os.path.join(sf001, "athlete_bio.parquet"))
    plan = _plan(bio_required_measures(bio))
    assert "PushedFilters: [IsNotNull(height), IsNotNull(weight)]" in plan


def test_averages_read_only_the_columns_they_use(spark, sf001):
    results = spark.read.parquet(os.path.join(sf001, "athlete_event_results.parquet"))
    bio = spark.read.parquet(os.path.join(sf001, "athlete_bio.parquet"))
    plan = _plan(results_group_avg(results, bio))
    assert "ReadSchema: struct<country_noc:string,sport:string,athlete_id:bigint,medal:string>" in plan
    assert "ReadSchema: struct<athlete_id:bigint,sex:string,height:double,weight:string>" in plan
    assert "partial_count" in plan and "partial_sum" in plan


def test_message_decoding_parses_only_used_fields(spark, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "result_messages.parquet"))
    bio = spark.read.parquet(os.path.join(sf001, "athlete_bio.parquet"))
    plan = _plan(topic_enrichment_avg(messages, bio))
    assert "from_json" in plan
    assert "edition_id" not in plan.split("from_json", 1)[1].split("\n", 1)[0]
