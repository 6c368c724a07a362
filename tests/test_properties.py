"""Properties checked on generated inputs (each example is a small Spark job, so examples are few)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions import clean_text, lenient_double
from podium.plans.enrichment import results_group_avg
from tests import brute

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(max_size=40))
numberish = st.one_of(
    st.none(),
    st.from_regex(r"\s?[+-]?[0-9]{1,3}(\.[0-9]{0,2})?([eE][+-]?[0-9])?\s?", fullmatch=True),
    st.sampled_from(["nan", "NaN", "inf", "-Infinity", "", "70-75", "68, 72", "1_0", "70f", "abc", "."]),
)


@SETTINGS
@given(st.lists(text, min_size=1, max_size=30))
def test_clean_text_matches_python_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(clean_text(F.col("v"))).collect()]
    assert once == [brute.clean(v) for v in values]
    twice = [r[0] for r in spark.createDataFrame([(v,) for v in once], "v string").select(clean_text(F.col("v"))).collect()]
    assert twice == once


@SETTINGS
@given(st.lists(numberish, min_size=1, max_size=30))
def test_lenient_double_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_double(F.col("v"))).collect()]
    for value, parsed in zip(values, got):
        assert brute.close(parsed, brute.to_double(value)), (value, parsed)


bio_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from(["Male", "Female", None]),
        st.one_of(st.none(), st.sampled_from([150.0, 165.0, 180.5, float("nan")])),
        st.one_of(st.none(), st.sampled_from(["60", "70.5", "nan", "70-75", ""])),
    ),
    max_size=12,
)
result_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 7)),
        st.sampled_from(["Judo", "Rowing"]),
        st.sampled_from(["Gold", "nan", None]),
        st.sampled_from(["FRA", "UKR", None]),
    ),
    max_size=25,
)


def _frames(spark, bio, results):
    b = spark.createDataFrame(bio, "athlete_id long, sex string, height double, weight string")
    r = spark.createDataFrame(results, "athlete_id long, sport string, medal string, country_noc string")
    return r, b


def _averages(df):
    return {(x.sport, x.medal, x.sex, x.country_noc): (x.avg_height, x.avg_weight) for x in df.collect()}


@SETTINGS
@given(bio_rows, result_rows)
def test_topic_averages_match_plain_python(spark, bio, results):
    r, b = _frames(spark, bio, results)
    got = _averages(results_group_avg(r, b))
    facts = [
        {"athlete_id": a, "sport": s, "medal": None if m == "nan" else m, "country_noc": c} for a, s, m, c in results
    ]
    dims = [{"athlete_id": a, "sex": x, "height": h, "weight": w} for a, x, h, w in bio]
    expected = brute.topic_means(facts, dims)
    assert set(got) == set(expected)
    for key, (h, w) in expected.items():
        assert brute.close(got[key][0], h) and brute.close(got[key][1], w)


@SETTINGS
@given(bio_rows, result_rows)
def test_replaying_facts_leaves_averages_unchanged(spark, bio, results):
    r, b = _frames(spark, bio, results)
    once = _averages(results_group_avg(r, b))
    twice = _averages(results_group_avg(r.unionAll(r), b))
    assert set(once) == set(twice)
    for key in once:
        for a, c in zip(once[key], twice[key]):
            assert brute.close(a, c, rel=1e-12) or (a is not None and c is not None and math.isclose(a, c))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(150, 160).map(float), st.integers(1, 5)),
        min_size=1,
        max_size=30,
    )
)
def test_weighted_quantiles_match_expanded_values(spark, rows):
    from podium.operators.aggregates import weighted_quantiles

    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {r.g: r for r in weighted_quantiles(df, ["g"], "v", "w", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).collect()}
    groups = {}
    for g, v, w in rows:
        groups.setdefault(g, []).extend([v] * w)
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert got[g].n == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            rank = max(1, math.ceil(q * n))
            assert getattr(got[g], name) == values[rank - 1]


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.sampled_from([1, 1, 1, 1, 2, 3])), min_size=1, max_size=40),
    st.lists(st.tuples(st.sampled_from([1, 2, 4]), st.sampled_from(["x", "y"])), max_size=6),
    st.integers(1, 8),
)
def test_salted_join_equals_plain_join(spark, fact_keys, dim_rows, salts):
    from podium.operators.joins import salted_join

    facts = spark.createDataFrame([(k, i) for i, k in enumerate(fact_keys)], "k int, v int")
    dims = spark.createDataFrame(dim_rows, "k int, d string")
    plain = sorted(tuple(r) for r in facts.join(dims, "k").select("k", "v", "d").collect())
    salted = salted_join(facts, dims, "k", salts=salts, share=0.2).select("k", "v", "d").collect()
    assert sorted(tuple(r) for r in salted) == plain


def _toggle_fields(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return 0
    inside, fields = False, 1
    for ch in text:
        if ch == '"':
            inside = not inside
        elif ch == "," and not inside:
            fields += 1
    return fields


# Lines starting with "a" also end in two carriage returns, of which only the last is dropped.
csv_lines = st.text(alphabet='ab,"\r ', max_size=15).map(lambda t: t + "\r\r" if t.startswith("a") else t)


@SETTINGS
@given(st.lists(csv_lines, min_size=1, max_size=30))
def test_field_count_matches_quote_toggling(spark, lines):
    from podium.sources.landing import field_count

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(field_count(F.col("line"))).collect()]
    assert got == [_toggle_fields(x) for x in lines]
