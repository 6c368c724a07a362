import pandas as pd
from pyspark.sql import functions as F

from podium.operators.aggregates import dedup_rows, pair_group_means, row_copies, weighted_quantiles
from podium.operators.columns import filter_required, map_string_columns, preview_rows, project_qualified, struct_flatten


def test_map_string_columns_accepts_a_pandas_udf(spark):
    @F.pandas_udf("string")
    def shout(s: pd.Series) -> pd.Series:
        return s.fillna("none").str.upper()

    df = spark.createDataFrame([("a", 1, None)], "x string, n int, y string")
    out = map_string_columns(df, shout)
    assert out.columns == ["x", "n", "y"]
    assert tuple(out.first()) == ("A", 1, "NONE")
    assert tuple(map_string_columns(df, F.upper, exclude=["x"]).first()) == ("a", 1, None)


def test_filter_required_keeps_nan_and_text(spark):
    df = spark.createDataFrame(
        [(float("nan"), "70-75"), (None, "1"), (1.0, None), (1.0, "")], "h double, w string"
    )
    assert filter_required(df, ["h", "w"]).count() == 2


def test_projection_helpers(spark):
    left = spark.createDataFrame([(1, "FRA")], "id int, country_noc string").alias("ev")
    right = spark.createDataFrame([(1, "UKR")], "id int, country_noc string").alias("bio")
    joined = left.join(right, "id").select(*project_qualified(["ev.id", "bio.country_noc"]))
    assert tuple(joined.first()) == (1, "UKR")
    nested = spark.createDataFrame([((1, "a"),)], "s struct<a:int,b:string>")
    assert struct_flatten(nested, "s").columns == ["a", "b"]


def test_preview_is_repeatable_with_an_order(spark):
    df = spark.range(100)
    assert [r.id for r in preview_rows(df, 3, ["id"]).collect()] == [0, 1, 2]
    assert preview_rows(df, 5).count() == 5


def test_pair_group_means_counts_every_pair(spark):
    facts = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a"), (3, "b")], "k int, g string")
    dims = spark.createDataFrame(
        [(1, "x", 10.0), (1, "x", 20.0), (2, "x", None), (3, "y", float("nan"))], "k int, d string, m double"
    )
    out = {(r.g, r.d): r for r in pair_group_means(facts, dims, "k", ["g"], ["d"], ["m"]).collect()}
    a = out[("a", "x")]
    assert (a.pairs, a.keys, a.m_sum, a.m_n) == (5, 2, 60.0, 4)
    assert out[("b", "y")].m_n == 1 and out[("b", "y")].m_sum != out[("b", "y")].m_sum


def test_dedup_and_copies_treat_null_and_nan_as_equal(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), ("a", 1.0)], "s string, x double")
    assert dedup_rows(df).count() == 2
    assert sorted(r.copies for r in row_copies(df).collect()) == [1, 2]


def test_weighted_quantiles(spark):
    values = spark.createDataFrame([("g", 1.0, 1), ("g", 2.0, 2), ("g", 3.0, 1)], "g string, v double, w long")
    row = weighted_quantiles(values, ["g"], "v", "w", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).first()
    assert (row.n, row.p25, row.p50, row.p75) == (4, 1.0, 2.0, 2.0)


def test_salted_join_equals_plain_join_on_skewed_keys(spark):
    from podium.operators.joins import hot_keys, salted_join

    # Made-up skewed facts: key 7 holds most rows; key None never matches.
    facts = spark.createDataFrame(
        [(7, i) for i in range(300)] + [(k, k) for k in range(20)] + [(None, 1)], "k int, v int"
    )
    dims = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (99, "d")], "k int, d string")
    plain = sorted(tuple(r) for r in facts.join(dims, "k").collect())
    salted = sorted(tuple(r) for r in salted_join(facts, dims, "k", salts=8, share=0.1).select("k", "v", "d").collect())
    assert salted == plain
    assert [r.k for r in hot_keys(facts, "k", share=0.1).collect()] == [7]


def test_hot_key_rows_are_spread_over_the_salts(spark):
    from podium.operators.joins import SALT, copied_dims, hot_keys, salted_facts

    facts = spark.range(1000).select(F.when(F.col("id") < 600, 1).otherwise(F.col("id")).alias("k"), "id")
    hot = hot_keys(facts, "k", share=0.1)
    assert [r.k for r in hot.collect()] == [1]
    parts = salted_facts(facts, hot, "k", F.xxhash64("id"), salts=8).where("k = 1").groupBy(SALT).count().collect()
    assert len(parts) == 8 and max(r["count"] for r in parts) < 150
    dims = spark.createDataFrame([(1, "a"), (700, "b")], "k long, d string")
    assert copied_dims(dims, hot, "k", salts=8).groupBy("k").count().where("count > 1").collect()[0]["count"] == 8


def test_grouped_distinct_counts_match_count_distinct(spark):
    from podium.operators.aggregates import grouped_distinct_counts

    # Made-up rows with NULL group keys, NULL values and repeats.
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 1, "a"), (None, None, "b"), ("x", 2, None), ("x", 3, None), ("y", None, None)],
        "g string, a int, b string",
    )
    got = {
        r.g: (r.n, r.a_count, r.b_count)
        for r in grouped_distinct_counts(df, ["g"], [F.count(F.lit(1)).alias("n")], {"a_count": F.col("a"), "b_count": F.col("b")}).collect()
    }
    expected = {
        r.g: (r.n, r.a_count, r.b_count)
        for r in df.groupBy("g").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("a").alias("a_count"), F.countDistinct("b").alias("b_count")
        ).collect()
    }
    assert got == expected
