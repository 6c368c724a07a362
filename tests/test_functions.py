import math

from pyspark.sql import functions as F

from podium.functions import (
    clean_text,
    decode_results,
    encode_row_json,
    integer_literal,
    lenient_double,
    lenient_float,
    nan_to_null,
    sentinel_to_null,
)
from podium.functions.json import result_fields_schema


def _one(spark, expr, values, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_vectors(spark):
    # Made-up strings for the test, covering each class of removed character.
    values = [
        "Jean-François",
        "70-75",
        "-5.5",
        "=3",
        "1990-05-17",
        "4 × 100 m (Relay)",
        "O'Neil \"Bo\" a\\b",
        "100 metres, Men",
        "  outer  ",
        "Київ",
        "a\tb\nc\r",
        None,
    ]
    got = _one(spark, clean_text, values)
    assert got == [
        "JeanFranois",
        "7075",
        "5.5",
        "3",
        "19900517",
        "4  100 m Relay",
        "O'Neil \"Bo\" a\\b",
        "100 metres, Men",
        "  outer  ",
        "",
        "abc",
        "None",
    ]
    assert _one(spark, clean_text, got) == got


def test_clean_text_can_keep_nulls(spark):
    assert _one(spark, lambda c: clean_text(c, null_text=None), [None, "a-b"]) == [None, "ab"]


def test_lenient_float_vectors(spark):
    got = _one(spark, lenient_float, ["None", "", "68, 72", " 70 ", "70.1", "1e2", "nan", "70f", "1_0", "70-75", None])
    assert got[:3] == [None, None, None]
    assert got[3] == 70.0
    assert abs(got[4] - 70.0999984741211) < 1e-12
    assert got[5] == 100.0
    assert math.isnan(got[6])
    assert got[7:] == [None, None, None, None]


def test_lenient_double_keeps_decimal_precision(spark):
    assert _one(spark, lenient_double, ["70.1", "abc", "NaN"])[:2] == [70.1, None]


def test_integer_literal(spark):
    assert _one(spark, integer_literal, ["123", "123.0", " 7 ", "1e2", None, "99999999999999999999"]) == [
        123,
        None,
        7,
        None,
        None,
        None,
    ]


def test_sentinel_and_nan(spark):
    assert _one(spark, sentinel_to_null, ["nan", "NaN", "", "Gold", None]) == [None, "NaN", "", "Gold", None]
    assert _one(spark, nan_to_null, [float("nan"), 1.5, None], "double") == [None, 1.5, None]


def test_json_encode_omits_nulls_and_writes_nan_as_text(spark):
    df = spark.createDataFrame([(1, None, float("nan"), True)], "a int, b string, c double, d boolean")
    assert encode_row_json(df).first()[0] == '{"a":1,"c":"NaN","d":true}'


def test_json_decode_reads_numbers_as_text_and_bad_payloads_as_nulls(spark):
    schema = "a string, b string"
    fields = ("a", "b")
    rows = ['{"a":1,"b":true,"z":2}', '{"A":"1"}', "oops", '[{"a":"1"}]', "", None]
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    out = df.select(decode_results(F.col("v"), fields).alias("m")).select("m.*").collect()
    assert [tuple(r) for r in out] == [("1", "true")] + [(None, None)] * 5
    assert result_fields_schema(fields).simpleString() == f"struct<{schema.replace(' string', ':string').replace(', ', ',')}>"


# Made-up messages for the test, with the text of their field "a".
SPELLINGS = {
    '{"a":1.50}': "1.50",
    '{"b":"x \\" 1.5", "a" : -1.20e+05 }': "-1.20e+05",
    '{"a":-0}': "-0",
    '{"a":"1.50"}': "1.50",
    '{"a":"{1.50}","b":2.0}': "{1.50}",
    '{"a":true,"b":2.0}': "true",
    '{"a":null,"b":2.0}': None,
    '{"a":{"c":[1.5]},"b":2.00}': '{"c":[1.5]}',
    '{"a":01.50}': None,
    '{"a":1.5x}': None,
    '{"a":.5,"b":1.5}': None,
    '{1.5:1,"a":2}': None,
    '{"a":1.5} 2.5': None,
    "1.50": None,
    '{"b":"' + 'long \\" text 1.5 ' * 20_000 + '","a":7.0}': "7.0",
}


def test_json_decode_keeps_numbers_as_written(spark):
    df = spark.createDataFrame([(v,) for v in SPELLINGS], "v string")
    read = df.select("v", decode_results(F.col("v"), ("a", "b")).alias("m")).select("v", "m.a").collect()
    assert {r.v: r.a for r in read} == SPELLINGS


def test_patterns_anchor_at_the_true_end(spark):
    # Made-up values: a number followed by a Unicode line separator is not a number
    # (a pattern ending in $ would accept it); ASCII white space around a number is.
    assert _one(spark, lenient_double, ["70\u2028", "70\n"]) == [None, 70.0]
    from podium.sources.landing import infer_types

    df = spark.createDataFrame([("true\u2028",), ("false",)], "flag string")
    assert [c.type for c in infer_types(df)] == ["string"]
