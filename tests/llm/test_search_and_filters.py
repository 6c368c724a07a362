import math
import random

from pyspark.sql import functions as F

from podium.llm import decontaminate, quality, topk

WORDS = "ran sit moor lake gone fell tree why song light over under mist stone".split()


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_CHUNK", 7)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 3)
    rng = random.Random(1)
    vectors = {i: [rng.choice([0.0, 0.25, -0.3, 1.7]) for _ in range(rng.choice([4, 6]))] for i in range(60)}
    odd = {60: None, 61: [1.0, None], 62: [float("nan")] * 4, 63: [float("inf"), 1.0], 64: [], 65: vectors[5]}
    df = spark.createDataFrame([(i, v, 0) for i, v in {**vectors, **odd}.items()], "vec_id long, embedding array<float>, score int")
    terms = {
        r.vec_id: [math.floor(256 * x) for x in r.embedding]
        for r in df.collect()
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    }
    want = []
    for q in (i for i in terms if i % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(terms[q], terms[c])), c) for c in terms if c != q)
        want += [(q, rank + 1, c, -s) for rank, (s, c) in enumerate(scored[:5])]
    got = topk.top_k(df, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    few = topk.top_k(df.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert [r.rank for r in sorted(few, key=lambda r: r.rank)] == [1, 2]
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_benchmark_passages_are_found_within_their_edit_budget(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, 30)) for i in range(12)] + [(90, "short"), (91, None), (92, "")]
    chars = list(items[2][1])
    for at in (10, 50, 90):
        chars[at] = "#"
    del chars[70], chars[120]
    texts = {
        1: prose(rng, 300), 2: prose(rng, 80) + "\n" + items[0][1].upper() + " " + prose(rng, 20), 3: items[1][1],
        4: prose(rng, 50) + " " + "".join(chars) + " " + prose(rng, 50), 5: items[3][1][: len(items[3][1]) // 2],
        6: None, 7: "", 8: items[4][1] + " " + prose(rng, 40) + " " + items[4][1] + items[5][1],
    }
    df = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_matches(df, bench).collect()
    places = sorted((r.doc_id, r.item_id) for r in got)
    assert places == [(2, 0), (3, 1), (4, 2), (8, 4), (8, 4), (8, 5)]
    assert {r.edits for r in got if r.doc_id == 4} == {5}
    for r in got:
        if not r.edits:
            assert texts[r.doc_id][r.start : r.start + r.length].lower() == dict(items)[r.item_id]
    clean = decontaminate.clean_documents(df, bench)
    assert clean.columns == df.columns and {r.doc_id for r in clean.collect()} == {1, 5, 6, 7}
    assert decontaminate.benchmark_matches(df, bench.limit(0)).count() == 0


def edit_distance_inside(item, text):
    """Least edits of the item against any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_full_table():
    rng = random.Random(11)
    for _ in range(200):
        item = "".join(rng.choices("abc", k=30))
        changed = [c for c in item if rng.random() > 0.05]
        for _ in range(rng.randrange(3)):
            changed.insert(rng.randrange(len(changed)), rng.choice("abc"))
        text = "".join(rng.choices("abc", k=9)) + "".join(changed) + "".join(rng.choices("abc", k=9))
        a, b = decontaminate.code_points(item), decontaminate.code_points(text)
        got = decontaminate.align(a, b, 0, len(text), 8)
        want = edit_distance_inside(item, text)
        assert (got[2] if got else 99) == (want if want <= 8 else 99)
        if got:
            assert edit_distance_inside(item, text[got[0] : got[0] + got[1]]) == want


def test_quality_scores_part_held_out_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        text = prose(rng, rng.randrange(20, 200))
        if i % 4 == 0:  # made-up junk
            text = " ".join(w + rng.choice(["%%%", "***", "$$$"]) for w in text.split())
        rows.append((i, text, int(i % 4 != 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(5000, 1), (7, None)], "doc_id long, quality int")
    model = quality.fit_quality(df, labels)
    extra = df.limit(0).union(spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "ran " * 50_000, 0)], df.schema))
    scores = {r.doc_id: r.score for r in quality.quality_scores(df.union(extra), model).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    held_out = [((scores[i] >= 0.3) == bool(q)) for i, _, q in rows if i >= 400]
    assert sum(held_out) / len(held_out) > 0.95
    kept = {r.doc_id for r in quality.good_documents(df, model).collect()}
    assert kept == {i for i, _, _ in rows if scores[i] >= 0.3}
    blank = quality.fit_quality(df, labels.limit(0))
    assert {r.score for r in quality.quality_scores(df.limit(3), blank).collect()} == {0.5}


def test_quality_learns_from_every_part_of_a_text(spark):
    rng = random.Random(4)
    # Made-up junk follows 9000 characters that good texts have too.
    rows = [(i, prose(rng, 2500)[:9000] + (" %%% $$$ ***" * 400 if i % 2 else ""), i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    model = quality.fit_quality(df, df.select("doc_id", (1 - F.col("bad")).alias("quality")))
    assert b"%%% $$$" in model.bad and b"%%% $$$" not in model.good
