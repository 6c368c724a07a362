"""What each stage of the corpus pipeline keeps of a small made-up corpus."""

import random
from collections import Counter

import corpus_pipeline
from podium.session import run_dir

WORDS = "ran sit moor lake gone fell tree why song light over under mist stone river road noon night town hill".split()


def prose(seed, size):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(WORDS, k=2)) for _ in range(size))


def junk(seed):
    return " ".join(w + random.Random(i + seed).choice(["%%%", "***", "$$$"]) for i, w in enumerate(prose(seed, 80).split()))


def test_stages_keep_clean_documents_whatever_their_ids(spark):
    clean = [(i, prose(i, 60), "ab"[i % 2], 1) for i in range(120)]
    bad = [(i, junk(i), "a", 1) for i in range(1000, 1120)]
    item = prose(7777, 30)
    odd = [
        (2000, prose(2000, 60), "a", 1), (2000, prose(2001, 60), "a", 1),  # two documents with one id
        (None, prose(2002, 60), "b", 1), (None, prose(2003, 60), None, 1),  # two without an id
        (2004, clean[5][1], "a", 1), (None, clean[6][1], "b", 1), (5, clean[5][1], "b", 1),  # copies
        (2005, f"{prose(2005, 40)} {item} {prose(2006, 40)}", "a", 1),  # holds a benchmark item
    ]
    folder = run_dir(spark, "test-pipeline")
    columns = "doc_id long, text string, source string, copies int"
    spark.createDataFrame(clean + bad + odd, columns).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i, *_ in clean[:80]] + [(i, 0) for i, *_ in bad[:80]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), f"test-{name}")
        if name != "token_files":
            assert docs.columns == ["doc_id", "text", "source", "copies"]
            kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    good = {(i, text) for i, text, *_ in clean + odd[:4]}
    leaked = {(2005, odd[-1][1])}
    assert not {i for i, _ in kept["quality"]} & {i for i, *_ in bad}
    assert good | leaked <= set(kept["quality"])
    assert Counter(kept["near_duplicates"]) == Counter(good | leaked)
    assert Counter(kept["decontamination"]) == Counter(good)
    mixed = Counter(kept["mixing"])
    assert set(mixed) <= good and max(mixed.values()) <= 3
    assert Counter(r.doc_id for r in docs.collect()) == Counter(i for i, _ in kept["mixing"])
