import math
import re

import pytest

from podium.llm.mixing import mix, mixed_documents

SCHEMA = "doc_id long, source string, text string, size string, block int"


def rows(sizes):
    """(source, list of document sizes) pairs as document rows; made-up words."""
    out = []
    for source, words in sizes:
        out += [(len(out) + i, source, None if n is None else "w\n" * n, "x", 1) for i, n in enumerate(words)]
    return out


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing the excess until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        rest = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / rest for s in open_} if open_ else {}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return {**share, **full}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize(
    "sizes",
    [
        [("a", [10, 20, 5]), ("b", [400] * 9), (None, [3, None, 0])],
        [("a", [1]), ("B", [2, 2]), ("é", [900, 100]), ("z", [0, None]), (None, [50] * 20)],
        [("only", [7, 7, 7])],
        [("empty", [0, None])],
    ],
)
def test_mix_meets_targets_exactly(spark, sizes):
    documents = spark.createDataFrame(rows(sizes), SCHEMA)
    got = mix(documents).collect()
    assert len(got) == documents.count()
    totals = {s: sum(n or 0 for n in words) for s, words in sizes}
    targets = shared_out(totals)
    for source, total in totals.items():
        mine = [r for r in got if r.source == source]
        assert all(math.isclose(r.target, targets[source], abs_tol=1e-6) and r.source_size == total for r in mine)
        assert sum(r.taken for r in mine) == math.floor(targets[source] + 0.5)
        assert all(0 <= r.taken <= 3 * r.size for r in mine)
        assert max((r.taken // r.size for r in mine if r.size), default=0) - min(
            (r.taken // r.size for r in mine if r.size), default=0
        ) <= 1
    assert sorted(got) == sorted(mix(documents.repartition(3)).collect())


def test_mixed_documents_are_whole(spark):
    documents = spark.createDataFrame(rows([("a", [10, 20, 5]), ("b", [400] * 9)]), SCHEMA)
    taken = {r.doc_id: r.taken / r.size for r in mix(documents).collect()}
    got = mixed_documents(documents)
    assert got.columns == documents.columns
    texts = {r.doc_id: r.text for r in documents.collect()}
    kept = [r.doc_id for r in got.collect()]
    assert all(r.text == texts[r.doc_id] for r in got.collect())
    assert {d: kept.count(d) for d in taken} == {d: math.ceil(t) for d, t in taken.items()}


def test_words_are_split_at_ascii_space_only(spark):
    text = "a\x0bb\x1cc\xa0d \r\n e"
    documents = spark.createDataFrame([(1, "s", text, "", 0)], SCHEMA)
    assert mix(documents).first().size == len(re.findall(r"[^\x20\x09-\x0D]+", text)) == 3
    assert mix(documents.limit(0)).count() == 0
