"""Collocations against a plain count over small texts."""

import random
import re
from collections import Counter

import pytest

from podium.llm.collocations import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, least, top):
    counts, words_of = {}, Counter()
    for lang, text in rows:
        lang, folded = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= 80 * a for q, b in candidates.items() if inside(q)):
                continue
            score, k = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("trie", [{}, {"capacity": 300, "burst": 5}])
def test_equals_a_plain_count(spark, trie):
    # Made-up texts: few words, so that phrases repeat, and odd separators.
    draw = random.Random(5)
    words = ["New", "york", "CITY", "é", "Éa", " ", "of", "the", "\x00", "日本", "a-b"]
    joints = [" ", " ", " ", " ", "  ", "\t", ".", ", ", "\n", "!?", " "]
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(draw.choice(words) + draw.choice(joints) for _ in range(60))) for _ in range(80)]
    rows += [("en", None), (None, ""), ("de", " . "), ("en", "one rare phrase")] + [("en", "new york city hall of fame")] * 30
    documents = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = collocations(documents, 40, 6, **trie).select(*COLUMNS).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 6, 40)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "lang string, text string, n long, phrase string, size int")
    assert collocations(empty).columns == COLUMNS
    assert collocations(empty).count() == 0
    rows = [("en", "to be", 1, "x", 2)] * 30
    documents = spark.createDataFrame(rows, "lang string, text string, n long, phrase string, size int")
    assert [tuple(r) for r in collocations(documents).collect()] == [("en", 1, "to be", 30, 30, 30, 60, 1000000)]
