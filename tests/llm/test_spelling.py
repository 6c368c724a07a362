"""Spelling variants against comparing all words with each other."""

import random
from collections import Counter

from podium.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_variants(words, shortest, least):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= shortest and n >= least}
    forms, close = {}, {}
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(v, w))
        close[w] = len(others)
        if others and -others[0][0] >= 5 * n:
            forms[w] = others[0][1]
    out = []
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        out.append((w, forms.get(w), root, n, close[w], counts.get(forms.get(w))))
    return sorted(out)


def rows(found):
    return sorted(map(tuple, found.select("word", "form", "root", "n", "n_near", "form_n").collect()))


def test_equals_comparing_all_pairs(spark):
    # Made-up words over few letters, so that many are near each other.
    draw = random.Random(3)
    words = []
    for _ in range(400):
        word = "".join(draw.choice("abéÿ") for _ in range(draw.choice([1, 2, 3, 4, 5, 6, 7, 8])))
        words += [word] * draw.choice([1, 2, 3, 11, 60, 400])
    words += [None, "", "\U0001f600bcabc", "\U0001f600bcab"] * 3
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    assert rows(spelling_variants(frame, 2, 2)) == plain_variants(words, 2, 2)
    assert rows(spelling_variants(frame, 1, 1)) == plain_variants([w for w in words if w], 1, 1)


def test_chains_of_forms_end_at_the_last(spark):
    chain = ["aaaaaaa", "baaaaaa", "bbaaaaa", "bbbaaaa", "bbbbaaa", "bbbbbaa"]
    words = [w for i, w in enumerate(chain) for _ in range(5**i)]
    found = {r.word: r.root for r in spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 6, 1).collect()}
    assert found == dict.fromkeys(chain, chain[-1])


def test_letter_runs_of_odd_texts(spark):
    table = [(1, "Éa ab-CD1e×fĀg", "x"), (2, None, "x"), (3, "", "x"), (3, "AB", "x")]
    runs = letter_runs(spark.createDataFrame(table, "doc_id long, text string, run string"))
    assert sorted(map(tuple, runs.collect())) == [
        (1, "ab"), (1, "cd"), (1, "e×f"), (1, "g"), (1, "Éa"), (3, "ab"),
    ]
    empty = letter_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert spelling_variants(empty.withColumnRenamed("run", "word")).count() == 0
