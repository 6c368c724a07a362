import math
import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from podium.llm.chunks import cuts, unpack_arrays
from podium.llm.katz import Discounts, PairGroups, Tokens, count_words, katz_scores


def words_of(text):
    return (text or "").encode().lower().split() + [b""]


class SlowKatz:
    """The same model with plain dictionaries."""

    def __init__(self, texts):
        tokens = [words_of(t) for t in texts]
        self.single = Counter(w for t in tokens for w in t)
        self.pair = Counter(p for t in tokens for p in zip([b"", *t], t))
        self.n, self.v = sum(self.single.values()), len(self.single)
        fit = lambda c: Discounts.fit(np.array([sum(v == r for v in c.values()) for r in range(1, 7)]))
        self.low, self.high = fit(self.single), fit(self.pair)
        self.unknown = 1 - sum(self.seen(self.low, c) for c in self.single.values()) / self.n

    @staticmethod
    def seen(discounts, n):
        return float(discounts.of(np.array(n)))

    def word(self, w):
        return self.seen(self.low, self.single[w]) / self.n if w in self.single else self.unknown

    def after(self, h, w):
        if (h, w) in self.pair:
            return self.seen(self.high, self.pair[h, w]) / self.single[h]
        if h not in self.single:
            return self.word(w)
        followers = [x for a, x in self.pair if a == h]
        left = 1 - sum(self.after(h, x) for x in followers)
        return left / (1 - sum(map(self.word, followers))) * self.word(w)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    common, rare = "a b c d e".split(), [f"w{i}" for i in range(300)]
    made = [" ".join(rng.choices(common + rare, [60] * 5 + [1] * 300, k=rng.randrange(90))) for _ in range(90)]
    return {i: t for i, t in enumerate([None, "", " \n\t", "A B\x0bÉ\xa0é", "new words only", "a " * 5000, *made, *made[:9]])}


@pytest.mark.parametrize("options", [{}, {"part_tokens": 40}])
def test_scores_equal_a_plain_model(spark, texts, options):
    training = lambda d: d % 4 != 1
    df = spark.createDataFrame([(d, t, 0.5) for d, t in texts.items()], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in katz_scores(df.repartition(6), training, **options).collect()}
    model = SlowKatz([t for d, t in texts.items() if d % 4 != 1])
    assert set(got) == set(texts)
    for d, text in texts.items():
        tokens = words_of(text)
        row = got[d]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (d % 4 == 1, len(tokens), model.n)
        assert row.n_known == sum(w in model.single for w in tokens)
        base = sum(math.log10((model.single[w] + 0.5) / (model.n + 0.5 * (model.v + 1))) for w in tokens)
        score = sum(math.log10(model.after(h, w)) for h, w in zip([b"", *tokens], tokens))
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and math.isclose(row.score, score, rel_tol=1e-9)
    held_out = [got[d] for d in texts if d % 4 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_pairs_of_a_frequent_word_are_spread():
    text = " ".join(f"the w{i}" for i in range(20000)).encode()
    head = np.array([1, 7, len(text)], "<i8").tobytes()
    tokens = Tokens(zstandard.ZstdCompressor().compress(head + text), lambda d: True)
    counts = np.bincount(tokens.word)
    (told,), _ = count_words([[tokens.hashes, counts, 0 * counts]], 1000)
    _, parts = unpack_arrays(told)
    groups = PairGroups(tokens, tokens.pairs()[0], parts)
    assert groups.size.sum() == 40001 and groups.size.max() < 1200
    assert np.diff(cuts(groups.key[groups.split], 8)).min() > 0


def test_probabilities_sum_to_one(texts):
    model = SlowKatz(texts.values())
    for h in (b"", b"a", b"w7", b"never"):
        assert math.isclose(sum(model.after(h, w) for w in [*model.single, b"unknown"]), 1, rel_tol=1e-9)


def test_without_training_documents_or_rows(spark, texts):
    df = spark.createDataFrame(list(texts.items())[:4], "doc_id long, text string")
    assert {r.score for r in katz_scores(df, lambda d: False).collect()} == {0.0}
    assert katz_scores(df.limit(0), lambda d: True).count() == 0
