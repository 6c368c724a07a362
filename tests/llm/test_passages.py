import hashlib
import random

import numpy as np
import pytest

from podium.llm import chunks, passages
from podium.llm.passages import remove_repeats
from podium.llm.suffixes import sort_positions


def removed(texts):
    """Brute force: (n_removed, n_spans, digest of the rest) of each (doc_id, text)."""
    raw = {d: (t or "").encode() for d, t in texts}
    first = {}
    for d in sorted(raw):
        for i in range(len(raw[d]) - 49):
            first.setdefault(raw[d][i : i + 50], d)
    out = {}
    for d, t in raw.items():
        gone = [False] * len(t)
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < d:
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = (len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())
    return out


def check(spark, texts, **options):
    df = spark.createDataFrame([(d, t, "other") for d, t in texts], "doc_id long, text string, kept string")
    got = remove_repeats(df.repartition(5), **options).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == removed(texts)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_pieces_of_a_text_have_the_anchors_of_the_whole(monkeypatch):
    rng = random.Random(9)
    text = np.frombuffer("".join(rng.choices("abcd", k=4000)).encode(), np.uint8)
    sizes = np.array([0, 700, 49, 50, 1, 0, 1200, 2000, 0])
    starts = lambda a: [(f + i, f + o, h) for f, c, o, h in zip(a.first, a.count, a.offset, a.hash) for i in range(c)]
    want = starts(passages.Anchors(sizes, text))
    assert len(want) == sum(max(0, n - 49) for n in sizes)
    monkeypatch.setattr(passages, "PIECE_BYTES", 128)
    assert starts(passages.Anchors(sizes, text)) == want


@pytest.mark.parametrize("options", [{}, {"crowded_runs": 0}, {"crowded_runs": 12}])
def test_passages_equal_brute_force(spark, options):
    rng = random.Random(3)
    piece = lambda n, letters="abcdefghij é": "".join(rng.choices(letters, k=n))
    shared = [piece(n) for n in (49, 50, 51, 80, 300)]
    texts = [None, "", "short", shared[1], shared[1], shared[0], "x" + shared[0], "a" * 120, "a" * 55, "ab" * 70, "b" + "ab" * 40]
    for _ in range(60):
        parts = [piece(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            source = rng.choice(shared)
            cut = rng.randrange(3)
            parts += [source[cut : len(source) - rng.randrange(3)], piece(rng.choice([0, 0, 1, 40]))]
        texts.append("".join(parts))
    texts += [texts[20] + "\0" * 60, "\0" * 70, texts[20]]
    order = rng.sample(range(-20, 200), len(texts))
    check(spark, list(zip(order, texts)), **options)


def test_strings_around_a_crowded_anchor_are_spread():
    rng = random.Random(4)
    line = "Permission is granted to copy this text, free of charge"
    texts = ["".join(rng.choices("abcdefgh ", k=60)) + line + "".join(rng.choices("abcdefgh ", k=60)) for _ in range(500)]
    text, sizes = np.frombuffer("".join(texts).encode(), np.uint8), np.array([len(t) for t in texts])
    anchors = passages.Anchors(sizes, text)
    hashes, several, runs = passages.several_documents(anchors.hash, anchors.doc)
    (told,), _ = passages.repeated_anchors([[hashes, several, runs]], 400)
    (repeated,) = chunks.unpack_arrays(told)
    found = passages.Contexts(anchors, text, np.arange(500), repeated[np.searchsorted(hashes, anchors.hash)])
    assert found.crowded.sum() > 500
    strings = passages.Strings(found)
    distinct = {bytes(s) for s in strings.text.reshape(-1, 50)}
    assert len(distinct) == len(strings.hash) == len(np.unique(strings.hash))
    shares = np.diff(chunks.cuts(strings.hash, 8)) / len(distinct)
    assert 0.1 < shares.min() and shares.max() < 0.15


def test_contexts_that_chunks_share_are_sorted_once(monkeypatch):
    rng = random.Random(6)
    line = rng.choices(range(97, 123), k=69)
    own = [rng.choices(range(65, 91), k=14) + [i] + line[15:] for i in range(20)]

    def question(doc, *texts):
        contexts = np.array([2] + [0] * (passages.PARTS - 1)), np.full(2, 20, np.uint8), np.full(2, doc)
        return [*contexts, np.array(texts, np.uint8).reshape(-1)]

    compared = []
    monkeypatch.setattr(
        passages, "sort_positions", lambda text, starts, n: compared.extend(starts) or sort_positions(text, starts, n)
    )
    # Document 1 comes last, and all contexts share the line's last five strings.
    told, _ = passages.earlier_strings([question(20 - i, line, own[i]) for i in range(20)])
    told = [chunks.unpack_arrays(t)[0].tolist() for t in told]
    assert told == [[1] * 20 + [0] * 15 + [1] * 5] * 19 + [[0] * 40]
    # Those five strings of 21 different contexts, out of 20 strings in each of 40.
    assert len(compared) == 21 * 5


def test_empty_table_and_single_document(spark):
    check(spark, [(1, "only one " * 30)])
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(df).count() == 0


def test_positions_are_sorted_by_what_follows():
    rng = random.Random(5)
    text = "".join(rng.choices("ab", k=2000))
    text += text[100:700] + "a" * 150 + "\0" * 80
    codes = np.frombuffer(text.encode(), np.uint8)
    order, begins = sort_positions(codes, np.arange(len(codes) - 50), 50)
    strings = [text[i : i + 50] for i in order]
    assert strings == sorted(strings)
    assert begins.tolist() == [i for i in range(len(strings)) if not i or strings[i] != strings[i - 1]]


def test_arrays_pack_and_unpack():
    arrays = [np.arange(5, dtype=np.uint64), np.empty(0, np.int32), np.array([1.5, -2.0])]
    for a, b in zip(arrays, chunks.unpack_arrays(chunks.pack_arrays(*arrays)), strict=True):
        assert a.dtype == b.dtype and a.tolist() == b.tolist()
