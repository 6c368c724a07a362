"""Token counts and token files against the tokenizers library itself."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm import encoder, token_counts, token_files
from podium.session import run_dir

# Made-up texts: special strings, odd spaces, accents, contractions and control characters.
TEXTS = [
    None, "", "   \n\t ", "It's what they'd say, isn't it?", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "É é é ÀB ß ÿ",
    "x\x1cy\x1f z\x85w\xa0v", "ΟΔΟΣ ΣΑΣ, İstanbul!", "don't. 12.5% $$$ co-op|| the.*** a,b!?", "Don't", "ab 'S 'LL the" * 40, "日本語 text 🙂🙂.",
    "Don't", "end.́ x", "''' 'tis' rock'n'roll", "J\u030c aH\u0331. T\u0308 W\u030a Y\u030a J\u0323\u030c T\u0344 Plain",
]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra", 5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, n_tokens int")


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_whole_texts_do(tokenizer):
    encode = encoder.TextEncoder(encoder.read_tokenizer(tokenizer))
    assert encode.words is not None
    letters = random.Random(3)
    mixed = ["".join(letters.choices("aBé'.,!<|> \n1tS%Éß́", k=60)) for _ in range(300)]
    for text in [t for t in TEXTS if t] + mixed:
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == library_ids(tokenizer, text), text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_other_files_encode_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode = encoder.TextEncoder(encoder.read_tokenizer(path))
    assert encode.words is None and len(encode.encode("two  words")) > 4


def test_counts_and_second_run_encodes_nothing(spark, documents, tokenizer):
    cache = run_dir(spark, "test-cache")
    first = {r.doc_id: r for r in token_counts.count_tokens(documents, tokenizer, cache, limit=20).collect()}
    for i, text in enumerate(TEXTS):
        tokens = len(library_ids(tokenizer, text))
        assert (first[i].n_bytes, first[i].n_tokens) == (len((text or "").encode()), tokens)
        assert first[i].over_limit == (tokens > 20)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count()
    before = stored.count()
    again = token_counts.count_tokens(documents.union(documents), tokenizer, cache)
    assert again.count() == 2 * len(TEXTS)
    assert spark.read.parquet(cache).count() == before
    assert token_counts.count_tokens(documents.limit(0), tokenizer, cache).count() == 0


def test_token_files_round_trip(spark, documents, tokenizer):
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(documents.orderBy(F.desc("doc_id")), tokenizer, path)
    got = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        ids = np.array([*library_ids(tokenizer, text), 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("size, kinds", [(0, 1), (1, 1), (5000, 1), (20000, 3), (60000, 40), (3000, 49000)])
def test_grammar_expands_to_its_ids(size, kinds):
    ids = np.random.default_rng(size).integers(0, kinds, size).astype(np.uint32)
    grammar = token_files.repair(ids)
    assert np.array_equal(grammar.ids(), ids)
    for start, end in ((0, 1), (size // 3, size // 2), (size - 1, size)):
        assert np.array_equal(grammar.ids(max(start, 0), end), ids[max(start, 0) : end])
    if kinds <= 3 and size:
        assert len(grammar.symbols) <= size // 3 + 1


def pair_counts(symbols):
    """How often each pair occurs from left to right without overlapping itself."""
    counts, last = {}, {}
    for i, pair in enumerate(zip(symbols, symbols[1:])):
        if last.get(pair) != i - 1 or pair[0] != pair[1]:
            counts[pair], last[pair] = counts.get(pair, 0) + 1, i
    return counts


@pytest.mark.parametrize("ids", [[7] * 50, [1, 2, 3] * 40 + [2, 1] * 9, [5, 5, 5, 6] * 30, list(range(9)) * 4, [1, 1, 1]])
def test_grammar_replaces_every_pair_that_saves_bytes(ids):
    grammar = token_files.repair(np.array(ids, np.uint32))
    assert grammar.ids().tolist() == ids
    assert max(pair_counts(grammar.symbols.tolist()).values(), default=0) < 4
    assert 12 * len(grammar.rules) + 4 * len(grammar.symbols) <= 4 * len(ids)


def test_pairs_left_in_a_random_grammar_save_nothing():
    ids = np.random.default_rng(3).zipf(1.3, 30_000).clip(0, 5000).astype(np.uint32)
    grammar = token_files.repair(ids)
    assert np.array_equal(grammar.ids(), ids)
    assert max(pair_counts(grammar.symbols.tolist()).values()) < 4


def test_slots_miss_no_frequent_pair_and_are_few_for_very_frequent_ones(monkeypatch):
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 60, 20_000, np.uint32) * rng.integers(0, 2, 20_000, np.uint32)
    left, right = symbols[:-1], symbols[1:]
    counted = rng.random(len(left)) < 0.9
    _, pair, counts = np.unique(left * 60 + right, return_inverse=True, return_counts=True)
    counts = np.bincount(pair[counted], minlength=len(counts))
    slots, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, minlength: slots.append(minlength) or bincount(x, minlength=minlength))
    for least in (4, 16, 64, 256):
        found = token_files.may_be_frequent(left, right, counted, least)
        assert found[counts[pair] >= least].all() and not found.all()
    assert slots[-1] * 32 <= slots[0]
