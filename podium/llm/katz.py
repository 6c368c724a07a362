"""Text scores from a Katz backoff model of word pairs.

A word seen after the one before it has its pair count, discounted by
Good-Turing, over the count of that earlier word.  The mass that discounting
frees is spread over all other words in proportion to their own probability,
with a weight per earlier word that makes the sum exactly one; single words are
discounted the same way and leave the rest to unknown words.

Counts and the sums behind the backoff weights are kept in tables that are
partitioned by hash: one pass counts words, a second one counts pairs and sums
up what follows each word, and a third one scores every token.  Pairs that begin
with a frequent word are dealt out by both words, and the sums of its parts are
added up afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from podium.llm.chunks import (
    answer, ask, bucket_count, bucket_stats, chunked, cuts, joined, pack_arrays, read_chunk, summed_stats, with_answers,
)
from podium.llm.frames import map_batches

# Counts up to this one get Good-Turing discounts.  Larger ones give up half an
# occurrence, so that no word's followers use up all of its mass.
RELIABLE = 5
GIVEN_UP = 0.5
# Bits of a following word's hash; it only tells apart words after the same word.
FOLLOWER_BITS = np.uint64(40)
# Pairs that begin with one word are counted in parts of about so many occurrences.
PART_TOKENS = 1 << 19
# Sets the parts of a word apart in the range of hashes.
PART_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Discounts:
    """Discounted counts of one order, from how many entries occur 1, 2, ... 6 times."""

    kept: tuple[float, ...]

    @classmethod
    def fit(cls, times: np.ndarray) -> Discounts:
        r = np.arange(1, RELIABLE + 1)
        n = times.astype(float)
        kept = r - GIVEN_UP
        if (n[: RELIABLE + 1] > 0).all():
            over = (RELIABLE + 1) * n[RELIABLE] / n[0]
            turing = r * ((r + 1) * n[1 : RELIABLE + 1] / n[:RELIABLE] / r - over) / (1 - over) if over != 1 else kept
            if ((turing > 0) & (turing < r)).all():
                kept = turing
        return cls((0.0, *map(float, kept)))

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return np.where(counts > RELIABLE, counts - GIVEN_UP, np.array(self.kept)[np.minimum(counts, RELIABLE)])

    def freed(self, times: np.ndarray) -> np.ndarray:
        """Occurrences given up by entries that occur 1, 2, ... 5 and more times (last axis)."""
        lost = np.append(np.arange(1, RELIABLE + 1) - np.array(self.kept[1:]), GIVEN_UP)
        return times @ lost


@dataclass(frozen=True)
class WordModel:
    """Probabilities of single words from their training counts."""

    tokens: int
    words: int
    discounts: Discounts
    unknown: float

    @classmethod
    def fit(cls, stats: np.ndarray) -> WordModel:
        tokens, words, times = int(stats[0]), int(stats[1]), stats[2:]
        discounts = Discounts.fit(times)
        five = times[:RELIABLE]
        freed = discounts.freed(np.append(five, words - five.sum()))
        return cls(tokens, words, discounts, float(freed / tokens) if tokens else 1.0)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts.of(counts) / max(1, self.tokens), self.unknown)


class Tokens:
    """The words of a chunk as numbers in the order of their hashes.

    ``word`` and ``before`` hold each token and the one before it; texts end
    with an end token, which also stands before the first word.
    """

    def __init__(self, docs: bytes, is_training: Callable[[int], bool]):
        self.ids, sizes, raw = read_chunk(docs)
        numbers = defaultdict(count().__next__)
        end = numbers[b""]
        texts, at = [], 0
        for size in sizes:
            words = raw[at : at + size].lower().split()
            words.append(b"")
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            at += size
        self.lengths = np.array([len(t) for t in texts], np.int64)
        digest = xxhash.xxh64_intdigest
        self.hashes, rank = np.unique(np.array([digest(w) for w in numbers], np.uint64), return_inverse=True)
        self.word = rank[np.concatenate(texts)]
        self.before = np.roll(self.word, 1)
        self.before[np.cumsum(self.lengths) - self.lengths] = rank[end]
        self.training_docs = np.array([is_training(int(d)) for d in self.ids], bool)
        self.training = np.repeat(self.training_docs, self.lengths)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (before, word) keys in order, and the key of each token."""
        return np.unique(self.before * len(self.hashes) + self.word, return_inverse=True)


class PairGroups:
    """The distinct pairs of a chunk in groups that are counted together.

    A group holds the pairs that begin with one word, or one of the word's
    ``parts`` by the word that follows.  ``order`` sorts the pairs by group;
    ``key`` is each group's place in the range of hashes, ``first`` the number of
    its first word, ``size`` how many pairs it has and ``split`` whether it is a part.
    """

    def __init__(self, tokens: Tokens, keys: np.ndarray, parts: np.ndarray):
        before, word = np.divmod(keys, len(tokens.hashes))
        followers = tokens.hashes[word] >> (np.uint64(64) - FOLLOWER_BITS)
        many = parts[before].astype(np.uint64)
        part = np.where(many > 1, (followers * many >> FOLLOWER_BITS) + np.uint64(1), np.uint64(0))
        places = tokens.hashes[before] + part * PART_STEP
        self.order = np.argsort(places, kind="stable")
        self.word, self.follower = word[self.order], followers[self.order]
        self.key, begins, self.size = np.unique(places[self.order], return_index=True, return_counts=True)
        self.first = before[self.order][begins]
        self.split = parts[self.first] > 1


class SplitWords:
    """What is known of the followers of each word whose pairs are counted in parts."""

    def __init__(self, reports: Iterable[np.ndarray]):
        times, mass = defaultdict(int), defaultdict(float)
        for report in reports:
            rows = report.reshape(-1, RELIABLE + 3)
            for word, counted, share in zip(rows[:, 0].view(np.uint64).tolist(), rows[:, 1:-1], rows[:, -1].copy().view(float)):
                times[word] = times[word] + counted
                mass[word] += float(share)
        self.hashes = np.array(sorted(times), np.uint64)
        self.times = np.array([times[w] for w in self.hashes.tolist()], np.int64).reshape(-1, RELIABLE + 1)
        self.mass = np.array([mass[w] for w in self.hashes.tolist()], float)


def times_counted(counts: np.ndarray) -> np.ndarray:
    """How many entries have the counts 1, 2, ... 6."""
    return np.bincount(np.minimum(counts, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2]


def count_words(questions: list[list[np.ndarray]], part_tokens: int) -> tuple[list[bytes], np.ndarray]:
    """Training count of each word over all chunks, and in how many parts its pairs are counted."""
    _, inverse = np.unique(np.concatenate([q[0] for q in questions]), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate([q[1] for q in questions])).astype(np.int64)
    stats = np.concatenate([[totals.sum(), (totals > 0).sum()], times_counted(totals)])
    others = np.bincount(inverse, np.concatenate([q[2] for q in questions])).astype(np.int64)
    parts = (totals + others) // part_tokens + 1
    ends = np.cumsum([len(q[0]) for q in questions])[:-1]
    told = zip(*(np.split(x[inverse].astype(np.uint32), ends) for x in (totals, parts)))
    return [pack_arrays(*arrays) for arrays in told], stats


def count_pairs(questions: list[list[np.ndarray]], words: WordModel) -> tuple[list[bytes], np.ndarray]:
    """Training count of each pair, and what is known of the followers of each word.

    The latter are how many followers occur 1, 2, ... 5 and more times, and the
    sum of their single-word probabilities.  For parts of a word they are
    reported with the bucket's numbers instead (see ``SplitWords``).
    """
    groups, split_words, sizes, followers, counts, singles = (np.concatenate(x) for x in zip(*questions))
    _, example, first = np.unique(groups, return_index=True, return_inverse=True)
    first_of = np.repeat(first, sizes)
    order = np.lexsort((followers, first_of))
    a, b = first_of[order], followers[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    begins = np.flatnonzero(new)
    totals = np.add.reduceat(counts[order].astype(np.int64), begins)
    of_pair = np.empty(len(order), np.int64)
    of_pair[order] = np.cumsum(new) - 1
    seen = totals > 0
    owner, width = a[begins][seen], RELIABLE + 1
    times = np.bincount(owner * width + np.minimum(totals[seen], width) - 1, minlength=(first.max() + 1) * width)
    mass = np.bincount(owner, words.probability(singles[order][begins][seen].astype(np.int64)), minlength=first.max() + 1)
    times, owners = times.reshape(-1, width), split_words[example]
    split = owners > 0
    report = np.column_stack([owners[split].view(np.int64), times[split], mass[split].view(np.int64)])
    times[split], mass[split] = 0, 0
    told, at, pair_at = [], 0, 0
    for question in questions:
        mine = first[at : at + len(question[0])]
        pairs = of_pair[pair_at : pair_at + len(question[3])]
        columns = times[mine].T.astype(np.uint32)
        told.append(pack_arrays(totals[pairs].astype(np.uint32), mass[mine], *columns))
        at, pair_at = at + len(mine), pair_at + len(pairs)
    return told, np.concatenate([times_counted(totals), report.reshape(-1)])


def katz_scores(
    documents: DataFrame, is_training: Callable[[int], bool], part_tokens: int = PART_TOKENS
) -> DataFrame:
    """Log10 probability of every whole text under a model of the training documents.

    ``is_training`` tells by ``doc_id`` which documents the model learns from.
    Words are split at ASCII white space, with A to Z in lower case.  Returns
    ``doc_id, held_out, n_tokens`` (with the end token), ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (single words with
    half an occurrence added) and ``score``.  Null texts count as empty and have
    their end token only; repeated rows are scored and counted like others; rows
    without ``doc_id`` are left out.  Without training documents all scores are 0.
    """
    chunks = chunked(documents)
    buckets = bucket_count(chunks)

    def ask_words(row):
        tokens = Tokens(row["docs"], is_training)
        counts, others = (
            np.bincount(tokens.word[mask], minlength=len(tokens.hashes)).astype(np.uint32)
            for mask in (tokens.training, ~tokens.training)
        )
        bounds = cuts(tokens.hashes, buckets)
        for b in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[b], bounds[b + 1])
            yield int(b), pack_arrays(tokens.hashes[part], counts[part], others[part])

    word_counts = answer(ask(chunks, ask_words), lambda questions: count_words(questions, part_tokens))
    words = WordModel.fit(summed_stats(word_counts, RELIABLE + 3))

    def ask_pairs(row):
        tokens = Tokens(row["docs"], is_training)
        singles, parts = joined(row["answers_0"], ["u4", "u4"])
        keys, of_token = tokens.pairs()
        groups = PairGroups(tokens, keys, parts)
        counts = np.bincount(of_token[tokens.training], minlength=len(keys)).astype(np.uint32)[groups.order]
        split_words = np.where(groups.split, tokens.hashes[groups.first], np.uint64(0))
        bounds = cuts(groups.key, buckets)
        ends = np.concatenate([[0], np.cumsum(groups.size)])
        for b in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[b], bounds[b + 1])
            pairs = slice(ends[part.start], ends[part.stop])
            yield int(b), pack_arrays(
                groups.key[part], split_words[part], groups.size[part].astype(np.uint32),
                groups.follower[pairs], counts[pairs], singles[groups.word[pairs]],
            )

    pair_counts = answer(ask(with_answers(chunks, word_counts), ask_pairs), lambda questions: count_pairs(questions, words))
    times, reports = np.zeros(RELIABLE + 1, np.int64), []
    for numbers in bucket_stats(pair_counts):
        times += numbers[: RELIABLE + 1]
        reports.append(numbers[RELIABLE + 1 :])
    discounts, split_words = Discounts.fit(times), SplitWords(reports)

    def score(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                yield scored_rows(row, is_training, words, discounts, split_words)

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return map_batches(with_answers(chunks, word_counts, pair_counts), score, schema)


def scored_rows(
    row: dict, is_training: Callable[[int], bool], words: WordModel, discounts: Discounts, split_words: SplitWords
) -> dict:
    """Result columns of one chunk's documents."""
    tokens = Tokens(row["docs"], is_training)
    singles, parts = joined(row["answers_0"], ["u4", "u4"])
    singles = singles.astype(np.int64)
    counted, group_mass, *group_times = joined(row["answers_1"], ["u4", "f8"] + ["u4"] * (RELIABLE + 1))
    keys, of_token = tokens.pairs()
    groups = PairGroups(tokens, keys, parts)
    together = np.empty(len(keys), np.int64)
    together[groups.order] = counted
    mass, times = np.zeros(len(tokens.hashes)), np.zeros((len(tokens.hashes), RELIABLE + 1))
    mass[groups.first], times[groups.first] = group_mass, np.column_stack(group_times)
    firsts = np.unique(groups.first)
    split = np.unique(groups.first[groups.split])
    known = np.searchsorted(split_words.hashes, tokens.hashes[split])
    mass[split], times[split] = split_words.mass[known], split_words.times[known]
    # Backoff weight of each word that stands before another: freed mass over mass to fill.
    given = np.maximum(singles[firsts], 1)
    weight = np.ones(len(tokens.hashes))
    freed = discounts.freed(times[firsts])
    weight[firsts] = np.where(singles[firsts] > 0, freed / given / (1 - mass[firsts]), 1.0)
    single = words.probability(singles)
    before, pair = tokens.before, together[of_token]
    after = discounts.of(pair) / np.maximum(singles[before], 1)
    chance = np.where(pair > 0, after, weight[before] * single[tokens.word])
    base = (singles + 0.5) / (words.tokens + 0.5 * (words.words + 1))
    begins = np.cumsum(tokens.lengths) - tokens.lengths
    total = lambda values: np.add.reduceat(values, begins)
    return {
        "doc_id": tokens.ids, "held_out": pa.array(~tokens.training_docs), "n_tokens": tokens.lengths,
        "n_known": total((singles[tokens.word] > 0).astype(np.int64)),
        "train_tokens": np.full(len(begins), words.tokens),
        "base_score": total(np.log10(base)[tokens.word]), "score": total(np.log10(chance)),
    }
