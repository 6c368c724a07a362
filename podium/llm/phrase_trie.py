"""Occurrence counts of short phrases, gathered in tries of hash containers.

A task numbers the words it meets and counts, for every word occurrence, the
phrase of up to four words that starts there.  Counts live in a shallow trie
over word numbers whose leaves are hash containers; a container that grows
large bursts into one per next word.  A full trie is spilled whole: the counts
of its subtrees, sorted, are cut into partitions by the hash of the phrase, so
that a phrase meets its other counts in one place however common its first
words are.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np

from podium.llm.chunks import pack_arrays, unpack_arrays

LONGEST = 4
# Three word numbers fit into one 64-bit key.
WORD_BITS = 21
WORD_MASK = (1 << WORD_BITS) - 1
# Tokens numbered at a time.
SLAB = 1 << 17
# Entries of a trie before it is spilled, about 100 bytes each.
CAPACITY = 1 << 20
# Entries of a container before it bursts.
BURST = 1 << 14

# Slots in which the counts of a partition are added up before they are compared.
SLOT_BITS = 22

# Separators become a byte that UTF-8 text never holds; only A to Z change case.
BREAK = b"\xff"
CAPITALS, SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
SEPARATORS = b".,;:!?\x0a\x0b\x0c\x0d"
FOLD = bytes.maketrans(CAPITALS + SEPARATORS, SMALL + BREAK * len(SEPARATORS))
MIX = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(256, MIX))


class Numbers(dict):
    """Word numbers of one language; a new word gets the next number of the trie."""

    def __init__(self, lang: str, names: list[tuple[str, bytes]]):
        super().__init__({BREAK: 0})
        self.lang, self.names = lang, names

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.names)
        self.names.append((self.lang, word))
        return number


class PhraseTrie:
    """Counts of the phrases of up to four words that start at each word occurrence."""

    def __init__(self, capacity: int = CAPACITY, burst: int = BURST):
        self.capacity, self.burst = capacity, burst
        self.clear()

    def clear(self) -> None:
        self.names, self.numbers, self.root, self.entries = [("", b"")], {}, {}, 0
        self.waiting, self.n_waiting = [], 0

    def add_text(self, lang: str, text: str) -> Iterator[None]:
        """Count a text's phrases; pauses whenever the trie has to be spilled."""
        tokens = text.encode("utf-8").translate(FOLD).replace(BREAK, b" \xff ").split()
        for at in range(0, len(tokens), SLAB):
            if len(self.names) + SLAB + LONGEST > WORD_MASK or self.entries >= self.capacity:
                self.insert_waiting()
                yield
            numbers = self.numbers.get(lang) or self.numbers.setdefault(lang, Numbers(lang, self.names))
            # A slab looks ahead as far as its last phrase reaches.
            part = tokens[at : at + SLAB + LONGEST - 1]
            size = min(len(part), SLAB)
            ids = np.zeros(size + LONGEST - 1, np.int64)
            ids[: len(part)] = np.fromiter(map(numbers.__getitem__, part), np.int64, len(part))
            second = ids[1 : size + 1]
            third = np.where(second > 0, ids[2 : size + 2], 0)
            fourth = np.where(third > 0, ids[3 : size + 3], 0)
            first, rest = ids[:size], second << 2 * WORD_BITS | third << WORD_BITS | fourth
            self.waiting.append((first[first > 0], rest[first > 0]))
            self.n_waiting += size
            if self.n_waiting >= SLAB:
                self.insert_waiting()

    def insert_waiting(self) -> None:
        if self.waiting:
            first, rest = map(np.concatenate, zip(*self.waiting))
            self.waiting, self.n_waiting = [], 0
            self.insert(self.root, first, rest)

    def insert(self, node: dict, heads: np.ndarray, tails: np.ndarray) -> None:
        """Count ``tails`` below the child of ``node`` that ``heads`` names for each."""
        order = np.argsort(heads, kind="stable")
        heads, keys = heads[order], tails[order]
        begins = np.flatnonzero(np.diff(heads, prepend=-1))
        listed = keys.tolist()
        for head, a, b in zip(heads[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(heads)]):
            child = node.get(head)
            if child is None:
                child = node[head] = {}
            if type(child) is Burst:
                self.insert(child, keys[a:b] >> 2 * WORD_BITS, keys[a:b] & ((1 << 2 * WORD_BITS) - 1))
                continue
            before = len(child)
            for key in listed[a:b]:
                child[key] = child.get(key, 0) + 1
            self.entries += len(child) - before
            if len(child) > self.burst and node is self.root:
                node[head] = Burst(child)

    def subtrees(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, packed next words and count of every entry, sorted."""
        heads, above, leaves = [], [], []
        for first, child in self.root.items():
            for second, leaf in child.items() if type(child) is Burst else [(0, child)]:
                heads.append(first)
                above.append(second << 2 * WORD_BITS)
                leaves.append(leaf)
        sizes = [len(leaf) for leaf in leaves]
        total = sum(sizes)
        first = np.repeat(np.array(heads, np.int64), sizes)
        rest = np.fromiter(chain.from_iterable(leaves), np.int64, total) | np.repeat(np.array(above, np.int64), sizes)
        counts = np.fromiter(chain.from_iterable(leaf.values() for leaf in leaves), np.int64, total)
        order = np.lexsort((rest, first))
        return first[order], rest[order], counts[order]

    def spill(self, partitions: int) -> Iterator[tuple[int, bytes]]:
        """(partition, sorted run) of all counts; the trie is empty afterwards."""
        self.insert_waiting()
        first, rest, counts = self.subtrees()
        dictionary = Dictionary(self.names)
        hashes = dictionary.hashes()
        levels = [phrase_level(first, rest, counts, size) for size in range(1, LONGEST + 1)]
        cuts = []
        for ids, _ in levels:
            place = (phrase_hashes(hashes, ids.T) % np.uint64(partitions)).astype(np.min_scalar_type(partitions))
            order = np.argsort(place, kind="stable")
            cuts.append((order, np.searchsorted(place[order], np.arange(partitions + 1))))
        for p in range(partitions):
            parts = [(ids[o[c[p] : c[p + 1]]], n[o[c[p] : c[p + 1]]]) for (ids, n), (o, c) in zip(levels, cuts)]
            local = np.zeros(len(self.names), np.int64)
            for ids, _ in parts:
                local[ids] = 1
            used = np.flatnonzero(local)
            if len(used):
                local[used] = np.arange(len(used))
                yield p, pack_arrays(*dictionary.part(used), *run_arrays([(local[ids], n) for ids, n in parts]))
        self.clear()


class Burst(dict):
    """What a container turns into: one container per next word."""

    def __init__(self, container: dict[int, int]):
        super().__init__()
        for key, count in container.items():
            self.setdefault(key >> 2 * WORD_BITS, {})[key & ((1 << 2 * WORD_BITS) - 1)] = count


def phrase_level(first: np.ndarray, rest: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and counts of the distinct phrases of ``size`` words at the start of sorted entries."""
    head = rest >> WORD_BITS * (LONGEST - size)
    whole = np.flatnonzero((head & WORD_MASK) > 0) if size > 1 else np.arange(len(head))
    first, head = first[whole], head[whole]
    if not len(first):
        return np.empty((0, size), np.int64), np.empty(0, np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (head[1:] != head[:-1])]))
    columns = [first[begins]] + [head[begins] >> WORD_BITS * (size - 2 - i) & WORD_MASK for i in range(size - 1)]
    return np.stack(columns, axis=1), np.add.reduceat(counts[whole], begins)


class Dictionary:
    """Words as one array of bytes, each ended by a line feed, to cut parts from."""

    def __init__(self, names: list[tuple[str, bytes]]):
        numbers = {lang: i for i, lang in enumerate(dict.fromkeys(lang for lang, _ in names))}
        self.langs = np.frombuffer(json.dumps(list(numbers)).encode(), np.uint8)
        self.of_word = np.array([numbers[lang] for lang, _ in names], np.uint32)
        self.text = np.frombuffer(b"\n".join([word for _, word in names] + [b""]), np.uint8)
        self.starts = np.concatenate([[0], np.flatnonzero(self.text == 10) + 1])
        self.sizes = np.diff(self.starts)

    def part(self, words: np.ndarray) -> list[np.ndarray]:
        """The languages, the language of each word, and the words."""
        starts, sizes = self.starts[words], self.sizes[words]
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return [self.langs, self.of_word[words], self.text[places]]

    def hashes(self) -> np.ndarray:
        return word_hashes(json.loads(self.langs.tobytes()), self.of_word, self.text)


def word_hashes(langs: list[str], of_word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A hash of each word in ``text`` and its language: equal words have equal ones."""
    ends = np.flatnonzero(text == 10) + 1
    starts = np.concatenate([[0], ends[:-1]])
    places = np.arange(len(text)) - np.repeat(starts, ends - starts)
    own = np.add.reduceat(text * POWERS[places & 255], starts)
    return own ^ np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64)[of_word] * MIX


def phrase_hashes(words: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """A hash of each phrase whose words ``columns`` number."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ words[column]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return mixed * MIX


def run_arrays(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The words and counts of each phrase length."""
    return [array for ids, counts in parts for array in (*ids.T.astype(np.uint32), counts)]


class Run:
    """A sorted run as read back: ``levels`` has the words and counts of each phrase length."""

    def __init__(self, packed: bytes):
        langs, self.of_word, self.text, *arrays = unpack_arrays(packed)
        self.langs, self.levels = json.loads(langs.tobytes()), []
        for size in range(1, LONGEST + 1):
            self.levels.append((arrays[:size], arrays[size]))
            arrays = arrays[size + 1 :]
        hashes = word_hashes(self.langs, self.of_word, self.text)
        shift = np.uint64(64 - SLOT_BITS)
        self.slots = [(phrase_hashes(hashes, columns) >> shift).astype(np.uint32) for columns, _ in self.levels]

    def kept(self, numbers: dict[tuple[str, bytes], int], level: int, frequent: np.ndarray) -> list[np.ndarray]:
        """Words, numbered by ``numbers``, and counts of the phrases in frequent slots."""
        columns, counts = self.levels[level]
        rows = np.flatnonzero(frequent[self.slots[level]])
        columns = [column[rows] for column in columns]
        used = np.flatnonzero(np.bincount(np.concatenate(columns), minlength=len(self.of_word)))
        ids = np.zeros(len(self.of_word), np.int64)
        names = zip([self.langs[i] for i in self.of_word[used].tolist()], [self.words[i] for i in used.tolist()])
        ids[used] = [numbers.setdefault(name, len(numbers)) for name in names]
        return [*[ids[column] for column in columns], counts[rows]]

    @functools.cached_property
    def words(self) -> list[bytes]:
        return self.text.tobytes().split(b"\n")


def merged_counts(runs: list[bytes], least: int) -> Iterator[tuple[list[str], list[str], np.ndarray]]:
    """Languages, phrases and counts of all phrases of a partition seen ``least`` times, by phrase length.

    The empty phrase comes first; it counts all words of a language.  Counts are
    first added up in slots by hash.  Only phrases whose slot reaches ``least``
    can be frequent, and only they are compared word by word.
    """
    opened, totals = [Run(run) for run in runs], Counter()
    for run in opened:
        (words,), counts = run.levels[0]
        for lang, n in zip(run.langs, np.bincount(run.of_word[words], counts, len(run.langs)).tolist()):
            totals[lang] += int(n)
    yield list(totals), [""] * len(totals), np.array(list(totals.values()), np.int64)
    for level in range(LONGEST):
        slots, counts = (np.concatenate(x) for x in zip(*[(run.slots[level], run.levels[level][1]) for run in opened]))
        frequent = np.bincount(slots, counts, 1 << SLOT_BITS) >= least
        numbers: dict[tuple[str, bytes], int] = {}
        *columns, counts = map(np.concatenate, zip(*[run.kept(numbers, level, frequent) for run in opened]))
        names, order = list(numbers), np.lexsort(columns[::-1])
        columns = [column[order] for column in columns]
        new = np.arange(len(order)) == 0
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        begins = np.flatnonzero(new)
        total = np.add.reduceat(counts[order], begins) if len(begins) else counts
        columns = [column[begins[total >= least]].tolist() for column in columns]
        phrases = [b" ".join(names[i][1] for i in phrase).decode("utf-8") for phrase in zip(*columns)]
        yield [names[i][0] for i in columns[0]], phrases, total[total >= least]
