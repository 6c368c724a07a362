"""Benchmark decontamination by q-gram counting and banded alignment.

A passage within ``e`` edits of a benchmark item of length ``m`` shares at least
``m + 1 - q * (e + 1)`` of the item's q-grams, and they lie on diagonals no more
than ``e`` apart.  Shared q-grams are therefore counted in overlapping bands of
diagonals; regions that meet the bound are verified by alignment in the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podium.llm.frames import map_batches, one_by_one, whole_text

Q = 10
# Edits allowed per character of an item.
EDIT_SHARE = 0.06
# Items are searched in blocks of at most this many characters, so what tasks
# hold does not grow with the benchmark; more blocks mean more passes.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    """Lower-cased code points (A to Z only), white space as plain spaces."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").copy()
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position that has one."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    one = codes.astype(np.uint64)
    two = one[:-1] * np.uint64(0x1F0000F5) + one[1:]
    four = (two[:-2] * MIX) ^ (two[2:] + (two[:-2] >> np.uint64(29)))
    eight = (four[:-4] * MIX) ^ (four[4:] + (four[:-4] >> np.uint64(31)))
    ten = (eight[: len(codes) - Q + 1] * MIX) ^ (two[8:] + (eight[: len(codes) - Q + 1] >> np.uint64(33)))
    return ten * MIX


def allowed_edits(length: int) -> int:
    """The edit budget of an item, small enough for the bound to ask for a shared q-gram."""
    return max(0, min(int(length * EDIT_SHARE), length // Q - 1))


class BenchmarkBlock:
    """The q-grams of some benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        kept = [(i, code_points(t)) for i, t in items if len(t) >= Q]
        self.ids = np.array([i for i, _ in kept], np.int64)
        self.codes = [c for _, c in kept]
        self.lengths = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.array([allowed_edits(n) for n in self.lengths], np.int64)
        self.least = self.lengths + 1 - Q * (self.edits + 1)
        hashes = [gram_hashes(c) for c in self.codes]
        grams = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.item = np.repeat(np.arange(len(kept)), [len(h) for h in hashes])[order]
        self.at = np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, int)])[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[grams >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item_id, start, length, edits) of the item passages in a text, best one per place."""
        if len(text) < Q or not len(self.grams):
            return []
        codes = code_points(text)
        grams = gram_hashes(codes)
        place = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        if len(place) < self.least.min():
            return []
        # Only stretches with enough shared q-grams for some item are looked up.
        reach = int((self.lengths + self.edits).max())
        ahead = np.searchsorted(place, place + reach) - np.arange(len(place))
        dense = np.flatnonzero(ahead >= self.least.min())
        if not len(dense):
            return []
        cover = np.zeros(len(place) + 1, np.int64)
        np.add.at(cover, dense, 1)
        np.add.at(cover, dense + ahead[dense], -1)
        place = place[np.cumsum(cover[:-1]) > 0]
        low, high = (np.searchsorted(self.grams, grams[place], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.item[entry], np.repeat(place, times) - self.at[entry]
        return self._verified(codes, item, diagonal, self.at[entry])

    def _verified(self, codes, item, diagonal, at) -> list[tuple[int, int, int, int]]:
        step = self.edits[item] + 1
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for shift in (0, 1):  # bands two steps wide, each overlapping the next by one
            band = (diagonal + shift * step) // (2 * step)
            # An item's q-gram counts once in a band, however often it occurs there.
            key = np.unique(np.stack([item, band, at]), axis=1)
            groups, counts = np.unique(key[:2], axis=1, return_counts=True)
            for (i, b), _ in zip(groups[:, counts >= self.least[groups[0]]].T, iter(int, 1)):
                width = 2 * (int(self.edits[i]) + 1)
                first = int(b) * width - shift * width // 2
                if (hit := align(self.codes[i], codes, first, first + width - 1, int(self.edits[i]))) is None:
                    continue
                start, length, edits = hit
                place = (int(self.ids[i]), start // max(1, width))
                if place not in found or edits < found[place][2]:
                    found[place] = hit
        best: list[tuple[int, int, int, int]] = []
        for (i, _), (start, length, edits) in sorted(found.items(), key=lambda x: (x[0][0], x[1][2], x[1][0])):
            if not any(i == j and start < s + n and s < start + length for j, s, n, _ in best):
                best.append((i, start, length, edits))
        return best


def align(item: np.ndarray, text: np.ndarray, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Start, length and edits of the best alignment of a whole item on diagonals first to last.

    None if it takes more edits than the budget.  ``cost[d]`` is the least number
    of edits that align the item so far, ending on diagonal ``first + d``.
    """
    m, n = len(item), len(text)
    for d in range(max(first, 0), min(last, n - m) + 1):
        if np.array_equal(item, text[d : d + m]):
            return d, m, 0
    if not budget:
        return None
    first, last = first - budget, last + budget
    diagonals = np.arange(first, last + 1)
    far = m + n + 1
    cost = np.where((diagonals >= 0) & (diagonals <= n), 0, far)
    begin = diagonals.copy()
    steps = np.arange(len(diagonals))
    for row in range(m):
        column = diagonals + row
        inside = (column >= 0) & (column < n)
        same = np.zeros(len(column), bool)
        same[inside] = text[column[inside]] == item[row]
        straight = np.where(inside, cost + ~same, far)
        # Leaving out a character of the item moves one diagonal down.
        skipped = np.append(cost[1:] + 1, far)
        take = skipped < straight
        cost = np.where(take, skipped, straight)
        begin = np.where(take, np.append(begin[1:], 0), begin)
        # Extra characters of the text move up; the cheapest source is a running minimum.
        source = np.minimum.accumulate((cost - steps) * len(steps) + steps) % len(steps)
        cost, begin = cost[source] + steps - source, begin[source]
        cost = np.where((column + 1 >= 0) & (column + 1 <= n), cost, far)
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    start = int(begin[end])
    return start, int(diagonals[end]) + m - start, int(cost[end])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of at most ``BLOCK_CHARS`` characters (or one item), read one after the other."""
    block, size = [], 0
    for row in benchmark.select("item_id", whole_text().alias("text")).toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of documents that hold a whole benchmark item, give or take a few edits.

    Returns ``doc_id, item_id, start, length, edits``, a row per item and place
    (code points from 0).  At most ``EDIT_SHARE`` edits per character are
    allowed; letter case of A to Z and the kind of white space don't count.
    Null and empty texts match nothing; items shorter than ``Q`` characters are
    not searched for.  Documents pass through map tasks only, without a shuffle.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", whole_text().alias("text"))
    found = None
    for items in benchmark_blocks(benchmark):
        block = context.broadcast(BenchmarkBlock(items))

        def search(batches, block=block):
            for batch in batches:
                rows = [
                    (doc, *match)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), one_by_one(batch.column("text")))
                    for match in block.value.matches(text)
                ]
                columns = list(zip(*rows)) or [[]] * 5
                yield dict(zip(("doc_id", "item_id", "start", "length", "edits"), columns))

        part = map_batches(texts, search, "doc_id long, item_id long, start int, length int, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    context = documents.sparkSession.sparkContext
    for items in benchmark_blocks(benchmark):
        block = context.broadcast(BenchmarkBlock(items))

        def keep(batches, block=block):
            for batch in batches:
                clean = [not block.value.matches(t or "") for t in one_by_one(batch.column("text"))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
