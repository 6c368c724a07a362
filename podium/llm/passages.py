"""Removal of passages that repeat across documents.

A byte goes if a string of 50 bytes that covers it also starts in a document
with a smaller id.  Every string of 50 bytes has an anchor, the 16 bytes in it
with the smallest hash, so equal strings have equal anchors.  Only strings
around anchors that occur in several documents are sent on, and a suffix sort
of their positions finds the equal ones.  Strings with the same anchor are
compared in one place, unless the anchor is crowded: then each distinct string
goes where its own hash says.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from podium.llm.chunks import (
    answer, ask, bucket_count, chunked, cuts, joined, pack_arrays, read_chunk, unpack_arrays, with_answers,
)
from podium.llm.frames import map_batches
from podium.llm.suffixes import byte_words, sort_positions

LENGTH = 50
ANCHOR = 16
REACH = LENGTH - ANCHOR + 1
PLACE_BITS = np.uint64(32)
CHUNK_BYTES = 8 << 20
# A bucket has about as many keys as so many chunks.  Every chunk sends a row to
# every bucket, so wide buckets keep the rows of a large corpus few.
BUCKET_CHUNKS = 4
# Strings of a bucket are compared in so many parts, to need less memory at once.
PARTS = 8
# Anchors are found in pieces, as that takes about 60 bytes of memory per byte.
PIECE_BYTES = 1 << 19
# An anchor with more runs than this is crowded; a run can bring 35 strings.
CROWDED_RUNS = 1 << 14


class Anchors:
    """Runs of string starts of a chunk that share an anchor.

    ``first`` and ``count`` give each run's starts, ``doc`` its document number,
    ``hash`` its anchor's hash and ``offset`` the anchor's place after ``first``.
    ``found`` is what ``find_anchors`` returned for the same text, if it was kept.
    """

    def __init__(self, sizes: np.ndarray, text: np.ndarray, found: bytes | None = None):
        count, offset = unpack_arrays(found or find_anchors(sizes, text))
        self.count, self.offset = count.astype(np.int64), offset.astype(np.int64)
        # Runs follow each other without gaps, except where a document ends.
        strings = np.maximum(sizes - LENGTH + 1, 0)
        before = np.cumsum(self.count) - self.count
        self.doc = np.searchsorted(np.cumsum(strings), before, "right")
        skipped = (np.cumsum(sizes) - sizes) - (np.cumsum(strings) - strings)
        self.first = before + skipped[self.doc]
        eights = np.lib.stride_tricks.sliding_window_view(text, 8) if len(text) >= 8 else np.empty((0, 8), np.uint8)
        at = self.first + self.offset
        words = [eights[at + i].view(">u8").reshape(-1).astype(np.uint64) for i in range(0, ANCHOR, 8)]
        # Anchors have small hashes; spread them over the whole range again.
        self.hash = anchor_hashes(*words) * np.uint64(0x94D049BB133111EB)

    def ranks(self) -> np.ndarray:
        """The place of each run's hash among the sorted distinct hashes."""
        order = np.argsort(self.hash)
        hashes, ranks = self.hash[order], np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(np.concatenate([[False], hashes[1:] != hashes[:-1]])[: len(order)])
        return ranks


def find_anchors(sizes: np.ndarray, text: np.ndarray) -> bytes:
    """The runs of a chunk, as the number of starts of each and its anchor's place after the first."""
    ends, found = np.cumsum(sizes), [[np.empty(0, np.uint8)] * 2]
    for at in range(0, len(text) - LENGTH + 1, PIECE_BYTES):
        found.append(anchor_runs(text[at : at + PIECE_BYTES + LENGTH - 1], at, ends))
    return pack_arrays(*map(np.concatenate, zip(*found)))


def anchor_hashes(*words: np.ndarray) -> np.ndarray:
    """Hashes of strings given as numbers of eight bytes each."""
    mixed = words[0]
    for word in words[1:]:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def anchor_runs(text: np.ndarray, at: int, ends: np.ndarray) -> list[np.ndarray]:
    """The runs of a piece of text that begins at ``at``, where documents end at ``ends``."""
    words = byte_words(text)
    places = len(text) - ANCHOR + 1
    mixed = anchor_hashes(*(words[i : i + places] for i in range(0, ANCHOR, 8)))
    # The last of equal hashes has the smallest key.
    places = np.arange(len(mixed), dtype=np.uint64)
    low = (mixed >> PLACE_BITS << PLACE_BITS) | (np.uint64(0xFFFFFFFF) - places)
    width, strings = 1, len(text) - LENGTH + 1
    while width * 2 <= REACH:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:strings], low[REACH - width :][:strings])
    place = (np.uint64(0xFFFFFFFF) - (low & np.uint64(0xFFFFFFFF))).astype(np.int64)
    whole = np.ones(strings, bool)
    near = ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + len(text), "left")] - at
    for back in range(1, LENGTH):  # strings that would run into the next document
        cut = near - back
        whole[cut[(cut >= 0) & (cut < strings)]] = False
    starts = np.flatnonzero(whole)
    place = place[starts]
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    count, offset = np.diff(begins, append=len(starts)), place[begins] - starts[begins]
    return [count.astype(np.uint8), offset.astype(np.uint8)]


def several_documents(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, whether each occurs with more than one document, and how often it occurs."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    last = np.append(begins[1:], len(keys)) - 1
    return keys[begins], docs[begins] != docs[last], last - begins + 1


def context_rows(text: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The contexts of so many strings from ``first`` on as rows of equal width, and which bytes are theirs."""
    width = (REACH + LENGTH + 7) // 8 * 8
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(width, np.uint8)]), width)
    inside = np.arange(width) < (count + LENGTH - 1)[:, None]
    return windows[first], inside


def context_texts(text: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The texts of contexts, joined."""
    rows, inside = context_rows(text, first, count)
    return rows[inside]


def equal_contexts(text: np.ndarray, first: np.ndarray, count: np.ndarray, *key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``key`` that brings equal contexts together, and where another one begins in it."""
    rows, inside = context_rows(text, first, count)
    rows[~inside] = 0
    rows[:, -1] = count
    words, mixed = rows.view(np.uint64), np.zeros(len(rows), np.uint64)
    for column in words.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order, new = np.lexsort((mixed, *key)), np.ones(len(rows), bool)
    words = words[order]
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    return order, new


class Contexts:
    """The distinct texts around the repeated anchors of a chunk.

    A context is the text from a run's first start to the end of its last
    string.  ``of_run`` gives the context of each run in ``runs``, and
    ``crowded`` tells which contexts have a crowded anchor.
    """

    def __init__(self, anchors: Anchors, text: np.ndarray, ids: np.ndarray, repeated: np.ndarray):
        self.runs = np.flatnonzero(repeated > 0)
        first, count = anchors.first[self.runs], anchors.count[self.runs]
        order, new = equal_contexts(text, first, count, anchors.hash[self.runs])
        self.of_run = np.empty(len(order), np.int64)
        self.of_run[order] = np.cumsum(new) - 1
        picked = order[new]
        self.hash = anchors.hash[self.runs][picked]
        self.crowded = repeated[self.runs][picked] > 1
        self.count = count[picked]
        self.text = context_texts(text, first[picked], count[picked])
        self.lowest = np.full(len(picked), np.iinfo(np.int64).max)
        np.minimum.at(self.lowest, self.of_run, ids[anchors.doc[self.runs]])


class Strings:
    """The distinct strings of a chunk's contexts with crowded anchors, in the order of their hashes.

    ``lowest`` is the smallest document id of each, ``of_context`` gives the
    string at each start in the contexts, and ``own`` that context's smallest id.
    """

    def __init__(self, found: Contexts):
        sizes = found.count + LENGTH - 1
        text, count = found.text[np.repeat(found.crowded, sizes)], found.count[found.crowded].astype(np.int64)
        starts = string_starts(count)
        self.own = np.repeat(found.lowest[found.crowded], count)
        self.of_context = np.empty(len(starts), np.int64)
        self.hash, self.lowest, self.text = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint8)
        if len(starts):
            order, begins = sort_positions(text, starts, LENGTH)
            example = starts[order[begins]]
            hashes = string_hashes(text, example)
            by_hash = np.argsort(hashes, kind="stable")
            rank = np.empty(len(by_hash), np.int64)
            rank[by_hash] = np.arange(len(by_hash))
            self.of_context[order] = np.repeat(rank, np.diff(begins, append=len(order)))
            self.hash, self.lowest = hashes[by_hash], np.minimum.reduceat(self.own[order], begins)[by_hash]
            self.text = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[example[by_hash]].reshape(-1)


def string_starts(counts: np.ndarray) -> np.ndarray:
    """Places of all strings in joined contexts that have so many each."""
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    sizes = counts + LENGTH - 1
    return np.repeat(np.cumsum(sizes) - sizes, counts) + number


def string_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the whole strings at ``starts``."""
    words, hashes = byte_words(text), np.zeros(len(starts), np.uint64)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        hashes = (hashes ^ words[starts + at]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def repeated_anchors(questions: list[list[np.ndarray]], crowded_runs: int) -> tuple[list[bytes], None]:
    """1 for each anchor hash that occurs in several chunks, or documents of one; 2 if it is crowded too."""
    hashes = np.concatenate([q[0] for q in questions])
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    several = np.zeros(len(counts), bool)
    np.logical_or.at(several, inverse, np.concatenate([q[1] for q in questions]).astype(bool))
    several |= counts > 1
    runs = np.bincount(inverse, np.concatenate([q[2] for q in questions]))
    found = (several.astype(np.uint8) + (several & (runs > crowded_runs)))[inverse].astype(np.uint8)
    return [pack_arrays(x) for x in np.split(found, np.cumsum([len(q[0]) for q in questions])[:-1])], None


def may_repeat(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def lowest_documents(text: np.ndarray, counts: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """The smallest document id of each string in joined contexts, whose own smallest ids are ``lowest``.

    Only strings that share their hash with another one are sorted.
    """
    starts, least = string_starts(counts), np.repeat(lowest, counts)
    again = np.flatnonzero(may_repeat(string_hashes(text, starts)))
    if len(again):
        order, begins = sort_positions(text, starts[again], LENGTH)
        order = again[order]
        least[order] = np.repeat(np.minimum.reduceat(least[order], begins), np.diff(begins, append=len(order)))
    return least


def earlier_strings(questions: list[list[np.ndarray]]) -> tuple[list[bytes], None]:
    """Whether each string of each context starts in a document before the context's own.

    A question has the number of contexts in each part of the bucket, and the
    number of strings, the smallest document id and the text of each context.
    """
    told = [[] for _ in questions]
    ends = [np.concatenate([[0], np.cumsum(q[0])]) for q in questions]
    text_ends = [np.concatenate([[0], np.cumsum(q[1].astype(np.int64) + LENGTH - 1)]) for q in questions]
    for low, high in zip(range(PARTS), range(1, PARTS + 1)):
        found = compared([
            (q[1][e[low] : e[high]].astype(np.int64), q[2][e[low] : e[high]], q[3][t[e[low]] : t[e[high]]])
            for q, e, t in zip(questions, ends, text_ends)
        ])
        for answers, part in zip(told, found):
            answers.append(part)
    return [pack_arrays(np.concatenate(answers)) for answers in told], None


def compared(contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """1 for each string that starts in a document before its context's own, else 0."""
    counts, lowest, text = map(np.concatenate, zip(*contexts))
    # Chunks share many contexts; the strings of each are compared once.
    first = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    order, new = equal_contexts(text, first, counts)
    found = np.empty(0, np.uint8)
    if len(order):
        picked = order[new]
        least = lowest_documents(
            context_texts(text, first[picked], counts[picked]),
            counts[picked],
            np.minimum.reduceat(lowest[order], np.flatnonzero(new)),
        )
        begins = np.empty(len(order), np.int64)
        begins[order] = (np.cumsum(counts[picked]) - counts[picked])[np.cumsum(new) - 1]
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        found = (least[np.repeat(begins, counts) + number] < np.repeat(lowest, counts)).astype(np.uint8)
    return np.split(found, np.cumsum([c[0].sum() for c in contexts])[:-1])


def remove_repeats(documents: DataFrame, crowded_runs: int = CROWDED_RUNS) -> DataFrame:
    """What is left of every document without passages of earlier ones.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept``, the remaining bytes.  Texts are read as UTF-8
    and whole; null counts as empty.  Strings are judged on the input, and
    repeats within one document stay.  Rows that share an id are no earlier than
    each other; rows without an id are left out.
    """
    chunks = chunked(documents, CHUNK_BYTES, find_anchors)
    buckets = bucket_count(chunks, BUCKET_CHUNKS)

    def read(row):
        ids, sizes, raw = read_chunk(row["docs"])
        text = np.frombuffer(raw, np.uint8)
        return ids, sizes, text, Anchors(sizes, text, row["found"])

    def contexts(row):
        ids, sizes, text, anchors = read(row)
        (repeated,) = joined(row["answers_0"], ["u1"])
        return ids, sizes, text, anchors, Contexts(anchors, text, ids, repeated[anchors.ranks()])

    def ask_anchors(row):
        ids, _, _, anchors = read(row)
        hashes, several, runs = several_documents(anchors.hash, ids[anchors.doc])
        bounds = cuts(hashes, buckets)
        for b in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[b], bounds[b + 1])
            yield int(b), pack_arrays(hashes[part], several[part].astype(np.uint8), runs[part].astype(np.uint32))

    def ask_strings(row):
        *_, found = contexts(row)
        strings, plain = Strings(found), ~found.crowded
        text = found.text[np.repeat(plain, found.count + LENGTH - 1)]
        yield from asked(0, found.hash[plain], found.count[plain], found.lowest[plain], text)
        yield from asked(buckets, strings.hash, np.ones(len(strings.hash), np.int64), strings.lowest, strings.text)

    def asked(first_bucket, hashes, counts, lowest, text):
        parts, ends = cuts(hashes, buckets * PARTS), np.concatenate([[0], np.cumsum(counts + LENGTH - 1)])
        bounds = parts[::PARTS]
        for b in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[b], bounds[b + 1])
            yield first_bucket + int(b), pack_arrays(
                np.diff(parts[b * PARTS : (b + 1) * PARTS + 1]),
                counts[part].astype(np.uint8), lowest[part], text[ends[part.start] : ends[part.stop]],
            )

    def remove(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids, sizes, text, anchors, found = contexts(row)
                (earlier,) = joined(row["answers_1"], ["u1"])
                yield removed_rows(ids, sizes, text, anchors, found, earlier_in_contexts(found, earlier))

    repeated = answer(ask(chunks, ask_anchors), lambda questions: repeated_anchors(questions, crowded_runs))
    earlier = answer(ask(with_answers(chunks, repeated), ask_strings), earlier_strings)
    return map_batches(
        with_answers(chunks, repeated, earlier),
        remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )


def earlier_in_contexts(found: Contexts, answers: np.ndarray) -> np.ndarray:
    """For each string of each context, whether it starts in a document before the context's own.

    ``answers`` has the strings of plain contexts first, then those of ``Strings``.
    """
    strings, crowded = Strings(found), np.repeat(found.crowded, found.count)
    plain = len(crowded) - len(strings.own)
    earlier = np.empty(len(crowded), bool)
    earlier[~crowded] = answers[:plain]
    of = strings.of_context
    earlier[crowded] = answers[plain:].astype(bool)[of] | (strings.lowest[of] < strings.own)
    return earlier


def removed_rows(ids, sizes, text, anchors: Anchors, found: Contexts, earlier: np.ndarray) -> dict:
    """Result columns of one chunk's documents."""
    count, first = anchors.count[found.runs], anchors.first[found.runs]
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    answers_at = (np.cumsum(found.count) - found.count)[found.of_run]
    later = ids[anchors.doc[found.runs]] > found.lowest[found.of_run]
    goes = np.repeat(later, count) | earlier[np.repeat(answers_at, count) + number]
    starts = np.repeat(first, count)[goes] + number[goes]
    doc = np.repeat(anchors.doc[found.runs], count)[goes]
    # Starts ascend.  Strings that overlap or touch in one document are removed as one span.
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = (np.diff(starts) > LENGTH) | (np.diff(doc) > 0)
    begins, ends, doc = starts[apart[:-1]], starts[apart[1:]] + LENGTH, doc[apart[:-1]]
    change = np.zeros(len(text) + 1, np.int8)
    change[begins] += 1
    change[ends] -= 1
    left = text[np.cumsum(change[:-1], dtype=np.int8) == 0].tobytes()
    removed = np.bincount(doc, ends - begins, len(sizes)).astype(np.int64)
    kept_ends = np.cumsum(sizes - removed)
    kept = [left[a:b] for a, b in zip(kept_ends - (sizes - removed), kept_ends)]
    return {
        "doc_id": ids, "n_bytes": sizes, "n_removed": removed, "n_spans": np.bincount(doc, minlength=len(sizes)),
        "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept], "kept": kept,
    }
