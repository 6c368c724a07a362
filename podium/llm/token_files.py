"""Token files: ids of whole texts in shards compressed by Re-Pair.

Documents are written in ascending id order.  Each shard holds some documents
and its own grammar: pairs of symbols are replaced by new symbols, again and
again, until no pair is left that would make the shard smaller.  The rules and the expanded length of every symbol are stored
with the shard, so any id range is decoded without expanding what is before it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.llm import encoder
from podium.llm.frames import map_batches, one_by_one, whole_text, worker_model

END_ID = 2
# Stands for a missing document id in the files.
NO_ID = -(1 << 63)
# Ids of a shard; a single longer document makes a longer shard.
SHARD_IDS = 1 << 20
# A rule takes 12 stored bytes and each use of it saves 4, so from this many uses
# on it makes the shard smaller.  Rounds start with pairs that are more frequent.
LEAST_COUNT, FIRST_COUNT = 4, 256
SHARD_SCHEMA = (
    "part int, number int, first_id long, n_ids long, doc_ids binary, doc_ends binary, "
    "terminals int, rules binary, lengths binary, symbols binary"
)


def may_be_frequent(left: np.ndarray, right: np.ndarray, counted: np.ndarray, least: int) -> np.ndarray:
    """Which pairs share a slot with at least ``least`` counted pairs: all that are as frequent, and few others."""
    # The more frequent the wanted pairs, the more others a slot can hold without reaching their count.
    bits = max(8, (8 * len(left) // least).bit_length())
    mixed = left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)
    slots = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - bits)).astype(np.int64)
    counts = np.bincount(slots, minlength=1 << bits)
    if not counted.all():
        counts -= np.bincount(slots[~counted], minlength=1 << bits)
    return (counts >= least)[slots]


def apart(left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places start a pair that overlaps no other of its kind: in a run of one symbol, every second."""
    same = np.flatnonzero(left == right)
    index = np.arange(len(same))
    run = np.maximum.accumulate(np.where(np.diff(places[same], prepend=-2) == 1, 0, index))
    starts = np.ones(len(places), bool)
    starts[same[(index - run) % 2 == 1]] = False
    return starts


def replace_pairs(
    symbols: np.ndarray, places: np.ndarray, least: int, first_new: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace pairs that occur at least ``least`` times, all of them at ``places``.

    Returns the symbols, the places of all pairs that may be as frequent now, and the
    replaced pairs.  Where occurrences overlap, the more frequent pair wins, and the
    other waits for a later round.  Pairs left with fewer than ``LEAST_COUNT`` uses are
    not replaced.  The most frequent pair never loses, so a round without a pair has
    none to find.
    """
    everywhere = len(places) == len(symbols) - 1
    left, right = (symbols[:-1], symbols[1:]) if everywhere else (symbols[places], symbols[places + 1])
    starts = apart(left, right, places)
    often = np.flatnonzero(may_be_frequent(left, right, starts, least))
    at = places[often[starts[often]]]
    keys = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    pairs, rule, counts = np.unique(keys, return_inverse=True, return_counts=True)
    frequent = counts[rule] >= least
    at, rule = at[frequent], rule[frequent]
    # Counts rank the pairs, and their number tells equally frequent ones apart.
    rank = counts[rule] << 32 | rule
    touch = np.diff(at) == 1
    wins = np.ones(len(at), bool)
    wins[1:] &= ~touch | (rank[1:] > rank[:-1])
    wins[:-1] &= ~touch | (rank[:-1] > rank[1:])
    at, rule = at[wins], rule[wins]
    pays = np.bincount(rule, minlength=len(pairs)) >= LEAST_COUNT
    at, rule = at[pays[rule]], rule[pays[rule]]
    kept = np.ones(len(symbols), bool)
    kept[at + 1] = False
    out = symbols[kept]
    # Every replaced pair before a place has moved it down by one.
    out[at - np.arange(len(at))] = first_new + (np.cumsum(pays) - 1)[rule]
    if least > LEAST_COUNT:  # less frequent pairs come next, and may be anywhere
        return out, np.arange(len(out) - 1), pairs[pays]
    # Counts of other pairs only fall, so only new symbols make new frequent pairs.
    again = np.zeros(len(symbols), bool)
    again[places[often]] = again[at] = again[np.maximum(at - 1, 0)] = True
    places = np.flatnonzero(again & kept)
    places -= np.searchsorted(at, places)
    return out, places[places < len(out) - 1], pairs[pays]


@dataclass
class Grammar:
    """Symbols below ``terminals`` are ids; symbol ``terminals + i`` expands to ``rules[i]``."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def _length_of(self, symbols: np.ndarray) -> np.ndarray:
        known = np.concatenate([np.ones(1, np.int64), self.lengths])
        return known[np.maximum(symbols.astype(np.int64) - self.terminals + 1, 0)]

    def _expanded(self, symbols: np.ndarray) -> np.ndarray:
        """The ids of the symbols, joined."""
        sizes = self._length_of(symbols)
        places = np.cumsum(sizes) - sizes
        told = np.empty(int(sizes.sum()), np.uint32)
        # Every pass writes the ids and puts both parts of each other symbol in its place.
        while len(symbols):
            made = symbols >= self.terminals
            told[places[~made]] = symbols[~made]
            left, right = self.rules[symbols[made] - self.terminals].T
            places = np.concatenate([places[made], places[made] + self._length_of(left)])
            symbols = np.concatenate([left, right])
        return told

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``end``, expanding only the symbols that reach into that range."""
        ends = np.cumsum(self._length_of(self.symbols))
        total = int(ends[-1]) if len(ends) else 0
        end = total if end is None else min(end, total)
        if start >= end:
            return np.empty(0, np.uint32)
        low, high = np.searchsorted(ends, [start, end - 1], "right")
        begin = int(ends[low - 1]) if low else 0
        symbols = self.symbols[low : high + 1]
        places = ends[low : high + 1] - self._length_of(symbols) - begin
        told = np.empty(int(ends[high]) - begin, np.uint32)
        made = symbols >= self.terminals
        told[places[~made]] = symbols[~made]
        # Each rule in use is expanded once and copied to all its places.
        rule, places = symbols[made] - self.terminals, places[made]
        used = np.flatnonzero(np.bincount(rule, minlength=len(self.rules)))
        copies, starts = self._expanded((used + self.terminals).astype(np.uint32)), np.zeros(len(self.rules), np.int64)
        starts[used] = np.cumsum(self.lengths[used]) - self.lengths[used]
        sizes = self.lengths[rule]
        before, number = np.cumsum(sizes) - sizes, np.arange(sizes.sum())
        told[np.repeat(places - before, sizes) + number] = copies[np.repeat(starts[rule] - before, sizes) + number]
        return told[start - begin : end - begin]


def repair(ids: np.ndarray) -> Grammar:
    """Compress ids: rounds of replaced pairs, until no pair makes the result smaller."""
    symbols = ids.astype(np.uint32)
    terminals = int(symbols.max()) + 1 if len(symbols) else 0
    rules, lengths = [np.empty((0, 2), np.uint32)], np.ones(1, np.int64)
    least, places = FIRST_COUNT, np.arange(len(symbols) - 1)
    while len(places):
        symbols, places, pairs = replace_pairs(symbols, places, least, terminals + len(lengths) - 1)
        if least > LEAST_COUNT:
            least //= 4
        elif not len(pairs):
            break
        new = np.column_stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)]).astype(np.int64)
        rules.append(new.astype(np.uint32))
        lengths = np.concatenate([lengths, lengths[np.maximum(new - terminals + 1, 0)].sum(axis=1)])
    return Grammar(terminals, np.concatenate(rules), lengths[1:], symbols)


def shard_row(part: int, number: int, docs: list[int], encoded: list[bytes]) -> dict:
    """One stored shard of whole documents."""
    grammar = repair(np.frombuffer(b"".join(encoded), "<u4"))
    ends = np.cumsum([len(e) // 4 for e in encoded])
    values = {
        "part": part, "number": number, "first_id": docs[0], "n_ids": int(ends[-1]),
        "doc_ids": np.array(docs, "<i8").tobytes(), "doc_ends": ends.astype("<i8").tobytes(),
        "terminals": grammar.terminals, "rules": grammar.rules.astype("<u4").tobytes(),
        "lengths": grammar.lengths.astype("<u4").tobytes(), "symbols": grammar.symbols.astype("<u4").tobytes(),
    }
    return {k: [v] for k, v in values.items()}


def stored_grammar(row: dict) -> Grammar:
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return Grammar(row["terminals"], rules, np.frombuffer(row["lengths"], "<u4").astype(np.int64), np.frombuffer(row["symbols"], "<u4"))


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the shards as Parquet files under ``path``.

    ``tokenizer`` is the path of a tokenizer file.  Every document ends with
    ``end_id``, also null and empty ones, which hold nothing else.  Documents
    are in ascending ``doc_id`` order; repeated ids are all kept, ordered by text,
    and documents without an id come first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoder.read_tokenizer(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encode_text = worker_model(encoder.TextEncoder, shared.value).encode
        part, number, docs, encoded, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), one_by_one(batch.column("text"))):
                ids = encode_text(text) + end
                if docs and size + len(ids) > SHARD_IDS * 4:
                    yield shard_row(part, number, docs, encoded)
                    number, docs, encoded, size = number + 1, [], [], 0
                docs.append(doc)
                encoded.append(ids)
                size += len(ids)
        if docs:
            yield shard_row(part, number, docs, encoded)

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = documents.select(doc_id.alias("doc_id"), whole_text().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encode, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """Positions and checksums of all documents, decoded from the stored shards.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", "number", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Shards are summed inside their part, parts over their totals.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_starts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = (
        sizes.withColumn("inside", before(Window.partitionBy("part").orderBy("number")))
        .join(part_starts, "part")
        .select("part", "number", (F.col("part_start") + F.col("inside")).alias("shard_start"))
    )

    def decode(batches):
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids = stored_grammar(row).ids().astype("<u4", copy=False)
                ends = np.frombuffer(row["doc_ends"], "<i8")
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                yield {
                    "part": np.full(len(ends), row["part"]), "number": np.full(len(ends), row["number"]),
                    "doc_id": np.frombuffer(row["doc_ids"], "<i8"), "inside": begins,
                    "n_tokens": ends - begins, "ids_crc32": pa.array(sums, pa.int64()),
                }

    decoded = map_batches(shards, decode, "part int, number int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return decoded.join(starts, ["part", "number"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        (F.col("shard_start") + F.col("inside")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
