"""Near-duplicate groups by SimHash.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it.  Fingerprints that differ in few bits are linked.  To find them,
each fingerprint is mapped to the bit counts of its 16 segments: two
fingerprints within two bits are at most two apart there in Manhattan distance,
so both reach a common cell of the grid of counts in one step.  Only rows in
cells that several fingerprints reach are compared bit by bit.
"""

from __future__ import annotations

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.frames import ROW, map_batches, numbered, one_by_one, staged, whole_text

SEGMENTS, SEGMENT_BITS = 16, 4
# Counts run from 0 to 4 and a step may leave that range by one.
CELL_BASE = SEGMENT_BITS + 3
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), list(map(len, words))
    ends = list(accumulate(sizes, lambda total, size: total + size + 1))
    starts = [end - size for end, size in zip(ends, sizes)]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every whole text, the fingerprint as a signed long."""

    def measure(batches):
        for batch in batches:
            marks = [fingerprint(t, shingle_words) for t in one_by_one(batch.column("text"))]
            yield {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(np.array(marks, "<u8").view("<i8"))}

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return map_batches(texts, measure, "doc_id long, fingerprint long")


def _segment(mark: Column, i: int) -> Column:
    return F.shiftrightunsigned(mark, i * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _own_cell(mark: Column) -> Column:
    """The grid cell of a fingerprint: its segments' bit counts as digits of one number."""
    counts = [F.bit_count(_segment(mark, i)).cast("long") * F.lit(CELL_BASE**i) for i in range(SEGMENTS)]
    return sum(counts[1:], counts[0])


def _reached_cells(own: Column) -> Column:
    """The cell and its neighbours, with the segment and direction of the step to each."""
    steps = [(0, -1, 0)] + [(step * CELL_BASE**i, i, step) for i in range(SEGMENTS) for step in (-1, 1)]
    listed = F.from_json(
        F.lit(json.dumps([{"offset": o, "segment": i, "step": s} for o, i, s in steps])),
        "array<struct<offset:long,segment:int,step:int>>",
    )
    return F.transform(
        listed, lambda s: F.struct((own + s["offset"]).alias("cell"), s["segment"].alias("segment"), s["step"].alias("step"))
    )


def _points() -> Column:
    """Bit strings within one bit of ``mark`` that lie in the row's cell."""
    flips = F.transform(
        F.sequence(F.lit(0), F.lit(SEGMENT_BITS - 1)),
        lambda bit: F.expr("segment") * SEGMENT_BITS + bit,
    )
    is_set = lambda bit: F.getbit(F.col("mark"), bit) == 1
    right_way = F.filter(flips, lambda bit: F.when(F.col("step") == -1, is_set(bit)).otherwise(~is_set(bit)))
    flipped = F.transform(right_way, lambda bit: F.col("mark").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    return F.when(F.col("segment") < 0, F.array("mark")).otherwise(flipped)


def close_fingerprints(marks: DataFrame) -> DataFrame:
    """Links that join all distinct fingerprints (column ``mark``) within two bits.

    Two such fingerprints have a bit string in common that is at most one bit
    from each, and everything that shares one is within two bits.  So each of
    the at most 65 fingerprints around a shared string is linked to the
    smallest of them, which joins the same groups as all pairs would.
    """
    placed = marks.select("mark", _own_cell(F.col("mark")).alias("own"))
    cells = placed.select("mark", F.explode(_reached_cells(F.col("own"))).alias("c")).select("mark", "c.*")
    shared = cells.groupBy("cell").agg(F.min("mark").alias("lo"), F.max("mark").alias("hi")).filter("lo < hi")
    points = cells.join(shared.select("cell"), "cell").select("mark", F.explode(_points()).alias("point"))
    heads = points.groupBy("point").agg(F.min("mark").alias("lo"), F.max("mark").alias("hi")).filter("lo < hi")
    return points.join(heads, "point").filter("mark > lo").select("mark", F.col("lo").alias("other"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in two bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Texts with
    fewer words than a shingle hash as a whole; null, empty and blank texts
    have fingerprint zero and are linked like any other.  ``fingerprint`` is 16
    hexadecimal digits.  An empty table gives no rows.
    """
    marked = staged(fingerprints(documents, shingle_words), "fingerprints")
    marks = staged(
        marked.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("doc_id").alias("first_id")), "marks"
    )
    linked = components(close_fingerprints(marks.select("mark")))
    rooted = marks.join(linked, marks["mark"] == linked["node"], "left").select(
        "mark", "first_id", F.coalesce("component", "mark").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("mark", "component_id")
    return marked.join(groups, marked["fingerprint"] == groups["mark"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def distinct_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id, with all columns.

    Rows that share an id are documents of their own, and so are rows without
    one, which stay only where no document of their group has an id.
    """
    rows = numbered(documents, "numbered-documents")
    groups = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle_words)
    ids = rows.select(ROW, F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", ROW)).alias("first")
    kept = groups.join(ids, groups["doc_id"] == ids[ROW]).groupBy("component_id").agg(first)
    chosen = kept.select(F.col(f"first.{ROW}").alias(ROW))
    return rows.join(chosen.hint("shuffle_hash"), ROW, "left_semi").select(*[f"`{c}`" for c in documents.columns])
