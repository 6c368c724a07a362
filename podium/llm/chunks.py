"""Corpus-wide lookups for packed documents.

Some operators need facts about millions of keys of each part of the corpus,
such as how often a word occurs everywhere.  Documents are packed into chunks.
A chunk sorts its distinct keys by hash and sends them, cut into buckets, as a
few binary rows; one task per bucket sees that bucket of all chunks and answers
each row in the order of its keys.  Keys common to many documents reach a
bucket once per chunk, and nothing is sent as a row per key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import map_batches, staged, whole_text

# Text of a chunk; a longer document makes a chunk of its own.
CHUNK_BYTES = 8 << 20
ROW = "chunk long, bucket int, payload binary, stats binary"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays as bytes, equal byte places together, which compresses small numbers well."""
    head = json.dumps([[a.dtype.str, len(a)] for a in arrays]).encode()
    planes = [np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.dtype.itemsize).T.tobytes() for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(len(head).to_bytes(4, "little") + head + b"".join(planes))


def unpack_arrays(payload: bytes) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(payload)
    at = 4 + int.from_bytes(raw[:4], "little")
    out = []
    for kind, size in json.loads(raw[4:at]):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(raw, np.uint8, size * width, at).reshape(width, size)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(size))
        at += size * width
    return out


def chunked(
    documents: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    find: Callable[[np.ndarray, np.ndarray], bytes] | None = None,
) -> DataFrame:
    """(chunk, docs) rows holding ids and whole texts as UTF-8; rows without ``doc_id`` are left out.

    With ``find``, a third column ``found`` keeps what it returns for the text
    sizes and joined bytes of each chunk, so that later steps need not find it again.
    """

    def pack(batches):
        task, number, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row():
            sizes = np.array([len(t) for t in texts], "<i8")
            head = np.concatenate([[len(ids)], ids, sizes]).astype("<i8").tobytes()
            raw = b"".join(texts)
            packed = zstandard.ZstdCompressor(level=6).compress(head + raw)
            found = {"found": [find(sizes, np.frombuffer(raw, np.uint8))]} if find else {}
            return {"chunk": [task << 32 | number], "docs": [packed]} | found

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                raw = text.encode("utf-8")
                if ids and size + len(raw) > chunk_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(doc)
                texts.append(raw)
                size += len(raw)
        if ids:
            yield row()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    columns = "chunk long, docs binary" + (", found binary" if find else "")
    return staged(map_batches(texts.filter("doc_id IS NOT NULL"), pack, columns), "chunks")


def read_chunk(docs: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Ids, text sizes and joined texts of a chunk."""
    raw = zstandard.ZstdDecompressor().decompress(docs)
    n = int(np.frombuffer(raw, "<i8", 1)[0])
    return np.frombuffer(raw, "<i8", n, 8), np.frombuffer(raw, "<i8", n, 8 + 8 * n), raw[8 + 16 * n :]


def bucket_count(chunks: DataFrame, each: int = 2) -> int:
    """Buckets that keep a bucket's keys about as many as those of ``each`` chunks."""
    return max(48, chunks.count() // each)


def cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bounds of the buckets in sorted 64-bit hashes."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def with_answers(chunks: DataFrame, *answers: DataFrame) -> DataFrame:
    """Chunks with one column ``answers_i`` of (bucket, payload) rows for each set of answers."""
    for i, given in enumerate(answers):
        rows = given.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "payload")).alias(f"answers_{i}"))
        chunks = chunks.join(rows.hint("shuffle_hash"), "chunk", "left")
    return chunks


def in_order(answers: list[dict] | None) -> list[list[np.ndarray]]:
    """The answers of a chunk in bucket order, each as its arrays."""
    return [unpack_arrays(a["payload"]) for a in sorted(answers or [], key=lambda a: a["bucket"])]


def joined(answers: list[dict] | None, kinds: list[str]) -> list[np.ndarray]:
    """The arrays of all answers of a chunk, joined in bucket order."""
    parts = in_order(answers)
    return [np.concatenate([p[i] for p in parts] or [np.empty(0, kind)]) for i, kind in enumerate(kinds)]


def ask(chunks: DataFrame, function: Callable[[dict], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """Questions of every chunk: ``function`` yields (bucket, payload) for a chunk row."""

    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                for bucket, payload in function(row):
                    yield {"chunk": [row["chunk"]], "bucket": [bucket], "payload": [payload], "stats": [None]}

    return map_batches(chunks, run, ROW)


def answer(
    questions: DataFrame, function: Callable[[list[list[np.ndarray]]], tuple[list[bytes], np.ndarray | None]]
) -> DataFrame:
    """Answer the questions of each bucket together; the answers are written as a table.

    ``function`` gets the arrays of every chunk's question and returns a payload
    for each, and numbers about the bucket (see ``bucket_stats``).
    """

    def run(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("chunk").to_numpy())
        table = table.take(pa.array(order))
        payloads, stats = function([unpack_arrays(p) for p in table.column("payload").to_pylist()])
        told = [None if stats is None else stats.astype("<i8").tobytes()] + [None] * (len(payloads) - 1)
        return pa.table(
            [table.column("chunk"), table.column("bucket"), pa.array(payloads, pa.binary()), pa.array(told, pa.binary())],
            names=["chunk", "bucket", "payload", "stats"],
        )

    return staged(questions.groupBy("bucket").applyInArrow(run, ROW), "answers")


def bucket_stats(answers: DataFrame) -> Iterator[np.ndarray]:
    """The numbers that each bucket reported; one short row per bucket is read."""
    for row in answers.filter("stats IS NOT NULL").select("stats").toLocalIterator():
        yield np.frombuffer(row.stats, "<i8")


def summed_stats(answers: DataFrame, size: int) -> np.ndarray:
    """The numbers that buckets reported, summed."""
    return sum(bucket_stats(answers), np.zeros(size, np.int64))
