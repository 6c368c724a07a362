"""Exact top-k search by inner product.

Vectors are read as sparse rows of integer terms.  For each query, the terms
add their weighted postings to a dense array with one score per candidate, so
every candidate is scored exactly.  Queries and candidates meet in a grid: a
task holds one block of queries and a share of the candidates, and the best
rows of all shares are merged per query.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.llm.frames import map_batches, staged

QUERIES_PER_BLOCK = 1024
ROWS_PER_CHUNK = 4096
PACKED = "ids binary, sizes binary, terms binary"


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """(vec_id, terms) with each component as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    Of rows that share an id, the one with the smallest terms counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    return (
        rows.select(F.col(key).cast("long").alias("vec_id"), values.alias("v"))
        .filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & F.forall("v", finite))
        .select("vec_id", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("terms"))
        .groupBy("vec_id")
        .agg(F.min("terms").alias("terms"))
    )


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Consecutive vectors of a partition, ``rows`` at a time, as one row of arrays."""

    def pack(batches):
        for batch in batches:
            for start in range(0, len(batch), rows):
                piece = batch.slice(start, rows)
                terms = piece.column("terms")
                sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype("<i8")
                yield {
                    "ids": [piece.column("vec_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()],
                    "sizes": [sizes.tobytes()],
                    "terms": [terms.flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()],
                }

    return map_batches(vectors, pack, PACKED)


def postings(sizes: np.ndarray, terms: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term number, the rows that have it and their values; zeros are not stored."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    number = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = terms != 0
    order = np.argsort(number[kept], kind="stable")
    row, number, value = row[kept][order], number[kept][order], terms[kept][order]
    cuts = np.flatnonzero(np.diff(number)) + 1
    first = number[np.concatenate([[0], cuts]).astype(int)] if len(number) else []
    return dict(zip(map(int, first), zip(np.split(row, cuts), np.split(value, cuts))))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= bound)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search(query: dict, chunk: dict, k: int):
    """(query_id, vec_id, score) arrays of each query's best rows in one chunk."""
    read = lambda row: [np.frombuffer(row[c], "<i8") for c in ("ids", "sizes", "terms")]
    (query_ids, query_sizes, weights), (ids, sizes, terms) = read(query), read(chunk)
    index, found = postings(sizes, terms), []
    for one, end, size in zip(query_ids, np.cumsum(query_sizes), query_sizes):
        scores = np.zeros(len(ids), np.int64)
        row = weights[end - size : end]
        for term in np.flatnonzero(row):
            if (listed := index.get(int(term))) is not None:
                scores[listed[0]] += row[term] * listed[1]
        others = np.flatnonzero(ids != one)
        top = others[best(scores[others], ids[others], k)]
        found.append((np.full(len(top), one), ids[top], scores[top]))
    return [np.concatenate(x) for x in zip(*found)]


def top_k(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows with the highest integer inner product for every query.

    ``is_query`` selects the queries by ``vec_id``; every row but the query's
    own is a candidate.  Returns ``query_id, rank, vec_id, score``, ties to the
    smaller ``vec_id``; fewer than k rows where there are fewer candidates.
    """
    vectors = staged(integer_vectors(rows, key, vector), "search-vectors")
    queries = vectors.filter(is_query)
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    lanes = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    grid = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    blocked = packed(queries.repartition(blocks, "vec_id"), QUERIES_PER_BLOCK)
    chunks = packed(vectors.repartition(lanes, "vec_id"), ROWS_PER_CHUNK)
    # Each query block is copied to every lane; each chunk stays in its own.
    left = blocked.select(F.struct("*").alias("query"), grid(lanes, "lane"))
    right = chunks.select(
        F.struct("*").alias("chunk"), F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int").alias("lane")
    )

    def score(batches):
        for batch in batches:
            for i in range(len(batch)):
                found = search(batch.column("query")[i].as_py(), batch.column("chunk")[i].as_py(), k)
                yield dict(zip(("query_id", "vec_id", "score"), found))

    scored = map_batches(
        left.join(right.hint("shuffle_hash"), "lane").select("query", "chunk"),
        score,
        "query_id long, vec_id long, score long",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
