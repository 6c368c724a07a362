"""Token counts from a digest cache.

Counts are stored by content digest and tokenizer version.  A run joins the
digests of its texts to the stored counts, encodes one text of each digest the
cache lacks, and appends those counts, so a later run over the same or
overlapping data encodes only what is new.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import encoder
from podium.llm.frames import map_batches, one_by_one, staged, whole_text, worker_model

CACHE_SCHEMA = "digest binary, n_tokens long"


def content_digest(text: Column) -> Column:
    """128 bits of the SHA-256 of a text."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def normalised(text: Column, content: str | bytes) -> Column:
    """The text with each run of white space as one space, where the tokenizer drops space."""
    if encoder.drops_space(content):
        return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return text


def cached_counts(spark, path: str) -> DataFrame:
    """The stored counts, one row per digest; creates an empty store if there is none."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(path)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def encode_counts(texts: DataFrame, content: str | bytes) -> DataFrame:
    """(digest, text) rows to (digest, n_tokens)."""
    shared = texts.sparkSession.sparkContext.broadcast(content)

    def count(batches):
        encode = worker_model(encoder.TextEncoder, shared.value).encode
        for batch in batches:
            sizes = [len(encode(t)) // 4 for t in one_by_one(batch.column("text"))]
            yield {"digest": batch.column("digest"), "n_tokens": pa.array(sizes, pa.int64())}

    return map_batches(texts, count, CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document's whole text.

    ``tokenizer`` is the path of a tokenizer file and ``cache`` a folder on
    shared storage that keeps counts between runs.  Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens).  A null text counts as empty; repeated rows and copies
    get the same counts; other columns are not read.
    """
    spark = documents.sparkSession
    content = encoder.read_tokenizer(tokenizer)
    store = f"{cache.rstrip('/')}/tokenizer={encoder.file_digest(content)}"
    texts = documents.select("doc_id", whole_text().alias("text"))
    keyed = staged(
        texts.select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.xxhash64("text").alias("text_hash"),
            content_digest(normalised(F.col("text"), content)).alias("digest"),
        ),
        "token-count-keys",
    )
    # One row of each digest that has no count yet; its text is fetched by key.
    missing = (
        keyed.join(cached_counts(spark, store), "digest", "left_anti")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
        .select("digest", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    )
    misses = texts.join(
        missing.hint("shuffle_hash"),
        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_hash")),
    ).select("digest", "text")
    encode_counts(misses, content).write.mode("append").parquet(store)
    return (
        keyed.join(cached_counts(spark, store), "digest")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
