"""Mixing sources to target weights.

Documents get a random key from a hash, are ordered by it within their source,
and are taken in that order until the source's word budget is spent.  A source
with a budget above its size is repeated in further epochs of the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.llm.frames import ROW, WORD_PATTERN, hash_bucket, numbered, running_total, staged, whole_text

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
# Slices of the key range that are summed separately within each source.
BLOCKS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word targets of (source, source_size) rows.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes in proportion.  No target exceeds ``max_epochs`` times
    its source; what is over is shared by weight among the others.  Ordered by
    the share at which they fill up, sources fill one after the other, so the
    final share per weight is the largest one met along that order.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source")))
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size").cast("double") * max_epochs)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shares = weighed.withColumn("share", left / weight_left)
    return shares.withColumn(
        "target", F.least("cap", F.col("weight") * F.max("share").over(everything))
    ).select("source", "source_size", "target")


def mix(
    documents: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``doc_id, source, size`` (words),
    ``source_size, target, taken``.  The words taken from a source sum to its
    target, rounded to a whole word: full epochs take every document, the last
    one is cut where the budget ends.  The same rows and seed always give the
    same result.  A null text has size 0 and null is a source of its own;
    repeated rows are taken like any others; an empty table gives no rows.
    """
    return mixed_rows(documents, [], seed, weights, max_epochs)


def mixed_rows(
    documents: DataFrame, keep: list[str], seed: int = 17, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """The rows of :func:`mix` with the columns ``keep`` of the documents."""
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = staged(
        documents.select("doc_id", "source", *keep, F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"))
        .withColumn("key", key)
        .withColumn("block", hash_bucket(F.col("key"), BLOCKS)),
        "mix-sizes",
    )
    targets = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs
    ).withColumnRenamed("source", "of_source")
    ordered = running_total(rows, ["source"], "block", ["key", "doc_id"], "size", "words_before")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("words_before")))
    return ordered.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken"), *keep
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with the columns of the input.

    A document appears once for each epoch that takes words of it, always with
    its whole text: a source exceeds its budget by less than one document.
    Documents that the mix takes nothing of are left out.  Rows that share an id
    or have none are documents of their own.
    """
    rows = numbered(documents, "numbered-documents")
    copies = mixed_rows(rows, [ROW], **options).filter("taken > 0").select(
        ROW, F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_copies")
    )
    columns = [F.col(f"`{c}`") for c in documents.columns]
    return (
        rows.join(copies.hint("shuffle_hash"), ROW)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*columns)
    )
