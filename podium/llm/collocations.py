"""Phrases of a corpus whose words belong together.

A phrase of two to four words is a candidate if it is frequent.  Its score
compares its count with those of its two parts at the weakest cut.  Phrases
that mostly occur inside a longer candidate are dropped in its favour.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.llm.frames import map_batches, one_by_one, staged, whole_text
from podium.llm.phrase_trie import BURST, CAPACITY, PhraseTrie, merged_counts

LEAST_COUNT = 30
# A phrase goes if a longer one has this share of its occurrences, in percent.
INSIDE_PERCENT = 80
SCALE = 2_000_000
PARTITION_BYTES = 8 << 20
COUNTS = "lang string, phrase string, n long"


def phrase_counts(
    documents: DataFrame, least: int = LEAST_COUNT, capacity: int = CAPACITY, burst: int = BURST
) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to four words that occur ``least`` times.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    spaces and tabs; A to Z become lower case.  A phrase lies within one piece.
    Null texts are empty, a null language is ``und``.  Rows of the empty phrase sum to
    the number of all word occurrences of a language.
    """
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = 32 + size // PARTITION_BYTES

    def count(batches):
        trie = PhraseTrie(capacity, burst)

        def spilled():
            for partition, run in trie.spill(partitions):
                yield {"partition": [partition], "run": [run]}

        for batch in batches:
            for lang, text in zip(one_by_one(batch.column("lang")), one_by_one(batch.column("text"))):
                for _ in trie.add_text(lang, text):
                    yield from spilled()
        yield from spilled()

    def merge(table: pa.Table) -> pa.Table:
        langs, phrases, counts = [], [], []
        for level_langs, level_phrases, n in merged_counts(table.column("run").to_pylist(), least):
            langs, phrases, counts = langs + level_langs, phrases + level_phrases, counts + n.tolist()
        columns = [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
        return pa.table(columns, names=["lang", "phrase", "n"])

    runs = map_batches(texts, count, "partition int, run binary")
    return staged(runs.groupBy("partition").applyInArrow(merge, COUNTS), "phrase-counts")


def collocations(documents: DataFrame, per_language: int = 2000, least: int = LEAST_COUNT, **trie: int) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest
    score ``floor(2000000 * a / (l + r))``, the earliest of equal ones, and ``n``
    all words of the language.  Equal scores rank by ``a``, then by phrase.
    """
    counts = phrase_counts(documents, least, **trie)
    found = counts.filter("phrase <> ''")
    longer = found.select("*", F.split("phrase", " ").alias("words")).filter(F.size("words") > 1)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "words", cut.alias("k")).select(
        "lang", "phrase", "a", "k",
        part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    count_of = lambda side, n: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    scored = (
        cuts.join(count_of("left", "l"), ["lang", "left"])
        .join(count_of("right", "r"), ["lang", "right"])
        # Products may exceed 64 bits.
        .withColumn("score", F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCALE} DIV (CAST(l AS DECIMAL(20, 0)) + r)"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    window = F.explode(
        F.flatten(
            F.transform(
                F.sequence(F.lit(2), F.size("words") - 1),
                lambda size: F.transform(
                    F.sequence(F.lit(1), F.size("words") - size + 1),
                    lambda start: F.array_join(F.slice("words", start, size), " "),
                ),
            )
        )
    )
    around = (
        longer.filter(F.size("words") > 2)
        .select("lang", window.alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("around"))
    )
    totals = counts.filter("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(around, ["lang", "phrase"], "left")
        .filter(F.expr(f"around IS NULL OR CAST(around AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {INSIDE_PERCENT}"))
        .withColumn("rank", F.row_number().over(ranked).cast("long"))
        .filter(F.col("rank") <= per_language)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
