"""Groups of words that are spelling variants of a more common word.

Two words are near if one letter inserted, deleted or replaced turns one into
the other.  Cut the longer word into two chunks: the edit spares one of them,
and the other word has that chunk at most one place away.  Words are joined on
such chunks and then compared.  Thousands of words may share a chunk, such as a
frequent ending, so the rest is cut in the same way and the part that the edit
spares there joins the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import staged, whole_text

LETTERS = "([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A variant is at least this many times rarer than its form.
RARER = 5


def letter_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, run) of all runs of Latin letters in whole texts, with A to Z in lower case."""
    folded = F.translate(whole_text(), CAPITALS, CAPITALS.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit(LETTERS), F.lit(1))).alias("run"))


def word_counts(words: DataFrame, shortest: int, least: int) -> DataFrame:
    """(word, n) of all values of ``word`` with enough letters that occur often enough."""
    return (
        words.filter(F.char_length("word") >= shortest)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= least)
    )


def chunk_keys(word: Column, length: Column) -> Column:
    """Keys that a word shares with each near word of ``length`` letters, its own length or one more.

    Each has a chunk of the longer word, the first or the last, and the first or
    last chunk of the rest.
    """
    own, half = F.char_length(word), F.floor(length / 2).cast("int")
    first, last = F.substring(word, F.lit(1), half), F.substring(word, own - (length - half) + 1, length - half)
    after, before = F.substring(word, half + 1, own), F.substring(word, F.lit(1), own - (length - half))
    keys = []
    for side, chunk, rest, size in [("first", first, after, length - half), ("last", last, before, half)]:
        head = F.floor(size / 2).cast("int")
        tail = size - head
        for place, part in [
            ("first", F.substring(rest, F.lit(1), head)),
            ("last", F.substring(rest, F.char_length(rest) - tail + 1, tail)),
        ]:
            keys.append(F.xxhash64(length, F.lit(side), chunk, F.lit(place), part))
    return F.array_distinct(F.array(*keys))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) for each word of (word, n) and each word near to it."""
    length = F.char_length("word")
    longer = counts.select("word", "n", F.explode(chunk_keys(F.col("word"), length)).alias("key"))
    other = counts.select(
        F.col("word").alias("near"),
        F.col("n").alias("near_n"),
        F.explode(F.array_union(chunk_keys(F.col("word"), length), chunk_keys(F.col("word"), length + 1))).alias("key"),
    )
    # Of two words of one length, the smaller one looks for the other.
    once = (F.char_length("near") < length) | (F.col("word") < F.col("near"))
    pairs = (
        longer.join(other, "key")
        .filter(once & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n")
        .distinct()
    )
    both = F.explode(
        F.array(
            F.struct("word", "near", "near_n"),
            F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
        )
    )
    return pairs.select(both.alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) links from each word ends.

    Each step doubles the distance followed.  Forms grow more common along a
    chain, so chains are short and end.
    """
    links = staged(forms.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(ahead, "root", "left")
        if joined.filter("further IS NOT NULL").isEmpty():
            return links
        links = staged(joined.select("word", F.coalesce("further", "root").alias("root")), "spelling-links")


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """The common form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row with ``word`` for each occurrence.  Words of fewer than
    ``shortest`` letters or ``least`` occurrences and nulls are left out.  A
    word's form is its most common near word, the smallest of equals, if that is
    five times as common as the word; else it is null.  ``root`` follows forms to
    the last one, and is the word itself if there is none.
    """
    counts = staged(word_counts(words, shortest, least), "spelling-words")
    best = (
        near_words(counts)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    )
    has_form = F.col("near_n") >= RARER * F.col("n")
    known = staged(
        counts.join(best, "word", "left").select(
            "word",
            F.when(has_form, F.col("near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
