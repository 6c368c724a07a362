"""Resolve which bio rows and result names denote the same person.

Two bio rows are the same person when they share an ``athlete_id``, or when
their normalised names and birth dates agree, or the years where only those are known (so a person loaded under two
ids, or with accents and spacing spelled differently, becomes one entity).
A normalised name is lower-case, with Latin accents folded, punctuation
dropped and its words sorted, so ``Jean-François  Dupont`` and
``dupont jean francois`` agree.  The birth year is read from any of the
date forms (``4 May 1951``, ``1951-05-04``, ``c. 1880``, ``in 1963``); rows
without one link only through their id, so common names alone never merge
people.

Entities are the connected components of the id--(name, year) graph, found
by iterative minimum-label propagation with joins; each round's labels are
checkpointed to keep the plan short.  Result rows join their entity by id;
a result whose id has no bio row joins the entity whose bio name it matches
when exactly one entity has that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir

# Latin letters with diacritics and the plain letter each folds to.
ACCENT_FOLDS = (
    ("àáâãäåāăą", "a"),
    ("çćč", "c"),
    ("ďđ", "d"),
    ("èéêëēėęě", "e"),
    ("ìíîïīį", "i"),
    ("ł", "l"),
    ("ñńň", "n"),
    ("òóôõöøōő", "o"),
    ("ŕř", "r"),
    ("śšş", "s"),
    ("ť", "t"),
    ("ùúûüūůűų", "u"),
    ("ýÿ", "y"),
    ("źżž", "z"),
)
_FROM = "".join(letters for letters, _ in ACCENT_FOLDS)
_TO = "".join(plain * len(letters) for letters, plain in ACCENT_FOLDS)

def name_key(name: Column) -> Column:
    """Normalised name: folded, letters only, words sorted; NULL when nothing is left."""
    folded = F.translate(F.regexp_replace(F.lower(name), r"\p{M}", ""), _FROM, _TO)
    letters = F.trim(F.regexp_replace(F.regexp_replace(folded, r"[^\p{L} ]", " "), r"\s+", " "))
    words = F.array_sort(F.split(letters, " "))
    key = F.array_join(words, " ")
    return F.when(letters != "", key)


def birth_year(born: Column) -> Column:
    """The four-digit year in a free-form birth date, or NULL."""
    year = F.regexp_extract(born, r"(1[6-9][0-9]{2}|20[0-9]{2})", 1)
    return F.when(year != "", year.cast("int"))


def birth_day(born: Column) -> Column:
    """The full birth date, where the text gives day, month and year."""
    written = F.regexp_extract(born, r"([0-9]{1,2} [A-Za-z]+ [0-9]{4})", 1)
    numbers = F.regexp_extract(born, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    read = lambda text, form: F.try_to_timestamp(F.when(text != "", text), F.lit(form)).cast("date")
    return F.coalesce(read(numbers, "yyyy-MM-dd"), read(written, "d MMMM yyyy"))


def same_person_keys(rows: DataFrame) -> DataFrame:
    """(athlete_id, key) links: rows that share a key are one person.

    Name and birth year agree, and so do day and month where both are known.
    Where a name and year have several full dates, a row with the year alone
    could be any of them and is linked to none.
    """
    named = rows.where(F.col("name_key").isNotNull() & F.col("year").isNotNull())
    days = named.groupBy(F.col("name_key").alias("n"), F.col("year").alias("y")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    known = named.join(days, (F.col("name_key") == F.col("n")) & (F.col("year") == F.col("y")))
    one_day = F.coalesce(F.col("first_day") == F.col("last_day"), F.lit(True))
    part = F.when(one_day, F.col("year").cast("string")).otherwise(F.col("day").cast("string"))
    return known.where(part.isNotNull()).select("athlete_id", F.concat("name_key", F.lit("|"), part).alias("key")).distinct()


def _propagate(edges: DataFrame) -> DataFrame:
    """Smallest athlete id reachable from each id over (id, key) edges.

    Runs until no label changes; labels only ever decrease, so it ends, after
    about as many rounds as the longest chain of linked ids.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    labels = edges.select("athlete_id").distinct().withColumn("label", F.col("athlete_id"))
    while True:
        key_labels = edges.join(labels, "athlete_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_labels, "key").groupBy("athlete_id").agg(F.min("key_label").alias("offer"))
        updated = (
            labels.join(offered, "athlete_id", "left")
            .select("athlete_id", F.least("label", F.coalesce("offer", "label")).alias("label"))
            .checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "athlete_id").where(
            F.col("label") != F.col("old")
        )
        labels = updated
        if changed.isEmpty():
            break
    return labels


def athlete_identity_resolution(bio: DataFrame, results: DataFrame) -> DataFrame:
    """One row per (entity, source, athlete_id, name) with the rows it stands for.

    ``entity_id`` is the smallest athlete id of the entity.  ``source`` is
    'bio' or 'result'; result names that cannot be placed have NULL entity.
    """
    ensure_checkpoint_dir(bio.sparkSession)
    bio_rows = (
        bio.where(F.col("athlete_id").isNotNull())
        .select(
            "athlete_id",
            "name",
            name_key(F.col("name")).alias("name_key"),
            birth_year(F.col("born")).alias("year"),
            birth_day(F.col("born")).alias("day"),
        )
        .checkpoint()
    )
    edges = same_person_keys(bio_rows)
    ids = bio_rows.select("athlete_id").distinct()
    labels = _propagate(edges)
    entity_of = ids.join(labels, "athlete_id", "left").select(
        "athlete_id", F.coalesce("label", "athlete_id").alias("entity_id")
    )

    bio_members = (
        bio_rows.groupBy("athlete_id", "name", "name_key", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(entity_of, "athlete_id")
        .select("entity_id", F.lit("bio").alias("source"), "athlete_id", "name", "name_key",
                F.col("year").alias("birth_year"), "rows")
    )

    result_names = results.groupBy("athlete_id", F.col("athlete").alias("name")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("name_key", name_key(F.col("name")))
    by_id = result_names.join(entity_of, "athlete_id", "left")
    unique_names = (
        bio_members.select("name_key", "entity_id")
        .where(F.col("name_key").isNotNull())
        .distinct()
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("entities"), F.min("entity_id").alias("named_entity"))
        .where(F.col("entities") == 1)
        .select("name_key", "named_entity")
    )
    result_members = by_id.join(unique_names, "name_key", "left").select(
        F.coalesce("entity_id", "named_entity").alias("entity_id"),
        F.lit("result").alias("source"),
        "athlete_id",
        "name",
        "name_key",
        F.lit(None).cast("int").alias("birth_year"),
        "rows",
    )
    return bio_members.unionByName(result_members)
