"""Joins that stay balanced when a few keys hold a large share of the rows.

An inner equi-join sends every row of a key to one task.  When one athlete
holds a third of the results, that task does a third of the work.  The
salted join finds such hot keys first, spreads their fact rows over
``salts`` sub-keys and copies their dimension rows to every sub-key, so the
join output is unchanged and each task gets an even share.

Hot keys are the keys holding at least ``share`` of all fact rows; at most
``1 / share`` keys can, so the list is small by construction and is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
HOT = "_hot"


def hot_keys(facts: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of all rows (at most ``1 / share`` of them).

    The total is summed from the same per-key counts, whose shuffle Spark
    reuses, so finding hot keys costs one partially aggregated pass.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("_rows") >= F.lit(share) * total)).select(key)


def copied_dims(dims: DataFrame, hot: DataFrame, key: str, salts: int = 32) -> DataFrame:
    """Dimension rows with their salt; rows of hot keys are copied to every salt."""
    marked = dims.join(F.broadcast(hot.withColumn(HOT, F.lit(True))), key, "left")
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    return marked.withColumn(SALT, F.explode(F.when(F.col(HOT), every_salt).otherwise(F.array(F.lit(0))))).drop(HOT)


def salted_facts(facts: DataFrame, hot: DataFrame, key: str, spread: Column, salts: int = 32) -> DataFrame:
    """Fact rows with their salt: that of ``spread`` (a whole number) for hot keys, else 0."""
    marked = facts.join(F.broadcast(hot.withColumn(HOT, F.lit(True))), key, "left")
    return marked.withColumn(
        SALT, F.when(F.col(HOT), F.pmod(spread, F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop(HOT)


def salted_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    salts: int = 32,
    share: float = 0.001,
) -> DataFrame:
    """Inner join on ``key`` with hot keys split over ``salts`` tasks.

    The result equals ``facts.join(dims, key, "inner")``.  Streams find their
    hot keys once at the start and join :func:`salted_facts` to
    :func:`copied_dims` themselves.
    """
    hot = hot_keys(facts, key, share)
    spread = salted_facts(facts, hot, key, F.monotonically_increasing_id(), salts)
    return spread.join(copied_dims(dims, hot, key, salts), [key, SALT], "inner").drop(SALT)
