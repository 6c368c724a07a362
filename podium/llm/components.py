"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.frames import staged


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _larger_to_lowest(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both).select("a", F.least("a", "low").alias("low"))
    return both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_to_lowest(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    low = _lowest(links)
    return (
        links.join(low, "a")
        .filter("b > low")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(low.select("a", F.col("low").alias("b")))
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``links`` has two comparable columns, a link per row in either direction.
    ``component`` is the smallest node that can be reached.  Links are rewired
    towards smaller nodes until nothing changes, which takes a number of steps
    that grows with the logarithm of the largest component.
    """
    one, other = links.columns
    current = staged(
        links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).filter("a > b").distinct(),
        "links",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = staged(_smaller_to_lowest(_larger_to_lowest(current).distinct()).distinct(), "links")
