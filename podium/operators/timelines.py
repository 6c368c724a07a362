"""Values carried along each key's timeline.

A window over a key's whole timeline runs in one task, however many rows the
key has.  Here the timeline is cut into blocks: a window carries values within
each block, and one row per block carries them across blocks.  A key with a
large share of the rows is thereby spread over its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BEFORE_FIRST = (Window.unboundedPreceding, -1)


def carried(rows: DataFrame, key: str, block: str, at: str, value: str, name: str, backwards: bool = False) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` strictly before each row in its key's order of ``at``.

    With ``backwards`` it is the next one after the row.  ``block`` must not
    fall as ``at`` rises; ``key``, ``block`` and ``at`` are not NULL, and no
    two rows of a key with a ``value`` have the same ``at``.  NULL where no
    such value exists.
    """
    direction = F.desc if backwards else F.asc
    pick = F.min_by if backwards else F.max_by
    ends = rows.groupBy(key, block).agg(pick(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_end"))
    across = Window.partitionBy(key).orderBy(direction(block)).rowsBetween(*BEFORE_FIRST)
    brought = ends.select(
        F.col(key).alias("_key"), F.col(block).alias("_block"), F.last("_end", ignorenulls=True).over(across).alias("_brought")
    )
    within = Window.partitionBy(key, block).orderBy(direction(at)).rowsBetween(*BEFORE_FIRST)
    near = rows.withColumn("_near", F.last(value, ignorenulls=True).over(within))
    joined = near.join(brought, (F.col(key) == F.col("_key")) & (F.col(block) == F.col("_block")))
    return joined.withColumn(name, F.coalesce("_near", "_brought")).drop("_key", "_block", "_near", "_brought")
