"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from podium.session import run_dir

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return: what ``bytes.split()`` returns.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW = "_row_number"


def whole_text(name: str = "text") -> Column:
    """The text column as a string, with null read as the empty text."""
    return F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once, with a number of its own for every row in the column ``ROW``."""
    return staged(df.withColumn(ROW, F.monotonically_increasing_id()), name)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str
) -> DataFrame:
    """``mapInArrow`` for functions that yield dicts of columns."""
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
            )

    return df.mapInArrow(run, schema)


def one_by_one(column: pa.Array) -> Iterator:
    """The column's values, of which only one is a Python object at a time."""
    return (value.as_py() for value in column)


@functools.lru_cache(maxsize=1)
def worker_model(build: Callable, *content) -> Any:
    """``build(*content)``, kept by a worker process for its next tasks.

    Workers outlive the stage they were started for.  Each keeps one model
    only, so what an earlier stage needed doesn't add to a later one's memory.
    """
    return build(*content)


def hash_bucket(key: Column, buckets: int) -> Column:
    """Equal slices of the key's hash range, numbered in hash order."""
    return F.floor((key.cast("double") / 2.0**64 + 0.5) * buckets).cast("long")


def running_total(df: DataFrame, groups: list[str], block: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group.

    ``block`` numbers consecutive pieces of each group's order.  Rows are
    summed inside their block and blocks are summed over their totals, so no
    task holds a whole group.
    """
    totals = df.groupBy(*groups, block).agg(F.sum(value).alias("_sum"))
    by_block = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(g).alias(f"_{g}") for g in groups],
        F.col(block).alias("_block"),
        F.coalesce(F.sum("_sum").over(by_block), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(*groups, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(
        starts, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups] + [F.col(block) == F.col("_block")]
    )
    return joined.withColumn(name, F.col("_start") + F.col("_inside")).drop(
        "_inside", "_start", "_block", *[f"_{g}" for g in groups]
    )
