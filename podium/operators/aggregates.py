"""Grouped averages, deduplication, counts and quantiles.

The central operator, :func:`pair_group_means`, computes averages over the
inner join of a fact table and a dimension, where every matching pair of rows
is one value.  It collapses both sides to per-key partial sums before the
join.  A fact key that holds a large share of all rows (one athlete can hold
a tenth of the results) then reaches the join shuffle as a handful of rows,
and the join itself moves per-key aggregates instead of raw rows.  The sums
are exact for the float32 measures of the lake and order-independent up to
double rounding for the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FACT_ROWS = "_fact_rows"
DIM_ROWS = "_dim_rows"


def _sum_name(measure: str) -> str:
    return f"{measure}_sum"


def _count_name(measure: str) -> str:
    return f"{measure}_n"


def pair_group_means(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    fact_groups: Sequence[str],
    dim_groups: Sequence[str],
    measures: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """Per-group sums and counts over all matching (fact, dimension) pairs.

    ``facts`` carries ``key`` and ``fact_groups``; ``dims`` carries ``key``,
    ``dim_groups`` and numeric ``measures``.  Rows with a NULL key never
    match.  NULL group values form their own groups.  The result has one row
    per (fact_groups, dim_groups) combination with, for each measure ``m``,
    ``m_sum`` (NaN if any value is NaN) and ``m_n`` (non-NULL values), plus
    ``pairs`` (matching pairs) and ``keys`` (distinct matching keys).  A fact
    row stands for as many rows as its column ``copies`` says, if given.
    """
    fact_side = (
        facts.where(F.col(key).isNotNull())
        .groupBy(key, *fact_groups)
        .agg((F.sum(copies) if copies else F.count(F.lit(1))).alias(FACT_ROWS))
    )
    dim_aggs = [F.count(F.lit(1)).alias(DIM_ROWS)]
    for m in measures:
        value = F.col(m).cast("double")
        dim_aggs.append(F.sum(value).alias(_sum_name(m)))
        dim_aggs.append(F.count(value).alias(_count_name(m)))
    dim_side = dims.where(F.col(key).isNotNull()).groupBy(key, *dim_groups).agg(*dim_aggs)

    joined = fact_side.join(dim_side, key, "inner")
    weight = F.col(FACT_ROWS)
    group_aggs = [
        F.sum(weight * F.col(DIM_ROWS)).alias("pairs"),
        F.count(F.lit(1)).alias("keys"),
    ]
    for m in measures:
        group_aggs.append(F.sum(weight * F.col(_sum_name(m))).alias(_sum_name(m)))
        group_aggs.append(F.sum(weight * F.col(_count_name(m))).alias(_count_name(m)))
    return joined.groupBy(*fact_groups, *dim_groups).agg(*group_aggs)


def mean_of(measure: str) -> Column:
    """The mean from ``pair_group_means`` sums: NULL without values, NaN kept."""
    n = F.col(_count_name(measure))
    return F.when(n > 0, F.col(_sum_name(measure)) / n)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def row_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows with their number of occurrences."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(name))


def observe_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the DataFrame is written.

    The count rides along with the job that consumes the DataFrame, so
    logging it costs no extra scan.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def weighted_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    weight: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """Exact weighted quantiles per group.

    ``values`` holds (groups, value, weight).  It is first collapsed to one
    row per distinct value per group, so a window partition holds a group's
    distinct values, not its rows.  Quantile ``q`` is the smallest value whose
    cumulative weight reaches ``q`` times the group's total weight.  The
    result has ``groups``, ``n`` (total weight) and one column per quantile.
    """
    histogram = values.groupBy(*groups, value).agg(F.sum(weight).alias("_w"))
    ordered = Window.partitionBy(*groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*groups)
    running = histogram.select(
        *groups,
        value,
        F.sum("_w").over(ordered).alias("_cum"),
        F.sum("_w").over(whole).alias("_total"),
    )
    aggs = [F.max("_total").alias("n")]
    for name, q in quantiles.items():
        reached = F.col("_cum") >= F.lit(q) * F.col("_total")
        aggs.append(F.min(F.when(reached, F.col(value))).cast("double").alias(name))
    return running.groupBy(*groups).agg(*aggs)


def grouped_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    base_aggs: Sequence[Column],
    counted: dict[str, Column],
) -> DataFrame:
    """Per group: ``base_aggs`` plus the number of distinct non-NULL values of each counted column.

    One aggregate holding several ``countDistinct`` is planned by copying
    every row once per counted column before the shuffle.  Here each count
    is its own pass, partially aggregated on (group, value), and the small
    per-group results are joined back on the group keys, NULL keys equal.
    Groups without a value count 0.
    """
    result = df.groupBy(*keys).agg(*base_aggs)
    for i, (name, column) in enumerate(counted.items()):
        renamed = [F.col(k).alias(f"_k{i}_{j}") for j, k in enumerate(keys)]
        values = (
            df.select(*renamed, column.alias("_v"))
            .where(F.col("_v").isNotNull())
            .distinct()
            .groupBy(*[f"_k{i}_{j}" for j in range(len(keys))])
            .agg(F.count(F.lit(1)).alias(name))
        )
        condition = None
        for j, k in enumerate(keys):
            match = result[k].eqNullSafe(values[f"_k{i}_{j}"])
            condition = match if condition is None else condition & match
        result = result.join(values, condition, "left").drop(*[f"_k{i}_{j}" for j in range(len(keys))])
        result = result.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return result
