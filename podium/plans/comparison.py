"""Side-by-side comparison of the topic-rule and lake-rule averages.

The two reports answer the same question with different rules (country
source, measure filter, cleaning, deduplication, casts, NaN handling), so
they disagree by design; this report lists where and by how much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.plans.enrichment import GROUPS, results_group_avg
from podium.plans.lake import clean_and_dedup, gold_averages

RELATIVE_TOLERANCE = 1e-6


def averages_differ(a: Column, b: Column, tolerance: float = RELATIVE_TOLERANCE) -> Column:
    """True when exactly one side is NULL or NaN, or both are numbers further apart than ``tolerance``."""
    a_nan = F.coalesce(F.isnan(a), F.lit(False))
    b_nan = F.coalesce(F.isnan(b), F.lit(False))
    one_null = a.isNull() != b.isNull()
    one_nan = a_nan != b_nan
    both_numbers = a.isNotNull() & b.isNotNull() & ~a_nan & ~b_nan
    apart = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return one_null | one_nan | (both_numbers & apart)


def report_disagreement(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Groups where the topic-rule and lake-rule averages differ or only one side has the group."""
    topic = results_group_avg(results, bio).select(
        *GROUPS,
        F.col("avg_height").alias("th"),
        F.col("avg_weight").alias("tw"),
        F.lit(0).alias("side"),
    )
    lake = gold_averages(clean_and_dedup(results), clean_and_dedup(bio)).select(
        *GROUPS,
        F.lit(None).cast("double").alias("th"),
        F.lit(None).cast("double").alias("tw"),
        F.lit(1).alias("side"),
        F.col("avg_height").alias("lh"),
        F.col("avg_weight").alias("lw"),
    )
    topic = topic.withColumn("lh", F.lit(None).cast("double")).withColumn("lw", F.lit(None).cast("double"))
    both = topic.unionByName(lake).groupBy(*GROUPS).agg(
        F.max(F.col("side") == 0).alias("in_topic"),
        F.max(F.col("side") == 1).alias("in_lake"),
        F.max(F.when(F.col("side") == 0, F.col("th"))).alias("topic_avg_height"),
        F.max(F.when(F.col("side") == 0, F.col("tw"))).alias("topic_avg_weight"),
        F.max(F.when(F.col("side") == 1, F.col("lh"))).alias("lake_avg_height"),
        F.max(F.when(F.col("side") == 1, F.col("lw"))).alias("lake_avg_weight"),
    )
    differs = (
        ~(F.col("in_topic") & F.col("in_lake"))
        | averages_differ(F.col("topic_avg_height"), F.col("lake_avg_height"))
        | averages_differ(F.col("topic_avg_weight"), F.col("lake_avg_weight"))
    )
    return both.where(differs).select(
        *GROUPS, "topic_avg_height", "topic_avg_weight", "lake_avg_height", "lake_avg_weight"
    )
