"""Silver measures far outside the usual range.

The cleaner removes hyphens, so a weight range such as '70-75' becomes 7075 and
distorts the gold averages.  This report finds such values by their distance
from the quartiles of all athletes of the same sex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.casts import lenient_float

READING = ("sex", "measure", "value")


def measure_outliers(bio: DataFrame, results: DataFrame, reach: float = 3.0) -> DataFrame:
    """Distinct athlete measures more than ``reach`` interquartile ranges outside the quartiles.

    Quartiles are taken from counts of distinct values, and outliers are found
    among those, so no task holds all rows of one sex.  ``result_rows`` is the
    athlete's number of silver result rows.
    """
    measures = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), lenient_float(F.col(m)).cast("double").alias("value")) for m in ("height", "weight")])
    )
    readings = (
        bio.select("athlete_id", "sex", measures.alias("r"))
        .select("athlete_id", "sex", "r.*")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("athlete_id", *READING)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    values = readings.groupBy(*READING).agg(F.sum("rows").alias("rows"))
    quartiles = values.groupBy("sex", "measure").agg(F.percentile("value", [0.25, 0.75], F.col("rows")).alias("q"))
    margin = reach * (F.col("q")[1] - F.col("q")[0])
    fences = quartiles.select(
        F.col("sex").alias("fence_sex"),
        F.col("measure").alias("fence_measure"),
        (F.col("q")[0] - margin).alias("lower"),
        (F.col("q")[1] + margin).alias("upper"),
    )
    far = values.join(
        fences, F.col("sex").eqNullSafe(F.col("fence_sex")) & (F.col("measure") == F.col("fence_measure"))
    ).where("value < lower OR value > upper").select(*[F.col(c).alias(f"far_{c}") for c in READING], "lower", "upper")
    found = readings.join(
        far,
        F.col("sex").eqNullSafe(F.col("far_sex"))
        & (F.col("measure") == F.col("far_measure"))
        & (F.col("value") == F.col("far_value")),
    ).select("athlete_id", *READING, "lower", "upper")
    entries = results.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("result_rows"))
    return found.join(entries, "athlete_id", "left").select(
        "athlete_id", *READING, "lower", "upper", F.coalesce("result_rows", F.lit(0)).cast("long").alias("result_rows")
    )
