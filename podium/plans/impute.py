"""Fill missing or unusable athlete heights and weights.

A height is usable when an athlete can have it; so is a weight, whose text may
be a number, or a range or list of numbers (read as their mean).  Other values
are then filled, in order of preference, from

1. a per-sex linear regression on the other measure, fitted with
   ``regr_slope``/``regr_intercept`` over athletes with both measures, where it
   gives a value that an athlete can have;
2. the mean of the athlete's sex within their main sport (the sport of
   most of their results);
3. the mean of the athlete's sex.

Every model is a small aggregate (one row per sex, or per sex and sport),
so applying it is a join with a bounded table.  ``*_source`` columns say
where each value came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.casts import lenient_double
from podium.plans.physique import HEIGHT_CM, WEIGHT_KG, plausible
from podium.session import ensure_checkpoint_dir

# Parts that the athletes of one sex are spread over when models are joined.
SALTS = 32

NUMBER = r"[0-9]+(\.[0-9]+)?"


def usable_height(height: Column) -> Column:
    return plausible(height.cast("double"), HEIGHT_CM)


def usable_weight(weight: Column) -> tuple[Column, Column]:
    """(value, source) read from weight text."""
    text = F.trim(weight)
    plain = lenient_double(text)
    parts = F.split(text, r"\s*[-,]\s*")
    low = F.element_at(parts, 1).try_cast("double")
    high = F.element_at(parts, 2).try_cast("double")
    is_range = text.rlike(f"^{NUMBER}-{NUMBER}\\z")
    is_list = text.rlike(f"^{NUMBER}(\\s*,\\s*{NUMBER})+\\z")
    list_values = F.transform(F.split(text, r"\s*,\s*"), lambda v: v.try_cast("double"))
    list_mean = F.aggregate(list_values, F.lit(0.0), lambda acc, v: acc + v) / F.size(list_values)
    value = plausible(F.when(is_range, (low + high) / 2).when(is_list, list_mean).otherwise(plain), WEIGHT_KG)
    source = F.when(is_range, "range_mean").when(is_list, "list_mean").otherwise("observed")
    return value, F.when(value.isNotNull(), source)


def main_sport(results: DataFrame) -> DataFrame:
    """Each athlete's sport with the most result rows (ties to the smaller name)."""
    counts = results.where(F.col("athlete_id").isNotNull() & F.col("sport").isNotNull()).groupBy(
        "athlete_id", "sport"
    ).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("athlete_id").agg(F.max(F.struct("n", F.col("sport").alias("s"))).alias("b"))
    return best.select("athlete_id", F.col("b.s").alias("main_sport"))


def _with_model(rows: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """Add a model's values to the rows of its keys, NULL keys equal.

    A sex may hold most athletes, so the few model rows are copied to every
    salt and the athletes stay spread over the salts.
    """
    renamed = model.select(
        *[F.col(k).alias(f"of_{k}") for k in keys],
        *[c for c in model.columns if c not in keys],
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("of_salt"),
    )
    same = F.col("salt") == F.col("of_salt")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return rows.join(renamed, same, "left").drop("of_salt", *[f"of_{k}" for k in keys])


def impute_missing_measures(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Every bio row with usable or filled height and weight and where each came from."""
    weight_value, weight_source = usable_weight(F.col("weight"))
    rows = bio.select(
        "athlete_id",
        "sex",
        usable_height(F.col("height")).alias("h"),
        F.when(usable_height(F.col("height")).isNotNull(), "observed").alias("h_src"),
        weight_value.alias("w"),
        weight_source.alias("w_src"),
    ).join(main_sport(results), "athlete_id", "left")
    # The fitted models and the final join all read these rows; checkpointing
    # them once keeps the result table from being aggregated four times.
    ensure_checkpoint_dir(bio.sparkSession)
    rows = rows.checkpoint()

    known = rows.where(F.col("h").isNotNull() & F.col("w").isNotNull())
    lines = known.groupBy("sex").agg(
        F.regr_slope("w", "h").alias("wh_slope"),
        F.regr_intercept("w", "h").alias("wh_icpt"),
        F.regr_slope("h", "w").alias("hw_slope"),
        F.regr_intercept("h", "w").alias("hw_icpt"),
    )
    sex_means = rows.groupBy("sex").agg(F.avg("h").alias("sex_h"), F.avg("w").alias("sex_w"))
    sport_means = rows.groupBy("sex", "main_sport").agg(F.avg("h").alias("sport_h"), F.avg("w").alias("sport_w"))

    joined = rows.withColumn("salt", F.pmod(F.xxhash64("athlete_id"), F.lit(SALTS)))
    for model, keys in ((lines, ["sex"]), (sex_means, ["sex"]), (sport_means, ["sex", "main_sport"])):
        joined = _with_model(joined, model, keys)
    h_from_w = plausible(F.col("hw_icpt") + F.col("hw_slope") * F.col("w"), HEIGHT_CM)
    w_from_h = plausible(F.col("wh_icpt") + F.col("wh_slope") * F.col("h"), WEIGHT_KG)
    height = F.coalesce("h", h_from_w, "sport_h", "sex_h")
    weight = F.coalesce("w", w_from_h, "sport_w", "sex_w")
    height_source = (
        F.when(F.col("h").isNotNull(), F.col("h_src"))
        .when(h_from_w.isNotNull(), "regression")
        .when(F.col("sport_h").isNotNull(), "sport_mean")
        .when(F.col("sex_h").isNotNull(), "sex_mean")
    )
    weight_source = (
        F.when(F.col("w").isNotNull(), F.col("w_src"))
        .when(w_from_h.isNotNull(), "regression")
        .when(F.col("sport_w").isNotNull(), "sport_mean")
        .when(F.col("sex_w").isNotNull(), "sex_mean")
    )
    return joined.select(
        "athlete_id",
        "sex",
        "main_sport",
        height.alias("height"),
        height_source.alias("height_source"),
        weight.alias("weight"),
        weight_source.alias("weight_source"),
    )
