"""Catalog enrichment for planning: canonical muscles, sampling weights and calorie imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallyhouse.functions.numbers import clamp
from tallyhouse.functions.text import label_by_stem, normalize_label
from tallyhouse.operators.ordering import exact_median

# Maps each canonical muscle to its word stems. Earlier entries take precedence.
MUSCLE_STEMS = {
    "chest": ("pec", "chest"),
    "back": ("lat", "back"),
    "shoulders": ("delt", "shoulder"),
    "triceps": ("tri",),
    "biceps": ("bi",),
    "quads": ("quad",),
    "hamstrings": ("ham",),
    "glutes": ("glute",),
    "calves": ("calf", "calves"),
    "abs": ("abs", "core"),
}
DEFAULT_EXERCISE_RATING = 5.0
DEFAULT_CALORIES_PER_100G = 200.0


def with_muscle(exercises: DataFrame) -> DataFrame:
    """Add the canonical ``muscle`` for each ``muscle_group``. Unknown labels are only normalized."""
    label = col("muscle")
    # Special case: 'hamstring' would otherwise match the higher-priority stem 'tri'.
    hamstrings = when(label.isin("hamstring", "hamstrings"), "hamstrings")
    canonical = coalesce(hamstrings, label_by_stem(label, MUSCLE_STEMS), label)
    normalized = exercises.withColumn("muscle", normalize_label("muscle_group"))
    return normalized.withColumn("muscle", canonical)


def exercise_weight() -> Column:
    """Return an exercise's sampling weight, which is positive even for the lowest rating."""
    rating = coalesce("base_rating", lit(DEFAULT_EXERCISE_RATING))
    return F.pow(clamp(rating + 0.5, 0.1, 10.0), 1.3)


def sampling_weights(exercises: DataFrame) -> DataFrame:
    """Return each exercise's sampling weight, both raw and normalized by the catalog total."""
    weights = exercises.select("exercise_id", exercise_weight().alias("raw_weight"))
    total = weights.agg(F.sum("raw_weight")).scalar()
    return weights.withColumn("weight", col("raw_weight") / total)


def imputed_calorie_density(foods: DataFrame) -> Column:
    """Return ``calories_per_100g`` if positive, otherwise the median density of ``foods``."""
    fallback = exact_median(foods, "calories_per_100g").selectExpr(
        f"if(median > 0, median, {DEFAULT_CALORIES_PER_100G})"
    )
    density = col("calories_per_100g")
    return when(density > 0, density).otherwise(fallback.scalar())


def impute_calories(foods: DataFrame) -> DataFrame:
    """Impute null or non-positive calorie densities and flag the imputed rows."""
    return foods.select(
        "food_id",
        imputed_calorie_density(foods).alias("calories_per_100g"),
        expr("coalesce(calories_per_100g <= 0, true) AS imputed"),
    )
