"""Daily menu sampling and portion sizing based on a calorie budget."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from tallyhouse.functions.numbers import clamp
from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.joins import find_hot_keys, lookup_join, materialize_if_large
from tallyhouse.operators.partitioning import repartition_for_explode
from tallyhouse.operators.sampling import sample_uniform
from tallyhouse.operators.segments import (
    build_eligible_pools,
    join_pool_items,
    with_eligibility,
    with_pool,
)
from tallyhouse.plans.catalogs.enrichment import imputed_calorie_density
from tallyhouse.plans.programme import calorie_target

# Food categories: a denylist for vegetarians and an allowlist for carnivores.
VEGETARIAN_EXCLUDED_CATEGORIES = ("meat", "fish", "seafood")
CARNIVORE_ALLOWED_CATEGORIES = ("meat", "eggs", "dairy", "fish", "seafood")
MIN_POOL_SIZE = 10
PORTION_RANGE_G = (20.0, 800.0)

_USER_DAY_KEY = ["user_id", "meal_date"]


def _diet_rules() -> dict[str, Column]:
    category = col("category")
    return {
        "vegetarian": isnull(category)
        | ~category.isin(*VEGETARIAN_EXCLUDED_CATEGORIES),
        "carnivore": category.isin(*CARNIVORE_ALLOWED_CATEGORIES),
    }


def _build_pools(foods: DataFrame) -> DataFrame:
    return build_eligible_pools(foods, _diet_rules(), MIN_POOL_SIZE)


def _with_diet_pool(users: DataFrame) -> DataFrame:
    return with_pool(
        users.withColumn("diet", normalize_label("diet_preference")),
        "diet",
        _diet_rules(),
    )


def pools_by_diet(users: DataFrame, foods: DataFrame) -> DataFrame:
    """Return eligible foods for each diet in use. Unknown diets allow all foods."""
    diets = _with_diet_pool(users).select("diet", "pool").distinct()
    return join_pool_items(diets, _build_pools(foods)).select(
        "diet", "food_id", "used_fallback"
    )


def with_food_eligibility(meals: DataFrame, foods: DataFrame) -> DataFrame:
    """Add ``is_eligible``, true if the row's ``diet_preference`` allows its ``food_id``."""
    return with_eligibility(_with_diet_pool(meals), _build_pools(foods), "food_id")


def sample_menus(
    user_days: DataFrame, foods: DataFrame, num_draws: int, seed: int
) -> DataFrame:
    """Sample foods allowed by ``diet_preference`` for each ``user_id`` and ``meal_date``."""
    return sample_uniform(
        _with_diet_pool(user_days),
        _USER_DAY_KEY,
        _build_pools(foods),
        "food_id",
        num_draws,
        seed,
    )


def get_logged_days(meals: DataFrame, users: DataFrame) -> DataFrame:
    """Return each known user's distinct meal dates, with their ``diet_preference``."""
    user_days = meals.filter("meal_date IS NOT NULL").select(_USER_DAY_KEY).distinct()
    diets = users.select("user_id", "diet_preference")
    return repartition_for_explode(user_days, "user_id").join(diets, "user_id")


def allocate_budgets(meals: DataFrame, users: DataFrame, foods: DataFrame) -> DataFrame:
    """Size portions by allocating each day's calorie budget in proportion to logged grams.

    Portions are clamped to ``PORTION_RANGE_G``; the calorie difference is not redistributed.
    """
    valid_meals = meals.filter("meal_date IS NOT NULL AND grams > 0")
    budgets = users.select(
        "user_id", calorie_target().cast("long").alias("budget_kcal")
    ).dropna()
    daily_totals = valid_meals.groupBy(_USER_DAY_KEY).agg(
        expr("sum(grams) AS day_grams"), expr("count(*) AS rows")
    )
    daily_budgets = materialize_if_large(daily_totals.join(budgets, "user_id"))
    densities = foods.select("food_id", "calories_per_100g")
    enriched_meals = lookup_join(
        valid_meals, densities, ["food_id"], row_id=["meal_log_id"]
    )
    planned_grams = clamp(
        expr("allocated_kcal * 100 / density"), *PORTION_RANGE_G
    ).alias("planned_grams")
    return (
        lookup_join(
            enriched_meals,
            daily_budgets,
            _USER_DAY_KEY,
            "inner",
            row_id=["meal_log_id"],
            hot=find_hot_keys(daily_budgets, _USER_DAY_KEY),
        )
        .withColumn("allocated_kcal", expr("grams / day_grams * budget_kcal"))
        .withColumn("density", imputed_calorie_density(foods))
        .select(
            "meal_log_id",
            *_USER_DAY_KEY,
            "budget_kcal",
            "allocated_kcal",
            "density",
            planned_grams
        )
    )
