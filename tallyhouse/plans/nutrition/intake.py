"""Nutrient intake per meal row and per day.

Daily amounts are computed in two ways. The *exact* amount sums grams times nutrient density over
the rows. The *pooled* amount multiplies the day's total grams by the unweighted mean density, so
100 g at 400 kcal per 100 g and 300 g at 50 give 900 kcal instead of the actual 550. Only the
exact amount is true intake; the balance, category and scorecard reports default to pooled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import calendar_fields
from tallyhouse.operators.joins import Partitioner, lookup_join, lookup_join_all
from tallyhouse.operators.partitioning import estimate_sort_partitions
from tallyhouse.operators.timeseries import filter_trailing_days

VIEW_TABLES = ("fact_meal_logs", "dim_users", "dim_foods")


class Nutrient(NamedTuple):
    """Column names for a nutrient's consumed amount and its food catalog density per 100 g."""

    amount: str
    density: str

    @property
    def eaten(self) -> str:
        """SQL expression for the amount consumed in one meal row."""
        return f"grams * {self.density} / 100"

    def total(self, pooled: bool) -> str:
        """Return the SQL aggregate for the pooled or exact amount in a group of meal rows."""
        return (
            f"sum(grams) * avg({self.density}) / 100"
            if pooled
            else f"sum({self.eaten})"
        )

    def daily(self, pooled: bool) -> str:
        """Return the ``daily_intake`` column name for the pooled or exact amount."""
        return f"pooled_{self.amount}" if pooled else self.amount


CALORIES = Nutrient("calories", "calories_per_100g")
FIBER = Nutrient("fiber_g", "fiber_g_per_100g")
METRICS = {
    "calories": CALORIES,
    "protein": Nutrient("protein_g", "protein_g_per_100g"),
    "carbs": Nutrient("carbs_g", "carbs_g_per_100g"),
    "fat": Nutrient("fat_g", "fat_g_per_100g"),
}


def get_nutrient(metric: str) -> Nutrient:
    """Return the nutrient for a dashboard metric."""
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return METRICS[metric]


def with_densities(meals: DataFrame, foods: DataFrame) -> DataFrame:
    """Add the food category and nutrient densities to meal rows. Unknown foods get nulls."""
    density_cols = [nutrient.density for nutrient in METRICS.values()]
    food_lookup = foods.selectExpr("food_id", "category", *density_cols)
    return lookup_join(meals, food_lookup, ["food_id"], row_id=["meal_log_id"])


def build_meal_view(
    meals: DataFrame, *dimensions: DataFrame, arrange: Partitioner | None = None
) -> DataFrame:
    """Denormalize meal rows with all user, food and calendar columns, and add nutrient amounts.

    ``dimensions`` are the user and food dimension tables not yet joined to ``meals``.
    """
    num_partitions = estimate_sort_partitions(meals) if arrange else None
    joined_df = lookup_join_all(
        meals, dimensions, row_id=["meal_log_id"], arrange=arrange, tasks=num_partitions
    )
    amount_exprs = [
        f"{nutrient.eaten} AS {nutrient.amount}"
        for nutrient in (*METRICS.values(), FIBER)
    ]
    return joined_df.withColumns(calendar_fields("meal_date")).selectExpr(
        "*", *amount_exprs
    )


def _amount_aggregates(pooled: bool) -> list[Column]:
    return [
        expr(f"{nutrient.total(pooled)} AS {nutrient.daily(pooled)}")
        for nutrient in METRICS.values()
    ]


def exact_amount_aggregates() -> list[Column]:
    """Return aggregates for ``meal_rows`` and the exact amounts. Requires the density columns."""
    return [expr("count(*) AS meal_rows"), *_amount_aggregates(pooled=False)]


def daily_intake(meals: DataFrame, *user_columns: str) -> DataFrame:
    """Compute row counts and exact and pooled amounts per user and date, including null dates."""
    grouped_meals = meals.groupBy("user_id", "meal_date", *user_columns)
    return grouped_meals.agg(
        *exact_amount_aggregates(), *_amount_aggregates(pooled=True)
    )


def recent_intake(meals: DataFrame, window_days: int, *user_columns: str) -> DataFrame:
    """Return ``daily_intake`` for the trailing window ending on each user's latest meal date."""
    return filter_trailing_days(
        daily_intake(meals, *user_columns), "user_id", "meal_date", window_days
    )
