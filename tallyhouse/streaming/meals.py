"""Streaming validation, ingestion and aggregation of meal logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import year_month
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.nutrition.intake import (
    CALORIES,
    exact_amount_aggregates,
    with_densities,
)
from tallyhouse.plans.star.model import BY_MONTH
from tallyhouse.streaming.deduplication import deduplicate_stream
from tallyhouse.streaming.nutrition import update_live_dashboard
from tallyhouse.streaming.runner import StreamRun

# Accepted and quarantined rows use one sink, so they share state and each batch commits atomically.
_CHECKED_MEALS_TABLE_SPEC = "checked_meals", ("outcome", "year_month")
_STATUS_SQL = """CASE
    WHEN meal_date IS NULL THEN 'no_date'
    WHEN is_known_user IS NULL THEN 'unknown_user'
    WHEN is_known_food IS NULL THEN 'unknown_food'
    WHEN grams IS NULL OR grams <= 0 THEN 'bad_grams'
    ELSE 'accepted' END"""


def validate_meals(meals: DataFrame, users: DataFrame, foods: DataFrame) -> DataFrame:
    """Add ``status`` (the first failed check, or 'accepted') and calories for accepted rows."""
    known_users = users.selectExpr("user_id", "true AS is_known_user")
    known_foods = foods.selectExpr("food_id", CALORIES.density, "true AS is_known_food")
    meals_with_users = lookup_join(
        meals, known_users, ["user_id"], row_id=["meal_log_id"]
    )
    return (
        lookup_join(
            meals_with_users,
            known_foods,
            ["food_id"],
            row_id=["meal_log_id"],
            count_keys_in=meals,
        )
        .withColumn("status", expr(_STATUS_SQL))
        .withColumn(
            "calories", expr(f"if(status = 'accepted', {CALORIES.eaten}, NULL)")
        )
        .select(*meals.columns, "status", "calories")
    )


def _build_validated_meals_stream(run: StreamRun) -> DataFrame:
    unique_meals = deduplicate_stream(run.stream("fact_meal_logs"), "meal_log_id")
    validated_meals = validate_meals(
        unique_meals, run.static("dim_users"), run.static("dim_foods")
    )
    outcome = expr("if(status = 'accepted', status, 'quarantined')")
    return validated_meals.withColumns(
        {"outcome": outcome, "year_month": year_month("meal_date")}
    )


def ingest(run: StreamRun) -> DataFrame:
    """Append deduplicated meal logs to ``checked_meals``, partitioned by outcome and month."""
    return run.append(_build_validated_meals_stream(run), *_CHECKED_MEALS_TABLE_SPEC)


def ingest_to_dashboard(run: StreamRun) -> DataFrame:
    """Like ``ingest``, with a second stream that feeds accepted rows to ``update_live_dashboard``."""
    with run.appending(
        _build_validated_meals_stream(run), *_CHECKED_MEALS_TABLE_SPEC
    ) as sink:
        return update_live_dashboard(run, sink.follow().filter("outcome = 'accepted'"))


def update_daily_totals(run: StreamRun) -> DataFrame:
    """Upsert exact nutrient totals per user and date into ``daily_nutrients``."""
    meals = run.stream("fact_meal_logs").filter("meal_date IS NOT NULL")
    user_day_key = ["user_id", "meal_date"]
    totals = (
        with_densities(meals, run.static("dim_foods"))
        .groupBy(user_day_key)
        .agg(*exact_amount_aggregates())
    )
    totals = totals.withColumn("year_month", year_month("meal_date"))
    return run.upsert(totals, "daily_nutrients", user_day_key, BY_MONTH).drop(
        "year_month"
    )
