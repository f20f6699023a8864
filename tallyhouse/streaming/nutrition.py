"""Incremental updates to the nutrition dashboard's metrics from a stream of accepted meals.

A user's trailing window only moves forward, so an expired day never re-enters it. The
``recent_intake`` table therefore stores totals for each day in the window, plus one null-dated row
for all earlier days. Its size scales with the number of users, not the length of their history, and
the streaming query is stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.timeseries import in_trailing_window, with_latest_date
from tallyhouse.plans.nutrition.intake import CALORIES, METRICS, with_densities
from tallyhouse.plans.nutrition.reports import WINDOW_DAYS, headline
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.stored import Batch
from tallyhouse.streaming.runner import StreamRun
from tallyhouse.streaming.upserts import upsert

_DASHBOARD_TABLE = "live_nutrition_dashboard"
_USER_DAY_KEY = ("user_id", "meal_date")
# SQL expressions for a meal row's contribution to each daily total.
_SUM_EXPRESSIONS = {
    "meal_rows": "1L",
    "grams": "grams",
    "calories": CALORIES.eaten,
    "protein_g": METRICS["protein"].eaten,
    "densities": CALORIES.density,
    "known_densities": f"bigint({CALORIES.density} IS NOT NULL)",
}


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*_USER_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_EXPRESSIONS)
    )


def _compact_daily_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial daily totals, and roll up the days before each user's window into one row."""
    recent_date = when(in_trailing_window("meal_date", WINDOW_DAYS), col("meal_date"))
    return _aggregate_by_day(
        with_latest_date(partial_totals, *_USER_DAY_KEY).withColumn(
            "meal_date", recent_date
        )
    )


def _compute_dashboard_metrics(daily_totals: DataFrame, users: DataFrame) -> DataFrame:
    recent_totals = (
        with_latest_date(daily_totals.filter("meal_date IS NOT NULL"), *_USER_DAY_KEY)
        .selectExpr(
            "*",
            "grams * try_divide(densities, known_densities) / 100 AS pooled_calories",
        )
        .join(users.select("user_id", "start_weight_kg"), "user_id", "left")
    )
    accepted_counts = daily_totals.groupBy("user_id").agg(
        F.sum("meal_rows").alias("accepted_rows")
    )
    return accepted_counts.join(headline(recent_totals), "user_id")


def update_live_dashboard(run: StreamRun, accepted_meals: DataFrame) -> DataFrame:
    """Update ``live_nutrition_dashboard``, recomputing metrics only for users with new meals."""
    users = run.static("dim_users")
    foods = run.static("dim_foods")
    intake_table = run.table("recent_intake")
    dashboard_table = run.table(_DASHBOARD_TABLE)
    measure_exprs = [f"{expr} AS {name}" for name, expr in _SUM_EXPRESSIONS.items()]

    def upsert_batch(meals: DataFrame, batch: Batch | None) -> None:
        with cached(
            _aggregate_by_day(
                with_densities(meals, foods).selectExpr(*_USER_DAY_KEY, *measure_exprs)
            )
        ) as batch_totals:

            def read_affected_user_totals() -> DataFrame:
                return intake_table.read().join(batch_totals, "user_id", "left_semi")

            partial_totals = (
                batch_totals.unionByName(read_affected_user_totals())
                if intake_table.exists()
                else batch_totals
            )
            upsert(
                intake_table, _compact_daily_totals(partial_totals), ["user_id"], batch
            )
            upsert(
                dashboard_table,
                _compute_dashboard_metrics(read_affected_user_totals(), users),
                ["user_id"],
                batch,
            )

    run.drain(accepted_meals, _DASHBOARD_TABLE, upsert_batch)
    return dashboard_table.read()
