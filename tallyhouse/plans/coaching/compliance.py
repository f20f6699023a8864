"""Programme compliance metrics per user. Facts are aggregated before rules are evaluated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, expr, lit

from tallyhouse.functions.aggregates import weighted_mean
from tallyhouse.functions.constants import look_up
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.planning.exercises import with_exercise_eligibility
from tallyhouse.plans.planning.meals import with_food_eligibility
from tallyhouse.plans.planning.profiles import features
from tallyhouse.plans.programme import SPLIT_CYCLES, weekly_training_days


def _attendance_compliance(users: DataFrame, sessions: DataFrame) -> DataFrame:
    cycle = look_up("preferred_split", SPLIT_CYCLES, "array<string>")
    in_cycle = array_contains(cycle, coalesce("session_type", lit("")))
    span_days = "datediff(max(session_date), min(session_date)) + 1"
    training_days = "count(DISTINCT session_date)"
    return (
        sessions.groupBy("user_id", "session_date", "session_type")
        .agg(expr("count(*) AS sessions"))
        .join(users, "user_id")
        .withColumns({"in_cycle": in_cycle, "weekly_days": weekly_training_days()})
        .groupBy("user_id")
        .agg(
            expr(f"{training_days} AS training_days"),
            expr(
                f"7 * {training_days} / (({span_days}) * max(weekly_days)) AS frequency_adherence"
            ),
            weighted_mean("int(in_cycle)", "sessions").alias("split_share"),
        )
    )


def _workout_compliance(
    users: DataFrame, sessions: DataFrame, sets: DataFrame, exercises: DataFrame
) -> DataFrame:
    rep_ranges = users.withColumns(features()).select("user_id", "rep_low", "rep_high")
    session_targets = lookup_join(
        sessions, rep_ranges, ["user_id"], "inner", row_id=["session_id"]
    )
    set_counts = (
        sets.groupBy("session_id", "exercise_id", "reps")
        .agg(expr("count(*) AS sets"))
        .join(session_targets, "session_id")
        .withColumn("in_range", expr("reps BETWEEN rep_low AND rep_high"))
        .groupBy("user_id", "session_type", "exercise_id", "in_range")
        .agg(expr("sum(sets) AS sets"))
    )
    return (
        with_exercise_eligibility(set_counts, exercises)
        .groupBy("user_id")
        .agg(
            weighted_mean("int(is_eligible)", "sets").alias("exercise_share"),
            weighted_mean("int(in_range)", "sets").alias("rep_share"),
        )
    )


def _diet_compliance(users: DataFrame, meals: DataFrame, foods: DataFrame) -> DataFrame:
    meal_counts = meals.groupBy("user_id", "food_id").agg(expr("count(*) AS meal_rows"))
    eligibility_df = with_food_eligibility(
        meal_counts.join(users.select("user_id", "diet_preference"), "user_id"), foods
    )
    diet_share = weighted_mean("int(is_eligible)", "meal_rows").alias("diet_share")
    return eligibility_df.groupBy("user_id").agg(diet_share)


def compute_compliance(
    users: DataFrame,
    sessions: DataFrame,
    sets: DataFrame,
    exercises: DataFrame,
    meals: DataFrame,
    foods: DataFrame,
) -> DataFrame:
    """Compute per-user compliance ratios for training frequency, split, exercises, reps and diet.

    Facts with a null date are excluded. A ratio is null if there is no data or no applicable rule.
    """
    sessions = sessions.filter("session_date IS NOT NULL")
    return (
        users.select("user_id")
        .join(_attendance_compliance(users, sessions), "user_id", "left")
        .join(_workout_compliance(users, sessions, sets, exercises), "user_id", "left")
        .join(
            _diet_compliance(users, meals.filter("meal_date IS NOT NULL"), foods),
            "user_id",
            "left",
        )
        .fillna({"training_days": 0})
    )
