"""Estimate changes in body measurements from users' logged calorie intake."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.numbers import clamp
from tallyhouse.operators.timeseries import ClampedTotal, add_clamped_running_totals
from tallyhouse.plans.programme import ADHERENCE, is_cutting

KCAL_PER_KG = 7700

# The plausible range of each measurement.
WEIGHT_RANGE_KG = (40.0, 220.0)
BODYFAT_RANGE_PCT = (6.0, 45.0)
WAIST_RANGE_CM = (55.0, 160.0)
STARTING_WAIST_RANGE_CM = (60.0, 130.0)


def _energy_balance(intake: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``surplus_kg`` per logged day: calorie intake minus TDEE, converted to body weight."""
    return (
        intake.withColumnRenamed("calories", "intake_kcal")
        .filter("meal_date IS NOT NULL AND intake_kcal IS NOT NULL")
        .join(users.filter("tdee_kcal IS NOT NULL"), "user_id")
        .withColumn("surplus_kg", expr(f"(intake_kcal - tdee_kcal) / {KCAL_PER_KG}"))
    )


def estimate_weight(
    intake: DataFrame, users: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Estimate weight and body fat after each day of ``daily_intake``, clamping at every step.

    Training days add a small muscle gain that increases with experience and is halved when cutting.
    """
    # Join sessions before users, while both sides are still partitioned by user and date.
    training_days = sessions.selectExpr(
        "user_id", "session_date AS meal_date"
    ).distinct()
    daily_df = intake.join(
        training_days.withColumn("trained", lit(1)), ["user_id", "meal_date"], "left"
    )
    experience_factor = 1 + 0.05 * coalesce("training_age_yrs", lit(0.0))
    muscle_gain_kg = (
        0.01 * ADHERENCE * experience_factor * when(is_cutting(), 0.5).otherwise(1.0)
    )
    surplus = col("surplus_kg")
    output_cols = ["user_id", "meal_date", "intake_kcal"]
    daily_deltas = _energy_balance(daily_df, users).select(
        *output_cols,
        "start_weight_kg",
        "start_bodyfat_pct",
        (surplus + muscle_gain_kg * coalesce("trained", lit(0))).alias("weight_step"),
        clamp(0.25 * surplus, -0.3, 0.3).alias("bodyfat_step"),
    )
    specs = {
        "weight_kg": ClampedTotal("start_weight_kg", "weight_step", *WEIGHT_RANGE_KG),
        "bodyfat_pct": ClampedTotal(
            "start_bodyfat_pct", "bodyfat_step", *BODYFAT_RANGE_PCT
        ),
    }
    return add_clamped_running_totals(
        daily_deltas, "user_id", "meal_date", specs
    ).select(*output_cols, *specs)


def estimate_waist(intake: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate waist size after each day of ``daily_intake``, starting from 45% of user height.

    Each kilogram gained adds 0.6 cm and each kilogram lost removes 0.9 cm, capped at 0.7 cm per day.
    The range bounds apply only to the initial and output values, so a standard running sum suffices.
    """
    surplus = col("surplus_kg")
    daily_change = clamp(surplus * when(surplus > 0, 0.6).otherwise(0.9), -0.7, 0.7)
    cumulative_change = F.sum(daily_change).over(
        Window.partitionBy("user_id").orderBy("meal_date")
    )
    initial_waist = clamp(0.45 * col("height_cm"), *STARTING_WAIST_RANGE_CM)
    waist = clamp(initial_waist + col("waist_change_cm"), *WAIST_RANGE_CM)
    daily_df = _energy_balance(intake, users).withColumn(
        "waist_change_cm", cumulative_change
    )
    return daily_df.select(
        "user_id", "meal_date", "waist_change_cm", waist.alias("waist_cm")
    )


def reconcile_weight(
    intake: DataFrame, metrics: DataFrame, users: DataFrame
) -> DataFrame:
    """Compare known users' measured and intake-based weight change between consecutive weigh-ins.

    A period runs from the day after one weigh-in through the next. Weigh-ins and intake are unioned
    into one daily time series per user, which avoids a range join and keeps each user's data small.
    """
    daily_weights = (
        metrics.dropna(subset=["metric_date", "weight_kg"])
        .groupBy("user_id", col("metric_date").alias("day"))
        .agg(avg("weight_kg").alias("weight"))
    )
    daily_calories = intake.selectExpr(
        "user_id", "meal_date AS day", "calories"
    ).dropna()
    weigh_in = when(isnotnull("weight"), struct("day", "weight"))
    preceding_window = Window.partitionBy("user_id").orderBy(unix_date("day"))
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    periods = (
        daily_weights.unionByName(daily_calories, allowMissingColumns=True)
        .withColumn("opening", last(weigh_in, ignorenulls=True).over(preceding_window))
        .groupBy("user_id", "opening")
        .agg(
            F.max(weigh_in).alias("closing"),
            count("calories").alias("logged_days"),
            F.sum("calories").alias("calories"),
        )
        .dropna(subset=["opening", "closing"])
    )
    measured_change = "closing.weight - opening.weight"
    explained_change = f"(calories - logged_days * tdee_kcal) / {KCAL_PER_KG}"
    return periods.join(users, "user_id").selectExpr(
        "user_id",
        "opening.day AS from_date",
        "closing.day AS to_date",
        "logged_days",
        "datediff(closing.day, opening.day) - logged_days AS unlogged_days",
        f"{measured_change} AS measured_change_kg",
        f"{explained_change} AS explained_change_kg",
        f"{measured_change} - {explained_change} AS unexplained_kg",
    )
