"""Summaries of nutrition, training and body facts, each pre-aggregated to avoid join fan-out."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import week_start


def _stack(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def weekly_summary(
    intake: DataFrame, sessions: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Aggregate daily intake, session totals and daily measurements by user and week."""
    events = _stack(
        intake.selectExpr("user_id", "meal_date AS day", "meal_rows", "calories"),
        sessions.selectExpr("user_id", "session_date AS day", "session_id", "volume"),
        measurements.selectExpr("user_id", "metric_date AS day", "avg_weight"),
    )
    return (
        events.filter("day IS NOT NULL")
        .groupBy("user_id", week_start("day").alias("week_start"))
        .agg(
            expr("count(meal_rows) AS logged_days"),
            expr("avg(calories) AS avg_calories"),
            expr("count(session_id) AS sessions"),
            expr("sum(volume) AS volume"),
            expr("avg(avg_weight) AS avg_weight_kg"),
        )
    )


def phase_outcomes(
    users: DataFrame, nutrition: DataFrame, progress: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Compute unweighted means of the three dashboards' per-user metrics for each goal phase."""
    session_counts = attendance.groupBy("user_id").agg(
        expr("sum(sessions) AS sessions")
    )
    return (
        users.join(nutrition, "user_id", "left")
        .join(progress, "user_id", "left")
        .join(session_counts, "user_id", "left")
        .groupBy("goal_phase")
        .agg(
            expr("count(*) AS users"),
            expr("avg(avg_calories) AS avg_calories"),
            expr("avg(protein_adherence) AS avg_protein_adherence"),
            expr("avg(delta_weight) AS avg_delta_weight"),
            expr("avg(sessions) AS avg_sessions"),
        )
    )
