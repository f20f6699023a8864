"""Entry points for the model training and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.randomness import DEFAULT_SEED
from tallyhouse.plans.learning import phases, recommendations, scores
from tallyhouse.sources.tables import read_table, read_tables

_FEEDBACK = "fact_exercise_feedback"
_SESSIONS = "fact_workout_sessions"


def goal_phase_model(spark: SparkSession, source: str) -> DataFrame:
    """Train a goal phase classifier on body composition and experience, and score every user.

    Labelled users whose ID is a multiple of five are held out of training and marked 'test'.
    """
    users = phases.with_data_role(read_table(spark, source, "dim_users"))
    return phases.score(users, phases.fit(users.filter("data_role = 'train'")))


def feedback_score_model(spark: SparkSession, source: str) -> DataFrame:
    """Regress difficulty and mind-muscle scores on exercise rating and training age."""
    tables = read_tables(
        spark, source, _FEEDBACK, _SESSIONS, "dim_users", "dim_exercises"
    )
    return scores.fit_score_regressions(scores.build_training_examples(*tables))


def exercise_recommendations(
    spark: SparkSession, source: str, *, count: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Recommend the top-scoring untried exercises to each user with a workout session."""
    feedback, sessions, sets, exercises = read_tables(
        spark, source, _FEEDBACK, _SESSIONS, "fact_workout_sets", "dim_exercises"
    )
    ratings = recommendations.aggregate_pair_ratings(feedback, sessions, exercises)
    model = recommendations.fit(
        ratings, sessions.select("user_id").distinct(), exercises, seed
    )
    tried_pairs = recommendations.get_tried_pairs(sets, feedback, sessions, exercises)
    return recommendations.recommend(model, tried_pairs, count)
