"""Entry points for the planning jobs.

Random sampling depends only on ``seed`` and the row's key, never on row order or cluster size.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.randomness import DEFAULT_SEED
from tallyhouse.plans.planning import exercises, meals, profiles, schedules
from tallyhouse.plans.planning.schedules import PLAN_DAYS, PLAN_START
from tallyhouse.sources.tables import read_table, read_tables


def _read_users(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "dim_users")


def phase_propensity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's goal phase probabilities from body composition and experience."""
    scored_users = profiles.with_phase_propensity(_read_users(spark, source))
    return scored_users.select("user_id", "cut_score", *profiles.PHASE_PROBABILITIES)


def plan_assignment(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign each user a goal phase, a diet and a training split."""
    return profiles.assign_plans(_read_users(spark, source), seed)


def profile_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive each user's label, energy requirement, strength factor, set counts and rep range."""
    features = profiles.features()
    return _read_users(spark, source).withColumns(features).select("user_id", *features)


def rotation_plan(
    spark: SparkSession, source: str, *, start: date = PLAN_START, days: int = PLAN_DAYS
) -> DataFrame:
    """Return each user's daily session type and target muscles, based on their training split."""
    plan = schedules.with_rotation(
        schedules.expand_user_days(_read_users(spark, source), start, days)
    )
    return plan.select("user_id", "plan_date", "session_type", "muscles")


def training_day_sample(
    spark: SparkSession,
    source: str,
    *,
    start: date = PLAN_START,
    days: int = PLAN_DAYS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each user's training days with a probability determined by their goal phase."""
    plan_days = schedules.expand_user_days(_read_users(spark, source), start, days)
    sampled_df = schedules.with_training_days(plan_days, seed)
    return sampled_df.select("user_id", "plan_date", "keep_probability", "kept")


def session_exercise_pools(spark: SparkSession, source: str) -> DataFrame:
    """List eligible exercises per session type, falling back to all exercises if too few match."""
    tables = read_tables(spark, source, "fact_workout_sessions", "dim_exercises")
    return exercises.pools_by_session_type(*tables)


def session_exercise_sample(
    spark: SparkSession, source: str, *, draws: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exercises from each recorded session's pool, weighted toward higher ratings."""
    sessions, exercise_catalog = read_tables(
        spark, source, "fact_workout_sessions", "dim_exercises"
    )
    sampled_df = exercises.sample_exercises(
        sessions, ["session_id"], exercise_catalog, draws, seed
    )
    return sampled_df.select("session_id", "draw_no", "exercise_id", "pool_size")


def diet_food_pools(spark: SparkSession, source: str) -> DataFrame:
    """List eligible foods for each diet in use, falling back to all foods if too few match."""
    return meals.pools_by_diet(*read_tables(spark, source, "dim_users", "dim_foods"))


def daily_food_sample(
    spark: SparkSession, source: str, *, draws: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a menu matching each user's diet for every day on which they logged meals."""
    meal_logs, users, foods = read_tables(
        spark, source, "fact_meal_logs", "dim_users", "dim_foods"
    )
    sampled_df = meals.sample_menus(
        meals.get_logged_days(meal_logs, users), foods, draws, seed
    )
    return sampled_df.select("user_id", "meal_date", "draw_no", "food_id", "pool_size")


def meal_budget_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Scale the portions of each day's logged foods to the user's calorie budget."""
    tables = read_tables(spark, source, "fact_meal_logs", "dim_users", "dim_foods")
    return meals.allocate_budgets(*tables)
