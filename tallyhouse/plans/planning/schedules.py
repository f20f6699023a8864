"""Training schedules: daily session rotation and training day sampling."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size

from tallyhouse.functions.constants import look_up
from tallyhouse.functions.randomness import uniform
from tallyhouse.operators.partitioning import repartition_for_explode
from tallyhouse.plans.programme import (
    SESSION_MUSCLES,
    SPLIT_CYCLES,
    training_probability,
)

PLAN_START = date(2025, 1, 1)
PLAN_DAYS = 180


def expand_user_days(users: DataFrame, start_date: date, num_days: int) -> DataFrame:
    """Explode each user into one row per ``plan_date``, with a zero-based ``day_index``."""
    if num_days < 1:
        raise ValueError(f"A plan cannot be {num_days} days long")
    repartitioned_users = repartition_for_explode(users, "user_id")
    user_days = repartitioned_users.selectExpr(
        "*", f"explode(sequence(0, {num_days - 1:d})) AS day_index"
    )
    return user_days.selectExpr("*", f"DATE '{start_date}' + day_index AS plan_date")


def with_rotation(plan_days: DataFrame) -> DataFrame:
    """Add each day's ``session_type`` and ``muscles``, dropping users without a known split.

    The cycle advances every calendar day, including rest days.
    """
    cycle = look_up("preferred_split", SPLIT_CYCLES, "array<string>")
    muscles_by_type = {
        session_type: ",".join(muscles)
        for session_type, muscles in SESSION_MUSCLES.items()
    }
    return (
        plan_days.filter(col("preferred_split").isin(*SPLIT_CYCLES))
        .withColumn("session_type", get(cycle, col("day_index") % size(cycle)))
        .withColumn("muscles", look_up("session_type", muscles_by_type, "string"))
    )


def with_training_days(plan_days: DataFrame, seed: int) -> DataFrame:
    """Add ``kept``, true with probability ``keep_probability``. Drop users without a phase."""
    random_value = uniform(seed, "training day", ["user_id", "plan_date"])
    return (
        plan_days.withColumn("keep_probability", training_probability())
        .filter("keep_probability IS NOT NULL")
        .withColumn("kept", random_value < col("keep_probability"))
    )
