"""Exercise eligibility and sampling for workout sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.sampling import sample_weighted
from tallyhouse.operators.segments import (
    build_eligible_pools,
    join_pool_items,
    with_eligibility,
    with_pool,
)
from tallyhouse.plans.catalogs.enrichment import exercise_weight, with_muscle
from tallyhouse.plans.programme import SESSION_MUSCLES

MIN_POOL_SIZE = 6


def _build_pools(exercises: DataFrame) -> DataFrame:
    muscle = col("muscle")
    rules = {
        session_type: muscle.isin(*muscles)
        for session_type, muscles in SESSION_MUSCLES.items()
    }
    return build_eligible_pools(with_muscle(exercises), rules, MIN_POOL_SIZE)


def _with_pool(sessions: DataFrame) -> DataFrame:
    return with_pool(sessions, "session_type", SESSION_MUSCLES)


def pools_by_session_type(sessions: DataFrame, exercises: DataFrame) -> DataFrame:
    """Return eligible exercises for each session type in use. Unknown types allow all exercises."""
    session_types = _with_pool(sessions.select("session_type").distinct())
    eligible_exercises = join_pool_items(session_types, _build_pools(exercises))
    return eligible_exercises.select("session_type", "exercise_id", "used_fallback")


def with_exercise_eligibility(
    exercise_logs: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Add ``is_eligible``, true if the row's ``session_type`` allows its ``exercise_id``."""
    return with_eligibility(
        _with_pool(exercise_logs), _build_pools(exercises), "exercise_id"
    )


def sample_exercises(
    sessions: DataFrame,
    key_cols: Sequence[str],
    exercises: DataFrame,
    num_draws: int,
    seed: int,
) -> DataFrame:
    """Sample eligible exercises for each row's ``session_type``, weighted toward higher ratings."""
    return sample_weighted(
        _with_pool(sessions),
        key_cols,
        _build_pools(exercises),
        "exercise_id",
        exercise_weight(),
        num_draws,
        seed,
    )
