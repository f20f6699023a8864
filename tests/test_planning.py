"""Tests for randomized planning jobs: output structure, sampling distributions and determinism."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans.planning import jobs, profiles
from tallyhouse.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_count_is_likely, collect_sorted_tuples, write_source


@pytest.fixture(scope="module", params=["sample", "awkward"])
def source(request, sample, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def _table(source: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{source}/{name}.parquet")


def _with_normalized_diet(df: pd.DataFrame, source: str) -> pd.DataFrame:
    df = df.merge(_table(source, "dim_users"))
    return df.assign(diet=df.diet_preference.str.strip().str.lower())


def _assert_drawn_from_pools(
    draws, pools, group_keys: list[str], pool_key: str, item_key: str
):
    """Assert that draws are non-empty, come from their pools and are unique within each group."""
    assert len(draws.merge(pools, on=[pool_key, item_key])) == len(draws) > 0
    assert not draws.duplicated([*group_keys, item_key]).any()


def test_plan_assignment_frequencies_match_probabilities(spark, data_folder):
    source = str(data_folder / "sf0.1")
    users = _table(source, "dim_users").merge(
        jobs.phase_propensity(spark, source).toPandas()
    )
    users = users.merge(jobs.plan_assignment(spark, source).toPandas(), validate="1:1")
    assert users.assigned_phase.isna().equals(users.cut_score.isna())
    assert users.assigned_split.isna().equals(users.training_age_yrs.isna())
    for _, group in users.dropna(subset="cut_score").groupby(users.cut_score > 0.5):
        for phase in ("intense_cut", "cut", "maintain", "bulk", "intense_bulk"):
            assert_count_is_likely(
                (group.assigned_phase == phase).sum(), group[f"p_{phase}"]
            )
    for diet, probability in {
        "vegetarian": 0.25,
        "carnivore": 0.2,
        "none": 0.55,
    }.items():
        assert_count_is_likely(
            (users.assigned_diet == diet).sum(), [probability] * len(users)
        )
    segments = {
        "training_age_yrs < 1": {"UL": 1.0},
        "1 <= training_age_yrs < 3": {"UL": 0.35, "PPL": 0.65},
        "training_age_yrs >= 3": {"PPL": 0.55, "BRO": 0.45},
    }
    for segment, probabilities in segments.items():
        splits = users.query(segment).assigned_split
        assert set(splits) == set(probabilities)
        for split, probability in probabilities.items():
            assert_count_is_likely((splits == split).sum(), [probability] * len(splits))


def test_plan_assignment_is_independent_of_other_users(spark, sample):
    users_df = read_table(spark, sample, "dim_users")
    subset_plans_df = profiles.assign_plans(
        users_df.where("age > 30").repartition(5), 42
    )
    assert (
        set()
        < set(collect_sorted_tuples(subset_plans_df))
        < set(collect_sorted_tuples(profiles.assign_plans(users_df, 42)))
    )


def test_training_day_sample(spark, source):
    days_per_week = {
        "intense_cut": 4,
        "cut": 4,
        "maintain": 5,
        "bulk": 5,
        "intense_bulk": 6,
    }
    users = _table(source, "dim_users")
    user_days = jobs.training_day_sample(spark, source).toPandas().merge(users)
    assert len(user_days) == 180 * users.goal_phase.isin(days_per_week).sum()
    np.testing.assert_allclose(
        user_days.keep_probability, user_days.goal_phase.map(days_per_week) / 7 * 0.82
    )
    for column in ("goal_phase", "user_id", "plan_date"):
        for _, group in user_days.groupby(column):
            assert_count_is_likely(group.kept.sum(), group.keep_probability)


def test_session_exercise_sample(spark, source):
    sessions = _table(source, "fact_workout_sessions")
    pools = jobs.session_exercise_pools(spark, source).toPandas()
    draws = jobs.session_exercise_sample(spark, source).toPandas().merge(sessions)
    assert draws.draw_no.value_counts().to_dict() == dict.fromkeys(
        range(1, 6), len(sessions)
    )
    _assert_drawn_from_pools(
        draws, pools, ["session_id"], "session_type", "exercise_id"
    )

    pools = pools.merge(_table(source, "dim_exercises")).fillna({"base_rating": 5})
    for session_type, pool in pools.groupby("session_type"):
        first_draws = draws[(draws.session_type == session_type) & (draws.draw_no == 1)]
        assert set(first_draws.pool_size) == {len(pool)}
        weights = np.power(np.clip(pool.base_rating + 0.5, 0.1, 10), 1.3)
        for rating_threshold in (5, 7, 8.5):
            is_above_threshold = pool.base_rating > rating_threshold
            count = first_draws.exercise_id.isin(
                pool.exercise_id[is_above_threshold]
            ).sum()
            assert_count_is_likely(
                count,
                [weights[is_above_threshold].sum() / weights.sum()] * len(first_draws),
            )


def test_daily_food_sample(spark, source):
    group_keys = ["user_id", "meal_date"]
    user_days = _with_normalized_diet(
        _table(source, "fact_meal_logs")[group_keys].dropna().drop_duplicates(), source
    )
    pools = jobs.diet_food_pools(spark, source).toPandas()
    draws = _with_normalized_diet(
        jobs.daily_food_sample(spark, source).toPandas(), source
    )
    assert draws.draw_no.value_counts().to_dict() == dict.fromkeys(
        range(1, 9), len(user_days)
    )
    _assert_drawn_from_pools(draws, pools, group_keys, "diet", "food_id")
    for diet, pool in pools.groupby("diet"):
        diet_draws = draws[draws.diet == diet]
        assert set(diet_draws.pool_size) <= {len(pool)}
        ids_below_median = pool.food_id[pool.food_id < pool.food_id.median()]
        probabilities = [len(ids_below_median) / len(pool)] * len(diet_draws)
        assert_count_is_likely(
            diet_draws.food_id.isin(ids_below_median).sum(), probabilities
        )


@pytest.mark.parametrize("job", [jobs.session_exercise_sample, jobs.daily_food_sample])
def test_empty_catalog_returns_no_samples(spark, tmp_path, job):
    tables = {**generate_edge_case_tables(), "dim_foods": [], "dim_exercises": []}
    assert job(spark, write_source(tmp_path, **tables)).count() == 0
