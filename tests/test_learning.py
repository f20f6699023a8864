"""Tests for models against closed-form solutions, brute-force references and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tallyhouse.operators.matching import top_k_matches
from tallyhouse.operators.regression import fit_ridge_by_group
from tallyhouse.plans.learning import jobs, recommendations, scores
from tallyhouse.sources.tables import read_tables
from tests.awkward import generate_edge_case_tables
from tests.support import make_records, collect_sorted_tuples, write_source

PHASES = ["intense_cut", "cut", "maintain", "bulk", "intense_bulk"]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def _table(source: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{source}/{name}.parquet")


def _get_scored_users(spark, source: str) -> pd.DataFrame:
    """Join users to their phase predictions and assert each has one valid probability distribution."""
    users = _table(source, "dim_users")
    scored = users.merge(
        jobs.goal_phase_model(spark, source).toPandas(), validate="1:1"
    )
    probabilities = scored[[f"p_{phase}" for phase in PHASES]].to_numpy()
    assert len(scored) == len(users) and (probabilities > 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    predicted_phase_probabilities = [
        user[f"p_{user.predicted_phase}"] for _, user in scored.iterrows()
    ]
    np.testing.assert_allclose(predicted_phase_probabilities, probabilities.max(axis=1))
    return scored


def test_phase_model_beats_class_prior_baseline_on_train_and_test_sets(
    spark, data_folder
):
    users = _get_scored_users(spark, str(data_folder / "sf0.1"))
    is_labelled = users.goal_phase.isin(PHASES)
    assert (users.data_role == "unlabelled").equals(~is_labelled)
    assert (users.data_role == "test").equals(is_labelled & (users.user_id % 5 == 0))
    class_priors = users[users.data_role == "train"].goal_phase.value_counts(
        normalize=True
    )
    for _, group in users[is_labelled].groupby("data_role"):
        log_loss = -np.mean(
            [np.log(user[f"p_{user.goal_phase}"]) for _, user in group.iterrows()]
        )
        assert log_loss < 0.85 * -np.log(group.goal_phase.map(class_priors)).mean()


def test_held_out_labels_do_not_leak_into_phase_model(spark, tmp_path, awkward):
    relabelled_users = [
        {**user, "goal_phase": "bulk"} if user["user_id"] % 5 == 0 else user
        for user in generate_edge_case_tables()["dim_users"]
    ]
    rescored_users = _get_scored_users(
        spark, write_source(tmp_path, dim_users=relabelled_users)
    )
    np.testing.assert_allclose(
        rescored_users.p_bulk, _get_scored_users(spark, awkward).p_bulk
    )


@pytest.mark.parametrize("phase", [None, "cut"])
def test_phase_model_handles_zero_or_one_label(spark, tmp_path, phase):
    users = make_records(
        "user_id goal_phase height_cm", (1, phase, 0.0), (2, None, None)
    )
    _get_scored_users(spark, write_source(tmp_path, dim_users=users))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_score_regressions_match_numpy_least_squares(spark, request, tables):
    source = request.getfixturevalue(tables)
    feedback = _table(source, "fact_exercise_feedback")
    for name in ("fact_workout_sessions", "dim_users", "dim_exercises"):
        feedback = feedback.merge(_table(source, name))
    models = collect_sorted_tuples(jobs.feedback_score_model(spark, source))
    assert [model[0] for model in models] == ["difficulty_1_10", "mmc_1_10"]
    for target_column, num_examples, *fit in models:
        rows = (
            feedback[["base_rating", "training_age_yrs", target_column]]
            .dropna()
            .to_numpy()
        )
        design_matrix = np.column_stack([np.ones(len(rows)), rows[:, :2]])
        coefficients, (squared_error,), *_ = np.linalg.lstsq(design_matrix, rows[:, 2])
        assert num_examples == len(rows)
        assert fit == pytest.approx([*coefficients, np.sqrt(squared_error / len(rows))])


@pytest.mark.parametrize(
    "inputs",
    [
        [],
        [(1.0, 2.0), (3.0, 1.0)],
        [(7.7, float(years)) for years in range(24)],
        [(rating, 0.3 * rating) for rating in (0.1, 2.0, 7.0)],
    ],
)
def test_rank_deficient_regression_returns_null_coefficients(spark, inputs):
    schema = "base_rating double, training_age_yrs double, difficulty_1_10 double, mmc_1_10 double"
    train_df = spark.createDataFrame(
        [(*pair, sum(pair), None) for pair in inputs], schema
    )
    assert collect_sorted_tuples(scores.fit_score_regressions(train_df)) == [
        ("difficulty_1_10", len(inputs), None, None, None, None),
        ("mmc_1_10", 0, None, None, None, None),
    ]


def test_ridge_by_group_solves_normal_equations(spark):
    data = pd.DataFrame(np.random.default_rng(0).random((41, 5)), columns=list("abcyw"))
    data["key"] = data.index // 20
    coefficients_df = fit_ridge_by_group(
        spark.createDataFrame(data), "key", ["a", "b", "c"], "y", "w", 0.5
    )
    for (_, actual), (_, group) in zip(
        collect_sorted_tuples(coefficients_df), data.groupby("key"), strict=True
    ):
        features = group[["a", "b", "c"]].to_numpy()
        weighted = features.T * group.w.to_numpy()
        expected = np.linalg.solve(
            weighted @ features + 0.5 * np.eye(3), weighted @ group.y
        )
        assert actual == pytest.approx(expected)


def test_top_k_matches_agrees_with_brute_force(spark):
    rng = np.random.default_rng(1)

    def make_vectors(count):
        return {
            2**60 + n: rng.integers(-2, 3, 2).astype(float).tolist()
            for n in range(count)
        }

    users, items = make_vectors(23), make_vectors(17)
    excluded = [
        (user, item) for user in users for item in items if rng.random() < user % 5 / 4
    ]
    expected = []
    for user, vector in users.items():
        candidates = [item for item in items if (user, item) not in excluded]
        top_k = sorted((-np.dot(vector, items[item]), item) for item in candidates)[:3]
        expected += [
            (user, item, -neg_score, rank)
            for rank, (neg_score, item) in enumerate(top_k, 1)
        ]
    matches_df = top_k_matches(
        spark.createDataFrame(users.items(), "user bigint, vector array<double>"),
        spark.createDataFrame(items.items(), "item bigint, vector array<double>"),
        spark.createDataFrame([*excluded, (2**60, 5)], "user bigint, item bigint"),
        count=3,
        rows_per_block=5,
    )
    assert collect_sorted_tuples(matches_df) == sorted(expected)


def test_recommender_beats_exercise_mean_baseline_on_held_out_ratings(
    spark, data_folder
):
    table_names = ("fact_exercise_feedback", "fact_workout_sessions", "dim_exercises")
    feedback_df, sessions_df, exercises_df = read_tables(
        spark, str(data_folder / "sf0.1"), *table_names
    )
    ratings_df = recommendations.aggregate_pair_ratings(
        feedback_df, sessions_df, exercises_df
    )
    is_held_out = expr("pmod(xxhash64(user_id, exercise_id), 10) = 0")
    train_df = ratings_df.where(~is_held_out)
    model = recommendations.fit(
        train_df, sessions_df.select("user_id").distinct(), exercises_df, seed=1
    )

    holdout = ratings_df.where(is_held_out).toPandas().dropna(subset="mmc")
    holdout = holdout.merge(model.users.toPandas(), on="user_id")
    holdout = holdout.merge(model.exercises.toPandas(), on="exercise_id")
    affinity = (np.stack(holdout.factors_x) * np.stack(holdout.factors_y)).sum(axis=1)
    exercise_means = train_df.toPandas().groupby("exercise_id").mmc.mean()
    baseline = holdout.exercise_id.map(exercise_means).fillna(exercise_means.mean())

    def compute_rmse(predictions):
        return np.sqrt(np.mean((holdout.mmc - predictions) ** 2))

    assert compute_rmse(
        holdout.bias_x + holdout.bias_y + affinity
    ) < 0.85 * compute_rmse(baseline)


def test_recommends_unseen_exercises_ranked_by_score_per_user(spark, awkward):
    recs = jobs.exercise_recommendations(spark, awkward, count=3).toPandas()
    sessions = _table(awkward, "fact_workout_sessions")
    for fact_table in ("fact_workout_sets", "fact_exercise_feedback"):
        assert recs.merge(_table(awkward, fact_table).merge(sessions)).empty
    assert set(recs.user_id) == set(sessions.user_id)
    for _, user_recs in recs.sort_values("ranking").groupby("user_id"):
        assert list(user_recs.ranking) == [1, 2, 3]
        assert (
            user_recs.score.is_monotonic_decreasing and user_recs.exercise_id.is_unique
        )


def test_empty_source_returns_no_recommendations(spark, tmp_path):
    assert jobs.exercise_recommendations(spark, write_source(tmp_path)).count() == 0
