"""Exercise recommendations using collaborative filtering on user feedback.

Mind-muscle connection (MMC) varies by user. It is predicted from the catalog rating plus a matrix
factorization model, since users who agree on some exercises tend to agree on others. Discomfort is
predicted per exercise, with shrinkage toward the global mean when feedback is sparse.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.matching import top_k_matches
from tallyhouse.operators.regression import factorize
from tallyhouse.sources.scratch import stage

RANK = 4
ALS_ITERATIONS = 6
_FACTOR_PENALTY = 1.0
_SLOPE_PENALTY = 0.1
# With ratings from this many users, an exercise's mean and the global mean have equal weight.
_DISCOMFORT_PRIOR_USERS = 20


class PreferenceModel(NamedTuple):
    """User and exercise ``bias`` and ``factors``, plus ``expected_discomfort`` per exercise.

    The predicted MMC of a user-exercise pair is both biases plus the dot product of the factors.
    """

    users: DataFrame
    exercises: DataFrame


def _with_user_and_base_rating(
    facts: DataFrame, sessions: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Add ``user_id`` and ``base_rating``, dropping facts with an unknown session or exercise."""
    id_cols = [name for name in facts.columns if name.endswith("_id")]
    skew_options = {"row_id": id_cols, "count_keys_in": facts}
    base_ratings = exercises.select("exercise_id", "base_rating")
    matched_facts = lookup_join(
        facts, base_ratings, ["exercise_id"], "inner", **skew_options
    )
    session_users = sessions.select("session_id", "user_id")
    return lookup_join(
        matched_facts, session_users, ["session_id"], "inner", **skew_options
    )


def aggregate_pair_ratings(
    feedback: DataFrame, sessions: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Compute the mean ``mmc`` and ``discomfort`` for each user-exercise pair.

    A pair's ``weight`` grows with its rating count but stays below 1, so no user dominates.
    """
    return (
        _with_user_and_base_rating(feedback, sessions, exercises)
        .groupBy("user_id", "exercise_id", "base_rating")
        .agg(
            expr("avg(mmc_1_10) AS mmc"),
            expr("avg(discomfort_1_10) AS discomfort"),
            expr("count(mmc_1_10) / (count(mmc_1_10) + 1) AS weight"),
        )
    )


def get_tried_pairs(
    sets: DataFrame, feedback: DataFrame, sessions: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Return the user-exercise pairs with a logged set or feedback. May contain duplicates."""
    key_cols = ["session_id", "exercise_id"]
    return _with_user_and_base_rating(
        sets.select(key_cols).union(feedback.select(key_cols)).distinct(),
        sessions,
        exercises,
    )


def _baseline_mmc(ratings: DataFrame) -> Column:
    """Return a linear baseline that predicts MMC from ``base_rating`` alone."""
    mean_mmc, mean_rating, slope = ratings.selectExpr(
        "coalesce(avg(mmc), 0)",
        "coalesce(avg(base_rating), 0)",
        f"coalesce(covar_pop(mmc, base_rating) / (var_pop(base_rating) + {_SLOPE_PENALTY}), 0)",
    ).first()
    return mean_mmc + slope * coalesce(col("base_rating") - mean_rating, lit(0.0))


def _with_discomfort(exercises: DataFrame, ratings: DataFrame) -> DataFrame:
    global_mean = ratings.selectExpr("coalesce(avg(discomfort), 0)").first()[0]
    smoothed_offset = F.sum(col("discomfort") - global_mean) / (
        count("discomfort") + _DISCOMFORT_PRIOR_USERS
    )
    estimates = ratings.groupBy("exercise_id").agg(
        (global_mean + smoothed_offset).alias("expected_discomfort")
    )
    return exercises.join(estimates, "exercise_id", "left").fillna(
        {"expected_discomfort": global_mean}
    )


def _with_factors(df: DataFrame, factors: DataFrame, join_key: str) -> DataFrame:
    return df.join(factors, join_key, "left").withColumns(
        {
            "bias": expr("coalesce(bias, 0)"),
            "factors": expr(f"coalesce(factors, array_repeat(0D, {RANK}))"),
        }
    )


def fit(
    ratings: DataFrame, users: DataFrame, exercises: DataFrame, seed: int
) -> PreferenceModel:
    """Fit on ``aggregate_pair_ratings`` output. Cold-start users and exercises use the baseline."""
    ratings = stage(ratings)
    baseline_mmc = _baseline_mmc(ratings)
    residuals = ratings.withColumn("rating", col("mmc") - baseline_mmc).filter(
        "rating IS NOT NULL"
    )
    factor_model = factorize(
        residuals, "user_id", "exercise_id", RANK, _FACTOR_PENALTY, ALS_ITERATIONS, seed
    )
    exercise_factors = _with_factors(
        _with_discomfort(exercises, ratings), factor_model.items, "exercise_id"
    )
    return PreferenceModel(
        stage(_with_factors(users, factor_model.users, "user_id")),
        stage(exercise_factors.withColumn("bias", col("bias") + baseline_mmc)),
    )


def recommend(model: PreferenceModel, tried_pairs: DataFrame, top_k: int) -> DataFrame:
    """Return each user's top untried exercises by ``score`` (expected MMC minus discomfort)."""
    matches = top_k_matches(
        model.users.selectExpr(
            "user_id AS user", "factors || array(bias, 1) AS vector"
        ),
        model.exercises.selectExpr(
            "exercise_id AS item",
            "factors || array(1, bias - expected_discomfort) AS vector",
        ),
        tried_pairs.selectExpr("user_id AS user", "exercise_id AS item"),
        top_k,
    ).withColumnsRenamed({"user": "user_id", "item": "exercise_id"})
    return lookup_join(
        matches, model.exercises.drop("bias", "factors"), ["exercise_id"]
    ).selectExpr(
        "user_id",
        "ranking",
        "exercise_id",
        "exercise_name",
        "muscle_group",
        "score + expected_discomfort AS expected_mmc",
        "expected_discomfort",
        "score",
    )
