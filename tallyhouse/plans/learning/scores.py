"""Linear regression of feedback scores on exercise rating and user training age."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup_join, materialize_if_large

MODELLED_SCORES = ("difficulty_1_10", "mmc_1_10")
# The least-squares solution is unique if both features have nonzero variance and are not
# collinear. The tolerances allow for floating-point error.
_IS_SOLVABLE = """rr > 1e-20 * mean_r * mean_r
    AND aa > 1e-20 * mean_a * mean_a
    AND rr * aa - ra * ra > 1e-10 * rr * aa"""


def build_training_examples(
    feedback: DataFrame, sessions: DataFrame, users: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Join exercise rating and user training age to feedback, dropping rows missing either."""
    training_ages = users.select("user_id", "training_age_yrs").dropna()
    session_users = sessions.select("session_id", "user_id")
    sessions_with_age = lookup_join(
        session_users, training_ages, ["user_id"], "inner", row_id=["session_id"]
    )
    base_ratings = exercises.select("exercise_id", "base_rating").dropna()
    skew_options = {"row_id": ["feedback_id"], "count_keys_in": feedback}
    feedback_with_rating = lookup_join(
        feedback, base_ratings, ["exercise_id"], "inner", **skew_options
    )
    session_lookup = materialize_if_large(sessions_with_age.drop("user_id"))
    return lookup_join(
        feedback_with_rating, session_lookup, ["session_id"], "inner", **skew_options
    )


def _moments(score: str) -> str:
    """Build SQL for the means and covariances of rating (r), training age (a) and a score (y)."""
    columns = {"r": "base_rating", "a": "training_age_yrs", "y": score}
    not_null_filter = f"FILTER (WHERE {score} IS NOT NULL)"
    means = [
        f"avg({column}) {not_null_filter} AS mean_{name}"
        for name, column in columns.items()
    ]
    covariances = [
        f"covar_pop({columns[first]}, {columns[second]}) {not_null_filter} AS {first}{second}"
        for first, second in ("rr", "ra", "aa", "ry", "ay", "yy")
    ]
    aggregates_sql = ", ".join([*means, *covariances])
    return (
        f"struct('{score}' AS score_name, count({score}) AS examples, {aggregates_sql})"
    )


def fit_score_regressions(training_df: DataFrame) -> DataFrame:
    """Fit closed-form OLS for each score in one pass. Estimates are null if not unique."""
    moments = expr(f"array({', '.join(map(_moments, MODELLED_SCORES))}) AS moments")
    return (
        training_df.agg(moments)
        .selectExpr("inline(moments)")
        .selectExpr("*", f"if({_IS_SOLVABLE}, rr * aa - ra * ra, NULL) AS determinant")
        .selectExpr(
            "*",
            "(ry * aa - ay * ra) / determinant AS rating_effect",
            "(ay * rr - ry * ra) / determinant AS training_age_effect",
        )
        .selectExpr(
            "score_name",
            "examples",
            "mean_y - rating_effect * mean_r - training_age_effect * mean_a AS intercept",
            "rating_effect",
            "training_age_effect",
            "sqrt(abs(yy - rating_effect * ry - training_age_effect * ay)) AS rmse",
        )
    )
