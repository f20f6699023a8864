"""Goal phase classifier, trained on the phases that users chose."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, isnull, when

from tallyhouse.functions.constants import typed_literal, look_up
from tallyhouse.plans.planning.profiles import BMI
from tallyhouse.plans.programme import PHASES
from tallyhouse.sources.scratch import checkpoint

# The assumed (mean, standard deviation) used to standardize each input.
_INPUTS = {"start_bodyfat_pct": (20, 6), BMI: (26, 4), "training_age_yrs": (3, 2.5)}
_BINS_PER_STDDEV = 8
_MAX_STDDEVS = 4
# The weight of one synthetic average user per phase, so unseen phases get a nonzero probability.
_PRIOR_PSEUDOCOUNT = 0.5
# L2 regularization strength as an equivalent number of users, so its effect shrinks as data grows.
_PENALTY_USERS = 1.0
_TEST_SPLIT_MODULUS = 5


def _label() -> Column:
    return look_up(
        "goal_phase", {phase: index for index, phase in enumerate(PHASES)}, "double"
    )


def _features() -> Column:
    """Build the feature array: a clipped, binned z-score and a null indicator for each input."""
    features = []
    for input_expr, (mean, stddev) in _INPUTS.items():
        z_score = f"coalesce(({input_expr} - {mean}) / {stddev}, 0)"
        clipped = f"least(greatest({z_score}, -{_MAX_STDDEVS}), {_MAX_STDDEVS})"
        binned = f"floor({clipped} * {_BINS_PER_STDDEV} + 0.5) / {_BINS_PER_STDDEV}"
        features += [binned, f"double({input_expr} IS NULL)"]
    return expr(f"array({', '.join(features)})")


def with_data_role(users: DataFrame) -> DataFrame:
    """Add ``data_role``: 'unlabelled' if the phase is unknown, else 'test' or 'train' by ID."""
    labelled_role = expr(f"if(user_id % {_TEST_SPLIT_MODULUS} = 0, 'test', 'train')")
    role = when(isnull(_label()), "unlabelled").otherwise(labelled_role)
    return users.withColumn("data_role", role)


def fit(labelled_users: DataFrame) -> LogisticRegressionModel:
    """Fit a multinomial logistic regression.

    Users are pre-aggregated into counts per phase and binned feature vector in a single pass. The
    optimizer iterates over these weighted rows, whose number is bounded by the binning.
    """
    bin_counts = labelled_users.groupBy(
        _label().alias("label"), _features().alias("cell")
    ).count()
    prior = labelled_users.sparkSession.range(len(PHASES), numPartitions=1).selectExpr(
        "double(id)", f"array_repeat(0D, {2 * len(_INPUTS)})", f"{_PRIOR_PSEUDOCOUNT}D"
    )
    training_df = checkpoint(
        bin_counts.union(prior).withColumn("features", array_to_vector("cell"))
    )
    reg_param = _PENALTY_USERS / training_df.selectExpr("sum(count)").first()[0]
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        tol=1e-4,
    )
    return estimator.fit(training_df)


def score(users: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each user's predicted phase and the probability of every phase."""
    predictions = model.transform(
        users.withColumn("features", array_to_vector(_features()))
    )
    probabilities = vector_to_array("probability")
    predicted_phase = get(
        typed_literal(list(PHASES), "array<string>"), expr("int(prediction)")
    )
    return predictions.select(
        "user_id",
        "data_role",
        predicted_phase.alias("predicted_phase"),
        *(
            probabilities[index].alias(f"p_{phase}")
            for index, phase in enumerate(PHASES)
        ),
    )
