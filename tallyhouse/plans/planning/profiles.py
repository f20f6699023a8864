"""Derive goal phase, diet, training split, energy requirement and workload from user profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, format_string, isnotnull, when

from tallyhouse.functions.numbers import clamp, logistic, softmax
from tallyhouse.functions.randomness import sample_categorical, uniform
from tallyhouse.plans.programme import PHASES, is_cutting

BMI = "try_divide(start_weight_kg, power(height_cm / 100, 2))"
PHASE_PROBABILITIES = [f"p_{phase}" for phase in PHASES]

# Softmax logits for each phase, based on the user's need to lose weight (cut_score) and their
# experience. Both inputs range from 0 to 1.
PHASE_SCORES = {
    "intense_cut": "2.8 * cut_score + 0.2 * (1 - experience)",
    "cut": "2.0 * cut_score",
    "maintain": "1.2 - 3.2 * abs(cut_score - 0.5)",
    "bulk": "1.7 * (1 - cut_score) * (0.5 + 0.5 * experience)",
    "intense_bulk": "2.4 * (1 - cut_score) * experience",
}
# Sampling probabilities for diets, and for training splits keyed by minimum training age.
DIET_PROBABILITIES = {"vegetarian": 0.25, "carnivore": 0.20, "none": 0.55}
SPLIT_PROBABILITIES_BY_MIN_YEARS = {
    float("-inf"): {"UL": 1.0},
    1: {"UL": 0.35, "PPL": 0.65},
    3: {"PPL": 0.55, "BRO": 0.45},
}


def with_phase_propensity(users: DataFrame) -> DataFrame:
    """Add ``cut_score`` and phase probabilities, all null if any input is missing or invalid."""
    cut_logit = expr(f"0.45 * (start_bodyfat_pct - 18) + 0.25 * ({BMI} - 27)")
    training_age = col("training_age_yrs")
    inputs = {
        "cut_score": when(isnotnull(training_age), logistic(cut_logit)),
        "experience": clamp(training_age / 8, 0.0, 1.0),
    }
    scores = {f"p_{phase}": expr(score) for phase, score in PHASE_SCORES.items()}
    probabilities = softmax({name: col(name) for name in scores})
    return users.withColumns(inputs).withColumns(scores).withColumns(probabilities)


def assign_plans(users: DataFrame, seed: int) -> DataFrame:
    """Independently sample a phase, a diet and a training split for each user."""

    def draw_uniform(stream_name: str) -> Column:
        return uniform(seed, stream_name, ["user_id"])

    phase_probabilities = {phase: col(f"p_{phase}") for phase in PHASES}
    split_exprs = [
        when(
            col("training_age_yrs") >= min_years,
            sample_categorical(draw_uniform("split"), probabilities),
        )
        for min_years, probabilities in reversed(
            SPLIT_PROBABILITIES_BY_MIN_YEARS.items()
        )
    ]
    return with_phase_propensity(users).select(
        "user_id",
        sample_categorical(draw_uniform("phase"), phase_probabilities).alias(
            "assigned_phase"
        ),
        sample_categorical(draw_uniform("diet"), DIET_PROBABILITIES).alias(
            "assigned_diet"
        ),
        coalesce(*split_exprs).alias("assigned_split"),
    )


def features() -> dict[str, Column]:
    """Return columns for user label, energy requirement, strength factor, sets and rep range."""

    def choose_by_phase(cutting_value: int, default_value: int) -> Column:
        return when(is_cutting(), cutting_value).otherwise(default_value)

    energy_kcal = expr("28 * start_weight_kg + if(sex = 'M', 200, 0)")
    base_sets = choose_by_phase(3, 4)
    return {
        "user_label": format_string("user_%03d", "user_id"),
        "energy_need_kcal": clamp(energy_kcal, 1600.0, 4300.0).cast("int"),
        "strength_factor": expr("start_weight_kg / 80 * (1 + 0.1 * training_age_yrs)"),
        "base_sets": base_sets,
        "big_day_sets": base_sets + expr("if(preferred_split = 'BRO', 1, 0)"),
        "rep_low": choose_by_phase(8, 6),
        "rep_high": choose_by_phase(14, 12),
    }
