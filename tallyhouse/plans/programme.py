"""Static coaching programme rules shared by reporting and planning."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyhouse.functions.constants import look_up


class Phase(NamedTuple):
    """Targets for a goal phase: calories as a percentage of TDEE, and weekly training days."""

    calorie_percent: int
    training_days_per_week: int


PHASES = {
    "intense_cut": Phase(75, 4),
    "cut": Phase(85, 4),
    "maintain": Phase(100, 5),
    "bulk": Phase(110, 5),
    "intense_bulk": Phase(120, 6),
}
CUTTING_PHASES = ("intense_cut", "cut")

# The session types that each training split cycles through.
SPLIT_CYCLES = {
    "PPL": ("Push", "Pull", "Legs"),
    "UL": ("Upper", "Lower"),
    "BRO": ("Chest", "Back", "Shoulders", "Arms", "Legs"),
}

# The muscle groups targeted by each session type.
SESSION_MUSCLES = {
    "Push": ("chest", "shoulders", "triceps"),
    "Pull": ("back", "biceps"),
    "Legs": ("quads", "hamstrings", "glutes", "calves"),
    "Upper": ("chest", "back", "shoulders", "biceps", "triceps"),
    "Lower": ("quads", "hamstrings", "glutes", "calves"),
    "Chest": ("chest",),
    "Back": ("back",),
    "Shoulders": ("shoulders",),
    "Arms": ("biceps", "triceps"),
}

# The fraction of the plan that a typical user follows.
ADHERENCE = 0.82
PROTEIN_G_PER_KG = 2.2


def _phase_attribute(attribute: str) -> Column:
    values = {name: getattr(phase, attribute) for name, phase in PHASES.items()}
    return look_up("goal_phase", values, "bigint")


def calorie_target() -> Column:
    """Return the daily calorie target, or null unless ``goal_phase`` exactly matches a phase."""
    return col("tdee_kcal") * _phase_attribute("calorie_percent") / 100


def protein_target() -> Column:
    """Return the daily protein target in grams."""
    return col("start_weight_kg") * PROTEIN_G_PER_KG


def weekly_training_days() -> Column:
    """Return the target number of training days per week, or null for an unknown phase."""
    return _phase_attribute("training_days_per_week")


def training_probability() -> Column:
    """Return the probability that a user trains on a given day, or null for an unknown phase."""
    return weekly_training_days() / 7 * ADHERENCE


def is_cutting() -> Column:
    """Return whether a user is in a fat-loss phase, or null if ``goal_phase`` is null."""
    return col("goal_phase").isin(*CUTTING_PHASES)
