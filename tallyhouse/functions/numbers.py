"""Parsing, clamping, scoring and formatting numbers."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, exp, greatest, isnotnull, least, lit, when

_DECIMAL_NUMBER = r"^ *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces, or return null.

    A bare cast would also accept 'NaN', 'Infinity' and '1d'.
    """
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(value) < math.inf), value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range, preserving nulls, which ``least`` and ``greatest`` would skip."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))


def logistic(value: Column) -> Column:
    """Apply the logistic (sigmoid) function, mapping any number to the range 0 to 1."""
    return 1 / (1 + exp(-value))


def softmax(scores: Mapping[str, Column]) -> dict[str, Column]:
    """Convert two or more named scores to probabilities that sum to 1."""
    max_score = greatest(*scores.values())
    exp_scores = {name: exp(score - max_score) for name, score in scores.items()}
    total = sum(exp_scores.values())
    return {name: exp_score / total for name, exp_score in exp_scores.items()}


def format_signed_change(change: Column) -> Column:
    """Format a change to one decimal place, with a plus sign if positive: '+0.4', '0.0', '-1.3'."""
    # Casting to six decimal places removes floating-point error, so 80.35 - 80.1 is exactly 0.25.
    rounded = F.round(change.try_cast("decimal(38,6)"), 1)
    return concat(when(change > 0, "+").otherwise(""), rounded.cast("string"))
