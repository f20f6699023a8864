"""Deterministic random sampling.

Every value is a hash of the seed, a salt naming its purpose, and the row's key. It is therefore
independent of row order, partitioning and task retries, and adding rows does not affect other rows.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

DEFAULT_SEED = 42


def random_int64(seed: int, salt: str, key: Sequence[Column | str]) -> Column:
    """Return a pseudorandom 64-bit integer per key. Different salts give independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *key)


def uniform(seed: int, salt: str, key: Sequence[Column | str]) -> Column:
    """Return a uniform sample from the open interval (0, 1) per key."""
    return (shiftrightunsigned(random_int64(seed, salt, key), 12) + 0.5) / float(2**52)


def sample_categorical(
    draw: Column, probabilities: Mapping[str, Column | float]
) -> Column:
    """Sample a label using a uniform ``draw``. Null probabilities return null."""
    labels = list(probabilities)
    *bounds, total = accumulate(probabilities.values())
    cases = [when(draw < bound, label) for label, bound in zip(labels, bounds)]
    # Fall back to the last label, even if rounding leaves the total slightly below 1.
    return coalesce(*cases, when(isnotnull(lit(total)), labels[-1]))
