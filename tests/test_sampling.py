"""Tests that samples follow the exact distribution of sampling without replacement."""

from collections import Counter
from itertools import permutations, product

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.sampling import sample_weighted, sample_uniform
from tests.support import assert_count_is_likely, collect_sorted_tuples

NUM_GROUPS = 6_000
WEIGHTS = {"four": {1: 0.5, 2: 1.0, 3: 2.5, 4: 6.0}, "two": {3: 1.0, 9: 3.0}}


def _draw_samples(spark, weighted: bool, seed: int = 1, partitions: int = 3):
    groups_df = spark.range(3 * NUM_GROUPS, numPartitions=partitions).selectExpr(
        "id", "array('four', 'two', 'empty')[int(id % 3)] AS pool"
    )
    items = [
        (pool, *entry) for pool, weights in WEIGHTS.items() for entry in weights.items()
    ]
    pools_df = spark.createDataFrame(items, "pool string, item bigint, weight double")
    pools_df = pools_df.repartition(partitions)
    if weighted:
        return sample_weighted(
            groups_df, ["id"], pools_df, "item", col("weight"), 3, seed
        )
    return sample_uniform(groups_df, ["id"], pools_df, "item", 3, seed)


def _compute_sequence_probability(sequence, weights, with_replacement: bool) -> float:
    probability = 1.0
    remaining_weight = sum(weights.values())
    for item in sequence:
        probability *= weights[item] / remaining_weight
        remaining_weight -= 0 if with_replacement else weights[item]
    return probability


@pytest.mark.parametrize("weighted", [False, True])
def test_sequence_frequencies_match_expected_probabilities(spark, weighted):
    sequences = {}
    for pool, pool_size, group_id, _, item in collect_sorted_tuples(
        _draw_samples(spark, weighted), "pool", "pool_size", "id", "draw_no", "item"
    ):
        assert pool_size == len(WEIGHTS[pool])
        sequences.setdefault(pool, {}).setdefault(group_id, []).append(item)
    assert sequences.keys() == WEIGHTS.keys()
    for pool, weights in WEIGHTS.items():
        weights = weights if weighted else dict.fromkeys(weights, 1.0)
        with_replacement = len(weights) < 3
        possible_sequences = list(
            product(weights, repeat=3) if with_replacement else permutations(weights, 3)
        )
        counts = Counter(map(tuple, sequences[pool].values()))
        assert sum(counts[sequence] for sequence in possible_sequences) == NUM_GROUPS
        for sequence in possible_sequences:
            probability = _compute_sequence_probability(
                sequence, weights, with_replacement
            )
            assert_count_is_likely(counts[sequence], [probability] * NUM_GROUPS)


@pytest.mark.parametrize("weighted", [False, True])
def test_samples_depend_on_seed_but_not_on_query_plan(spark, request, weighted):
    columns = ("id", "draw_no", "item")
    baseline = collect_sorted_tuples(_draw_samples(spark, weighted), *columns)
    assert (
        collect_sorted_tuples(_draw_samples(spark, weighted, seed=2), *columns)
        != baseline
    )
    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_tuples(_draw_samples(spark, weighted, partitions=7), *columns)
        == baseline
    )
