"""Tests for the as-of join against a brute-force reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import asof
from tallyhouse.session import session_settings
from tests.support import collect_sorted_tuples


def _find_nearest_facts(row, facts, same_time_is):
    _, *key, time = row
    if None in (*key, time):
        return None, None
    candidates = [
        (ts, value)
        for *fact_key, ts, value in facts
        if fact_key == key and ts is not None
    ]
    cutoff = time + (same_time_is == asof.PREVIOUS)
    before = [fact for fact in candidates if fact[0] < cutoff]
    after = [fact for fact in candidates if fact[0] >= cutoff]
    return max(before, default=None), min(after, default=None)


@pytest.mark.parametrize("same_time_is", [asof.PREVIOUS, asof.NEXT])
def test_join_as_of_splits_hot_key_and_matches_nearest_facts(
    spark, as_if_large, monkeypatch, same_time_is
):
    rng = random.Random(0)

    def sample_key_time():
        return tuple(map(rng.choice, ([None, 1, 1, 1, 2, 3], "ab", [None, *range(40)])))

    # Most rows share one key and timestamp, so some range partitions contain no facts.
    key_times = (
        [sample_key_time() for _ in range(500)] + [(1, "a", 20)] * 1500 + [(4, "a", 0)]
    )
    rows = [(row_id, *key_time) for row_id, key_time in enumerate(key_times)]
    facts = [(*sample_key_time(), rng.randrange(9)) for _ in range(120)]
    sorted_dfs, original_sort = [], asof.sorted_ranges
    monkeypatch.setattr(
        asof,
        "sorted_ranges",
        lambda *args: sorted_dfs.append(original_sort(*args)) or sorted_dfs[0],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        joined_df = asof.join_as_of(
            spark.createDataFrame(rows, "id int, who int, part string, time int"),
            spark.createDataFrame(facts, "who int, part string, time int, value int"),
            ["who", "part"],
            "time",
            "time",
            same_time_is=same_time_is,
            row_id=["id"],
        )
        assert collect_sorted_tuples(joined_df) == [
            (*row, *_find_nearest_facts(row, facts, same_time_is)) for row in rows
        ]
    assert (
        sorted_dfs[0].groupBy("_range").count().agg(F.max("count")).first()[0]
        < len(rows) / 6
    )
