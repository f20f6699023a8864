"""Tests for multi-probe LSH, and for nearest-neighbour search against brute force."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.llm import jobs, neighbours
from tallyhouse.llm.stable_hashing import MultiProbeLSH, tune_lsh
from tests.llm.support import table
from tests.support import read_source_rows, collect_sorted_tuples

HASHING = MultiProbeLSH(radius=1.0, recall=0.9, tables=3, functions=8, depth=300)


def _make_embeddings_df(spark, rows):
    return table(spark, "vec_id bigint, embedding array<double>", rows)


def _find_exact_neighbours(
    vectors: dict, query_stride: int, k: int
) -> dict[int, list[tuple[float, int]]]:
    def rank_by_distance(query_id):
        candidate_ids = vectors.keys() - {query_id}
        return sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )

    return {
        query_id: rank_by_distance(query_id)[:k]
        for query_id in vectors
        if query_id % query_stride == 0
    }


def _compute_recall(result_df, vectors: dict, query_stride: int, k: int = 10) -> float:
    """Validate the ranks and scores of all results, then return recall@k."""
    actual = defaultdict(list)
    for query_id, rank, neighbour_id, score in collect_sorted_tuples(result_df):
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
        actual[query_id].append((score, neighbour_id))
        assert rank == len(actual[query_id]) and neighbour_id != query_id
    expected = _find_exact_neighbours(vectors, query_stride, k)
    assert actual.keys() == expected.keys()
    assert all(
        matches == sorted(set(matches)) and len(matches) == k
        for matches in actual.values()
    )
    hits = sum(
        len({v for _, v in actual[query_id]} & {v for _, v in expected[query_id]})
        for query_id in expected
    )
    return hits / (k * len(expected))


def _generate_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(num_rows // 20, 32)).repeat(20, 0) + rng.random(
        (num_rows, 32)
    )


def test_shallow_lookup_probes_most_likely_buckets_first():
    points = np.random.default_rng(0).normal(size=(20, 16))
    lsh = replace(HASHING, functions=5, depth=3**5)
    all_buckets, success_probs = lsh.ranked_buckets(points)
    assert all(len(set(row)) == 3 * 3**5 for row in all_buckets)
    assert (np.diff(success_probs) >= 0).all() and (success_probs[:, -1] > 0.999).all()
    assert (all_buckets[:, :1] == lsh.buckets(points)).any(axis=1).all()
    shallow_buckets, _ = replace(lsh, depth=12).ranked_buckets(points)
    assert np.isin(shallow_buckets[:, :10], all_buckets[:, :12]).all()


def test_estimated_recall_matches_observed_recall():
    rng, hits = np.random.default_rng(1), []
    for seed in range(20):
        points = rng.normal(0, 5, (100, 16))
        directions = rng.normal(size=(100, 16))
        lsh = replace(HASHING, seed=seed)
        neighbour_buckets = lsh.buckets(
            points + directions / np.linalg.norm(directions, axis=1, keepdims=True)
        )
        probed_buckets, offsets = lsh.probes(points)
        hits += [
            np.isin(*pair).any()
            for pair in zip(neighbour_buckets, np.split(probed_buckets, offsets[1:-1]))
        ]
    assert np.mean(hits) == pytest.approx(0.9, abs=0.025)


def test_tuning_selects_smaller_buckets_for_larger_datasets():
    points = _generate_clustered_vectors(4000)
    base_lsh = replace(HASHING, radius=2.8, depth=1)
    small_lsh, large_lsh = (
        tune_lsh(base_lsh, points[:8], points, n, 1024) for n in (100, 10**9)
    )
    assert small_lsh.functions < large_lsh.functions
    probed_buckets, _ = large_lsh.probes(points[-1:])
    assert (
        10
        < np.isin(large_lsh.buckets(points), probed_buckets).any(axis=1).sum()
        < len(points) / 20
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_job_meets_recall_target(spark, data_folder, scale):
    source = str(data_folder / scale)
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_source_rows(source, "embeddings")
    }
    assert _compute_recall(jobs.nearest_neighbours(spark, source), vectors, 100) >= 0.9


def test_hot_buckets_are_split_and_outlier_queries_use_full_scan(
    spark, as_if_large, monkeypatch
):
    points = _generate_clustered_vectors(3000)
    points[:1000] = points[0] + 1e-3 * points[1000:2000]
    points[2990] *= 50
    vectors = dict(enumerate(points.tolist()))
    tiled_dfs = []
    assign_tiles = neighbours._deal_into_tiles
    monkeypatch.setattr(
        neighbours,
        "_deal_into_tiles",
        lambda *args: tiled_dfs.append(assign_tiles(*args)) or tiled_dfs[-1],
    )
    input_df = _make_embeddings_df(spark, vectors.items())
    result_df = neighbours.search(
        input_df, expr("vec_id % 10 = 0"), block_rows=100
    ).cache()
    assert _compute_recall(result_df, vectors, 10) >= 0.97
    outlier_neighbours = [
        vec_id for _, vec_id in _find_exact_neighbours(vectors, 2990, 10)[2990]
    ]
    assert [
        row[2] for row in collect_sorted_tuples(result_df.filter("query_id = 2990"))
    ] == outlier_neighbours
    for tiled_df in tiled_dfs:
        sizes_df = tiled_df.groupBy(
            "cell", "member_block", "query_block", "is_query"
        ).count()
        assert sizes_df.agg(F.max("count")).first()[0] < 250


def test_ties_are_broken_by_smallest_id_with_many_duplicates(spark):
    vectors = {vec_id: [1.0, float(vec_id % 2)] for vec_id in range(600)}
    result_df = neighbours.search(
        _make_embeddings_df(spark, vectors.items()), expr("vec_id % 7 = 0"), 3
    )
    assert _compute_recall(result_df, vectors, 7, 3) == 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(0, [3.0, 4.0]), (0, [3.0, 4.0]), (None, [3.0, 5.0]), (1, [3.0, 3.0])]
    rows += [(100, [1.0] * 5000), (101, [2.0] * 5000), (200, [1.0])]
    rows += [(300, vector) for vector in invalid_vectors]
    result_df = neighbours.search(
        _make_embeddings_df(spark, rows), expr("vec_id % 100 = 0")
    )
    assert result_df.dtypes[1] == ("rank", "int")
    assert collect_sorted_tuples(result_df) == [
        *[(0, 1, 0, 0.0)] * 2,
        *[(0, 2, None, 1.0)] * 2,
        *[(0, 3, 1, 1.0)] * 2,
        (100, 1, 101, math.sqrt(5000)),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0]), (2, [2.0])], [(0, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        neighbours.search(_make_embeddings_df(spark, rows), expr("vec_id = 0")).count()
        == 0
    )
