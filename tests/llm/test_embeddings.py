"""Tests for near-duplicate vector detection against brute-force cosine similarity."""

import math

import numpy as np

from tallyhouse.llm import jobs
from tallyhouse.llm.embeddings import near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.support import index_by_id, table
from tests.support import read_source_rows, collect_sorted_tuples


def _make_embeddings_df(spark, rows):
    return table(spark, "vec_id bigint, embedding array<double>, label int", rows)


def _l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    originals, noise = np.random.default_rng(0).normal(size=(2, 4000, 64))
    originals = _l2_normalize(originals)
    orthogonal = _l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = np.where(np.arange(4000) < 3000, 0.930001, 0.929999)[:, None]
    vectors = np.vstack(
        [originals, 7 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    link_counts = index_by_id(
        near_duplicate_vectors(_make_embeddings_df(spark, rows)), "n_links"
    )
    assert np.mean([link_counts[vec_id] for vec_id in range(3000)]) >= 0.99
    assert not np.any([link_counts[vec_id] for vec_id in range(3000, 4000)])


def test_all_pairs_in_skewed_cells_are_compared_across_blocks(spark, as_if_large):
    rng = np.random.default_rng(1)
    dense_cluster = 1 + 0.35 * rng.normal(size=(150, 16))
    vectors = np.vstack(
        [
            dense_cluster,
            np.repeat(dense_cluster[:2], 40, axis=0),
            rng.normal(size=(70, 16)),
        ]
    )
    rows = [
        (300 - n, vector, int(n % 5 == 0)) for n, vector in enumerate(vectors.tolist())
    ]
    result_df = near_duplicate_vectors(
        _make_embeddings_df(spark, rows), cells=25, block_rows=16
    )
    assert index_by_id(
        result_df, "n_links", "component_id"
    ) == brute_force.cluster_by_cosine(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0, 0.0], 1)]
    rows += [
        (15, [1.0, 1.0], 2),
        (16, [1e-200, 1e-200], 1),
        *[(17, [1e200, 1e200], 1)] * 2,
    ]
    assert collect_sorted_tuples(
        near_duplicate_vectors(_make_embeddings_df(spark, [*rows, (None, [1.0], 1)]))
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        (16, 2, 16, True),
        *[(17, 2, 16, False)] * 2,
    ]


def test_cosine_threshold_is_inclusive(spark):
    input_df = _make_embeddings_df(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0] * 4, 0)]
    )
    assert collect_sorted_tuples(near_duplicate_vectors(input_df, 0.5)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(_make_embeddings_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample):
    rows = [tuple(row.values()) for row in read_source_rows(sample, "embeddings")]
    result_df = jobs.embedding_duplicates(spark, sample)
    assert index_by_id(
        result_df, "n_links", "component_id"
    ) == brute_force.cluster_by_cosine(rows)
