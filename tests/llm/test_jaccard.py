"""Tests for the Jaccard similarity join against brute force, and for its pruning statistics."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jaccard, jobs
from tallyhouse.llm.minhash import SimilarityConfig
from tallyhouse.llm.words import WHITE_SPACE, split_words
from tests.llm import brute_force
from tests.llm.support import index_by_id, make_documents_df, generate_text
from tests.support import collect_sorted_tuples


def _make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.mark.parametrize(
    ("shift", "similarity", "survivors"), [(10, 0.8, 1000), (30, 0.5, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shift, similarity, survivors
):
    texts = [
        _make_numbered_words(1000 * pair + offset, 94)
        for pair in range(1000)
        for offset in (0, shift)
    ]
    config = SimilarityConfig()
    signatures = config.signatures(
        *config.shingle_hashes(split_words(pa.array(texts), WHITE_SPACE))
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / config.values, rel=0.2
    )
    left, _ = config.prune(signatures, np.arange(0, 2000, 2), np.arange(1, 2000, 2))
    assert len(left) == survivors


def test_posterior_matches_beta_tail_probability():
    rates = np.linspace(0, 1, 100_001)
    density = rates**15 * (1 - rates) ** 9
    tail_probability = density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()
    assert SimilarityConfig().posterior(24)[15] == pytest.approx(
        tail_probability, rel=1e-3
    )


def test_finds_all_links_in_dense_clusters_chains_and_duplicates(spark, as_if_large):
    rng = random.Random(0)
    words = generate_text(0, 150).split()

    def make_variant():
        replacements = dict.fromkeys(rng.sample(range(150), rng.randint(1, 3)), "other")
        return " ".join(replacements.get(i, word) for i, word in enumerate(words))

    dense_cluster = [make_variant() for _ in range(80)]
    chain = [_make_numbered_words(8 * i, 94) for i in range(25)]
    texts = [
        *dense_cluster,
        *chain,
        *[dense_cluster[0].upper()] * 30,
        *(generate_text(seed, 40) for seed in range(1, 30)),
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = jaccard.jaccard_join(make_documents_df(spark, rows), block_rows=12)
    assert index_by_id(
        result_df, "n_links", "class_id"
    ) == brute_force.cluster_by_jaccard(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (None, "alone"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Few  words"),
        (5, "few\nwords"),
    ]
    rows += [
        (6, _make_numbered_words(0, 8)),
        (7, _make_numbered_words(0, 9)),
        (8, "twin"),
        (8, "twin"),
    ]
    rows += [
        (8, "other"),
        (9, long_text),
        (10, f"{generate_text(2, 9000)} {long_text}"),
    ]
    input_df = make_documents_df(spark, rows)
    assert collect_sorted_tuples(jaccard.jaccard_join(input_df)) == [
        *((doc_id, doc_id, 0, True) for doc_id in (None, 1, 2, 3)),
        *[
            (4, 4, 1, True),
            (5, 4, 1, False),
            (6, 6, 1, True),
            (7, 6, 1, False),
            (8, 8, 0, True),
        ],
        *[(8, 8, 1, True), (8, 8, 1, True), (9, 9, 1, True), (10, 9, 1, False)],
    ]
    deduplicated_df = jaccard.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        8,
        8,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_join(make_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample, sample_texts):
    actual = index_by_id(
        jobs.near_duplicate_classes(spark, sample), "n_links", "class_id"
    )
    assert actual == brute_force.cluster_by_jaccard(sample_texts)
