"""Held-out accuracy tests for the toxicity factorization machine. Insults and groups are fictional."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, toxicity
from tallyhouse.session import session_settings
from tests.llm.support import index_by_id, make_documents_df, generate_text, table
from tests.support import read_source_rows, collect_sorted_tuples


def _make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


def _train(spark, examples, **options):
    texts, labels = zip(*examples)
    training_dfs = make_documents_df(spark, enumerate(texts)), _make_labels_df(
        spark, enumerate(labels)
    )
    return toxicity.train_toxicity_model(*training_dfs, **options)


def _train_on_single_toxic_word(spark):
    return _train(
        spark,
        [
            (generate_text(n, 30) + " Grobwit" * (n < 40), int(n < 40))
            for n in range(200)
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    return _train_on_single_toxic_word(spark)


@pytest.mark.parametrize("tasks", [1, 9])
def test_training_is_deterministic_across_partition_counts(spark, model, tasks):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        retrained_model = _train_on_single_toxic_word(spark)
    assert retrained_model.bias == model.bias
    np.testing.assert_array_equal(retrained_model.vocabulary, model.vocabulary)
    np.testing.assert_array_equal(retrained_model.weights, model.weights)


def test_training_includes_labelled_texts_without_terms(spark):
    trained_model = _train(spark, [(None, 0), ("?!", 1), (" ", 0)])
    empty_score, unseen_score = trained_model.score(pa.array(["", "fine"]))
    assert empty_score == unseen_score < 0.5


@pytest.mark.parametrize(("factors", "is_learned"), [(4, True), (0, False)])
def test_learning_xor_interactions_requires_latent_factors(spark, factors, is_learned):
    labels = {
        "vile zorbs": 1,
        "foul quins": 1,
        "vile quins": 0,
        "foul zorbs": 0,
        "zorbs": 0,
    }
    phrases = [*labels, "vile zorbs", "foul quins", *[""] * 8] * 40
    examples = [
        (f"{generate_text(n, 9)} {phrase}", labels.get(phrase, 0))
        for n, phrase in enumerate(phrases)
    ]
    test_texts = pa.array(
        [phrase.replace(" ", f" {generate_text(-1, 20)} ") for phrase in labels]
    )
    predicted = _train(spark, examples, factors=factors).score(test_texts) >= 0.5
    assert (predicted.tolist() == list(labels.values())) == is_learned


def test_learns_xor_interactions_among_sixty_noise_words(spark):
    labels = {"vile zorbs": 1, "foul quins": 1, "vile quins": 0, "foul zorbs": 0}
    examples = [
        (f"{generate_text(n, 60)} {phrase}", labels[phrase])
        for n, phrase in enumerate([*labels] * 300)
    ]
    test_texts, test_labels = zip(*examples[1000:])
    assert (
        np.mean(
            (_train(spark, examples[:1000]).score(pa.array(test_texts)) >= 0.5)
            == test_labels
        )
        >= 0.9
    )


def test_score_matches_explicit_formula_across_term_frequencies():
    # These words are too short to be stemmed, so each maps to exactly one term.
    words = ["a", "bo", "cy", "di"]
    weights = np.random.default_rng(0).normal(0, 0.2, (len(words), 4))
    fm_model = toxicity.ToxicityModel(
        toxicity._hash_terms(pa.array(words))[1][:, 0], -0.3, weights
    )
    texts = ["", "a zz", "a bo cy di", "bo " + "cy " * 256, "bo " + "cy " * 1000]
    for text, score in zip(texts, fm_model.score(pa.array(texts)), strict=True):
        counts = Counter(text.split())
        term_vectors = [
            math.log1p(counts[word]) * term_weights
            for word, term_weights in zip(words, weights)
        ]
        logit = -0.3 + sum(vector[0] for vector in term_vectors)
        logit += sum(
            left[1:] @ right[1:] for left, right in combinations(term_vectors, 2)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-logit)), rel=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 0])
    features = toxicity._Rows(
        np.array([0, 1, 2, 1, 3]), rng.random(5), np.array([0, 3, 3, 5])
    )
    weights = rng.normal(size=(4, 3))

    def compute_loss(delta):
        probabilities = toxicity._forward(0.2, weights + delta, features)[0]
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    numerical_gradient = [
        (compute_loss(step.reshape(4, 3)) - compute_loss(0)) / 1e-7
        for step in 1e-7 * np.eye(12)
    ]
    gradient = toxicity._gradient(0.2, weights, features, labels)[1]
    np.testing.assert_allclose(gradient.ravel(), numerical_gradient, atol=1e-5)


def test_toxicity_threshold_is_inclusive(spark):
    input_df = make_documents_df(spark, [(1, "a")])
    neutral_model = toxicity.ToxicityModel(np.empty(0, np.int64), 0.0, np.empty((0, 5)))
    assert collect_sorted_tuples(
        toxicity.score_toxicity(input_df, neutral_model), "score"
    ) == [(0.5,)]
    assert toxicity.drop_toxic(input_df, neutral_model).isEmpty()


def test_learns_interaction_when_one_term_has_no_marginal_effect(spark):
    # A quarter of the texts are toxic, both with the group's name and without it.
    labels = {"vile zorbs": 1, "vile": 0, "zorbs": 0, "grobwit": 1, "": 0}
    phrases = [*labels, "zorbs", "zorbs", "vile"] * 100
    examples = [
        (f"{generate_text(n, 60)} {phrase}", labels[phrase])
        for n, phrase in enumerate(phrases)
    ]
    test_texts = pa.array([f"{generate_text(9000, 60)} {phrase}" for phrase in labels])
    assert (_train(spark, examples).score(test_texts) >= 0.5).tolist() == list(
        labels.values()
    )


def test_learns_large_toxic_vocabulary(spark):
    insults = [f"{zlib.crc32(b'%d' % n):08x}" for n in range(1200)]
    phrases = insults * 10 + [""] * 16_000
    examples = [
        (f"{generate_text(n, 5)} {phrase}", int(bool(phrase)))
        for n, phrase in enumerate(phrases)
    ]
    *toxic_scores, clean_score = _train(spark, examples).score(
        pa.array([*insults, generate_text(90_000, 5)])
    )
    assert min(toxic_scores) >= 0.5 > clean_score


def test_held_out_accuracy(spark, sample):
    scores = index_by_id(
        jobs.toxicity_scores(spark, sample), "held_out", "predicted", "score"
    )
    for doc_id, (held_out, predicted, score) in scores.items():
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = [
        row for row in read_source_rows(sample, "labels") if scores[row["doc_id"]][0]
    ]
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        is_correct = [
            scores[row["doc_id"]][1] == label for row in labels if row["toxic"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = generate_text(1, 300_000) + " GROBWIT!"
    rows = [
        (1, None),
        (2, ""),
        (None, "grobwit"),
        (4, long_text),
        (5, "fine"),
        (5, "fine"),
    ]
    input_df = make_documents_df(spark, rows)
    flagged_df = toxicity.score_toxicity(input_df, model).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert collect_sorted_tuples(flagged_df) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (4, 1),
        (5, 0),
        (5, 0),
    ]
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), (2,), (5,), (5,)]


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [
        ([], False),
        ([(1, None), (None, 1), (9, 1)], False),
        ([(1, 0)], False),
        ([(1, 0), (1, 1)], True),
    ],
)
def test_missing_or_single_class_labels_produce_constant_score(spark, labels, is_toxic):
    input_df = make_documents_df(spark, [(1, "a"), (1, "a"), (2, None), (None, "b")])
    trained_model = toxicity.train_toxicity_model(
        input_df, _make_labels_df(spark, labels)
    )
    ((score,),) = set(
        collect_sorted_tuples(toxicity.score_toxicity(input_df, trained_model), "score")
    )
    assert (score >= 0.5) == is_toxic


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    trained_model = toxicity.train_toxicity_model(
        empty_df, _make_labels_df(spark, [(1, 1)])
    )
    assert toxicity.score_toxicity(empty_df, trained_model).count() == 0
