"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a low-dimensional latent vector, and each pair of terms in a text
contributes the dot product of their vectors. This lets the model learn interactions, such as an
insult and the name of a group being more toxic together than the sum of their separate effects.

Terms are words and their short byte prefixes, which serve as language-independent stems. Every term
in the labelled texts is trained. L1 (lasso) regularization zeroes out terms with no useful linear
or interaction effect, so the model does not need to store them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tallyhouse.llm.arrays import (
    flat_bytes,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tasks import (
    Columns,
    bounded_sample,
    map_partitions,
    prepare_workers,
    materialize,
    sanitize_utf8,
)
from tallyhouse.llm.words import NON_ALPHANUMERIC, SpanHasher, Words, split_words

_STEM_BYTES = (3, 4, 5, 6)
_NO_TERM = 0
_LEAST_PASSES = 3
_LEAST_STEPS = 500
_STEP_ROWS = 64
_WEIGHT_RATE = 0.5
_VECTOR_RATE = 0.2
_VECTOR_DAMPING = 10
_WEIGHT_PENALTY, _VECTOR_PENALTY = 0.1, 10.0
_LEAST_LASSO = 0.25
_WEIGHT_LASSO = 0.4
_VECTOR_LASSO = 0.1
_MAX_BATCH_BYTES = 1 << 21
_POOR_FIT = 0.2
_SIGNIFICANCE = 6.0
_SCREENED_TERMS = 1024


def _hash_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize the texts and return their words and a row of term hashes per distinct word."""
    words = split_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    data, offsets = flat_bytes(words.distinct)
    hasher = SpanHasher(data)
    starts = offsets[:-1]
    ends = offsets[1:]
    stems = [
        np.where(
            ends - starts >= size,
            ~hasher(starts, np.minimum(starts + size, ends)),
            _NO_TERM,
        )
        for size in _STEM_BYTES
    ]
    return words, np.column_stack([hasher(starts, ends), *stems]).view(np.int64)


class _Rows(NamedTuple):
    """A sparse CSR matrix of each text's distinct ``terms``, with log(1 + count) as ``inputs``."""

    terms: np.ndarray
    inputs: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "_Rows":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return _Rows(
            self.terms[entries],
            self.inputs[entries].astype(np.float32),
            lengths_to_offsets(lengths),
        )


def _rows(words: Words, columns: np.ndarray) -> _Rows:
    """Build sparse log-count rows from each distinct word's term indices, skipping indices of -1."""
    is_known = (columns >= 0).any(axis=1)[words.codes]
    columns = columns[words.codes[is_known]]
    entries = np.sort(
        (parent_indices(words.lengths)[is_known, None] << 32 | columns)[columns >= 0]
    )
    runs = run_offsets(entries)
    entries = entries[runs[:-1]]
    inputs = np.log1p(np.diff(runs), dtype=np.float32)
    offsets = np.searchsorted(entries >> 32, np.arange(len(words.offsets)))
    return _Rows((entries & 0xFFFFFFFF).astype(np.int32), inputs, offsets)


def _iter_term_batches(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    for row_slice in batch_slices(pc.binary_length(texts).to_numpy(), _MAX_BATCH_BYTES):
        yield _hash_terms(texts[row_slice])


def _forward(
    bias: float, weights: np.ndarray, rows: _Rows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted probability and its weighted sum for each column of ``weights``."""
    inputs = rows.inputs
    sums = np.array(
        [list_sums(inputs * column[rows.terms], rows.offsets) for column in weights.T]
    )
    squared_norms = (weights[:, 1:] ** 2).sum(axis=1)
    self_interactions = list_sums(inputs**2 * squared_norms[rows.terms], rows.offsets)
    logits = bias + sums[0] + ((sums[1:] ** 2).sum(axis=0) - self_interactions) / 2
    return (1 + np.tanh(logits / 2)) / 2, sums


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine. ``weights`` has a row per term: linear weight, then latent vector."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = [np.empty(0)]
        for words, terms in _iter_term_batches(texts):
            term_idx = (
                pc.index_in(terms.ravel(), pa.array(self.vocabulary))
                .fill_null(-1)
                .to_numpy()
            )
            rows = _rows(words, term_idx.reshape(terms.shape))
            scores.append(_forward(self.bias, self.weights, rows)[0])
        return np.concatenate(scores)


def _read_examples(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, _Rows, np.ndarray]:
    """Return the vocabulary, sparse feature rows and labels of the training examples."""
    chunks, labels = [], []
    for batch in batches:
        labels += batch["toxic"].to_pylist()
        for words, terms in _iter_term_batches(batch["text"]):
            hashes, columns = np.unique(terms, return_inverse=True)
            rows = _rows(words, np.where(terms == _NO_TERM, -1, columns))
            chunks.append(
                (hashes, rows._replace(inputs=rows.inputs.astype(np.float16)))
            )
    vocabulary = np.sort(pc.unique(pa.chunked_array([hashes for hashes, _ in chunks])))
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(rows.offsets) for _, rows in chunks])
    )
    end = offsets[-1]
    examples = _Rows(np.empty(end, np.int32), np.empty(end, np.float16), offsets)
    # Free each chunk as it is copied, to avoid holding the rows in memory twice.
    while chunks:
        hashes, rows = chunks.pop()
        entries = slice(end - len(rows.terms), end)
        examples.terms[entries] = vocabulary.searchsorted(hashes)[rows.terms]
        examples.inputs[entries], end = rows.inputs, entries.start
    return vocabulary, examples, np.array(labels)


def _gradient(
    bias: float, weights: np.ndarray, rows: _Rows, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gradients of the summed log loss with respect to the bias and the weights."""
    probabilities, sums = _forward(bias, weights, rows)
    errors = probabilities - labels
    inputs = rows.inputs
    lengths = np.diff(rows.offsets)

    def sum_by_term(row_values: np.ndarray, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows.terms, np.repeat(row_values, lengths) * entry_values, len(weights)
        )

    sums[0] = 1
    gradient = np.array(
        [sum_by_term(errors * row_sums, inputs) for row_sums in sums], np.float32
    ).T
    gradient[:, 1:] -= sum_by_term(errors, inputs**2)[:, None] * weights[:, 1:]
    return errors.sum(), gradient


def _l1_penalties(
    num_terms: int, examples: _Rows, labels: np.ndarray, factors: int
) -> np.ndarray:
    """Compute each weight's L1 penalty, scaled to its expected gradient noise.

    A linear weight's penalty grows with the term's frequency in non-toxic texts, and a latent
    vector's with the size of the texts that contain the term.
    """
    linear_var, pairwise_var = np.zeros((2, num_terms))
    for batch_idx in np.array_split(
        np.arange(len(labels)), math.ceil(len(labels) / _STEP_ROWS)
    ):
        rows = examples.take(batch_idx)
        squares = rows.inputs**2
        row_idx = parent_indices(np.diff(rows.offsets))
        np.add.at(linear_var, rows.terms, squares * (1.0 - labels[batch_idx])[row_idx])
        np.add.at(
            pairwise_var,
            rows.terms,
            squares * list_sums(squares, rows.offsets)[row_idx],
        )
    penalties = [
        _WEIGHT_LASSO * np.sqrt(linear_var),
        *[_VECTOR_LASSO * np.sqrt(pairwise_var)] * factors,
    ]
    return _LEAST_LASSO + np.stack(penalties, axis=1, dtype=np.float32)


def _select_interaction_terms(
    bias: float, linear_weights: np.ndarray, examples: _Rows, labels: np.ndarray
) -> np.ndarray:
    """Return the terms in pairs that correlate significantly with the linear model's residuals.

    Two latent vectors initialized near zero get almost no gradient from their interaction. This
    score test screens for such pairs among the most frequent terms of poorly fitted texts. It only
    favours them in initialization and regularization; other terms can still learn interactions.
    """
    batches = np.array_split(
        np.arange(len(labels)), math.ceil(len(labels) / _SCREENED_TERMS)
    )
    residuals = np.zeros(len(labels), np.float32)
    doc_freq = np.zeros(len(linear_weights))
    for batch_idx in batches:
        residuals[batch_idx] = (
            labels[batch_idx]
            - _forward(bias, linear_weights, examples.take(batch_idx))[0]
        )
        np.add.at(
            doc_freq,
            examples.take(batch_idx[np.abs(residuals[batch_idx]) > _POOR_FIT]).terms,
            1,
        )
    terms = np.argsort(-doc_freq)[
        : min(_SCREENED_TERMS, np.count_nonzero(doc_freq > _SIGNIFICANCE**2))
    ]
    columns = np.full(len(linear_weights), len(terms))
    columns[terms] = np.arange(len(terms))
    gradients, variances = np.zeros((2, len(terms), len(terms)))
    for batch_idx in batches:
        rows = examples.take(batch_idx)
        indicators = np.zeros((len(batch_idx), len(terms) + 1), np.float32)
        indicators[parent_indices(np.diff(rows.offsets)), columns[rows.terms]] = 1
        weighted = indicators[:, :-1] * residuals[batch_idx, None]
        gradients += weighted.T @ indicators[:, :-1]
        variances += weighted.T @ weighted
    return terms[
        (np.abs(gradients) > _SIGNIFICANCE * np.sqrt(variances + 1)).any(axis=1)
    ]


def _make_minibatches(num_rows: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Return minibatch row indices, in complete shuffled epochs so that every row counts equally."""
    steps_per_epoch = math.ceil(num_rows / _STEP_ROWS)
    epochs = max(_LEAST_PASSES, math.ceil(_LEAST_STEPS / steps_per_epoch))
    permutations = (rng.permutation(num_rows) for _ in range(epochs))
    return [
        batch_idx
        for order in permutations
        for batch_idx in np.array_split(order, steps_per_epoch)
    ]


def _optimize_ftrl(
    examples: _Rows,
    labels: np.ndarray,
    bias: float,
    init_weights: np.ndarray,
    l1: np.ndarray,
    seed: int,
) -> tuple[float, np.ndarray]:
    """Minimize the log loss with L1 and L2 penalties using FTRL-Proximal (McMahan, 2011).

    Weights are derived from accumulated gradients, so a step updates only the terms in its batch.
    """
    factors = init_weights.shape[1] - 1
    l2 = np.array([_WEIGHT_PENALTY, *[_VECTOR_PENALTY] * factors], np.float32)
    learning_rates = np.array([_WEIGHT_RATE, *[_VECTOR_RATE] * factors], np.float32)
    norms, bias_norm = np.ones_like(init_weights), 1.0
    # The latent vectors of frequent terms are all updated at once, so damp their step size.
    norms[:, 1:] += _VECTOR_DAMPING * l1[:, 1:]
    accumulators = init_weights * norms / learning_rates
    local_idx = np.zeros(len(init_weights), np.intp)
    minibatches = _make_minibatches(len(labels), np.random.default_rng(seed))
    epochs = sum(map(len, minibatches)) / len(labels)

    def solve_weights(terms: np.ndarray, progress: float) -> np.ndarray:
        # Ramp up the penalties gradually, or latent vectors would stay at zero and learn no interactions.
        penalty_scale = epochs * progress**2
        acc = accumulators.take(terms, 0)
        threshold = penalty_scale * l1.take(terms, 0)
        denominator = norms.take(terms, 0) / learning_rates + penalty_scale * l2
        return (acc - np.clip(acc, -threshold, threshold)) / denominator

    for step, batch_idx in enumerate(minibatches):
        rows = examples.take(batch_idx)
        is_active = np.zeros(len(init_weights), bool)
        is_active[rows.terms] = True
        terms = np.flatnonzero(is_active)
        local_idx[terms] = np.arange(len(terms))
        weights = solve_weights(terms, step / len(minibatches))
        rows = rows._replace(terms=local_idx[rows.terms])
        bias_gradient, gradient = _gradient(bias, weights, rows, labels[batch_idx])
        old_norms = norms.take(terms, 0)
        norms[terms] = new_norms = np.sqrt(old_norms**2 + gradient**2)
        accumulators[terms] = (
            accumulators.take(terms, 0)
            + (new_norms - old_norms) / learning_rates * weights
            - gradient
        )
        bias_norm = np.hypot(bias_norm, bias_gradient)
        bias -= _WEIGHT_RATE * bias_gradient / bias_norm
    return bias, solve_weights(np.arange(len(init_weights)), 1.0)


def _fit(
    bias: float, factors: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit the linear weights, refit jointly with the latent vectors, and yield the model as one row."""
    vocabulary, examples, labels = _read_examples(batches)
    l1 = _l1_penalties(len(vocabulary), examples, labels, factors)
    linear_weights = np.zeros((len(vocabulary), 1), np.float32)
    bias, linear_weights = _optimize_ftrl(
        examples, labels, bias, linear_weights, l1[:, :1].copy(), seed
    )
    init_weights = np.random.default_rng(seed).standard_normal(l1.shape, np.float32)
    # Lower the latent L1 penalty of terms with a positive weight, so neutral terms can interact with them.
    is_candidate = linear_weights[:, 0] > 0
    is_candidate[_select_interaction_terms(bias, linear_weights, examples, labels)] = (
        True
    )
    l1[is_candidate, 1:] = _LEAST_LASSO
    init_weights *= np.where(is_candidate, 0.1, 0.01)[:, None]
    init_weights[:, :1] = linear_weights
    bias, weights = _optimize_ftrl(examples, labels, bias, init_weights, l1, seed)
    is_nonzero = weights.any(axis=1)
    yield [vocabulary[is_nonzero]], [bias], [weights[is_nonzero].astype(float).ravel()]


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    factors: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``documents`` and their ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses the full text of at most ``max_examples`` labelled documents, sampled by a hash of their
    id. Training runs in a single task, which holds six bytes per distinct term of each text.
    If ``factors`` is 0, the model reduces to logistic regression.

    Null labels and ids are ignored. Conflicting labels for an id or text resolve to toxic, and texts
    are deduplicated. Unless both classes are present, the model predicts a constant score, which is
    below 0.5 unless all labels are toxic.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int").alias("toxic")
    )
    valid_labels = valid_labels.dropna().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(bounded_sample(valid_labels, max_examples, "doc_id"))
    examples = materialize(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy(xxhash64("text").alias("draw"), "text")
        .agg(F.max("toxic").alias("toxic"))
    )
    num_toxic, total = examples.selectExpr("count_if(toxic = 1)", "count(*)").first()
    bias = math.log((num_toxic + 0.5) / (total - num_toxic + 1))
    if num_toxic in (0, total):
        return ToxicityModel(np.empty(0, np.int64), bias, np.empty((0, 1 + factors)))
    sorted_examples = examples.coalesce(1).sortWithinPartitions("draw")
    schema = "terms array<bigint>, bias double, weights array<double>"
    (model,) = map_partitions(
        sorted_examples, partial(_fit, bias, factors, seed), schema
    ).collect()
    weights = np.reshape(model.weights, (-1, 1 + factors))
    return ToxicityModel(np.array(model.terms, np.int64), model.bias, weights)


def _toxicity_score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    """Return a column with the probability that each row's full text is toxic."""
    prepare_workers(documents.sparkSession)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(sanitize_utf8(texts)))

    return toxicity(text_or_empty())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with each document's toxicity, from 0 to 1.

    The score depends only on the text. Null and empty texts score the same as a text with no known
    terms, and empty input produces empty output.
    """
    return documents.withColumn("score", _toxicity_score_column(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, preserving all columns."""
    return documents.filter(_toxicity_score_column(documents, model) < threshold)
