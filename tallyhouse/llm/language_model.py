"""Train a causal self-attention language model on the corpus and use it to score documents.

Each text is split into words on whitespace, ASCII-lowercased, and terminated with an end token.
Words are encoded as subword ids, so the model can represent any word without an unknown token.

Each epoch makes one pass over all training texts, in rounds of increasing size. In each round,
every partition runs gradient descent from the same weights, and Spark averages the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from tallyhouse.llm import word_counts
from tallyhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    list_sums,
    lengths_to_offsets,
)
from tallyhouse.llm.attention import (
    Network,
    ForwardPass,
    NetworkConfig,
    SubwordTable,
    context_windows,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.descent import Adam
from tallyhouse.llm.tasks import Columns, map_batches, map_partitions, materialize
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.llm.words import WHITE_SPACE, Words, split_words

# Hash bucket boundaries that assign documents to training rounds. A short first round gives all
# partitions a common warm start, so their weights stay aligned and can be averaged later.
_ROUND_BOUNDARIES = (0, 1, 8)
# Start with small batches and a high learning rate, which matters on small corpora, then increase
# the batch size and decay the learning rate.
_FIRST_STEP_WINDOWS, _STEP_WINDOWS = 32, 512
_LEARNING_RATE = 0.05
_SLOWING_STEPS = 100
_WEIGHT_DECAY = 0.1
_SCORE_BATCH_WINDOWS = 1024


@dataclass(frozen=True)
class SubwordEncoder:
    """Encodes words as subword ids. Each word is prefixed with a space and encoded separately."""

    vocabulary: Vocabulary

    @property
    def boundary(self) -> int:
        """The token id that marks the start and end of a text."""
        return len(self.vocabulary.tokens)

    @cached_property
    def _encoder(self) -> tiktoken.Encoding:
        return self.vocabulary.encoder(" [^ ]+")

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the subword ids and per-word offsets."""
        word_bytes, byte_offsets = flat_bytes(
            pc.binary_join_element_wise("", words, " ")
        )
        ids = self._encoder.encode_to_numpy(
            word_bytes.tobytes().decode(), disallowed_special=()
        )
        return ids.view(np.int32), np.searchsorted(
            lengths_to_offsets(self.vocabulary.sizes[ids]), byte_offsets
        )

    def windows(
        self, words: Words, config: NetworkConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context windows for a batch of texts, with per-text offsets."""
        id_bytes, byte_offsets = flat_bytes(
            binary_array(*self.spell(words.distinct)).take(words.codes)
        )
        ids = id_bytes.view(np.int32)
        return context_windows(
            ids, byte_offsets[words.offsets] // ids.itemsize, self.boundary, config
        )

    def __reduce__(self):
        return SubwordEncoder, (self.vocabulary,)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its subword encoder, and the word counts of its training corpus."""

    network: Network
    speller: SubwordEncoder
    words: word_counts.WordCounts


def _count_subwords(
    encoder_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    totals = np.zeros(encoder_bc.value.boundary + 1)
    for batch in batches:
        is_word = pc.not_equal(batch["word"], word_counts.END_TOKEN).to_numpy(
            zero_copy_only=False
        )
        counts = batch["count"].to_numpy()
        ids, offsets = encoder_bc.value.spell(batch["word"].filter(is_word))
        totals += np.bincount(
            ids, np.repeat(counts[is_word], np.diff(offsets)), len(totals)
        )
        totals[-1] += counts[~is_word].sum()
    yield np.flatnonzero(totals), totals[totals > 0]


def _subword_counts(
    corpus_counts: word_counts.WordCounts, encoder_bc: Broadcast
) -> np.ndarray:
    partial_counts = map_partitions(
        corpus_counts.table, partial(_count_subwords, encoder_bc), "id int, uses double"
    )
    ids, counts = partial_counts.groupBy("id").sum("uses").toArrow().columns
    return np.bincount(ids.to_numpy(), counts.to_numpy(), encoder_bc.value.boundary + 1)


def _train_partition(
    encoder_bc: Broadcast, start: Network, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    network = replace(start, weights=start.weights.copy())
    optimizer = Adam(network.weights)
    gradient = np.zeros_like(network.weights)
    rng, num_windows = np.random.default_rng(0), 0
    for batch in batches:
        windows, _ = encoder_bc.value.windows(
            split_words(batch["text"], WHITE_SPACE), network.shape
        )
        num_windows += len(windows)
        remaining_indices = rng.permutation(len(windows))
        while len(remaining_indices):
            batch_size = min(_FIRST_STEP_WINDOWS + optimizer.steps, _STEP_WINDOWS)
            ForwardPass(
                network, windows.take(remaining_indices[:batch_size], axis=0)
            ).write_gradient(gradient)
            learning_rate = (
                _LEARNING_RATE / (1 + optimizer.steps / _SLOWING_STEPS) ** 0.5
            )
            optimizer.step(gradient, learning_rate)
            network.restrain(learning_rate * _WEIGHT_DECAY)
            remaining_indices = remaining_indices[batch_size:]
    if not np.isfinite(network.weights).all():
        raise FloatingPointError("Training has diverged")
    if num_windows:
        yield [num_windows], [network.weights]


def _train_round(texts: DataFrame, encoder_bc: Broadcast, network: Network) -> Network:
    train_fn = partial(_train_partition, encoder_bc, network)
    mean_weights = (
        map_partitions(texts, train_fn, "windows bigint, weights array<float>")
        .select("windows", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(expr("float(sum(double(weight) * windows) / sum(windows)) AS weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        replace(network, weights=mean_weights["weight"].to_numpy())
        if len(mean_weights)
        else network
    )


def train_language_model(
    documents: DataFrame,
    vocabulary: Vocabulary,
    config: NetworkConfig = NetworkConfig(),
    *,
    epochs: int = 1,
) -> LanguageModel:
    """Count words and train on every token in the ``text`` column for ``epochs`` passes.

    Null text is treated as empty, and duplicate rows are counted separately. Empty input produces
    an untrained model that still yields finite scores.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    encoder = SubwordEncoder(vocabulary)
    corpus_counts = word_counts.count_words(texts)
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)
    subwords = SubwordTable(_subword_counts(corpus_counts, encoder_bc), config)
    network = Network(config, subwords, config.random_weights())
    bucket = pmod(xxhash64("doc_id"), lit(_ROUND_BOUNDARIES[-1]))
    for low, high in list(pairwise(_ROUND_BOUNDARIES)) * epochs:
        round_texts = texts.filter(bucket.between(low, high - 1)).select("text")
        network = _train_round(round_texts, encoder_bc, network)
    return LanguageModel(network, encoder, corpus_counts)


def _score_batch(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    network, encoder, frequent_words = shared.value
    words = split_words(batch["text"], WHITE_SPACE)
    windows, offsets = encoder.windows(words, network.shape)
    minibatches = np.array_split(windows, -(-len(windows) // _SCORE_BATCH_WINDOWS))
    log2_probs = [
        ForwardPass(network, minibatch).log2_probabilities().sum(axis=1)
        for minibatch in minibatches
    ]
    scores = list_sums(np.concatenate(log2_probs), offsets) * np.log10(2)
    return batch["doc_id"], scores, *word_counts.partial_baseline(frequent_words, words)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each full text's log10 probability, scoring each subword once in its context window.

    Returns one row per input row with ``doc_id``, ``n_tokens`` (words plus the end token),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a unigram baseline with
    add-one smoothing), and the network's ``score``. Null or empty text consists of the end token
    only. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    model_bc = sc.broadcast((model.network, model.speller, model.words.frequent()))
    texts = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    schema = f"doc_id bigint, score double, {word_counts.PARTIAL_BASELINE_SCHEMA}"
    scores = map_batches(texts, partial(_score_batch, model_bc), schema)
    scores_with_row_id = materialize(
        scores.withColumn("row", monotonically_increasing_id())
    )
    return word_counts.with_baseline(scores_with_row_id, model.words).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
