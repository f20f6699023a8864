"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012) on one-byte MinHash values.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyhouse.llm.arrays import (
    binary_rows,
    flat_bytes,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from tallyhouse.llm.words import SpanHasher, Words, mix_hashes

_COLLISION_PROBABILITY = 1 / 256
_HASHES_PER_PRUNING_STEP = 24
_CACHE_BLOCK_SHINGLES = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A pair becomes a candidate if any of the ``bands`` bands
    of ``band_values`` MinHash values matches, and is pruned once its probability of reaching the
    threshold falls below ``tolerance``. With the defaults, the false negative rate is about 1 in
    100,000 at the threshold and under 1 in 100 million at 0.85. A lower threshold requires shorter
    bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 6
    tolerance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 <= self.tolerance < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and the tolerance in [0, 1)"
            )
        if min(self.shingle_words, self.bands, self.band_values) < 1:
            raise ValueError("Shingles and bands must not be empty")

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_values

    def posterior(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to ``num_compared``.

        Under a uniform prior the match rate is Beta distributed, and its tail is a binomial sum.
        """
        match_rate = self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY
        trials = num_compared + 1
        return np.cumsum(
            [
                math.comb(trials, k) * match_rate**k * (1 - match_rate) ** (trials - k)
                for k in range(trials)
            ]
        )

    @cached_property
    def _looks(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        steps = []
        for start in range(0, self.values, _HASHES_PER_PRUNING_STEP):
            end = min(start + _HASHES_PER_PRUNING_STEP, self.values)
            min_matches = int(np.searchsorted(self.posterior(end), self.tolerance))
            steps.append((slice(start, end), min(min_matches, end)))
        return steps

    def shingle_spans(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle starts, ends and per-text counts. A short text forms a single shingle."""
        widths = np.minimum(words.lengths, self.shingle_words)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        return starts, starts + np.repeat(widths, counts), counts

    def shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, with per-text offsets."""
        word_bytes, byte_offsets = flat_bytes(words.distinct)
        word_hashes = SpanHasher(word_bytes)(byte_offsets[:-1], byte_offsets[1:])[
            words.codes
        ]
        starts, ends, counts = self.shingle_spans(words)
        return SpanHasher(word_hashes)(starts, ends), lengths_to_offsets(counts)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a signature of one-byte MinHash values for each list of shingle hashes."""
        multipliers = (
            mix_hashes(
                mix_hashes(np.arange(1, self.values + 1, dtype=np.uint64))
            ).astype(np.uint32)
            | 1
        )
        shingles = shingles.astype(np.uint32) | 1
        non_empty_indices = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.values, len(offsets) - 1), np.uint64)
        for batch in batch_slices(
            np.diff(offsets)[non_empty_indices], _CACHE_BLOCK_SHINGLES
        ):
            text_indices = non_empty_indices[batch]
            batch_shingles = shingles[
                offsets[text_indices[0]] : offsets[text_indices[-1] + 1]
            ]
            starts = offsets[text_indices] - offsets[text_indices[0]]
            min_hashes[:, text_indices] = [
                np.minimum.reduceat(batch_shingles * factor, starts)
                for factor in multipliers
            ]
        return np.ascontiguousarray((mix_hashes(min_hashes) >> 56).astype(np.uint8).T)

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the pairs that pass every pruning step."""
        matches = np.zeros(len(left), np.int64)
        for hash_slice, min_matches in self._looks:
            matches += (
                signatures[left, hash_slice] == signatures[right, hash_slice]
            ).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def band_codes(self, signatures: np.ndarray) -> np.ndarray:
        """Dictionary-encode each signature's bands, so codes match if and only if the bands do."""
        bands = binary_rows(
            signatures.reshape(-1, self.band_values)
        ).dictionary_encode()
        return bands.indices.to_numpy().reshape(-1, self.bands)
