"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import binary_array, flat_bytes, lengths_to_offsets

# Sets of word separator bytes. Non-ASCII bytes are always part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()
# Odd 64-bit constants: the golden ratio and a SplitMix64 multiplier.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes and offsets, appending a newline to each so no word spans two."""
    return flat_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n"))


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split non-null texts on ``separators`` and lowercase ASCII letters."""
    data, text_offsets = terminated_bytes(texts)
    raw = data.tobytes()
    word_mask = raw.translate(bytes(code not in separators for code in range(256)))
    starts, ends = true_runs(np.frombuffer(word_mask, bool))
    word_bytes = np.frombuffer(raw.translate(_LOWER_CASE, separators), np.uint8)
    words = (
        binary_array(word_bytes, lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * _HASH_MIXER
    mixed ^= mixed >> 29
    return mixed


class SpanHasher:
    """Computes the polynomial hash of any span of an unsigned integer sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, _HASH_BASE).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._to_origin = powers[::-1] * np.uint64(pow(int(powers[-1]), -1, 1 << 64))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the 64-bit hash of each span, which depends only on its content."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._to_origin[starts]
        )
