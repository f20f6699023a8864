"""Vectorized suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008).

Suffixes are the rows of a byte matrix, in text order. Match lengths are capped at the row width.
"""

import numpy as np


def suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in lexicographic order and the longest common prefix (LCP) array."""
    width = suffixes.shape[1]
    order = np.argsort(suffixes.view(f"V{width}")[:, 0], kind="stable")
    sorted_suffixes = suffixes[order]
    mismatches = np.ones((len(order), width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:, :width])
    return order, mismatches.argmax(axis=1)


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP with the nearest smaller position to its left, and that position.

    Uses pointer jumping, and stops early for an entry once its LCP reaches zero.
    """
    pointers = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] > 0]
    return lcp, positions[pointers]


def longest_previous_factors(
    suffixes: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest prefix match with an earlier one.

    The best match is the previous or next smaller position in suffix order. Matches shorter than
    ``min_length`` are skipped and reported as length 0 and source -1.
    """
    order, lcp = suffix_array(suffixes)
    lcp[lcp < min_length] = 0
    prev_lcp, prev_sources = _previous_smaller(order, lcp)
    reversed_matches = _previous_smaller(order[::-1], np.roll(lcp[::-1], 1))
    next_lcp, next_sources = (values[::-1] for values in reversed_matches)
    lengths = np.empty_like(order)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp)
    sources[order] = np.where(prev_lcp >= next_lcp, prev_sources, next_sources)
    return lengths, np.where(lengths > 0, sources, -1)
