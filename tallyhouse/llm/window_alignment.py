"""Align short windows of two tokenizations and cache the results by token ids.

A window is a pair of id sequences, from tokenizers A and B, that decode to the same bytes. It is
split into *groups* at the token boundaries that both share, and every A token in a group is
*linked* to every B token in that group.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

_NO_ID = np.int32(-1).tobytes()


class Lists(NamedTuple):
    """A ragged array of 32-bit ids: list ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, id_lists: Sequence[np.ndarray]) -> "Lists":
        """Concatenate one or more id lists into a ragged array."""
        return cls(
            np.concatenate(id_lists), lengths_to_offsets([len(ids) for ids in id_lists])
        )

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Lists(
            self.ids[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def tally(self) -> tuple["Lists", np.ndarray]:
        """Return the distinct ids in each list and their counts."""
        packed_ids = np.sort(parent_indices(np.diff(self.offsets)) << 32 | self.ids)
        run_bounds = run_offsets(packed_ids)
        packed_ids = packed_ids[run_bounds[:-1]]
        offsets = np.searchsorted(packed_ids >> 32, np.arange(len(self.offsets)))
        return Lists(packed_ids.astype(np.int32), offsets), np.diff(run_bounds)


class TokenByteTable:
    """A lookup table from token ids to their bytes."""

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = pa.array(tokens, pa.binary())
        self._sizes = np.array([len(token) for token in tokens])
        self.starts_with_space = np.array([token.startswith(b" ") for token in tokens])

    def edges(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset, followed by the last token's end offset."""
        return lengths_to_offsets(self._sizes[ids])

    def spell(self, id_lists: Lists) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, byte_offsets = flat_bytes(self._tokens.take(id_lists.ids))
        return binary_array(data, byte_offsets[id_lists.offsets])


def intersect_offsets(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared byte offsets in each of two ascending arrays."""
    sides = (left, right), (right, left)
    return tuple(
        np.flatnonzero(np.isin(offsets, other, kind="table"))
        for offsets, other in sides
    )


def _links(
    a_groups: Lists, b_groups: Lists
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the linked id pairs packed as ``a << 32 | b``, their counts, and per-group offsets.

    Duplicate ids are aggregated first, so a long run of one character avoids a quadratic cost.
    """
    (a, a_counts), (b, b_counts) = a_groups.tally(), b_groups.tally()
    group_idx = parent_indices(np.diff(a.offsets))
    fanout = np.diff(b.offsets)[group_idx]
    a_idx = parent_indices(fanout)
    b_idx = concat_ranges(b.offsets[group_idx], fanout)
    pairs = a.ids[a_idx].astype(np.int64) << 32 | b.ids[b_idx]
    return (
        pairs,
        a_counts[a_idx] * b_counts[b_idx],
        lengths_to_offsets(fanout)[a.offsets],
    )


def align_windows(
    byte_tables: Sequence[TokenByteTable], windows: Sequence[Lists]
) -> dict[str, pa.Array]:
    """Return each window's ``groups`` as text, ``n_groups``, linked ``pairs`` and counts (``uses``)."""
    boundaries = intersect_offsets(
        *(table.edges(side.ids) for table, side in zip(byte_tables, windows))
    )
    groups = [
        Lists(side.ids, group_offsets)
        for side, group_offsets in zip(windows, boundaries)
    ]
    window_offsets = np.searchsorted(boundaries[0], windows[0].offsets)
    id_strings = (
        pc.binary_join(list_array(pa.array(ids).cast(pa.string()), offsets), ",")
        for ids, offsets in groups
    )
    group_strings = pc.binary_join_element_wise(*id_strings, "|")
    pairs, link_counts, offsets = _links(*groups)
    return {
        "groups": pc.binary_join(list_array(group_strings, window_offsets), ";"),
        "n_groups": pa.array(np.diff(window_offsets)),
        "pairs": list_array(pairs, offsets[window_offsets]),
        "uses": list_array(link_counts, offsets[window_offsets]),
    }


class WindowAlignmentCache:
    """A cache of ``align_windows`` results keyed by token ids, cleared once over ``max_bytes``."""

    def __init__(self, byte_tables: Sequence[TokenByteTable], max_bytes: int):
        self._spellings = byte_tables
        self._max_bytes = max_bytes
        empty_lists = Lists(np.empty(0, np.int32), lengths_to_offsets([]))
        self._empty = self._aligned(
            pa.array([], pa.binary()), [empty_lists, empty_lists]
        )
        self._known = self._empty

    def look_up(self, windows: Sequence[Lists]) -> tuple[pa.RecordBatch, np.ndarray]:
        """Align any cache misses, then return the cached rows and each window's row index."""
        if self._known.nbytes > self._max_bytes:
            self._known = self._empty
        key_parts = (binary_array(*side) for side in windows)
        keys = pc.binary_join_element_wise(*key_parts, _NO_ID).dictionary_encode()
        key_codes = keys.indices.to_numpy()
        row_indices = np.array(
            pc.index_in(keys.dictionary, self._known["key"]).fill_null(-1)
        )
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._known) + np.arange(len(misses))
        window_index_by_key = np.empty(len(row_indices), np.int64)
        window_index_by_key[key_codes] = np.arange(len(key_codes))
        uncached_windows = [side.take(window_index_by_key[misses]) for side in windows]
        new_entries = self._aligned(keys.dictionary.take(misses), uncached_windows)
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known, row_indices[key_codes]

    def _aligned(self, keys: pa.Array, windows: Sequence[Lists]) -> pa.RecordBatch:
        return pa.record_batch({"key": keys, **align_windows(self._spellings, windows)})
