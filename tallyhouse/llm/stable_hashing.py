"""Locality-sensitive hashing (LSH) with Gaussian projections and multi-probe lookups.

Each hash function projects a vector onto a random line and quantizes the result into slots (Datar
et al., 2004). A table's bucket combines the slots of several functions. The difference between the
projections of a query and a neighbour is normally distributed, so the query's position in its slot
gives the probability that the neighbour is in the same or an adjacent slot. Buckets are probed in
descending order of probability (Lv et al., 2007).
"""

from dataclasses import dataclass, replace
from functools import lru_cache
from statistics import NormalDist

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.words import mix_hashes

# Slot width as a multiple of the search radius.
_SLOT_WIDTH = 3.0
_PROBE_OFFSETS = np.array([-1, 0, 1])
_MAX_SLOT = 2.0**52
# With fewer functions, recall for all queries would depend on just a few random projections.
_MIN_HASH_FUNCTIONS = 10
# Approximate cost of probing one more bucket, measured in distance computations.
_DISTANCES_PER_PROBE = 16

# Log probability of each probe offset for a vector one radius away, by position within the slot.
_POSITION_BINS = 256
_NORMAL_CDF = np.vectorize(NormalDist(0, 1 / _SLOT_WIDTH).cdf)
_SLOT_STARTS = (
    _PROBE_OFFSETS - (np.arange(_POSITION_BINS)[:, None] + 0.5) / _POSITION_BINS
)
_LOG_PROBABILITIES = np.log(
    _NORMAL_CDF(_SLOT_STARTS + 1) - _NORMAL_CDF(_SLOT_STARTS)
).astype(np.float32)


@dataclass(frozen=True)
class MultiProbeLSH:
    """Hash tables in which a lookup finds a vector within ``radius`` with probability ``recall``.

    A lookup considers the ``depth`` most probable buckets of each table. If ``functions`` is 0,
    each table has a single bucket and the lookup is exhaustive.
    """

    radius: float
    recall: float
    tables: int
    functions: int
    depth: int = 1
    seed: int = 0

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's 64-bit bucket id in each table."""
        return mix_hashes(self._locate(points)[0]).view(np.int64)

    def ranked_buckets(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's buckets across all tables, most probable first, and cumulative recall.

        Cumulative recall is the probability that a vector at the radius is in any bucket so far.
        """
        hashes, bins, multipliers = self._locate(points)
        hashes, log_probs = hashes[:, :, None], np.zeros((*hashes.shape, 1), np.float32)
        # Beam search: log probabilities are additive, so the best buckets extend the best prefixes.
        for function_idx in range(self.functions):
            deltas = (
                multipliers[:, function_idx, None].view(np.int64) * _PROBE_OFFSETS
            ).view(np.uint64)
            offset_log_probs = _LOG_PROBABILITIES[bins[:, :, function_idx, None]]
            hashes = (hashes[..., None] + deltas[:, None]).reshape(
                len(points), self.tables, -1
            )
            log_probs = (log_probs[..., None] + offset_log_probs).reshape(hashes.shape)
            best = np.argsort(-log_probs)[:, :, : self.depth]
            hashes, log_probs = np.take_along_axis(hashes, best, 2), np.take_along_axis(
                log_probs, best, 2
            )

        # Buckets within a table are mutually exclusive, while the tables are independent.
        probs = np.exp(log_probs, dtype=np.float64)
        miss_probs = np.maximum(1 - probs.cumsum(axis=2), 0)
        hashes, probs, conditional_miss_probs = (
            values.reshape(len(points), -1)
            for values in (hashes, probs, miss_probs / (miss_probs + probs))
        )
        order = np.argsort(-probs, kind="stable")
        cum_recall = 1 - np.take_along_axis(conditional_miss_probs, order, 1).cumprod(
            axis=1
        )
        return (
            mix_hashes(np.take_along_axis(hashes, order, 1)).view(np.int64),
            cum_recall,
        )

    def probes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets to probe to reach the target recall, and each point's offsets into them.

        A point that cannot reach the target within ``depth`` gets no buckets.
        """
        buckets, cum_recall = self.ranked_buckets(points)
        num_probes = ((cum_recall < self.recall).sum(axis=1) + 1) * (
            cum_recall[:, -1] >= self.recall
        )
        return buckets[
            np.arange(buckets.shape[1]) < num_probes[:, None]
        ], lengths_to_offsets(num_probes)

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each table's weighted slot sum, the in-slot position bins and the multipliers."""
        projections, shifts, multipliers, table_salts = _generate_hash_params(
            self, points.shape[1]
        )
        with np.errstate(all="ignore"):
            projected = (
                points @ projections / (_SLOT_WIDTH * self.radius or 1.0) + shifts
            )
        projected = np.nan_to_num(projected).clip(-_MAX_SLOT, _MAX_SLOT)
        quantized = (
            np.floor(projected * _POSITION_BINS)
            .astype(np.int64)
            .reshape(len(points), *multipliers.shape)
        )
        slots, bins = divmod(quantized, _POSITION_BINS)
        return (
            table_salts + (slots.view(np.uint64) * multipliers).sum(axis=2),
            bins,
            multipliers,
        )


@lru_cache(maxsize=8)
def _generate_hash_params(lsh: MultiProbeLSH, dim: int) -> tuple[np.ndarray, ...]:
    """Generate the hash parameters from the seed, so that every task gets the same values."""
    rng = np.random.default_rng([lsh.seed, dim])
    shape = lsh.tables, lsh.functions
    return (
        rng.standard_normal((dim, shape[0] * shape[1])),
        rng.random(shape).ravel(),
        rng.integers(1 << 64, size=shape, dtype=np.uint64),
        rng.integers(1 << 64, size=shape[0], dtype=np.uint64),
    )


def tune_lsh(
    base_lsh: MultiProbeLSH,
    queries: np.ndarray,
    sample: np.ndarray,
    num_rows: int,
    max_depth: int,
) -> MultiProbeLSH:
    """Return ``base_lsh`` with the number of hash functions that minimizes the cost of ``queries``.

    More functions give smaller buckets but require more probes. Bucket sizes are estimated from
    ``sample`` and scaled to ``num_rows``.
    """
    costs = {}
    candidate = replace(base_lsh, functions=_MIN_HASH_FUNCTIONS)
    while True:
        probes, offsets = candidate.probes(queries)
        if np.diff(offsets).all():
            sample_buckets = np.sort(candidate.buckets(sample), axis=None)
            collisions = sample_buckets.searchsorted(
                probes, "right"
            ) - sample_buckets.searchsorted(probes)
            probe_cost = _DISTANCES_PER_PROBE * len(probes)
            # Other queries may need a greater probe depth than these did.
            with_headroom = replace(
                candidate, depth=min(4 * candidate.depth, max_depth)
            )
            costs[with_headroom] = probe_cost + collisions.sum() * num_rows / len(
                sample
            )
            if probe_cost >= min(costs.values()):
                break
            candidate = replace(candidate, functions=candidate.functions + 2)
        elif 4 * candidate.depth <= max_depth:
            candidate = replace(candidate, depth=2 * candidate.depth)
        else:
            break
    return min(costs, key=costs.get, default=candidate)
