"""A small causal self-attention network over subword ids, with backpropagation, in NumPy.

One attention layer with a learned relative position bias adds context to each subword's embedding.
A two-level hierarchical softmax then predicts the next subword's *leaf*. Frequent subwords have
their own leaf; rare ones share a leaf and split its probability in proportion to corpus frequency.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges

PADDING = -1

_EXPONENT_BIAS, _MANTISSA_BITS = 127, 23
_GREATEST_LOGIT, _GREATEST_BIAS = 100, 20
_TINY = np.finfo(np.float32).tiny


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions.

    A window has ``window`` subwords. The last ``stride`` are scored, and the rest overlap the
    previous window as context. The ``embedded`` most frequent subwords have a dedicated embedding
    of dimension ``width``. Every other subword sums a unique pair of rows from two tables of
    ``shared`` rows (Shi et al., 2020). Both softmax levels have ``branches`` classes.
    """

    width: int = 12
    window: int = 16
    stride: int = 12
    embedded: int = 1024
    branches: int = 28
    shared: int = 256

    def __post_init__(self):
        if not 0 < self.stride <= self.window or not 1 < self.branches < 256:
            raise ValueError(
                "The stride must fit the window, and branches be from 2 to 255"
            )

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        """The shape of each weight tensor. Output 0 is the first softmax level."""
        return {
            "embedding": (self.embedded + 2 * self.shared, self.width),
            "query": (self.width, self.width),
            "value": (self.width, self.width),
            "distance": (self.window,),
            "output": (self.branches + 1, self.branches, self.width + 1),
        }

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into one view per weight tensor."""
        shapes = list(self.layout.values())
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return [
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        ]

    def random_weights(self, seed: int = 0) -> np.ndarray:
        """Return a flat array of randomly initialized weights."""
        size = sum(math.prod(shape) for shape in self.layout.values())
        return np.random.default_rng(seed).normal(0, 0.2, size).astype(np.float32)


class SubwordTable:
    """Each subword's embedding rows, leaf and within-leaf log2 probability, derived from counts.

    ``second_row`` is 0 for frequent subwords, which use only one embedding row.
    """

    def __init__(self, counts: np.ndarray, config: NetworkConfig):
        if len(counts) > config.embedded + config.shared**2:
            raise ValueError(
                f"{config} has too few shared rows for {len(counts)} subwords"
            )
        order = np.argsort(-counts, kind="stable")
        mass = counts[order] + 1 / 64
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        # Assign each leaf an equal share of the remaining mass, and at least one subword.
        n_leaves = config.branches**2
        cum_mass = np.concatenate([[0], np.cumsum(mass)])
        edges = [0]
        for remaining in range(n_leaves, 1, -1):
            target_mass = (
                cum_mass[edges[-1]] + (cum_mass[-1] - cum_mass[edges[-1]]) / remaining
            )
            next_edge = max(edges[-1] + 1, int(np.searchsorted(cum_mass, target_mass)))
            edges.append(min(next_edge, len(order) - remaining + 1))
        leaf = np.searchsorted(edges, rank, "right") - 1
        is_rare = rank >= config.embedded
        second, first = divmod(rank - config.embedded, config.shared)
        self.row = np.where(is_rare, config.embedded + first, rank)
        self.second_row = np.where(is_rare, config.embedded + config.shared + second, 0)
        self.branch, self.twig = (
            part.astype(np.uint8) for part in divmod(leaf, config.branches)
        )
        self.log2_share = np.log2(mass[rank] / np.add.reduceat(mass, edges)[leaf])


def context_windows(
    ids: np.ndarray, offsets: np.ndarray, boundary_id: int, config: NetworkConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of ``window + 1`` ids, and the offsets of each text's windows.

    Every text is left-padded with ``boundary_id`` and terminated by one. Each of its ids, including
    the terminator, is among the final ``stride`` ids of exactly one window. The last window is
    right-padded with ``PADDING``.
    """
    lengths = np.diff(offsets)
    prefix_len = config.window - config.stride + 1
    n_windows = lengths // config.stride + 1
    padded_offsets = lengths_to_offsets(prefix_len + n_windows * config.stride)
    padded_ids = np.full(padded_offsets[-1], PADDING, np.int32)
    for dest, start, end in zip(padded_offsets + prefix_len, offsets, offsets[1:]):
        padded_ids[dest - prefix_len : dest + end - start + 1] = boundary_id
        padded_ids[dest : dest + end - start] = ids[start:end]
    starts = np.repeat(padded_offsets[:-1], n_windows) + config.stride * concat_ranges(
        0, n_windows
    )
    return sliding_window_view(padded_ids, config.window + 1)[
        starts
    ], lengths_to_offsets(n_windows)


def _fast_exp2_inplace(logits: np.ndarray) -> None:
    """Approximate ``2 ** logits`` in place for float32, interpolating linearly between integers.

    Each value is written into a float's exponent bits (Schraudolph, 1999), which is several times
    faster than the exact function and works equally well for a softmax.
    """
    logits.clip(-_EXPONENT_BIAS, _GREATEST_LOGIT, out=logits)
    logits += _EXPONENT_BIAS
    logits *= 1 << _MANTISSA_BITS
    logits.ravel().view(np.int32)[:] = logits.ravel()


@dataclass(frozen=True)
class Network:
    """A flat weight array with its network configuration and subword table."""

    shape: NetworkConfig
    subwords: SubwordTable
    weights: np.ndarray

    def restrain(self, decay: float) -> None:
        """Apply weight decay, then rescale and clip weights to keep attention logits in range.

        An out-of-range logit is clipped, so its gradient would otherwise grow it without bound.
        """
        self.weights[:] *= 1 - decay
        embedding, query, _, position_bias, _ = self.shape.split(self.weights)
        table_starts = [0, self.shape.embedded, self.shape.embedded + self.shape.shared]
        sq_norms = (
            np.einsum("ij,ij->i", rows, rows) for rows in (embedding, embedding @ query)
        )
        max_norms = (
            np.sqrt(np.maximum.reduceat(sq_norm, table_starts)) for sq_norm in sq_norms
        )
        logit_bound = math.prod(
            max(dedicated, first + second) for dedicated, first, second in max_norms
        )
        query /= max(1, logit_bound / (_GREATEST_LOGIT - _GREATEST_BIAS))
        position_bias.clip(-_GREATEST_BIAS, _GREATEST_BIAS, out=position_bias)


class ForwardPass:
    """A network's forward pass over a batch of windows."""

    def __init__(self, network: Network, windows: np.ndarray):
        self._shape, self._subwords = config, subwords = network.shape, network.subwords
        self._by_window = (len(windows), config.stride, config.width)
        self._distances = np.arange(-config.stride, 0)[:, None] - np.arange(
            -config.window, 0
        )
        embedding, self._query, self._value, position_bias, self._output = config.split(
            network.weights
        )
        self._rows = subwords.row.take(windows[:, :-1])
        self._rare = np.flatnonzero(self._rows >= config.embedded)
        self._second_rows = subwords.second_row[
            windows[divmod(self._rare, config.window)]
        ]
        hidden = self._attend(embedding, position_bias)
        self._predict(hidden, windows[:, -config.stride :].ravel())

    def _attend(self, embedding: np.ndarray, position_bias: np.ndarray) -> np.ndarray:
        """Apply causal self-attention with a residual connection at the scored positions."""
        _, stride, width = self._by_window
        self._inputs = inputs = embedding.take(self._rows, axis=0)
        inputs.reshape(-1, width)[self._rare] += embedding[self._second_rows]
        self._own = inputs[:, -stride:].reshape(-1, width)
        self._queries = (self._own @ self._query).reshape(self._by_window)
        # Normalize the softmax after the weighted sum, when there are fewer values to scale.
        self._attention = self._queries @ inputs.swapaxes(1, 2)
        self._attention += np.where(
            self._distances < 0, -np.inf, position_bias[self._distances]
        )
        _fast_exp2_inplace(self._attention)
        sums = self._attention.reshape(len(self._own), -1) @ np.ones_like(position_bias)
        self._scale = (1 / (sums + _TINY)).repeat(width).reshape(-1, width)
        self._context = (self._attention @ inputs).reshape(-1, width) * self._scale
        return self._own + self._context @ self._value

    def _predict(self, hidden: np.ndarray, targets: np.ndarray) -> None:
        """Compute both softmax levels, sorting targets by branch so each branch is contiguous."""
        branches = self._shape.branches
        branch = self._subwords.branch.take(targets)
        branch[targets == PADDING] = branches
        order = np.argsort(branch, kind="stable")
        branch = branch.take(order)
        offsets = np.searchsorted(
            branch, np.arange(branches + 1, dtype=branch.dtype)
        ).tolist()
        self._groups = [slice(start, end) for start, end in pairwise(offsets)]
        self._scored = order[: offsets[-1]]
        self._targets = targets.take(self._scored)
        self._hidden = np.ones((self._shape.width + 1, offsets[-1]), hidden.dtype)
        self._hidden[:-1] = hidden.take(self._scored, axis=0).T

        self._odds = np.empty((branches, 2, offsets[-1]), hidden.dtype)
        np.matmul(self._output[0], self._hidden, out=self._odds[:, 0])
        for layer, group in zip(self._output[1:], self._groups):
            np.matmul(layer, self._hidden[:, group], out=self._odds[:, 1, group])
        _fast_exp2_inplace(self._odds)
        self._totals = self._odds.sum(axis=0, initial=_TINY)
        labels_by_level = branch[: offsets[-1]], self._subwords.twig.take(self._targets)
        labels = np.concatenate(labels_by_level, dtype=np.int32)
        self._chosen = labels * len(labels) + np.arange(len(labels))

    def log2_probabilities(self) -> np.ndarray:
        """Return the log2 probability of each scored id in each window, or 0 for padding."""
        branch_probs, leaf_probs = (
            self._odds.take(self._chosen).reshape(2, -1) / self._totals
        )
        log2_shares = self._subwords.log2_share.take(self._targets)
        result = np.zeros(self._by_window[:2])
        result.ravel()[self._scored] = (
            np.log2(branch_probs * leaf_probs + _TINY) + log2_shares
        )
        return result

    def write_gradient(self, gradient: np.ndarray) -> None:
        """Write the gradient of the total negative log2 likelihood. This invalidates the pass."""
        d_embedding, d_query, d_value, d_position_bias, d_output = self._shape.split(
            gradient
        )
        n_windows, stride, width = self._by_window
        d_logits = self._odds
        inputs = self._inputs
        attention = self._attention
        d_logits *= 1 / self._totals
        d_logits.ravel()[self._chosen] -= 1
        d_output[0] = d_logits[:, 0] @ self._hidden.T
        # Padding positions index the extra row, which stays zero.
        d_hidden = np.zeros((len(self._scored) + 1, width), gradient.dtype)
        for layer, d_layer, group in zip(self._output[1:], d_output[1:], self._groups):
            np.matmul(d_logits[:, 1, group], self._hidden[:, group].T, out=d_layer)
            np.matmul(d_logits[:, 1, group].T, layer[:, :-1], out=d_hidden[group])
        d_hidden[:-1] += d_logits[:, 0].T @ self._output[0, :, :-1]
        inverse_order = np.full(n_windows * stride, len(self._scored))
        inverse_order[self._scored] = np.arange(len(self._scored))
        d_residual = d_hidden.take(inverse_order, axis=0)

        d_value[:] = self._context.T @ d_residual
        d_context = d_residual @ self._value.T * self._scale
        d_mean = (d_context * self._context) @ np.ones(width, gradient.dtype)
        d_context = d_context.reshape(self._by_window)
        d_scores = d_context @ inputs.swapaxes(1, 2)
        d_scores -= d_mean.reshape(n_windows, stride, 1)
        d_scores *= attention
        d_scores *= math.log(2)
        distances = np.maximum(self._distances, 0).ravel()
        d_position_bias[:] = np.bincount(distances, d_scores.sum(axis=0).ravel())
        d_queries = (d_scores @ inputs).reshape(-1, width)
        d_query[:] = self._own.T @ d_queries
        coefficients = np.concatenate([attention, d_scores], axis=1).swapaxes(1, 2)
        d_inputs = coefficients @ np.concatenate([d_context, self._queries], axis=1)
        d_inputs[:, -stride:] += (d_residual + d_queries @ self._query.T).reshape(
            self._by_window
        )
        for column, d_column in zip(d_inputs.reshape(-1, width).T, d_embedding.T):
            d_column[:] = np.bincount(self._rows.ravel(), column, len(d_column))
        np.add.at(
            d_embedding, self._second_rows, d_inputs.reshape(-1, width)[self._rare]
        )
