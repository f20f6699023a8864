"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorized over many texts.

Adjacent tokens are connected as in a linear chain. Distant mentions of the same entity are
connected by *skip* edges, which share one additional potential. The resulting cycles make exact
inference intractable, so marginals are approximated by loopy belief propagation. Arrays have one
row per label and one column per token or edge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNOBSERVED = -1

_MAX_SWEEPS = 12
_CONVERGENCE_TOLERANCE = 1e-2
_PROBABILITY_FLOOR = 1e-20


@dataclass(frozen=True)
class Graph:
    """Tokens and their edges.

    ``features`` has a row of weight indices per feature template. ``chained`` flags whether each
    token but the last is connected to the next. Skip edge ``i`` connects ``mentions[i]`` to
    ``hubs[i]``; a token is the mention of at most one edge, and a mention cannot also be a hub.
    ``observed`` holds the known labels.
    """

    features: np.ndarray
    chained: np.ndarray
    mentions: np.ndarray
    hubs: np.ndarray
    observed: np.ndarray


def _normalize(values: np.ndarray) -> np.ndarray:
    values *= 1 / values.sum(axis=0)
    values += _PROBABILITY_FLOOR
    return values


def _softmax(logits: np.ndarray) -> np.ndarray:
    return _normalize(np.exp(logits - logits.max(axis=0)))


def _expected_pair_counts(
    potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Sum pairwise marginals over edges, given endpoint beliefs that exclude the edge's message."""
    return potential * ((left / ((potential.T @ left) * right).sum(axis=0)) @ right.T)


def _pair_counts(left: np.ndarray, right: np.ndarray, num_labels: int) -> np.ndarray:
    return np.bincount(left * num_labels + right, minlength=num_labels**2).reshape(
        num_labels, num_labels
    )


@dataclass(frozen=True)
class SkipChain:
    """CRF log potentials: a row of label weights per feature, and one matrix per edge type."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, ...]:
        """Return the beliefs and the forward, backward, hub-to-mention and mention-to-hub messages."""
        scores = sum(self.unary.take(template, axis=0) for template in graph.features)
        unary = _softmax(np.ascontiguousarray(scores.T))
        observed_idx = np.flatnonzero(graph.observed != UNOBSERVED)
        unary[:, observed_idx] = _PROBABILITY_FLOOR
        unary[graph.observed[observed_idx], observed_idx] = 1

        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        chain_ends = np.flatnonzero(~graph.chained)
        hubs, hub_idx = np.unique(graph.hubs, return_inverse=True)
        forward = np.ones_like(unary)
        backward = np.ones_like(unary)
        with_skips = unary.copy()
        beliefs = unary
        for _ in range(_MAX_SWEEPS):
            mention_beliefs, hub_beliefs = (
                _normalize(unary[:, nodes] * forward[:, nodes] * backward[:, nodes])
                for nodes in (graph.mentions, hubs)
            )
            to_hubs = skip.T @ mention_beliefs
            # A hub may have thousands of mentions, so accumulate their messages in log space.
            # Mask messages to observed hubs so that they cannot override a known label.
            log_messages = np.log(to_hubs) * (graph.observed[graph.hubs] == UNOBSERVED)
            log_totals = np.array(
                [np.bincount(hub_idx, row, len(hubs)) for row in log_messages],
                unary.dtype,
            )
            to_mentions = skip @ _softmax(
                (log_totals + np.log(hub_beliefs))[:, hub_idx] - log_messages
            )
            with_skips[:, graph.mentions] = _normalize(
                unary[:, graph.mentions] * to_mentions
            )
            with_skips[:, hubs] = _softmax(log_totals + np.log(unary[:, hubs]))

            forward[:, 1:] = _normalize(chain.T @ (with_skips * forward))[:, :-1]
            backward[:, :-1] = _normalize(chain @ (with_skips * backward))[:, 1:]
            forward[:, chain_ends + 1] = backward[:, chain_ends] = 1
            prev_beliefs = beliefs
            beliefs = _normalize(with_skips * forward * backward)
            if np.abs(beliefs - prev_beliefs).max(initial=0) < _CONVERGENCE_TOLERANCE:
                break
        return beliefs, forward, backward, to_mentions, to_hubs

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return each token's approximate label marginals, conditioned on the observed labels."""
        return self._propagate(graph)[0]

    def gradients(self, graph: Graph, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the active feature indices and the unary, chain and skip log-loss gradients."""
        beliefs, forward, backward, to_mentions, to_hubs = self._propagate(graph)
        num_labels = len(beliefs)
        left = np.flatnonzero(graph.chained)
        edge_gradients = []
        for potential, endpoints, messages in (
            (self.chain, (left, left + 1), (backward[:, left], forward[:, left + 1])),
            (self.skip, (graph.mentions, graph.hubs), (to_mentions, to_hubs)),
        ):
            cavity_beliefs = (
                _normalize(beliefs[:, nodes] / message)
                for nodes, message in zip(endpoints, messages)
            )
            empirical_counts = _pair_counts(
                *(labels[nodes] for nodes in endpoints), num_labels
            )
            edge_gradients.append(
                _expected_pair_counts(np.exp(potential), *cavity_beliefs)
                - empirical_counts
            )
        beliefs[labels, np.arange(len(labels))] -= 1
        active_features, feature_idx = np.unique(
            graph.features.ravel(), return_inverse=True
        )
        errors = (np.tile(row, len(graph.features)) for row in beliefs)
        unary_gradient = np.column_stack(
            [np.bincount(feature_idx, row, len(active_features)) for row in errors]
        )
        return active_features, unary_gradient, *edge_gradients

    def fitted(
        self,
        examples: Sequence[tuple[Graph, np.ndarray]],
        epochs: int,
        learning_rate: float = 0.5,
    ) -> "SkipChain":
        """Return a copy of this model trained with AdaGrad on batches of labelled tokens."""
        model = SkipChain(self.unary.copy(), self.chain.copy(), self.skip.copy())
        params = (model.unary, model.chain, model.skip)
        accumulators = [np.ones_like(param) for param in params]
        for graph, labels in list(examples) * epochs:
            active_features, *gradients = model.gradients(graph, labels)
            for param, acc, rows, gradient in zip(
                params, accumulators, (active_features, ..., ...), gradients
            ):
                acc[rows] += gradient**2
                param[rows] -= learning_rate * gradient / np.sqrt(acc[rows])
        return model
