"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Chain edges connect adjacent tokens and use a full transition matrix. Skip edges connect distant mentions of the same
token and reward matching labels, so evidence propagates between mentions. Together, the two edge types form cycles.

All mentions of a token connect to a hub, the mention with the strongest evidence against label 0, so each is one edge
away from that evidence. The hub averages their incoming messages and sends back its belief excluding those messages.
If the messages were summed, enough uninformative mentions would outweigh any evidence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

# Bound on log-potentials that keeps products of potentials within floating-point range.
_LOG_RANGE = 40.0
# A message has converged when an update would change none of its log-odds by more than this.
_TOLERANCE = 1e-3
# Messages in a cycle can oscillate indefinitely. Damp a message more the more it is updated, to force convergence.
_REVISIONS_PER_HALVING = 32


@dataclass(frozen=True)
class Graph:
    """Token graph with one column of feature indices per token, and edges as rows of source and target indices.

    Each token has at most one outgoing and one incoming chain edge, directed from earlier to later tokens. Skip edges
    connect a token's first mention to each later one; inference moves their shared endpoint to the hub.
    """

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class Beliefs:
    """Approximate marginals (one column per token) and expected label-pair counts for each edge type."""

    tokens: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF with emission weights, transition weights and an agreement weight for matching labels on skip edges."""

    emissions: np.ndarray
    transitions: np.ndarray
    agreement: np.ndarray

    def infer(self, graph: Graph) -> Beliefs:
        """Run sum-product message passing to convergence, first on chain edges to select hubs, then on all edges.

        Only tokens whose belief changed resend messages, so disconnected components do not affect each other.
        """
        beliefs = np.ascontiguousarray(
            sum(self.emissions.take(indices, axis=0) for indices in graph.features).T
        )
        chain = np.exp(
            np.maximum(self.transitions - self.transitions.max(), -_LOG_RANGE)
        )
        skip = np.exp(
            self.agreement.clip(-_LOG_RANGE, _LOG_RANGE)
            * (np.eye(len(chain), dtype=np.float32) - 1)
        )

        chain_edges = _Edges(graph.chain, chain, beliefs.shape[1])
        _propagate_beliefs(beliefs, [chain_edges])
        skip_edges = _Edges(
            _connect_mentions_to_hubs(
                graph.skips, beliefs[1:].max(axis=0) - beliefs[0]
            ),
            skip,
            beliefs.shape[1],
        )
        _propagate_beliefs(beliefs, [skip_edges, chain_edges])
        return Beliefs(
            _softmax(beliefs),
            chain_edges.expected_pairs(beliefs),
            skip_edges.expected_pairs(beliefs),
        )


class _Edges:
    """Edges of one type and their log-space messages. Incoming messages are averaged per token and direction."""

    def __init__(
        self, endpoints: np.ndarray, potential: np.ndarray, n_tokens: int
    ) -> None:
        self._ends = endpoints
        self._potentials = (potential.T, potential)
        self._shares = [
            (1 / np.bincount(receivers)[receivers]).astype(np.float32)
            for receivers in endpoints[::-1]
        ]
        self._messages = np.zeros((2, len(potential), endpoints.shape[1]), np.float32)
        self._revisions = np.zeros(endpoints.shape, np.int32)
        self._heard = np.zeros((2, len(potential), n_tokens), np.float32)
        self.has_news = np.ones((2, n_tokens), bool)

    def send(self, beliefs: np.ndarray, direction: int) -> np.ndarray:
        """Send messages from endpoint row ``direction``, update ``beliefs`` in place and return the affected tokens."""
        edges = np.flatnonzero(self.has_news[direction].take(self._ends[direction]))
        self.has_news[direction] = False
        if not len(edges):
            return edges
        messages = np.log(
            self._potentials[direction]
            @ self._cavities(beliefs, direction, self._ends[direction].take(edges))
        )
        deltas = messages - messages[0] - self._messages[direction].take(edges, axis=1)
        deltas *= np.exp2(
            -(self._revisions[direction].take(edges) // _REVISIONS_PER_HALVING),
            dtype=np.float32,
        )
        unconverged = np.flatnonzero(np.abs(deltas).max(axis=0) > _TOLERANCE)
        edges = edges.take(unconverged)
        deltas = deltas.take(unconverged, axis=1)
        receivers = self._ends[1 - direction].take(edges)
        weights = self._shares[direction].take(edges)
        self._revisions[direction][edges] += 1
        for label, delta in enumerate(deltas):
            np.add.at(self._messages[direction, label], edges, delta)
            np.add.at(self._heard[direction, label], receivers, delta * weights)
            np.add.at(beliefs[label], receivers, delta * weights)
        return receivers

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        """Return the expected count of each label pair across these edges."""
        source, target = (
            self._cavities(beliefs, direction, self._ends[direction])
            for direction in range(2)
        )
        normalisers = (self._potentials[0] @ source * target).sum(axis=0)
        return self._potentials[1] * ((source / normalisers) @ target.T)

    def _cavities(
        self, beliefs: np.ndarray, direction: int, senders: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            beliefs.take(senders, axis=1)
            - self._heard[1 - direction].take(senders, axis=1)
        )


def fit_crf(
    batches: Sequence[tuple[Graph, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int = 4,
    learning_rate: float = 0.4,
) -> SkipChainCrf:
    """Fit a CRF to labelled graphs by maximising the Bethe approximation of the likelihood with AdaGrad.

    The agreement weight is fitted by iterative scaling. It must outweigh the combined features of an uninformative
    mention, and AdaGrad's step size decays too quickly for a single weight to grow that large.
    """
    parameters = [
        np.zeros(shape, np.float32)
        for shape in ((n_features, n_labels), (n_labels, n_labels))
    ]
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    model = SkipChainCrf(*parameters, np.zeros(1, np.float32))
    identity = np.eye(n_labels, dtype=np.float32)
    # Initialise from label priors. Uniform priors cause large early gradients that stall learning of frequent features.
    counts = 1 + sum(np.bincount(labels, minlength=n_labels) for _, labels in batches)
    model.emissions[:] = np.log(counts / np.max(counts)) / max(
        (len(graph.features) for graph, _ in batches), default=1
    )
    for _ in range(epochs):
        for graph, labels in batches:
            beliefs = model.infer(graph)
            one_hot = identity[labels]
            active_features, inverse = np.unique(
                graph.features.ravel(), return_inverse=True
            )
            residuals = np.tile(one_hot.T - beliefs.tokens, len(graph.features))
            gradients = [
                (
                    active_features,
                    np.column_stack(
                        [
                            np.bincount(inverse, row, len(active_features))
                            for row in residuals
                        ]
                    ),
                ),
                (
                    slice(None),
                    one_hot[graph.chain[0]].T @ one_hot[graph.chain[1]] - beliefs.chain,
                ),
            ]
            for parameter, accumulator, (indices, gradient) in zip(
                parameters, accumulators, gradients, strict=True
            ):
                accumulator[indices] += gradient**2
                parameter[indices] += (
                    learning_rate * gradient / np.sqrt(accumulator[indices])
                )
            n_mismatches = np.count_nonzero(
                labels[graph.skips[0]] != labels[graph.skips[1]]
            )
            model.agreement[:] += learning_rate * (
                np.log1p(beliefs.skips[identity == 0].sum()) - np.log1p(n_mismatches)
            )
            # Cap transitions at the 0 -> 0 weight, or a long enough sequence would switch labels without evidence.
            np.minimum(
                model.transitions, model.transitions[0, 0], out=model.transitions
            )
    return model


def _connect_mentions_to_hubs(
    skip_edges: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Reconnect each group of mentions to its highest-evidence mention, breaking ties by earliest position."""
    first_mentions, later_mentions = skip_edges
    max_evidence = evidence.copy()
    hub_by_group = np.full(len(evidence), len(evidence))
    np.maximum.at(max_evidence, first_mentions, evidence[later_mentions])
    for endpoints in skip_edges:
        is_max = evidence[endpoints] == max_evidence[first_mentions]
        np.minimum.at(hub_by_group, first_mentions[is_max], endpoints[is_max])
    hubs = hub_by_group[first_mentions]
    return np.array(
        [hubs, np.where(later_mentions == hubs, first_mentions, later_mentions)]
    )


def _propagate_beliefs(beliefs: np.ndarray, edge_sets: Sequence[_Edges]) -> None:
    schedule = list(product(edge_sets, range(2)))
    while any(edges.has_news.any() for edges in edge_sets):
        for edges, direction in schedule:
            updated_tokens = edges.send(beliefs, direction)
            for next_edges, next_direction in schedule:
                if (next_edges, next_direction) != (edges, 1 - direction):
                    next_edges.has_news[next_direction][updated_tokens] = True


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -_LOG_RANGE))
    return exp_logits / exp_logits.sum(axis=0)
