"""Skip-chain conditional random field (Sutton and McCallum, 2004).

Edges connect adjacent tokens and distant mentions of the same token, so the graph has cycles.
Marginals are approximated by loopy belief propagation, both for inference and for training.

All edges of one type share a potential that rewards equal labels at both endpoints. The potential
is the same for every label, so a frequently repeated token is not biased towards any of them.
"""

from dataclasses import dataclass

import numpy as np

from muster.llm.arrays import HashIndex

_IMPOSSIBLE_SCORE = -60.0
_MIN_FEATURE_COUNT = 8
_MAX_COUPLING = 12.0

# Adam's learning rate and the update rates (1 - beta) of its first and second moments.
_LEARNING_RATE = 0.3
_MEAN_RATE = 0.2
_SQUARE_RATE = 0.1


@dataclass(frozen=True)
class Graph:
    """Token graph for a batch of texts, with one node per token and no edges between texts.

    ``features`` holds feature hashes with shape (templates, nodes), and ``values`` the feature
    values. ``fixed`` is the label each node is clamped to, or -1 if unconstrained. ``edges`` has
    one (2, n_edges) array per edge type, with earlier nodes in row 0 and later nodes in row 1.
    """

    features: np.ndarray
    values: np.ndarray
    fixed: np.ndarray
    edges: list[np.ndarray]


@dataclass(frozen=True)
class SkipChainField:
    """CRF model: per-label ``weights`` for known ``features``, and ``couplings`` per edge type."""

    features: HashIndex
    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 150,
        l2_penalty: float = 0.02,
    ) -> "SkipChainField":
        """Fit the model by maximising the L2-regularised likelihood of ``labels``."""
        hashes, counts = np.unique(graph.features, return_counts=True)
        features = HashIndex(hashes[counts >= _MIN_FEATURE_COUNT])
        weights = np.zeros((n_labels, len(features) + 1), np.float32)
        model = cls(features, weights, np.zeros(len(graph.edges), np.float32))

        # Messages are warm-started from the previous step, so a few sweeps per update are enough.
        propagation = _BeliefPropagation(model, graph)
        parameters = model.weights, model.couplings
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(steps):
            propagation.sweep(2)
            gradients = propagation.gradients(labels)
            for param, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                gradient -= l2_penalty * param
                mean += _MEAN_RATE * (gradient - mean)
                mean_square += _SQUARE_RATE * (gradient**2 - mean_square)
                param += (
                    _LEARNING_RATE
                    * (1 - step / steps)
                    * mean
                    / (np.sqrt(mean_square) + 0.1)
                )
            model.couplings.clip(0, _MAX_COUPLING, out=model.couplings)
        return model

    def marginals(self, graph: Graph, n_sweeps: int = 16) -> np.ndarray:
        """Return the marginal probability of each label (row) at each node (column).

        The number of sweeps is fixed, so a text's result does not depend on the rest of its batch.
        """
        propagation = _BeliefPropagation(self, graph)
        propagation.sweep(n_sweeps)
        return _softmax(propagation.beliefs)


class _BeliefPropagation:
    """Log-space sum-product messages, stored as all forward and then all backward messages."""

    def __init__(self, model: SkipChainField, graph: Graph):
        self._field, self._graph = model, graph
        self._features = model.features.find(graph.features.ravel()).reshape(
            graph.features.shape
        )
        self._values = graph.values * (self._features >= 0)
        self._linked, endpoints = np.unique(np.hstack(graph.edges), return_inverse=True)
        self._senders = endpoints.reshape(2, -1)
        self._kinds = np.repeat(
            range(len(graph.edges)), [edges.shape[1] for edges in graph.edges]
        )
        self._messages = np.zeros(
            (len(model.weights), *self._senders.shape), np.float32
        )
        self.beliefs = np.zeros((len(model.weights), len(graph.fixed)), np.float32)

    def sweep(self, n_sweeps: int) -> None:
        weights = self._field.weights
        fixed = self._graph.fixed
        self.beliefs[:] = 0
        for features, values in zip(self._features, self._values):
            self.beliefs += weights.take(features, axis=1) * values
        clamped = np.flatnonzero(fixed >= 0)
        self.beliefs[:, clamped] = _IMPOSSIBLE_SCORE
        self.beliefs[fixed[clamped], clamped] = 0

        unary_scores = self.beliefs.take(self._linked, axis=1)
        gains = self._gains()
        for _ in range(n_sweeps):
            self._messages = np.log(
                1 + gains * self._cavities(unary_scores + self._received())
            )
        self.beliefs[:, self._linked] += self._received()

    def gradients(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and coupling gradients, as observed minus expected counts."""
        n_labels, n_features = self._field.weights.shape
        residuals = np.eye(n_labels, dtype=np.float32)[:, labels] - _softmax(
            self.beliefs
        )
        features = self._features.ravel() % n_features
        weight_grads = [
            np.bincount(features, (self._values * row).ravel(), n_features)
            for row in residuals
        ]

        chance_agreement = (
            self._cavities(self.beliefs.take(self._linked, axis=1))
            .prod(axis=1)
            .sum(axis=0)
        )
        expected = (
            (1 + self._gains())
            * chance_agreement
            / (1 + self._gains() * chance_agreement)
        )
        observed = np.equal(*labels[self._linked[self._senders]])
        coupling_grads = np.bincount(
            self._kinds, observed - expected, len(self._field.couplings)
        )
        return np.array(weight_grads, float), coupling_grads.astype(float)

    def _gains(self) -> np.ndarray:
        """Return each edge's relative gain for equal labels, ``exp(coupling) - 1``."""
        return np.expm1(self._field.couplings)[self._kinds]

    def _received(self) -> np.ndarray:
        receivers = self._senders[::-1].ravel()
        n_nodes = len(self._linked)
        sums = [
            np.bincount(receivers, messages.ravel(), n_nodes)
            for messages in self._messages
        ]
        return np.array(sums, np.float32)

    def _cavities(self, linked_beliefs: np.ndarray) -> np.ndarray:
        """Return cavity distributions: each sender's belief excluding its receiver's message."""
        return _softmax(
            linked_beliefs.take(self._senders, axis=1) - self._messages[:, ::-1]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), _IMPOSSIBLE_SCORE))
    return exp_logits / exp_logits.sum(axis=0)
