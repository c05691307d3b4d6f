"""A pairwise conditional random field on a graph with cycles (Sutton and McCallum, 2004).

Marginals are estimated by loopy belief propagation and used to compute the training gradient.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbline.llm.batches import run_starts


class Edges(NamedTuple):
    """Edges that share a potential table. ``left`` is sorted and ``right`` has no duplicates.

    If ``agreement`` is set, the weights are symmetric and apply only to differing labels.
    """

    left: np.ndarray
    right: np.ndarray
    agreement: bool


class Graph(NamedTuple):
    """CRF input: each node's ``document``, a ``features`` row per template, and edges by type."""

    document: np.ndarray
    features: np.ndarray
    edges: Sequence[Edges]


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials: ``weights[label, feature]`` and ``couplings[edge type, left, right]``.

    The columns of ``weights`` follow the sorted ``features``, with a final all-zero column for
    unknown features.
    """

    features: np.ndarray
    weights: np.ndarray
    couplings: np.ndarray
    sweeps: int = 4

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label (rows) at each node (columns)."""
        return _softmax(self._propagate(self._numbered(graph))[0])

    @staticmethod
    def fit(
        graph: Graph, labels: np.ndarray, n_labels: int, steps: int = 60
    ) -> "RandomField":
        """Maximise the likelihood of ``labels`` under a Gaussian prior, using Adam.

        Features seen in fewer than three documents are dropped to avoid memorising names.
        """
        features, feature_ids = np.unique(graph.features, return_inverse=True)
        doc_feature_pairs = np.unique(
            graph.document * len(features) + feature_ids.reshape(graph.features.shape)
        )
        frequent_features = features[
            np.bincount(doc_feature_pairs % len(features)) >= 3
        ]
        model = RandomField(
            frequent_features,
            np.zeros((n_labels, len(frequent_features) + 1), np.float32),
            np.zeros((len(graph.edges), n_labels, n_labels), np.float32),
        )
        graph = model._numbered(graph)
        parameters = model.weights, model.couplings
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        targets = np.eye(n_labels, dtype=np.float32)[:, labels]
        for step in range(1, steps + 1):
            learning_rate = 0.5 * (1 - step / (steps + 1))
            grads = model._gradient(graph, targets)
            for param, first_moment, second_moment, grad in zip(
                parameters, first_moments, second_moments, grads
            ):
                grad -= 0.1 * param
                first_moment += 0.3 * (grad - first_moment)
                second_moment += 0.1 * (grad**2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.9**step)) + 0.2
                param += learning_rate * first_moment / (1 - 0.7**step) / denominator
            model.weights[:, -1] = 0
        return model

    def _numbered(self, graph: Graph) -> Graph:
        """Return the graph with each feature replaced by its column index in ``weights``."""
        columns = np.searchsorted(self.features, graph.features)
        columns[np.pad(self.features, (0, 1))[columns] != graph.features] = len(
            self.features
        )
        return graph._replace(features=columns)

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return log beliefs and, per edge type, the messages to the left and right endpoints.

        The number of sweeps is fixed so that a document's result does not depend on the other
        documents in its batch.
        """
        beliefs = sum(
            self.weights.take(template, axis=1) for template in graph.features
        )
        messages = [
            np.zeros((2, len(beliefs), len(e.left)), np.float32) for e in graph.edges
        ]
        for _ in range(self.sweeps):
            for (left, right, _), potentials, edge_messages in zip(
                graph.edges, np.exp(self.couplings), messages
            ):
                if not len(left):
                    continue
                group_starts = run_starts(left)
                to_left = np.log(
                    potentials
                    @ _softmax(beliefs.take(right, axis=1) - edge_messages[1])
                )
                to_left -= to_left[0]
                beliefs[:, left[group_starts]] += np.add.reduceat(
                    to_left - edge_messages[0], group_starts, axis=1
                )
                to_right = np.log(
                    potentials.T @ _softmax(beliefs.take(left, axis=1) - to_left)
                )
                beliefs[:, right] += to_right - edge_messages[1]
                edge_messages[0], edge_messages[1] = to_left, to_right
        return beliefs, messages

    def _gradient(
        self, graph: Graph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for features and for label pairs."""
        beliefs, messages = self._propagate(graph)
        features = graph.features.ravel()
        n_templates = len(graph.features)
        weight_grads = [
            np.bincount(
                features, np.tile(residuals, n_templates), self.weights.shape[1]
            )
            for residuals in targets - _softmax(beliefs)
        ]
        coupling_grads = []
        for edges, potentials, edge_messages in zip(
            graph.edges, np.exp(self.couplings), messages
        ):
            left = _softmax(beliefs[:, edges.left] - edge_messages[0])
            right = _softmax(beliefs[:, edges.right] - edge_messages[1])
            expected = potentials * (
                left / (left * (potentials @ right)).sum(axis=0) @ right.T
            )
            grad = targets[:, edges.left] @ targets[:, edges.right].T - expected
            if edges.agreement:
                grad = grad + grad.T
                np.fill_diagonal(grad, 0)
            coupling_grads.append(grad)
        return np.array(weight_grads, np.float32), np.array(coupling_grads, np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Convert log scores to probabilities, clipping to avoid slow subnormal arithmetic."""
    probs = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    probs /= probs.sum(axis=0)
    return probs
