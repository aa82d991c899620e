"""Tree-structured conditional random field (CRF), with exact marginals from sum-product message passing.

Each node has a feature-based potential per state, and each edge has a potential per (parent state, child state)
pair. Message passing is vectorised over all nodes at the same depth, across all trees.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from patronage.llm.optimiser import Adam
from patronage.llm.texts import run_starts


class Trees(NamedTuple):
    """A batch of trees as per-node arrays: parent index, depth (0 for roots), parent edge type and feature ids."""

    parents: np.ndarray
    depths: np.ndarray
    links: np.ndarray
    features: np.ndarray


class TreeModel(NamedTuple):
    """CRF log-potentials, indexed by (feature, state) and by (edge type, parent state, child state)."""

    of_features: np.ndarray
    of_links: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal probabilities over states and over (parent state, node state) pairs."""
        depth_order = np.argsort(trees.depths, kind="stable")
        roots, *levels = np.split(
            depth_order, run_starts(trees.depths[depth_order])[1:]
        )
        subtree_scores = sum(
            self.of_features.take(feature_ids, axis=0)
            for feature_ids in trees.features.T
        )
        edge_probs = np.zeros((len(subtree_scores), *self.of_links.shape[1:]))
        for nodes in reversed(levels):
            edge_probs[nodes], message = _normalise(
                self.of_links[trees.links[nodes]] + subtree_scores[nodes, None, :]
            )
            np.add.at(subtree_scores, trees.parents[nodes], message)
        node_probs = np.empty_like(subtree_scores)
        node_probs[roots], _ = _normalise(subtree_scores[roots])
        for nodes in levels:
            edge_probs[nodes] *= node_probs[trees.parents[nodes], :, None]
            node_probs[nodes] = edge_probs[nodes].sum(axis=1)
        return node_probs, edge_probs

    def fit(
        self,
        batches: Sequence[tuple[Trees, np.ndarray]],
        steps: int = 240,
        weight_decay: float = 0.02,
    ) -> None:
        """Train in place by maximum likelihood with weight decay, cycling through the labelled batches."""
        optimisers = [Adam(weights, rate=0.0) for weights in self]
        for step in range(steps if batches else 0):
            trees, labels = batches[step % len(batches)]
            node_grads, edge_grads = self.marginals(trees)
            nodes = np.arange(len(labels))
            children = np.flatnonzero(trees.depths > 0)
            node_grads[nodes, labels] -= 1
            edge_grads[children, labels[trees.parents[children]], labels[children]] -= 1
            feature_grads, transition_grads = (
                weight_decay * weights for weights in self
            )
            for state, errors in enumerate(node_grads.T):
                repeated_errors = np.repeat(errors, trees.features.shape[1])
                feature_grads[:, state] += np.bincount(
                    trees.features.ravel(), repeated_errors, len(feature_grads)
                )
            np.add.at(transition_grads, trees.links, edge_grads)
            for optimiser, gradient in zip(
                optimisers, (feature_grads, transition_grads), strict=True
            ):
                optimiser.rate = 0.3 * (1 - step / steps)
                optimiser.step(gradient)


def _normalise(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp along the last axis."""
    max_logit = logits.max(axis=-1, keepdims=True)
    weights = np.exp(logits - max_logit)
    total = weights.sum(axis=-1, keepdims=True)
    return weights / total, (max_logit + np.log(total))[..., 0]
