"""A tree-structured conditional random field (CRF) with exact marginals via sum-product message passing.

Unary potentials are linear in the node features, and pairwise potentials depend on the states of parent and child.
Message passing is vectorized over all nodes at the same depth across all trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillstone.llm.frames import lengths_to_offsets, find_run_bounds


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays of parent indices (-1 for a root), depths and features."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @staticmethod
    def of(trees: Sequence[Forest]) -> Forest:
        offsets = lengths_to_offsets([len(tree.parents) for tree in trees])
        parents = [
            tree.parents + offset * (tree.parents >= 0)
            for tree, offset in zip(trees, offsets, strict=False)
        ]
        depths = [tree.depths for tree in trees]
        features = [tree.features for tree in trees]
        return Forest(*map(np.concatenate, (parents, depths, features)))

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        order = np.argsort(self.depths, kind="stable")
        return [
            order[start:end] for start, end in find_run_bounds(self.depths[order])[1:]
        ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TreeCrf:
    """CRF log potentials: unary ``weights`` (feature, state) and pairwise ``couplings`` (parent state, child state)."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected edge count for each state pair."""
        pairwise = np.exp(self.couplings)
        logits = forest.features @ self.weights
        subtree_beliefs = np.empty_like(logits)
        upward_messages = np.empty_like(logits)
        for level in reversed(forest.levels):
            subtree_beliefs[level] = _softmax(logits[level])
            upward_messages[level] = subtree_beliefs[level] @ pairwise.T
            np.add.at(logits, forest.parents[level], np.log(upward_messages[level]))

        beliefs = _softmax(logits)
        edge_counts = np.zeros_like(pairwise)
        for level in forest.levels:
            # Divide this child's message out of the parent's belief to avoid double counting it.
            downward_messages = beliefs[forest.parents[level]] / upward_messages[level]
            beliefs[level] = subtree_beliefs[level] * (downward_messages @ pairwise)
            edge_counts += pairwise * (downward_messages.T @ subtree_beliefs[level])
        return beliefs, edge_counts


def fit_tree_crf(
    forest: Forest,
    labels: np.ndarray,
    n_states: int,
    steps: int = 120,
    penalty: float = 0.1,
) -> TreeCrf:
    """Maximize the log-likelihood of the node ``labels`` with an L2 ``penalty``, using ``steps`` Adam iterations."""
    one_hot = np.eye(n_states)[labels]
    is_child = forest.parents >= 0
    observed_edges = one_hot[forest.parents[is_child]].T @ one_hot[is_child]
    forest = Forest(forest.parents, forest.depths, forest.features.astype(np.float64))
    params = np.zeros((forest.features.shape[1] + n_states, n_states))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        beliefs, expected_edges = TreeCrf(
            params[:-n_states], params[-n_states:]
        ).marginals(forest)
        grad = (
            np.vstack(
                [
                    forest.features.T @ (one_hot - beliefs),
                    observed_edges - expected_edges,
                ]
            )
            - penalty * params
        )
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        learning_rate = 0.6 * (1 - (step - 1) / steps)
        params += (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-9)
        )
    return TreeCrf(params[:-n_states], params[-n_states:])
