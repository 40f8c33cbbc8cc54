"""A tree-structured conditional random field (CRF), with exact inference by sum-product message passing.

Every node has a state. An edge potential couples it to its parent's state, given the node's `features`, and a node
potential scores the node's own `evidence`. Edge potentials are normalised over the child's states, so children without
evidence do not affect their parent, however many there are. Trees are processed in batches, one level at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The state of every root's virtual parent.
ROOT_PARENT_STATE = 0

# Number of past updates that L-BFGS stores.
LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class Forest:
    """A forest stored as an array of parent indexes, with -1 for roots."""

    parents: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indexes grouped by depth, roots first."""
        depths = (self.parents >= 0).astype(np.intp)
        ancestors = self.parents.copy()
        while len(active := np.flatnonzero(ancestors >= 0)):
            depths[active] += depths[ancestors[active]]
            ancestors[active] = ancestors[ancestors[active]]
        return np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def upward(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate each node's value with those of all its descendants."""
        values = values.copy()
        for level in self.levels[:0:-1]:
            combine.at(values, self.parents[level], values[level])
        return values

    def downward(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate each node's value with those of all its ancestors."""
        values = values.copy()
        for level in self.levels[1:]:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def over_children(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate the values of each node's children, with zero as the initial value."""
        combined = np.zeros(len(values) + 1, values.dtype)
        combine.at(combined, self.parents, values)
        return combined[:-1]

    def of_parent(self, values: np.ndarray) -> np.ndarray:
        """Return the value of each node's parent, or zero for a root."""
        return values[self.parents] * (self.parents >= 0)


def sum_product(
    forest: Forest, edge_potentials: np.ndarray, log_evidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals, indexed by (parent state, state, node), and the forest's log partition function.

    `edge_potentials` has the same shape, and `log_evidence` holds the log node potentials by (state, node). The upward
    pass marginalises out each node and its subtree. In the downward pass, each node receives its parent's belief
    excluding its own message.
    """
    log_upward = log_evidence.copy()
    conditionals = []
    log_partition = 0.0
    for level in reversed(forest.levels):
        log_subtree = log_upward.take(level, axis=1)
        weighted = edge_potentials.take(level, axis=2) * np.exp(
            log_subtree - log_subtree.max(axis=0)
        )
        messages = weighted.sum(axis=1)
        conditionals.append(weighted / messages[:, None])
        log_messages = np.log(messages) + log_subtree.max(axis=0)
        if level is forest.levels[0]:
            log_partition = float(log_messages[ROOT_PARENT_STATE].sum())
        else:
            for received, sent in zip(log_upward, log_messages):
                np.add.at(received, forest.parents[level], sent)
    beliefs = np.zeros((len(edge_potentials), len(forest.parents) + 1))
    joint = np.empty_like(edge_potentials)
    beliefs[ROOT_PARENT_STATE, -1] = 1
    for level in forest.levels:
        joint[:, :, level] = level_joint = (
            conditionals.pop() * beliefs.take(forest.parents[level], axis=1)[:, None]
        )
        beliefs[:, level] = level_joint.sum(axis=0)
    return joint, log_partition


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: edge weights by (parent state, child state, feature), node weights by (state, evidence type)."""

    edge_weights: np.ndarray
    node_weights: np.ndarray

    def potentials(
        self, features: np.ndarray, evidence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute `edge_potentials` and `log_evidence` for `sum_product`. Both inputs have one row per node."""
        unnormalised = np.exp(
            np.tensordot(self.edge_weights, features.T, 1).clip(-100, 100)
        )
        return (
            unnormalised / unnormalised.sum(axis=1, keepdims=True),
            self.node_weights @ evidence.T,
        )

    def marginals(
        self, forest: Forest, features: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probabilities, indexed by (state, node)."""
        return sum_product(forest, *self.potentials(features, evidence))[0].sum(axis=0)

    def loss(
        self,
        forest: Forest,
        features: np.ndarray,
        evidence: np.ndarray,
        states: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of `states` and its flattened gradient (edge, then node weights)."""
        edge_potentials, log_evidence = self.potentials(features, evidence)
        residuals, log_partition = sum_product(forest, edge_potentials, log_evidence)
        observed = (
            np.append(states, ROOT_PARENT_STATE)[forest.parents],
            states,
            np.arange(len(states)),
        )
        residuals[observed] -= 1
        edge_grad = np.tensordot(
            residuals - edge_potentials * residuals.sum(axis=1, keepdims=True),
            features,
            1,
        )
        score = (
            np.log(edge_potentials[observed]).sum() + log_evidence[observed[1:]].sum()
        )
        return log_partition - score, np.append(
            edge_grad, residuals.sum(axis=0) @ evidence
        )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking (Armijo) line search."""
    (value, grad), history = objective(params), []
    for _ in range(steps):
        direction, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1] if history else (grad, grad * np.linalg.norm(grad))
        )
        direction = (
            direction
            * (param_delta @ grad_delta)
            / max(grad_delta @ grad_delta, 1e-300)
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = direction + param_delta * (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            )
        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * grad @ direction:
            direction = direction / 2
        if value - trial[0] < 1e-9:
            break
        if direction @ (trial[1] - grad) > 0:
            history = [*history, (direction, trial[1] - grad)][-LBFGS_HISTORY_SIZE:]
        params, (value, grad) = params + direction, trial
    return params


def fit_tree_model(
    forest: Forest,
    features: np.ndarray,
    evidence: np.ndarray,
    states: np.ndarray,
    num_states: int,
    penalty: float = 0.1,
    steps: int = 120,
) -> TreeModel:
    """Fit the model to `states` by maximum likelihood, with L2 regularisation of strength `penalty`."""
    num_edge_weights = features.shape[1] * num_states**2

    def build_model(params: np.ndarray) -> TreeModel:
        edge_weights, node_weights = np.split(params, [num_edge_weights])
        return TreeModel(
            edge_weights.reshape(num_states, num_states, -1),
            node_weights.reshape(num_states, -1),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = build_model(params).loss(forest, features, evidence, states)
        return loss + penalty * params @ params / 2, grad + penalty * params

    return build_model(
        _minimise_lbfgs(
            objective,
            np.zeros(num_edge_weights + evidence.shape[1] * num_states),
            steps,
        )
    )
