"""Tests for sum-product message passing against enumeration of all state assignments."""

from itertools import product

import numpy as np
import pytest

from orderloom.llm.tree_model import (
    ROOT_PARENT_STATE,
    TreeModel,
    Forest,
    fit_tree_model,
    sum_product,
)

TREES = Forest(np.array([2, 2, 4, 4, -1, -1, 5]))


@pytest.mark.parametrize("seed", range(3))
def test_marginals_match_full_enumeration(seed):
    rng = np.random.default_rng(seed)
    nodes = np.arange(7)
    edges = rng.random((3, 3, 7))
    log_evidence = rng.normal(0, 2, (3, 7))
    expected = np.zeros((3, 3, 7))
    for states in map(np.array, product(range(3), repeat=7)):
        indices = np.append(states, ROOT_PARENT_STATE)[TREES.parents], states, nodes
        expected[indices] += edges[indices].prod() * np.exp(
            log_evidence[states, nodes].sum()
        )
    joint, log_partition = sum_product(TREES, edges, log_evidence)
    assert log_partition == pytest.approx(np.log(expected[:, :, 0].sum()))
    assert joint == pytest.approx(expected / expected[:, :, 0].sum())


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    data = (
        TREES,
        rng.normal(size=(7, 2)),
        rng.normal(size=(7, 1)),
        rng.integers(3, size=7),
    )
    params = rng.random(21)

    def loss(weights):
        return TreeModel(
            weights[:18].reshape(3, 3, 2), weights[18:].reshape(3, 1)
        ).loss(*data)

    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in np.eye(21) * 1e-6
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_infers_state_from_sibling_when_node_has_no_evidence():
    trees = Forest(np.array([2, 2, -1, 5, 5, -1]))
    states = np.array([0, 0, 0, 1, 1, 1])
    features = np.column_stack([trees.parents < 0, trees.parents >= 0]) * 1.0
    evidence = np.array([[-1.0], [0], [0], [1], [0], [0]])
    model = fit_tree_model(trees, features, evidence, states, 2, penalty=0.001)
    assert model.marginals(trees, features, evidence)[1] == pytest.approx(
        states, abs=0.03
    )


def test_aggregates_values_along_tree():
    ones = np.ones(7, int)
    assert TREES.upward(ones).tolist() == [1, 1, 3, 1, 5, 2, 1]
    assert TREES.downward(ones).tolist() == [3, 3, 2, 2, 1, 1, 2]
    assert TREES.of_parent(TREES.over_children(ones)).tolist() == [2, 2, 2, 2, 0, 0, 1]
