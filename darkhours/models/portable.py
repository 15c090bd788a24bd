"""Models in plain Python that follow the ``classes_`` and ``predict_proba`` convention.

They run inside tasks, on batches of rows. This module is sent along with them, so executors
need only numpy and pandas, not this library.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Swapper(ABC):
    """A model that can tell cheaply what it would give if one feature had another value."""

    @abstractmethod
    def risks(self, features: pd.DataFrame) -> np.ndarray:
        """Each row's probability of class 1."""

    @abstractmethod
    def swapped_risks(
        self, features: pd.DataFrame, donors: pd.DataFrame
    ) -> dict[str, np.ndarray]:
        """Per feature that the model names: the ``risks`` with that one taken from ``donors``."""


class ScaledLogisticScorer(Swapper):
    """A logistic model whose terms are each a feature, its center, its spread and its weight."""

    def __init__(
        self, intercept: float, terms: Iterable[tuple[str, float, float, float]]
    ):
        self._intercept = intercept
        self._terms = list(terms)

    def _contributions(self, features: pd.DataFrame) -> list[np.ndarray]:
        return [
            weight * (features[name].to_numpy(dtype=float) - center) / (spread or 1)
            for name, center, spread, weight in self._terms
        ]

    def _risks(self, contributions: Iterable[np.ndarray], size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (
                1 + np.exp(-sum(contributions, np.full(size, float(self._intercept))))
            )

    def risks(self, features: pd.DataFrame) -> np.ndarray:
        return self._risks(self._contributions(features), len(features))

    def swapped_risks(
        self, features: pd.DataFrame, donors: pd.DataFrame
    ) -> dict[str, np.ndarray]:
        names = [term[0] for term in self._terms]
        choices = list(
            zip(names, self._contributions(features), self._contributions(donors))
        )
        return {
            swapped: self._risks(
                (given if name == swapped else own for name, own, given in choices),
                len(features),
            )
            for swapped in names
        }


class NodeForest(Swapper):
    """A forest given as one row per node, as the registry holds those trained elsewhere.

    A row goes left where its feature is at most the node's ``cut``. Its value for class 1 is the
    mean ``probability`` of the leaves that it reaches.
    """

    classes_ = (0, 1)

    def __init__(self, nodes: pd.DataFrame):
        index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        is_leaf = nodes["left_no"].to_numpy() == -1
        left, right = (
            index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_no", child]]))
            for child in ("left_no", "right_no")
        )
        # A leaf is its own child, so all rows of a batch can take the same number of steps.
        own = np.arange(len(nodes))
        self._children = np.where(
            is_leaf[:, None], own[:, None], np.column_stack([left, right])
        )
        codes, names = pd.factorize(nodes["feature"].mask(is_leaf))
        self.features = list(names)
        self._feature = np.maximum(codes, 0)
        self._cut = nodes["cut"].to_numpy()
        self._value = nodes["probability"].to_numpy()
        self._depths = {
            root: self._depth(root, is_leaf) for root in own[nodes["node_no"] == 0]
        }
        self.always_in_range = bool(nodes["probability"][is_leaf].between(0, 1).all())

    def _depth(self, root: int, is_leaf: np.ndarray) -> int:
        level = np.array([root])
        for depth in range(len(is_leaf)):
            if (level < 0).any():
                break
            if is_leaf[level].all():
                return depth
            level = np.unique(self._children[level[~is_leaf[level]]])
        raise ValueError("a tree has a missing node or a cycle")

    def _flat(self, features: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """The values row after row, and where each row starts among them."""
        values = features[self.features].to_numpy(dtype=float).ravel()
        return values, np.arange(len(features)) * len(self.features)

    def _step(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self._children.ravel()[2 * at + (values > self._cut[at])]

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        values, row_starts = self._flat(features)
        total = np.zeros(len(features))
        for root, depth in self._depths.items():
            at = np.full(len(features), root)
            for _ in range(depth):
                at = self._step(at, values[row_starts + self._feature[at]])
            total += self._value[at]
        risk = total / len(self._depths)
        return np.column_stack([1 - risk, risk])

    def risks(self, features: pd.DataFrame) -> np.ndarray:
        return np.where(
            features.isna().any(axis=1), np.nan, self.predict_proba(features)[:, 1]
        )

    def swapped_risks(
        self, features: pd.DataFrame, donors: pd.DataFrame
    ) -> dict[str, np.ndarray]:
        """A row walks a tree again only from a node at which its donor's value turns off."""
        (values, row_starts), (given, _) = self._flat(features), self._flat(donors)
        total = np.zeros(len(values))
        for root, depth in self._depths.items():
            at, detours = np.full(len(features), root), []
            for level in range(depth):
                cells = row_starts + self._feature[at]
                at, other = self._step(at, values[cells]), self._step(at, given[cells])
                turning = np.flatnonzero(at != other)
                starts = row_starts[turning]
                swapped = cells[turning]
                other = other[turning]
                taken = given[swapped]
                for _ in range(level + 1, depth):
                    cells = starts + self._feature[other]
                    other = self._step(
                        other, np.where(cells == swapped, taken, values[cells])
                    )
                detours.append((swapped, self._value[other]))
            leaves = np.repeat(self._value[at], len(self.features))
            # Where a feature could turn a row off at several nodes, the one nearest the root does.
            for swapped, reached in reversed(detours):
                leaves[swapped] = reached
            total += leaves
        means = total.reshape(len(features), len(self.features)).T / len(self._depths)
        gaps, donor_gaps = features.isna(), donors.isna()
        missing = gaps.to_numpy().sum(axis=1)
        return {
            name: np.where(
                (missing > gaps[name].values) | donor_gaps[name].values, np.nan, mean
            )
            for name, mean in zip(self.features, means)
        }


class RuleOfThumb:
    """A hand-set model for use before any is trained: risk rises with size and recurrence."""

    classes_ = (1, 0)

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        log_odds = (
            -4.5
            + 1.5 * features["max_customers_out"] / 5000
            + 0.4 * features["rolling_7_day_major_outages"]
        )
        risk = 1 / (1 + np.exp(-log_odds))
        return np.column_stack([risk, 1 - risk])


class LinearOdds:
    """A hand-set logistic model that takes its inputs by position, one for each divisor."""

    def __init__(self, intercept: float, *divisors: float):
        self._intercept = intercept
        self._divisors = np.array(divisors)

    def predict_proba(self, inputs: pd.DataFrame) -> np.ndarray:
        log_odds = self._intercept + (inputs.to_numpy() / self._divisors).sum(axis=1)
        risk = np.exp(-np.logaddexp(0, -log_odds))
        return np.column_stack([1 - risk, risk])
