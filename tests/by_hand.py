"""Reference implementations of the metrics and logistic regression, for small arrays."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from darkhours.columns import LABEL


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(margins) + 1) / 2))


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def precision_recall_f1(labels, predictions) -> tuple[float, float, float]:
    """Return precision, recall and F1."""
    tp = np.sum(labels & predictions)
    n_pred = np.sum(predictions)
    n_pos = np.sum(labels)
    return (tp / n_pred, tp / n_pos, 2 * tp / (n_pred + n_pos)) if tp else (0, 0, 0)


class LogisticProblem:
    """Class-balanced, L2-regularized logistic regression. The first weight is the intercept."""

    def __init__(self, train_df: pd.DataFrame, features: Sequence[str]):
        self.features = list(features)
        self.centers = train_df[self.features].mean()
        self.spreads = train_df[self.features].std(ddof=0).replace(0, 1)
        self._design = self.design(train_df)
        self._labels = train_df[LABEL].to_numpy()
        self._row_weights = len(train_df) / 2 / np.bincount(self._labels)[self._labels]
        self._penalized = np.r_[0, np.ones(len(features))]

    def design(self, df: pd.DataFrame) -> np.ndarray:
        return np.c_[
            np.ones(len(df)), (df[self.features] - self.centers) / self.spreads
        ]

    def loss(self, weights: np.ndarray) -> float:
        log_odds = self._design @ weights
        losses = np.logaddexp(0, log_odds) - self._labels * log_odds
        return self._row_weights @ losses + self._penalized @ weights**2 / 2

    def optimum(self) -> np.ndarray:
        """Find the optimal weights using Newton's method with step halving."""
        design, weights = self._design, np.zeros(len(self._penalized))
        for _ in range(40):
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            gradient = design.T @ (self._row_weights * (probs - self._labels))
            hessian = (design.T * (self._row_weights * probs * (1 - probs))) @ design
            step = np.linalg.solve(
                hessian + np.diag(self._penalized), gradient + self._penalized * weights
            )
            weights = min(
                (weights - step / 2**halvings for halvings in range(8)), key=self.loss
            )
        return weights

    def best_ranking(self, test_df: pd.DataFrame) -> tuple[float, float]:
        """Return the ROC AUC and average precision of the optimal weights on ``test_df``."""
        scores = self.design(test_df) @ self.optimum()
        return roc_auc(test_df[LABEL], scores), average_precision(
            test_df[LABEL], scores
        )
