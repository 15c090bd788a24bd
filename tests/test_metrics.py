import numpy as np
import pytest

from darkhours.models import metrics
from tests import by_hand
from tests.builders import make_df
from tests.compare import values

SCORES_SCHEMA = "model string, label int, probability double"
GROUP_COLUMNS = ["model"]


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray]:
    """Labels and probabilities with many ties, some of them exactly on a threshold."""
    rng = np.random.default_rng(4)
    probabilities = rng.integers(0, 101, 800) / 100
    return (rng.random(800) < probabilities**2).astype(int), probabilities


@pytest.fixture(scope="module")
def scores(spark, sample):
    return make_df(
        spark,
        SCORES_SCHEMA,
        [("m", int(label), float(score)) for label, score in zip(*sample)],
    )


def test_ranking_metrics_match_reference_implementation(
    scores, sample, many_partitions
):
    expected = (by_hand.roc_auc(*sample), by_hand.average_precision(*sample))
    metrics_df = metrics.compute_ranking_metrics(scores, GROUP_COLUMNS)
    assert values(metrics_df, "roc_auc", "average_precision") == [
        pytest.approx(expected, abs=1e-12)
    ]


def test_ranking_metrics_edge_cases(spark):
    rows = [
        *(("all tied", label, 0.3) for label in (1, 0, 0, 0)),
        ("barely perfect", 1, 0.5 + 1e-16),
        ("barely perfect", 0, 0.5),
        ("no negatives", 1, 0.2),
        ("no positives", 0, 0.2),
    ]
    metrics_df = metrics.compute_ranking_metrics(
        make_df(spark, SCORES_SCHEMA, rows), GROUP_COLUMNS
    )
    assert values(metrics_df, "model", "roc_auc", "average_precision") == [
        ("all tied", 0.5, 0.25),
        ("barely perfect", 1.0, 1.0),
        ("no negatives", None, 1.0),
        ("no positives", None, None),
    ]


def test_sweep_thresholds_are_inclusive_and_prediction_threshold_is_exclusive(
    scores, sample
):
    labels, probabilities = sample
    sweep = [
        (t, *by_hand.precision_recall_f1(labels, probabilities >= t))
        for t in metrics.THRESHOLDS
    ]
    metrics_df = metrics.compute_threshold_metrics(scores, GROUP_COLUMNS)
    assert values(metrics_df, "threshold", "precision", "recall", "f1") == sweep

    best = max(sweep, key=lambda row: row[3])
    scorecard_df = metrics.build_scorecard(scores, GROUP_COLUMNS)
    assert values(
        scorecard_df, "precision", "recall", "f1", "best_threshold", "best_threshold_f1"
    ) == [(*by_hand.precision_recall_f1(labels, probabilities > 0.5), best[0], best[3])]


def test_best_threshold_breaks_ties_by_precision_then_lowest_threshold(spark):
    rows = [
        ("equal f1", 1, 0.85),
        *(("equal f1", label, 0.25) for label in (1, 0, 0)),
        ("finds nothing", 1, 0.01),
    ]
    best_df = metrics.select_best_thresholds(
        make_df(spark, SCORES_SCHEMA, rows), GROUP_COLUMNS
    )
    assert values(best_df, "model", "threshold") == [
        ("equal f1", 0.3),
        ("finds nothing", 0.05),
    ]


def test_confusion_matrix_and_report_include_zero_counts(spark):
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [("m", 0, 0.1), ("m", 0, 0.2), ("m", 0, 0.3), ("m", 1, 0.5)],
    )
    confusion_df = metrics.compute_confusion_matrix(scores_df, GROUP_COLUMNS).drop(
        "model"
    )
    assert values(confusion_df) == [(0, 0, 3), (0, 1, 0), (1, 0, 1), (1, 1, 0)]
    report = {
        row[0]: row[1:]
        for row in values(
            metrics.build_classification_report(scores_df, GROUP_COLUMNS).drop("model")
        )
    }
    assert report == {
        "No Major Outage": pytest.approx((0.75, 1, 6 / 7, 3)),
        "Major Outage": (0, 0, 0, 1),
        "accuracy": (0.75, 0.75, 0.75, 4),
        "macro avg": pytest.approx((0.375, 0.5, 3 / 7, 4)),
        "weighted avg": pytest.approx((0.5625, 0.75, 9 / 14, 4)),
    }


def test_probability_of_one_falls_in_top_calibration_bin(spark):
    scores_df = make_df(
        spark, SCORES_SCHEMA, [("m", 0, 0.0), ("m", 0, 1.0), ("m", 1, 0.9)]
    )
    bins_df = metrics.calibration(scores_df, GROUP_COLUMNS).drop("model")
    assert values(bins_df) == [(0, 1, 0, 0, 0), pytest.approx((9, 2, 0.95, 0.5, 0.505))]
