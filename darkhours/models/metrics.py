"""Exact classification metrics, computed for any number of models or segments at once.

``scores_df`` has a ``label`` (0 or 1) and a ``probability``; ``keys`` are the grouping columns that
identify a model or segment. Ratios with a zero denominator are 0 unless stated otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    transform,
    try_divide,
)

from darkhours.functions.numbers import divide_or_zero
from darkhours.functions.shaping import named, explode_records
from darkhours.operators.ordering import with_running_aggregates

# Candidate probability thresholds for alerts.
THRESHOLDS = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95)
# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("No Major Outage", "Major Outage")
CALIBRATION_BANDS = 10
DECISION_THRESHOLD = 0.5


def hard_prediction() -> Column:
    """Return the most likely label, independent of any alert threshold."""
    return (col("probability") > DECISION_THRESHOLD).cast("int")


def _precision_recall_f1(
    true_positives: Column, predicted_positives: Column, positives: Column
) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(true_positives, predicted_positives),
        "recall": divide_or_zero(true_positives, positives),
        "f1": divide_or_zero(2 * true_positives, predicted_positives + positives),
    }


def _to_label_counts(scores_df: DataFrame) -> DataFrame:
    """Add per-row ``ones`` and ``zeros`` counts, matching ``_cumulative_counts_by_score``."""
    label = col("label").cast("bigint")
    return scores_df.withColumns({"ones": label, "zeros": 1 - label})


def _count_flagged(count_col: str, condition: str) -> Column:
    """Sum ``ones`` or ``zeros`` over the rows whose probability satisfies a SQL condition."""
    return expr(f"sum(if(probability {condition}, {count_col}, 0))")


def _metrics_from_counts(
    true_positives: Column, false_positives: Column, positives: Column
) -> dict[str, Column]:
    predicted_positives = true_positives + false_positives
    return {
        **_precision_recall_f1(true_positives, predicted_positives, positives),
        "flagged_count": predicted_positives,
        "true_positives": true_positives,
        "false_positives": false_positives,
    }


def _alert_aggregates(condition: str) -> dict[str, Column]:
    """Build alert metric aggregates over label counts, flagging rows that meet ``condition``."""
    return _metrics_from_counts(
        _count_flagged("ones", condition),
        _count_flagged("zeros", condition),
        F.sum("ones"),
    )


def _aggregate_threshold_sweep(
    counts_df: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs`` and a ``sweep`` array of per-threshold metrics for each group."""
    flagged_counts = {
        f"{count_col}_from": array(
            *(_count_flagged(count_col, f">= {threshold}D") for threshold in thresholds)
        )
        for count_col in ("ones", "zeros")
    }

    def build_sweep_entry(threshold: Column, index: Column) -> Column:
        true_positives, false_positives = (col(name)[index] for name in flagged_counts)
        metrics = _metrics_from_counts(true_positives, false_positives, col("all_ones"))
        return struct(threshold.alias("threshold"), *named(metrics))

    return (
        counts_df.groupBy(*keys)
        .agg(*named(flagged_counts), F.sum("ones").alias("all_ones"), *extra_aggs)
        .withColumn(
            "sweep", transform(lit(list(map(float, thresholds))), build_sweep_entry)
        )
    )


def _best_sweep_entry(sweep: Column | str) -> Column:
    def build_sort_key(entry: Column) -> Column:
        sort_fields = (
            entry["f1"],
            entry["precision"],
            entry["recall"],
            -entry["threshold"],
        )
        return struct(*sort_fields, entry.alias("step"))

    return array_max(transform(sweep, build_sort_key))["step"]


def compute_threshold_metrics(
    scores_df: DataFrame, keys: Sequence[str], thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute precision, recall, F1 and alert counts at each threshold in a single pass."""
    sweep_df = _aggregate_threshold_sweep(_to_label_counts(scores_df), keys, thresholds)
    return sweep_df.select(*keys, inline("sweep"))


def select_best_thresholds(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``compute_threshold_metrics`` row with the highest F1 for each group.

    Ties are broken by highest precision, then highest recall, then lowest threshold.
    """
    sweep_df = _aggregate_threshold_sweep(_to_label_counts(scores_df), keys, THRESHOLDS)
    return sweep_df.select(*keys, inline(array(_best_sweep_entry("sweep"))))


def compute_alert_metrics(
    scores_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the row count, positive count and alert metrics at the given threshold."""
    count_aggs = {"row_count": F.count("*"), "positives": F.sum("ones")}
    return (
        _to_label_counts(scores_df)
        .groupBy(*keys)
        .agg(*named(count_aggs | _alert_aggregates(f">= {threshold}D")))
    )


def _cumulative_counts_by_score(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count labels per distinct probability, with running totals over all higher probabilities."""
    counts_df = (
        _to_label_counts(scores_df)
        .groupBy(*keys, "probability")
        .agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    )
    cumulative_df = with_running_aggregates(
        counts_df, keys, [desc("probability")], {"ones": F.sum, "zeros": F.sum}
    )
    return cumulative_df.fillna(0, ["ones_before", "zeros_before"])


def _ranking_aggregates() -> dict[str, Column]:
    """Build ranking metric aggregates over the output of ``_cumulative_counts_by_score``.

    Pair counts use doubles to avoid integer overflow.
    """
    pos_count = col("ones")
    neg_count = col("zeros")
    positives = F.sum(pos_count)
    negatives = F.sum(neg_count)
    concordant_pairs = neg_count * (col("ones_before") + pos_count / 2)
    true_positives = col("ones_before") + pos_count
    precision = true_positives / (true_positives + col("zeros_before") + neg_count)
    return {
        "row_count": positives + negatives,
        "positives": positives,
        "negatives": negatives,
        "base_rate": positives / (positives + negatives),
        "roc_auc": try_divide(
            F.sum(concordant_pairs), positives.cast("double") * negatives
        ),
        "average_precision": try_divide(F.sum(pos_count * precision), positives),
    }


def compute_ranking_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute label counts, ``roc_auc`` and ``average_precision``, unbinned and handling ties.

    ``roc_auc`` is null if either label is absent; ``average_precision`` is null without positives.
    """
    return (
        _cumulative_counts_by_score(scores_df, keys)
        .groupBy(*keys)
        .agg(*named(_ranking_aggregates()))
    )


def compute_ranking_and_alert_metrics(
    scores_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return the ``compute_ranking_metrics`` columns plus alert metrics at the given threshold."""
    metric_aggs = _ranking_aggregates() | _alert_aggregates(f">= {threshold}D")
    return (
        _cumulative_counts_by_score(scores_df, keys)
        .groupBy(*keys)
        .agg(*named(metric_aggs))
    )


def build_scorecard(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ranking, hard prediction and best-threshold metrics used to compare models."""
    metric_aggs = _ranking_aggregates() | _alert_aggregates(f"> {DECISION_THRESHOLD}D")
    return (
        _aggregate_threshold_sweep(
            _cumulative_counts_by_score(scores_df, keys),
            keys,
            THRESHOLDS,
            *named(metric_aggs),
        )
        .withColumn("best", _best_sweep_entry("sweep"))
        .select(
            *keys,
            "roc_auc",
            "average_precision",
            "f1",
            "precision",
            "recall",
            col("best.threshold").alias("best_threshold"),
            *(
                col(f"best.{name}").alias(f"best_threshold_{name}")
                for name in ("f1", "precision", "recall")
            ),
        )
    )


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}_{predicted}")


def _aggregate_confusion_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*keys).agg(
        *(
            count_if((col("label") == actual) & (hard_prediction() == predicted)).alias(
                f"cell_{actual}_{predicted}"
            )
            for actual in (0, 1)
            for predicted in (0, 1)
        )
    )


def compute_confusion_matrix(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all four confusion matrix cells for the hard predictions, including zero counts."""
    return _aggregate_confusion_counts(scores_df, keys).select(
        *keys,
        explode_records(
            {
                "actual": actual,
                "predicted": predicted,
                "row_count": _confusion_cell(actual, predicted),
            }
            for actual in (0, 1)
            for predicted in (0, 1)
        ),
    )


def build_classification_report(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    support = [
        _confusion_cell(label, 0) + _confusion_cell(label, 1) for label in (0, 1)
    ]
    total = support[0] + support[1]
    neg_metrics, pos_metrics = (
        _precision_recall_f1(
            _confusion_cell(label, label),
            _confusion_cell(0, label) + _confusion_cell(1, label),
            support[label],
        )
        for label in (0, 1)
    )

    def average_metrics(weights: Sequence[Column | float]) -> dict[str, Column]:
        return {
            name: neg_metrics[name] * weights[0] + pos_metrics[name] * weights[1]
            for name in pos_metrics
        }

    report_rows = [
        *zip(CLASS_NAMES, (neg_metrics, pos_metrics), support),
        (
            "accuracy",
            dict.fromkeys(
                pos_metrics,
                divide_or_zero(_confusion_cell(0, 0) + _confusion_cell(1, 1), total),
            ),
            total,
        ),
        ("macro avg", average_metrics([0.5, 0.5]), total),
        (
            "weighted avg",
            average_metrics([divide_or_zero(count, total) for count in support]),
            total,
        ),
    ]
    return _aggregate_confusion_counts(scores_df, keys).select(
        *keys,
        explode_records(
            {"report_row": name, **metrics, "support": count}
            for name, metrics, count in report_rows
        ),
    )


def calibration(
    scores_df: DataFrame, keys: Sequence[str], num_bins: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compare the mean prediction with the observed positive rate in each probability bin."""
    probability = col("probability")
    bin_index = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    error = probability - col("label")
    return scores_df.groupBy(*keys, bin_index.alias("band")).agg(
        F.count("*").alias("row_count"),
        avg(probability).alias("avg_probability"),
        avg("label").alias("observed_rate"),
        avg(error * error).alias("brier_score"),
    )
