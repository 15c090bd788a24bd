"""Jobs that evaluate registered models on the time-based holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from darkhours.columns import COUNTY_DAY_KEY
from darkhours.models import metrics
from darkhours.models.fitting import LOGISTIC
from darkhours.models.importance import permutation_importance
from darkhours.models.monitoring import compare_with_baselines
from darkhours.models.scoring import labelled_scores
from darkhours.models.selection import (
    rank_registered_models,
    load_valid_models_and_holdout,
)
from darkhours.models.splits import time_holdout
from darkhours.models.tracking import RunLog, new_run_id
from darkhours.plans.job import Job
from darkhours.session import materialize

_MODEL_KEY = ["model_uri"]


def _holdout(job: Job) -> DataFrame:
    return time_holdout(materialize(job.county_days()))


def _logistic_scores(job: Job, keep: Sequence[str] = ()) -> DataFrame:
    models = {
        entry.model_uri: job.registry.logistic_model(entry)
        for entry in job.registry.entries()
        if entry.model_name == LOGISTIC.name
    }
    return labelled_scores(_holdout(job), models, "model_uri", keep)


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout with each registered logistic model, as the basis for evaluation jobs."""
    return _logistic_scores(Job(spark, data_dir), COUNTY_DAY_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and alert volume per threshold, and write a CSV per model."""
    job = Job(spark, data_dir)
    metrics_df = materialize(
        metrics.compute_threshold_metrics(_logistic_scores(job), _MODEL_KEY)
    )
    RunLog(job.warehouse()).write_csv(
        metrics_df, new_run_id(), "thresholds", per="model_uri"
    )
    return metrics_df


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alert threshold that maximizes F1 for each model."""
    return metrics.select_best_thresholds(
        _logistic_scores(Job(spark, data_dir)), _MODEL_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix from its predicted labels."""
    return metrics.compute_confusion_matrix(
        _logistic_scores(Job(spark, data_dir)), _MODEL_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with accuracy and averages."""
    return metrics.build_classification_report(
        _logistic_scores(Job(spark, data_dir)), _MODEL_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    metrics_df = metrics.compute_ranking_metrics(
        _logistic_scores(Job(spark, data_dir)), _MODEL_KEY
    )
    return metrics_df.select("model_uri", "positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, with the base rate as a baseline."""
    metrics_df = metrics.compute_ranking_metrics(
        _logistic_scores(Job(spark, data_dir)), _MODEL_KEY
    )
    return metrics_df.select("model_uri", "positives", "base_rate", "average_precision")


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed major-outage rate across ten bins."""
    return metrics.calibration(_logistic_scores(Job(spark, data_dir)), _MODEL_KEY)


def holdout_metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking and alert metrics by state."""
    job = Job(spark, data_dir)
    keys = [*_MODEL_KEY, "state"]
    metrics_df = metrics.compute_ranking_and_alert_metrics(
        _logistic_scores(job, ["state"]), keys, job.settings.alert_threshold
    )
    return metrics_df.select(
        *keys,
        "row_count",
        "positives",
        "flagged_count",
        "precision",
        "recall",
        "roc_auc"
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with naive baselines, such as a persistence forecast."""
    job = Job(spark, data_dir)
    model_uri = job.settings.model_uri
    return compare_with_baselines(
        _holdout(job), job.registry.load(model_uri), model_uri
    )


def registered_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid registered models for promotion, and add their metrics to the run log."""
    job = Job(spark, data_dir)
    return rank_registered_models(
        job.county_days(), job.registry, RunLog(job.warehouse())
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for each valid model, as the drop in ROC AUC."""
    job = Job(spark, data_dir)
    models, holdout = load_valid_models_and_holdout(job.county_days(), job.registry)
    return permutation_importance(holdout, models)
