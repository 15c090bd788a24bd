"""Train candidate models, evaluate them on the holdout set and select the best."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from darkhours.columns import COUNTY_DAY_KEY, LABEL
from darkhours.models import metrics
from darkhours.models.fitting import (
    FEATURE_SETS,
    FOREST,
    LOGISTIC,
    Learner,
    TrainingSet,
)
from darkhours.models.kinds import RiskModel
from darkhours.models.registry import ModelRegistry
from darkhours.models.scoring import (
    labelled_scores,
    load_valid_models,
    filter_models_by_score_range,
)
from darkhours.models.splits import Split, time_holdout, validation_split
from darkhours.models.tracking import Run, RunLog, new_run_id
from darkhours.operators.history import labelled_frame, scoring_frame
from darkhours.session import map_concurrently, materialize, create_small_df

# (feature set, learner) pairs to train. Ties go to the earlier candidate.
CANDIDATES = tuple(
    (name, learner) for name in FEATURE_SETS for learner in (LOGISTIC, FOREST)
)

_BEST_THRESHOLD_METRICS = (
    "best_threshold",
    "best_threshold_f1",
    "best_threshold_precision",
    "best_threshold_recall",
)
_METRICS = (
    "roc_auc",
    "average_precision",
    "f1",
    "precision",
    "recall",
    *_BEST_THRESHOLD_METRICS,
)
_COMPARISON_SCHEMA = (
    "feature_set string, model_name string, validation_strategy string, split_date date, "
    f"train_rows bigint, test_rows bigint, {', '.join(f'{name} double' for name in _METRICS)}, "
    "run_id string, is_best boolean"
)


@dataclass(frozen=True)
class Candidate:
    """A fitted model, saved at ``address`` as an artifact of its run."""

    feature_set: str
    learner: Learner
    model: RiskModel
    run_id: str
    address: str


@dataclass(frozen=True)
class Selection:
    """The best candidate, its alert threshold, and a ``comparison`` with one row per candidate."""

    winner: Candidate
    threshold: float
    comparison: DataFrame


def train_candidates(
    split: Split, configs: Sequence[tuple[str, Learner]], log: RunLog
) -> list[Candidate]:
    """Concurrently fit each (feature set, learner) pair on the training set and save the models."""
    dataset = TrainingSet(
        split.train, (name for key, _ in configs for name in FEATURE_SETS[key])
    )

    def train(config: tuple[str, Learner]) -> Candidate:
        feature_set, learner = config
        model = learner.fit(dataset, FEATURE_SETS[feature_set], **learner.settings)
        run_id = new_run_id()
        model_path = log.artifact(run_id, "model")
        model.save(log.spark, model_path)
        return Candidate(feature_set, learner, model, run_id, model_path)

    return map_concurrently(log.spark, train, configs)


def holdout_predictions(split: Split, model: RiskModel) -> DataFrame:
    """Return the test rows with their label, probability and predicted class."""
    return model.score(split.test, "probability").select(
        *COUNTY_DAY_KEY,
        LABEL,
        "probability",
        metrics.hard_prediction().alias("prediction"),
    )


def build_candidate_run(
    split: Split, candidate: Candidate, scorecard: Mapping | None = None, **extra_params
) -> Run:
    """Build a candidate's run log entry from its model URI, training parameters and any metrics."""
    return Run(
        run_id=candidate.run_id,
        run_name=f"{candidate.learner.name} on {candidate.feature_set}",
        model_uri=candidate.address,
        parameters={
            "model_name": candidate.learner.name,
            "feature_set": candidate.feature_set,
            "features": ",".join(FEATURE_SETS[candidate.feature_set]),
            "target": LABEL,
            "validation_strategy": split.strategy,
            "split_date": split.split_date,
            **candidate.learner.settings,
            **extra_params,
        },
        metrics={name: scorecard[name] for name in _METRICS} if scorecard else {},
    )


def evaluate_candidates(
    split: Split, candidates: Sequence[Candidate], scores_df: DataFrame
) -> list[Run]:
    """Return a run per candidate, with metrics from the test scores grouped by ``run_id``."""
    scorecards = {
        row.run_id: row
        for row in metrics.build_scorecard(scores_df, ["run_id"]).collect()
    }
    if not scorecards:
        raise ValueError("there are no test rows to evaluate on")
    return [
        build_candidate_run(split, candidate, scorecards[candidate.run_id].asDict())
        for candidate in candidates
    ]


def _log_selection(
    runs: Sequence[Run], best_run: Run, scores_df: DataFrame, log: RunLog
) -> None:
    summary = Run(
        "selection summary",
        best_run.model_uri,
        {
            "best_run_id": best_run.run_id,
            "model_name": best_run.parameters["model_name"],
            "feature_set": best_run.parameters["feature_set"],
            "selected_threshold": best_run.metrics["best_threshold"],
        },
        best_run.metrics,
    )
    best_scores_df = scores_df.filter(col("run_id") == best_run.run_id)
    reports = {
        "thresholds": metrics.compute_threshold_metrics(scores_df, ["run_id"]),
        "classification_report": metrics.build_classification_report(
            best_scores_df, ["run_id"]
        ),
        "confusion_matrix": metrics.compute_confusion_matrix(
            best_scores_df, ["run_id"]
        ),
    }

    def write_report(name: str) -> None:
        log.write_csv(reports[name], summary.run_id, name, per="run_id")

    map_concurrently(log.spark, write_report, reports)
    log.record([*runs, summary])


def select_model(
    county_days: DataFrame,
    log: RunLog,
    configs: Sequence[tuple[str, Learner]] = CANDIDATES,
) -> Selection:
    """Train, evaluate and log the candidates, then select the highest F1 after threshold tuning.

    The alert threshold is tuned on the same holdout set used to report its F1, so that
    estimate is slightly optimistic.
    """
    split = validation_split(materialize(labelled_frame(county_days)))
    candidates = train_candidates(split, configs, log)
    models = {candidate.run_id: candidate.model for candidate in candidates}
    scores_df = materialize(labelled_scores(split.test, models, "run_id"))
    runs = evaluate_candidates(split, candidates, scores_df)
    best_run = max(runs, key=lambda run: run.metrics["best_threshold_f1"])
    _log_selection(runs, best_run, scores_df, log)

    sizes = {f"{row.side}_rows": row.row_count for row in split.summary().collect()}
    records = (
        {
            **run.parameters,
            **run.metrics,
            **sizes,
            "run_id": run.run_id,
            "is_best": run is best_run,
        }
        for run in runs
    )
    comparison_df = create_small_df(log.spark, records, _COMPARISON_SCHEMA)
    return Selection(
        candidates[runs.index(best_run)],
        best_run.metrics["best_threshold"],
        comparison_df,
    )


def load_valid_models_and_holdout(
    county_days: DataFrame, registry: ModelRegistry
) -> tuple[dict[str, RiskModel], DataFrame]:
    """Return the registered models with valid scores on ``county_days``, and its time holdout."""
    county_days = materialize(county_days)
    loaded_models, _ = load_valid_models(registry, registry.entries())
    models = filter_models_by_score_range(scoring_frame(county_days), loaded_models)
    return models, materialize(time_holdout(county_days))


def rank_registered_models(
    county_days: DataFrame, registry: ModelRegistry, log: RunLog
) -> DataFrame:
    """Evaluate and rank every usable registered model on the time holdout, and log the results."""
    models, holdout_df = load_valid_models_and_holdout(county_days, registry)
    metrics_df = metrics.build_scorecard(
        labelled_scores(holdout_df, models, "model_uri"), ["model_uri"]
    )

    metadata_cols = ("model_uri", "model_name", "feature_set")
    metric_cols = ("roc_auc", "average_precision", *_BEST_THRESHOLD_METRICS)
    entries_df = create_small_df(
        log.spark,
        (entry.asDict() for entry in registry.entries()),
        "model_uri string, model_name string, feature_set string, registered_at timestamp",
    )
    rank_window = Window.orderBy(
        desc("best_threshold_f1"), "registered_at", "model_uri"
    )
    leaderboard_df = materialize(
        metrics_df.join(entries_df, "model_uri").select(
            *metadata_cols,
            *metric_cols,
            row_number().over(rank_window).alias("model_rank"),
        )
    )
    log.record(
        Run(
            "registered model evaluation",
            row.model_uri,
            {name: row[name] for name in ("model_name", "feature_set", "model_rank")},
            {name: row[name] for name in metric_cols},
        )
        for row in leaderboard_df.collect()
    )
    return leaderboard_df
