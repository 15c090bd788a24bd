"""Jobs that score county-days."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from darkhours.columns import COUNTY_DAY_KEY, RISK_COLUMNS
from darkhours.models.kinds import PythonModel, UnusableModel, load_saved_model
from darkhours.models.monitoring import explain_flags, compute_monthly_alert_metrics
from darkhours.models.portable import LinearOdds, RuleOfThumb
from darkhours.models.scoring import (
    Scorer,
    load_valid_models,
    compare_risk_scores,
    model_validation_report,
)
from darkhours.models.tracking import Run, RunLog, new_run_id
from darkhours.operators.history import scoring_frame
from darkhours.operators.weather import with_weather
from darkhours.plans import medallion
from darkhours.plans.job import Job
from darkhours.session import materialize
from darkhours.streaming.risk import LiveRiskTable

# Registered random forest to compare against the current model.
CHALLENGER_MODEL = "models:/county_risk/2"
# Models with hard-coded coefficients, and their input columns. No feed provides snow depth.
EXAMPLE_MODELS = {
    "severity": (
        LinearOdds(-3, 4000, 50, -1_000_000, 8000),
        (
            "max_customers_out",
            "outage_observations",
            "total_customers_out",
            "avg_customers_out",
        ),
    ),
    "wind": (LinearOdds(-5, 6, 2), ("wind_gust_ms", "rolling_7_day_major_outages")),
    "snow": (LinearOdds(-4, 10), ("snow_depth_cm",)),
}

_LOG = logging.getLogger(__name__)


def gold_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the risk table with each county-day's history features, probability and flag."""
    job = Job(spark, data_dir)
    return medallion.publish_risk_scores(job.warehouse(), job.county_days())


def gold_risk_scores_disabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the risk table with scoring disabled, producing the same schema but no scores."""
    job = Job(spark, data_dir, enable_model_scoring=False, model_uri="")
    return medallion.publish_risk_scores(job.warehouse(), job.county_days())


def forest_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every county-day with a registered, externally trained random forest."""
    scores = Job(spark, data_dir, model_uri=CHALLENGER_MODEL).risk_scores()
    return scores.select(*COUNTY_DAY_KEY, *RISK_COLUMNS, "model_uri")


def custom_model_scoring(
    spark: SparkSession, data_dir: str, model: Any = None
) -> DataFrame:
    """Score every county-day with a custom model (default: ``RuleOfThumb``).

    See ``PythonModel`` for the required model interface.
    """
    job = Job(spark, data_dir)
    model = RuleOfThumb() if model is None else model
    scorer = Scorer(
        PythonModel(model), type(model).__name__, job.settings.alert_threshold
    )
    scores = scorer.risk_table(scoring_frame(job.county_days()))
    return scores.select(*COUNTY_DAY_KEY, *RISK_COLUMNS)


def score_by_model_signature(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, tuple[Any, Sequence[str]]] = EXAMPLE_MODELS,
) -> DataFrame:
    """Save and reload each model, then score using the outage or weather inputs in its signature.

    Models that require an unknown input are skipped with a warning.
    """
    job = Job(spark, data_dir)
    run_log, runs = RunLog(job.warehouse()), []
    features = scoring_frame(job.county_days())
    enriched_df = materialize(with_weather(features, job.feed("weather_days")))
    scores = [Scorer().risk_table(enriched_df.limit(0))]
    for name, (estimator, inputs) in models.items():
        run_id = new_run_id()
        model_path = run_log.artifact(run_id, "model")
        try:
            PythonModel(estimator, inputs=inputs).save(spark, model_path)
            model = load_saved_model(spark, model_path)
            model.save_example(enriched_df, model_path)
        except UnusableModel as error:
            _LOG.warning("the model %s is refused: %s", name, error)
            continue
        runs.append(Run(name, model_path, {"features": ",".join(inputs)}, {}, run_id))
        scores.append(
            Scorer(model, name, job.settings.alert_threshold).risk_table(enriched_df)
        )
    run_log.record(runs)
    model_name = col("model_uri").alias("model_name")
    return reduce(DataFrame.unionByName, scores).select(
        model_name, *COUNTY_DAY_KEY, *RISK_COLUMNS
    )


def risk_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three contributing features for each high-risk county-day."""
    job = Job(spark, data_dir)
    return explain_flags(job.risk_scores(), job.scorer.model)


def monthly_flag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's published flags with actual outcomes to detect model drift.

    Reads the stored risk table, publishing it first only if it doesn't exist.
    """
    risk_table = Job(spark, data_dir).warehouse().table(medallion.RISK_TABLE)
    scores = (
        risk_table.read() if risk_table.exists() else gold_risk_scores(spark, data_dir)
    )
    return compute_monthly_alert_metrics(scores)


def scoring_model_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every registered model against the actual features and report any failures."""
    job = Job(spark, data_dir)
    models, load_errors = load_valid_models(job.registry, job.registry.entries())
    return model_validation_report(
        scoring_frame(job.county_days()), models, load_errors
    )


def rescore_with_new_model(
    spark: SparkSession, data_dir: str, new_model: str = CHALLENGER_MODEL
) -> DataFrame:
    """Rescore the stored risk table with another model and report the changes per county."""
    job = Job(spark, data_dir)
    warehouse = job.with_features
    old_scores = medallion.publish_risk_scores(warehouse)
    medallion.switch_model(warehouse, new_model, job.settings.alert_threshold)
    return compare_risk_scores(old_scores, warehouse.table(medallion.RISK_TABLE).read())


def incremental_risk_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all earlier deliveries, upsert the last one, and report each risk row's change type.

    A delivery's batch ID is its ``received_at`` timestamp, which makes the merge idempotent.
    """
    job = Job(spark, data_dir)
    initial_batch, (last_df, last_id) = job.before_and_last_delivery()
    table = LiveRiskTable(job.empty_warehouse(), job.scorer)
    table.merge(*initial_batch)
    table.merge(last_df, last_id)
    change_type = when(col("merged_in") == last_id, col("change_type")).otherwise(
        "unchanged"
    )
    return table.read().select(
        *COUNTY_DAY_KEY, *RISK_COLUMNS, change_type.alias("change_type")
    )
