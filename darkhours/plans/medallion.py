"""The medallion pipeline from landed CSV files to dashboard tables, including model training.

    landing -> bronze -> silver -> features -> risk scores -> county rankings
                                            -> state summary

The first three tables are loaded incrementally. The other three are overwritten. Every step is
idempotent, so a refresh that was interrupted at any point can safely be rerun.
"""

from contextlib import suppress

from pyspark.sql import DataFrame

from darkhours.models.fitting import LOGISTIC, SingleLabelError
from darkhours.models.registry import ModelRegistry
from darkhours.models.scoring import Scorer
from darkhours.models.selection import (
    CANDIDATES,
    build_candidate_run,
    select_model,
    train_candidates,
)
from darkhours.models.splits import validation_split
from darkhours.models.tracking import RunLog
from darkhours.operators import summaries
from darkhours.operators.cleaning import clean_outages
from darkhours.operators.history import labelled_frame, scoring_frame
from darkhours.session import materialize
from darkhours.sources.files import Files
from darkhours.sources.landing import stream_landed_rows
from darkhours.sources.warehouse import Warehouse
from darkhours.streaming.county_days import FEATURE_TABLE, follow_label_rule, label_rule
from darkhours.streaming.deliveries import DeliverySink
from darkhours.streaming.flows import append_new_rows

RISK_TABLE = "gold_county_risk_scores"


def ingest_bronze(warehouse: Warehouse, **source_options) -> DataFrame:
    """Append rows from landed files that haven't been ingested yet to the bronze table."""
    warehouse.create_folders()
    files_per_batch = warehouse.settings.files_per_batch
    raw_df = stream_landed_rows(
        warehouse.spark, warehouse.landing, files_per_batch, **source_options
    )
    return append_new_rows(raw_df, warehouse, "bronze_outages")


def clean_and_merge(warehouse: Warehouse) -> None:
    """Append new, valid bronze rows to silver and merge them into the county-day features."""
    bronze = warehouse.table("bronze_outages").stream(
        warehouse.settings.files_per_batch
    )
    cleaned_df = clean_outages(bronze, keep=("source_file", "processing_time"))
    DeliverySink(warehouse).follow(cleaned_df)


def publish_risk_scores(
    warehouse: Warehouse, county_days: DataFrame | None = None
) -> DataFrame:
    """Overwrite the risk table with scores for ``county_days`` (default: the stored features)."""
    if county_days is None:
        county_days = warehouse.table(FEATURE_TABLE).read()
    registry = ModelRegistry(warehouse.spark, warehouse.registry)
    scorer = Scorer.from_settings(warehouse.scoring_settings(), registry)
    return warehouse.table(RISK_TABLE).replace(
        scorer.risk_table(scoring_frame(county_days))
    )


def refresh_state_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the state summary from the feature table."""
    county_days = warehouse.table(FEATURE_TABLE).read()
    return warehouse.table("gold_state_summary").replace(
        summaries.state_summary(county_days)
    )


def refresh_county_rankings(warehouse: Warehouse) -> DataFrame:
    """Rebuild the county rankings from the risk table."""
    risk_scores = warehouse.table(RISK_TABLE).read()
    return warehouse.table("gold_county_rankings").replace(
        summaries.county_rankings(risk_scores)
    )


GOLD_STEPS = (
    follow_label_rule,
    publish_risk_scores,
    refresh_state_summary,
    refresh_county_rankings,
    Warehouse.list_in_catalog,
)
STEPS_AFTER_INGESTION = (clean_and_merge, *GOLD_STEPS)


def refresh(warehouse: Warehouse, **source_options) -> None:
    """Refresh all six tables. See ``stream_landed_rows`` for the ``source_options``."""
    ingest_bronze(warehouse, **source_options)
    for step in STEPS_AFTER_INGESTION:
        step(warehouse)


def refresh_gold(warehouse: Warehouse) -> None:
    """Refresh the labels and all tables downstream of the feature table."""
    for step in GOLD_STEPS:
        step(warehouse)


def withdraw(warehouse: Warehouse, source_file: str) -> DataFrame:
    """Remove a file's rows from silver and downstream tables, and return the affected county-days.

    Bronze retains the raw rows as an audit trail, and the file stays in the landing directory.
    """
    affected_days = DeliverySink(warehouse).withdraw(source_file)
    refresh_gold(warehouse)
    return affected_days


def compact(warehouse: Warehouse) -> None:
    """Compact every table's small files, and delete the superseded copies written by this run."""
    tables = warehouse.stored_tables().values()
    for table in tables:
        table.compact()
    warehouse.list_in_catalog()
    for table in tables:
        table.drop_own_superseded()


def switch_model(
    warehouse: Warehouse, model_uri: str, threshold: float | None = None
) -> Warehouse:
    """Rebuild the risk table and rankings with another model, leaving upstream tables unchanged.

    ``threshold`` defaults to the one saved for the model in the warehouse, then to the one in the
    registry. After scoring succeeds, the model is activated for later refreshes. Returns the same
    warehouse with the applied settings.
    """
    overrides = {"enable_model_scoring": True, "model_uri": model_uri}
    requested_warehouse = warehouse.reopened(**overrides, high_risk_threshold=threshold)
    if (
        threshold := requested_warehouse.scoring_settings().high_risk_threshold
    ) is None:
        threshold = ModelRegistry(
            warehouse.spark, warehouse.registry
        ).selected_threshold(model_uri)
    updated_warehouse = warehouse.reopened(**overrides, high_risk_threshold=threshold)
    publish_risk_scores(updated_warehouse)
    updated_warehouse.activate(
        model_uri, {model_uri: updated_warehouse.settings.alert_threshold}
    )
    refresh_county_rankings(updated_warehouse)
    updated_warehouse.list_in_catalog()
    return updated_warehouse


def _save_label_rule(warehouse: Warehouse, model_dir: str) -> None:
    rule = label_rule(warehouse).name
    Files(warehouse.spark).write(f"{model_dir}/label_rule.txt", rule.encode())


def adopt_label_rule(warehouse: Warehouse) -> Warehouse:
    """Relabel the feature table with the configured rule, retrain, and refresh the gold tables.

    Trains a logistic model on all features, saves and logs it with its rule, and activates it.
    If the training set is missing a class under the rule, scoring is disabled instead. The rule
    and model persist across refreshes. If no rule is configured, labels revert to the threshold.
    """
    run_log = RunLog(warehouse)
    rule = warehouse.settings.rule_name
    model_uri = ""
    follow_label_rule(warehouse.reopened(label_rule=rule))
    warehouse.keep_label_rule()
    split = validation_split(
        materialize(labelled_frame(warehouse.table(FEATURE_TABLE).read()))
    )
    with suppress(SingleLabelError):
        (candidate,) = train_candidates(
            split, [("temporal_history", LOGISTIC)], run_log
        )
        _save_label_rule(warehouse, candidate.address)
        run_log.record([build_candidate_run(split, candidate, label_rule=rule)])
        model_uri = candidate.address
    warehouse.activate(model_uri, {})
    updated_warehouse = warehouse.reopened(enable_model_scoring=None, model_uri="")
    refresh_gold(updated_warehouse)
    return updated_warehouse


def retrain(warehouse: Warehouse, candidates=CANDIDATES) -> Warehouse:
    """Train on the feature table, register the best model, and activate it via ``switch_model``."""
    spark = warehouse.spark
    settings = warehouse.settings
    if settings.feature_table:
        county_days = spark.table(settings.feature_table)
    else:
        county_days = warehouse.table(FEATURE_TABLE).read()
    selection = select_model(county_days, RunLog(warehouse), candidates)
    best_candidate = selection.winner
    if not settings.feature_table:
        _save_label_rule(warehouse, best_candidate.address)
    model_uri = ModelRegistry(spark, warehouse.registry).register(
        settings.registered_model_name,
        best_candidate.address,
        best_candidate.learner.name,
        best_candidate.feature_set,
        selection.threshold,
    )
    return switch_model(warehouse, model_uri, selection.threshold)
