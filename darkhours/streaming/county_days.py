"""Incrementally update county-day features, however late readings arrive.

No state store is used, since it would grow with the full history. Each batch is aggregated to
county-day totals, which are added to the totals stored with the table's rows.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, struct

from darkhours.columns import INTERNAL_COLUMN_PREFIX, COUNTY_DAY_KEY
from darkhours.functions.numbers import threshold_flag
from darkhours.operators.county_days import (
    rollup_aggregates,
    county_day_totals,
    feature_columns,
    select_feature_inputs,
    features_from_totals,
)
from darkhours.operators.labels import LabelRule, state_thresholds
from darkhours.session import materialize
from darkhours.sources.tables import Table
from darkhours.sources.warehouse import Warehouse
from darkhours.streaming.flows import process_new_batches
from darkhours.streaming.merging import get_matching_stored_rows, upsert

FEATURE_TABLE = "gold_county_day_features"
REVISED_TABLE = "gold_revised_county_days"
REVISION_LOG = "gold_county_day_revisions"

_KEY = list(COUNTY_DAY_KEY)
_DELIVERY_TOTALS = f"{INTERNAL_COLUMN_PREFIX}delivery"


def get_label_properties(table: Table, threshold: int) -> dict[str, str]:
    """Return the feature table properties to set when writing rows labelled by ``threshold``."""
    rule_name = LabelRule("customers", threshold).name
    is_uniform = not table.exists() or table.property("label_rule") == rule_name
    return {"label_rule": rule_name if is_uniform else "mixed"}


def merge_totals(
    table: Table, totals: DataFrame, batch_no: int, threshold: int
) -> None:
    """Add one batch's ``county_day_totals`` to a stored feature table."""
    merge_fn = partial(features_from_totals, threshold=threshold)
    upsert(
        table,
        totals,
        _KEY,
        "event_date",
        merge_fn,
        batch_no,
        **get_label_properties(table, threshold),
    )


def label_rule(warehouse: Warehouse) -> LabelRule:
    """Return the configured major outage label rule, falling back to the persisted one."""
    return LabelRule.named(warehouse.label_settings().rule_name)


def apply_label_rule(county_days: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the configured rule's ``label_threshold``. Expects all stored ``county_days``."""
    rule = label_rule(warehouse)
    settings = warehouse.label_settings()
    df, default_threshold = county_days, None
    if rule.scheme == "state_percentile":
        df = df.join(state_thresholds(df, [rule.level]), "state", "left")
    elif rule.scheme == "population_percent":
        if not settings.county_register:
            raise ValueError(
                f"the label rule {rule.name} needs the setting county_register"
            )
        register_df = warehouse.spark.read.parquet(settings.county_register)
        df = df.join(register_df.select("fips_code", "population"), "fips_code", "left")
        default_threshold = settings.major_outage_threshold
    threshold = (
        rule.threshold(default_threshold).cast("bigint").alias("label_threshold")
    )
    return df.select(*county_days.columns, threshold)


def follow_label_rule(warehouse: Warehouse, name: str = FEATURE_TABLE) -> None:
    """Relabel the stored county-days whose label doesn't match the configured rule."""
    table = warehouse.table(name)
    rule_name = label_rule(warehouse).name
    if table.property("label_rule") != rule_name:
        label = threshold_flag(col("max_customers_out"), col("label_threshold"))
        df = apply_label_rule(table.scan(), warehouse)
        changed_df = df.filter(label != col("major_outage")).withColumn(
            "major_outage", label
        )
        properties = {"label_rule": rule_name}
        table.revise(
            changed_df.drop("label_threshold"),
            _KEY,
            "event_date",
            properties=properties,
        )


def update_features(silver_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the stream's new silver rows into the feature table and return its contents."""
    feature_table = warehouse.table(FEATURE_TABLE)
    threshold = warehouse.settings.major_outage_threshold

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        merge_totals(feature_table, county_day_totals(batch_df), batch_no, threshold)

    process_new_batches(
        select_feature_inputs(silver_df), warehouse, FEATURE_TABLE, merge_batch
    )
    follow_label_rule(warehouse)
    return feature_table.read()


def _build_revisions(totals: DataFrame, threshold: int) -> DataFrame:
    """Build one cumulative revision per county-day and delivery, merging partial ``totals``."""
    delivery_window = Window.partitionBy(*_KEY).orderBy("received_at")
    cumulative_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    deliveries = totals.groupBy(*_KEY, "received_at").agg(*rollup_aggregates())
    delivery_totals = struct(*deliveries.drop(*_KEY, "received_at").columns)
    revision_cols = (*_KEY, "revision", "received_at")
    same_label = col("major_outage").eqNullSafe(
        lag("major_outage").over(delivery_window)
    )
    return (
        deliveries.withColumns(
            {
                "revision": row_number().over(delivery_window),
                _DELIVERY_TOTALS: delivery_totals,
            }
        )
        .select(
            *revision_cols,
            _DELIVERY_TOTALS,
            *rollup_aggregates(lambda agg: agg.over(cumulative_window)),
        )
        .select(*revision_cols, *feature_columns(threshold), _DELIVERY_TOTALS)
        .withColumn("label_changed", (col("revision") > 1) & ~same_label)
    )


def revise_features(silver_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the revised feature table and log a revision per county-day and delivery.

    The log stores per-delivery totals, so each delivery gets one correctly ordered revision whether
    its files arrive together, across several runs, or after a later delivery. Returns the log.
    """
    feature_table = warehouse.table(REVISED_TABLE)
    log_table = warehouse.table(REVISION_LOG)
    threshold = warehouse.settings.major_outage_threshold
    log_key = [*_KEY, "received_at"]

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        if feature_table.has_batch(batch_no):
            return
        totals = batch_totals = materialize(county_day_totals(batch_df, "received_at"))
        if not log_table.has_batch(batch_no):
            if log_table.exists():
                log_df = get_matching_stored_rows(
                    log_table, batch_totals, _KEY, "event_date"
                )
                totals = batch_totals.unionByName(
                    log_df.select(*log_key, f"{_DELIVERY_TOTALS}.*")
                )
            first_delivery_df = batch_totals.groupBy(*_KEY).agg(
                F.min("received_at").alias("since")
            )
            changed_df = (
                _build_revisions(totals, threshold)
                .join(first_delivery_df, _KEY)
                .filter("received_at >= since")
            )
            log_table.revise(
                changed_df.drop("since"), log_key, "event_date", batch_no=batch_no
            )
        max_revision = F.max("revision").over(Window.partitionBy(*_KEY))
        log_df = get_matching_stored_rows(
            log_table, batch_totals, _KEY, "event_date"
        ).withColumn("newest", max_revision)
        latest_df = log_df.filter("revision = newest").drop(
            "newest", "label_changed", _DELIVERY_TOTALS
        )
        properties = get_label_properties(feature_table, threshold)
        feature_table.revise(
            latest_df, _KEY, "event_date", batch_no=batch_no, properties=properties
        )

    process_new_batches(
        select_feature_inputs(silver_df, "received_at"),
        warehouse,
        REVISED_TABLE,
        merge_batch,
    )
    follow_label_rule(warehouse, REVISED_TABLE)
    return log_table.read().drop("avg_latitude", "avg_longitude")
