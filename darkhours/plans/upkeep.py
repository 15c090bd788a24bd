"""Multi-refresh jobs that run on a new warehouse, with maintenance operations between runs."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    trunc,
    try_sum,
    when,
)

from darkhours.columns import COUNTY_DAY_KEY, FEATURES, RISK_COLUMNS
from darkhours.functions.shaping import named
from darkhours.models.selection import rank_registered_models
from darkhours.models.tracking import RunLog
from darkhours.operators.labels import POPULATION_PERCENT, STATE_PERCENTILE, LabelRule
from darkhours.plans import medallion
from darkhours.plans.job import Job
from darkhours.session import materialize
from darkhours.streaming.county_days import (
    FEATURE_TABLE,
    apply_label_rule,
    update_features,
)
from darkhours.streaming.deliveries import SILVER_TABLE, DeliverySink
from darkhours.streaming.risk import features_differ

CANDIDATE_LABEL_RULES = {
    "state": LabelRule("state_percentile", STATE_PERCENTILE),
    "population": LabelRule("population_percent", POPULATION_PERCENT),
}
# Maps each dashboard table to the column used to compute its worst observed outage.
DASHBOARD_TABLES = {
    SILVER_TABLE: "customers_out",
    FEATURE_TABLE: "max_customers_out",
    medallion.RISK_TABLE: "max_customers_out",
    "gold_state_summary": "worst_observed_outage",
    "gold_county_rankings": "worst_observed_outage",
}


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def refresh_with_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activate the best registered model and show that later refreshes use it by default.

    Run 1 is unscored and excludes the last delivery. Run 2 includes that delivery and specifies no
    model. Run 3 passes the second-best model's URI as a one-off override. Run 4 has no override.
    """
    job = Job(spark, data_dir)
    unset_scoring = {
        "enable_model_scoring": None,
        "model_uri": "",
        "high_risk_threshold": None,
    }
    warehouse = job.empty_warehouse().reopened(**unset_scoring)
    sink, (initial_batch, last_batch) = (
        DeliverySink(warehouse),
        job.before_and_last_delivery(),
    )

    def run_refresh(run_no: int, **overrides) -> DataFrame:
        run_warehouse = warehouse.reopened(**overrides)
        medallion.refresh_gold(run_warehouse)
        scoring = run_warehouse.scoring_settings()
        threshold = lit(
            scoring.alert_threshold if scoring.scoring_is_on else None
        ).cast("double")
        return (
            run_warehouse.table(medallion.RISK_TABLE)
            .read()
            .withColumns({"run_no": lit(run_no), "high_risk_threshold": threshold})
            .groupBy("run_no", "state", "model_uri", "high_risk_threshold")
            .agg(
                count("*").alias("county_day_records"),
                count("risk_probability").alias("scored_days"),
                count_if(col("high_risk_flag") == 1).alias("high_risk_days"),
                avg("risk_probability").alias("avg_risk_probability"),
            )
        )

    sink.take(*initial_batch)
    unscored_df = run_refresh(1)
    ranking = rank_registered_models(
        sink.features.read(), job.registry, RunLog(warehouse)
    )
    thresholds = dict(
        ranking.orderBy("model_rank").select("model_uri", "best_threshold").collect()
    )
    top_uris = list(thresholds)[:2] or [""]
    warehouse.activate(top_uris[0], thresholds)
    sink.take(*last_batch)
    return _union_all(
        [
            unscored_df,
            run_refresh(2),
            run_refresh(3, model_uri=top_uris[-1]),
            run_refresh(4),
        ]
    )


def refresh_with_label_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel, retrain and republish with the state label rule, then the population rule."""
    job = Job(spark, data_dir)
    warehouse = job.empty_warehouse()
    update_features(job.silver_stream(), warehouse)
    history_columns = (
        "previous_major_outage",
        *(f"rolling_{n}_day_major_outages" for n in (3, 7)),
    )

    def publish_with_rule(rule_name: str, rule: LabelRule) -> DataFrame:
        relabeled = medallion.adopt_label_rule(warehouse.reopened(label_rule=rule.name))
        return apply_label_rule(
            relabeled.table(medallion.RISK_TABLE).read(), relabeled
        ).select(
            lit(rule_name).alias("label_rule"),
            *COUNTY_DAY_KEY,
            "max_customers_out",
            "label_threshold",
            "major_outage",
            *history_columns,
            *RISK_COLUMNS,
        )

    return _union_all(
        publish_with_rule(name, rule) for name, rule in CANDIDATE_LABEL_RULES.items()
    )


def dashboard_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice, summarizing the five dashboard tables via the session catalog each time."""
    job = Job(spark, data_dir, catalog_database="default")
    warehouse, summaries = job.empty_warehouse(), []
    for run_no, delivery in enumerate(job.before_and_last_delivery(), start=1):
        DeliverySink(warehouse).take(*delivery)
        medallion.refresh_gold(warehouse)
        for table_name, column in DASHBOARD_TABLES.items():
            qualified_name = f"{job.settings.catalog_database}.{table_name}"
            summaries.append(
                spark.table(qualified_name)
                .groupBy(*named({"run_no": run_no, "table_name": table_name}), "state")
                .agg(
                    count("*").alias("row_count"),
                    F.max(column).alias("worst_observed_outage"),
                )
                .withColumn(
                    "description",
                    lit(spark.catalog.getTable(qualified_name).description),
                )
            )
    return _union_all(summaries)


def withdraw_source_file(
    spark: SparkSession, data_dir: str, source_file: str | None = None
) -> DataFrame:
    """Remove a source file's records from all tables and report the change per county-day.

    Defaults to the file with the most rows.
    """
    job = Job(spark, data_dir)
    if source_file is None:
        row_counts = job.feed("outage_readings").groupBy("source_file").count()
        source_file = (
            row_counts.orderBy(desc("count"), "source_file").first() or [""]
        )[0]
    # Put the highest-cardinality join key first to speed up the sorts in the joins.
    warehouse = job.empty_warehouse()
    join_keys = list(dict.fromkeys(("fips_code", *COUNTY_DAY_KEY)))

    def refresh_and_snapshot(struct_name: str, *extra_columns: str) -> DataFrame:
        medallion.refresh_gold(warehouse)
        scores = warehouse.table(medallion.RISK_TABLE).read()
        return scores.select(
            *join_keys, struct(*FEATURES, *extra_columns).alias(struct_name)
        )

    sink = DeliverySink(warehouse)
    sink.follow(job.silver_stream())
    before_df = refresh_and_snapshot("old")
    withdrawn_counts = sink.withdraw(source_file)
    after_df = refresh_and_snapshot("new", "major_outage", *RISK_COLUMNS)
    change_type = (
        when(isnull("new"), "deleted")
        .when(features_differ(col("old"), col("new")), "updated")
        .otherwise("unchanged")
    )
    output_columns = (
        "outage_observations",
        "max_customers_out",
        "major_outage",
        *RISK_COLUMNS,
    )
    return (
        before_df.join(withdrawn_counts, join_keys, "left")
        .join(after_df, join_keys, "left")
        .select(
            *COUNTY_DAY_KEY,
            coalesce("withdrawn_readings", lit(0)).alias("withdrawn_readings"),
            change_type.alias("change_type"),
            *(f"new.{name}" for name in output_columns),
        )
    )


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries in order, compact before the last one, and report row and file counts."""
    job = Job(spark, data_dir)
    warehouse = job.empty_warehouse()
    deliveries = job.deliveries()
    sink = DeliverySink(warehouse)

    def compute_stage_stats(stage: str) -> DataFrame:
        month = trunc("event_date", "month").alias("month_start")
        sum_columns = {
            SILVER_TABLE: "customers_out",
            FEATURE_TABLE: "total_customers_out",
        }
        table_stats = (
            warehouse.table(name)
            .read()
            .groupBy(*named({"stage": stage, "table_name": name}), month)
            .agg(
                count("*").alias("row_count"),
                try_sum(column).alias("total_customers_out"),
            )
            .withColumn(
                "table_files", lit(warehouse.table(name).data_files()).cast("bigint")
            )
            for name, column in sum_columns.items()
        )
        return materialize(_union_all(table_stats))

    for delivery in deliveries[:-1] or job.before_and_last_delivery()[:1]:
        sink.take(*delivery)
    stats_before = compute_stage_stats("before")
    medallion.compact(warehouse)
    stats_after = compute_stage_stats("after")
    for delivery in deliveries[-1:]:
        sink.take(*delivery)
    return _union_all([stats_before, stats_after, compute_stage_stats("resumed")])
