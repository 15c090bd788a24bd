"""Test active models, label rules, table names, withdrawals and compaction across refreshes."""

import pandas as pd
import pytest

from darkhours.columns import COUNTY_DAY_KEY
from darkhours.operators.cleaning import clean_readings
from darkhours.plans import dashboard, medallion, risk, upkeep
from darkhours.plans.job import Job
from darkhours.session import configured
from darkhours.streaming.county_days import follow_label_rule, label_rule
from darkhours.streaming.deliveries import DeliverySink
from tests import awkward
from tests.builders import day, feed, make_df, reading, write_tables
from tests.compare import assert_same_rows, run_reference_sql, values

KEY_COLUMNS = list(COUNTY_DAY_KEY)


def write_readings_with_registry(data_dir, readings):
    registry = {
        name: rows
        for name, rows in awkward.generate_tables().items()
        if "model" in name
    }
    write_tables(data_dir, {"outage_readings": readings, **registry})
    return data_dir


def test_active_model_persists_and_override_applies_to_one_run(
    spark, awkward_dir, tmp_path
):
    readings = awkward.generate_tables()["outage_readings"]
    cutoff = max(row[-1] for row in readings)
    history_dir = write_readings_with_registry(
        tmp_path, [row for row in readings if row[-1] < cutoff]
    )
    leaderboard = run_reference_sql(
        "registered_model_leaderboard", history_dir
    ).sort_by("model_rank")
    best, second_best = [
        (row["model_uri"], row["best_threshold"]) for row in leaderboard.to_pylist()[:2]
    ]
    runs_df = upkeep.refresh_with_active_model(spark, awkward_dir)
    assert sorted(
        set(values(runs_df, "run_no", "model_uri", "high_risk_threshold"))
    ) == [
        (1, "model_scoring_disabled", None),
        (2, *best),
        (3, *second_best),
        (4, *best),
    ]
    assert_same_rows(
        *(runs_df.where(f"run_no = {run_no}").drop("run_no") for run_no in (2, 4))
    )


def test_each_label_rule_propagates_to_labels_history_and_model(spark, awkward_dir):
    result_df = upkeep.refresh_with_label_rule(spark, awkward_dir)
    for rule in ("state", "population"):
        labels = run_reference_sql(f"{rule}_threshold_labels", awkward_dir)
        expected = labels.select(
            [*KEY_COLUMNS, f"{rule}_threshold", f"{rule}_major_outage"]
        )
        rule_df = result_df.where(f"label_rule = '{rule}'")
        actual_df = rule_df.select(*KEY_COLUMNS, "label_threshold", "major_outage")
        assert_same_rows(actual_df, expected.rename_columns(actual_df.columns))
        days_pdf = rule_df.toArrow().to_pandas().sort_values(KEY_COLUMNS)
        lagged_labels = days_pdf.groupby("fips_code")["major_outage"].shift().fillna(0)
        assert (days_pdf["previous_major_outage"] == lagged_labels).all()
        assert (
            days_pdf["risk_probability"]
            .isna()
            .equals(days_pdf["max_customers_out"].isna())
        )


def test_adopted_label_rule_persists_until_replaced(spark, tmp_path, open_warehouse):
    register = str(tmp_path / "register")
    make_df(
        spark, "fips_code string, population bigint", [("01001", 1000)]
    ).write.parquet(register)
    sink = DeliverySink(open_warehouse())

    def ingest_day_and_get_labels(offset: int) -> list[int]:
        readings_df = feed(spark, "outage_readings", [reading(str(day(offset)), 60)])
        sink.take(clean_readings(readings_df), offset)
        follow_label_rule(open_warehouse())
        return values(sink.features.read(), "major_outage")

    assert ingest_day_and_get_labels(0) == [0]
    with pytest.raises(ValueError, match="county_register"):
        medallion.adopt_label_rule(open_warehouse(label_rule="population_percent_5"))
    assert label_rule(open_warehouse()).name == "customers_5000"
    warehouse = open_warehouse(
        label_rule="population_percent_5", county_register=register
    )
    medallion.adopt_label_rule(warehouse)
    assert ingest_day_and_get_labels(1) == [1, 1]
    assert label_rule(open_warehouse(label_rule="customers_70")).name == "customers_70"
    medallion.adopt_label_rule(open_warehouse())
    assert ingest_day_and_get_labels(2) == [0, 0, 0]


def test_catalog_tables_expose_current_rows_and_descriptions(spark, awkward_dir):
    counts = upkeep.dashboard_tables_by_name(spark, awkward_dir).toArrow().to_pandas()
    row_totals = counts.groupby(["table_name", "run_no"])["row_count"].sum()
    assert counts["description"].str.len().min() > 0
    assert row_totals["silver_outages", 1] < row_totals["silver_outages", 2]
    for name in upkeep.DASHBOARD_TABLES:
        expected = run_reference_sql(name.replace("county_risk", "risk"), awkward_dir)
        assert_same_rows(spark.sql(f"SELECT * FROM default.{name}"), expected)
        assert row_totals[name, 2] == len(expected)


def test_withdrawal_deletes_empty_days_and_updates_aggregates_and_history(
    spark, tmp_path
):
    readings = [
        reading("2023-01-01", 10),
        *[reading("2023-01-01", 9000, file="bad.csv")] * 2,
        reading("2023-01-02", 5, file="bad.csv"),
        reading("2023-01-03", 7),
        reading("2023-01-04", 7, code="01003"),
    ]
    changes_df = upkeep.withdraw_source_file(
        spark, write_readings_with_registry(tmp_path, readings)
    )
    columns = ("event_date", "withdrawn_readings", "change_type", "max_customers_out")
    assert values(changes_df, *columns) == [
        (day(0), 2, "updated", 10),
        (day(1), 1, "deleted", None),
        (day(2), 0, "updated", 7),
        (day(3), 0, "unchanged", 7),
    ]


def test_withdrawn_file_is_not_reingested_and_stream_resumes_after_compaction(
    spark, tmp_path, open_warehouse
):
    warehouse = open_warehouse()
    job = Job(spark, tmp_path)
    sink = DeliverySink(warehouse)
    for _ in range(2):
        rows = [reading("2023-01-01", 1), reading("2023-02-01", 9000, file="bad.csv")]
        write_tables(tmp_path, {"outage_readings": rows})
        sink.follow(job.silver_stream())
        withdrawn_df = sink.withdraw("bad.csv")
        medallion.compact(warehouse)
    assert withdrawn_df.isEmpty()
    assert values(sink.silver.read(), "customers_out") == [1, 1]
    assert values(sink.features.read(), "event_date", "outage_observations") == [
        (day(0), 2)
    ]


def test_compaction_reduces_file_count_and_preserves_rows(spark, tmp_path):
    readings = [
        reading(event_time, count, received=f"2023-03-0{count}")
        for count in (1, 2, 4)
        for event_time in ("2023-01-01", "2023-02-01")
    ]
    counts_df = upkeep.compact_stored_tables(
        spark, write_readings_with_registry(tmp_path, readings)
    )
    assert sorted(set(values(counts_df.drop("month_start")))) == [
        ("after", "gold_county_day_features", 1, 3, 2),
        ("after", "silver_outages", 2, 3, 1),
        ("before", "gold_county_day_features", 1, 3, 4),
        ("before", "silver_outages", 2, 3, 2),
        ("resumed", "gold_county_day_features", 1, 7, 4),
        ("resumed", "silver_outages", 3, 7, 2),
    ]


def test_jobs_sharing_base_path_reuse_stored_tables(spark, awkward_dir, tmp_path):
    with configured(spark, {"outage.base_path": str(tmp_path)}):
        feature_table = Job(spark, awkward_dir).with_features.table(
            "gold_county_day_features"
        )
        metadata = feature_table.card()
        changes_df = risk.rescore_with_new_model(spark, awkward_dir)
        rankings_df = dashboard.gold_county_rankings(spark, awkward_dir)
        accuracy_df = risk.monthly_flag_accuracy(spark, awkward_dir)
    assert feature_table.card() == metadata
    assert set(values(accuracy_df, "model_uri")) == {risk.CHALLENGER_MODEL}
    pd.testing.assert_series_equal(
        pd.Series(values(rankings_df, "avg_risk_probability")),
        pd.Series(values(changes_df, "new_avg_risk")),
    )


def test_withdrawal_partially_aggregates_remaining_readings_before_shuffle(
    spark, open_warehouse, monkeypatch, capsys
):
    sink = DeliverySink(open_warehouse())
    rows = [reading("2023-01-01", 1), reading("2023-01-01", 9000, file="bad.csv")]
    sink.take(clean_readings(feed(spark, "outage_readings", rows)), 0)
    monkeypatch.setattr(sink.features, "revise", lambda df, *_, **__: df.explain())
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sink.withdraw("bad.csv")
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "partial_count" in pre_shuffle_plan and "FileScan" in pre_shuffle_plan
