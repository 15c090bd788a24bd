"""Test the pipeline from landing files to dashboard tables. The malformed lines are synthetic."""

import os
from pathlib import Path

import pytest

from darkhours.cli import main
from darkhours.plans import medallion
from tests.builders import HEADER, day, feed, write_landing_csv
from tests.compare import assert_same_rows, values
from tests.crashes import crash_after_storing

EXPECTED_TABLES = {
    "bronze_outages",
    "silver_outages",
    "gold_county_day_features",
    "gold_county_risk_scores",
    "gold_state_summary",
    "gold_county_rankings",
}
INITIAL_CSV_LINES = (
    "01001,Alder County,Vesna,100,2023-01-01 10:00:00",
    "01001,ALDER,vesna,300,1/1/2023 10:15",
    "01001,Alder,Vesna,7000,2023-02-01 00:00:00",
    "01001,Alder,Vesna,5,junk",
)
LATE_ARRIVING_CSV_LINE = "01001,Alder,Vesna,5600,2023-01-01 23:45:00"


def features(warehouse) -> list[tuple]:
    columns = ("event_date", "outage_observations", "avg_customers_out", "major_outage")
    return values(warehouse.table("gold_county_day_features").read(), *columns)


def ingest_landed_files(warehouse) -> None:
    medallion.ingest_bronze(warehouse)
    medallion.clean_and_merge(warehouse)


def test_malformed_lines_are_rescued_with_parseable_fields(open_warehouse):
    warehouse = open_warehouse()
    malformed_lines = [
        '002,A,S,"1,200",t',
        "003,A,S, 7 ,t",
        "004,A",
        "005,A,S,5,t,",
        HEADER,
    ]
    write_landing_csv(
        warehouse.landing,
        "a b+c%.csv",
        '001," A, ""B"" ",,+4,t',
        "  ",
        *malformed_lines,
    )
    bronze_df = medallion.ingest_bronze(warehouse)
    assert values(
        bronze_df, "fips_code", "county", "state", "sum", "_rescued_data"
    ) == [
        ("001", ' A, "B" ', None, 4, None),
        ("002", "A", "S", None, malformed_lines[0]),
        ("003", "A", "S", None, malformed_lines[1]),
        ("004", "A", None, None, malformed_lines[2]),
        ("005", "A", "S", 5, malformed_lines[3]),
        ("fips_code", "county", "state", None, HEADER),
    ]
    assert set(values(bronze_df, "source_file")) == {"a b+c%.csv"}


def test_long_and_wide_rescued_lines_are_not_truncated(open_warehouse):
    warehouse = open_warehouse()
    malformed_lines = [
        f"001,{'A' * 1_500_000},S,many,t",
        "002" + "," * 50_000,
        "  003,A  ",
        '""',
        "# note",
    ]
    malformed_lines.append("004" + ",7" * 1_100_000)
    write_landing_csv(warehouse.landing, "long.csv", ",,,,", *malformed_lines)
    assert values(medallion.ingest_bronze(warehouse), "_rescued_data") == [
        None,
        *sorted(malformed_lines),
    ]


def test_backfilled_file_is_ingested_regardless_of_modification_time(open_warehouse):
    warehouse = open_warehouse()
    write_landing_csv(warehouse.landing, "new.csv", LATE_ARRIVING_CSV_LINE)
    medallion.ingest_bronze(warehouse)
    write_landing_csv(warehouse.landing, "old.csv", LATE_ARRIVING_CSV_LINE)
    os.utime(Path(warehouse.landing, "old.csv"), (1, 1))
    assert values(medallion.ingest_bronze(warehouse), "source_file") == [
        "new.csv",
        "old.csv",
    ]


def test_refresh_is_idempotent_and_merges_late_arriving_rows(open_warehouse):
    warehouse = open_warehouse()
    medallion.refresh(warehouse)
    assert set(warehouse.stored_tables()) == EXPECTED_TABLES
    assert all(table.card().description for table in warehouse.stored_tables().values())

    write_landing_csv(warehouse.landing, "2023.csv", *INITIAL_CSV_LINES)
    write_landing_csv(warehouse.landing, "late.csv", LATE_ARRIVING_CSV_LINE)
    medallion.refresh(open_warehouse(), pathGlobFilter="2023*")
    assert features(warehouse) == [(day(0), 2, 200.0, 0), (day(31), 1, 7000.0, 1)]

    medallion.refresh(open_warehouse())
    assert features(warehouse) == [(day(0), 3, 2000.0, 1), (day(31), 1, 7000.0, 1)]
    assert values(warehouse.table("gold_county_rankings").read()) == [
        ("VESNA", "01001", "Alder", 2, 1.0, 4500.0, 7000, None)
    ]

    snapshots = {
        name: warehouse.table(name).read().toArrow() for name in EXPECTED_TABLES
    }
    medallion.refresh(open_warehouse())
    for name, snapshot in snapshots.items():
        assert_same_rows(warehouse.table(name).read(), snapshot)


def test_refresh_resumes_after_interruption_between_tables(open_warehouse):
    for num_steps in range(3):
        warehouse = open_warehouse()
        write_landing_csv(warehouse.landing, f"{num_steps}.csv", LATE_ARRIVING_CSV_LINE)
        for step in (
            medallion.ingest_bronze,
            *medallion.STEPS_AFTER_INGESTION[:num_steps],
        ):
            step(warehouse)
    medallion.refresh(open_warehouse())
    assert features(warehouse) == [(day(0), 3, 5600.0, 1)]
    assert values(
        warehouse.table("gold_state_summary").read(), "county_day_records"
    ) == [1]


def test_threshold_change_relabels_days_without_new_rows(open_warehouse):
    warehouse = open_warehouse()
    write_landing_csv(warehouse.landing, "2023.csv", *INITIAL_CSV_LINES)
    ingest_landed_files(warehouse)
    medallion.refresh(open_warehouse(major_outage_threshold=300))
    assert features(warehouse) == [(day(0), 2, 200.0, 1), (day(31), 1, 7000.0, 1)]


def test_file_withdrawal_is_permanent_and_silver_can_be_compacted(
    open_warehouse, capsys
):
    warehouse = open_warehouse()
    silver, rankings = map(warehouse.table, ("silver_outages", "gold_county_rankings"))
    write_landing_csv(warehouse.landing, "2023.csv", *INITIAL_CSV_LINES)
    write_landing_csv(
        warehouse.landing,
        "bad.csv",
        LATE_ARRIVING_CSV_LINE,
        "01003,Birch,Vesna,9,2023-03-01",
    )
    ingest_landed_files(warehouse)
    main(["withdraw", "bad.csv", "--base-path", warehouse.base])
    assert capsys.readouterr().out.endswith(": 2\n")
    assert features(warehouse) == [(day(0), 2, 200.0, 0), (day(31), 1, 7000.0, 1)]
    assert values(rankings.read(), "county", "major_outage_rate") == [("Alder", 0.5)]

    for name in ("second.csv", "third.csv"):
        write_landing_csv(
            warehouse.landing, name, "01001,Alder,Vesna,1000,2023-02-01 01:00:00"
        )
        ingest_landed_files(warehouse)
        medallion.compact(warehouse)
    assert (values(silver.read(), "customers_out"), silver.data_files()) == (
        [100, 300, 1000, 1000, 7000],
        1,
    )
    assert features(warehouse) == [(day(0), 2, 200.0, 0), (day(31), 3, 3000.0, 1)]


def test_partially_committed_batch_must_complete_before_withdrawal(
    open_warehouse, monkeypatch
):
    warehouse = open_warehouse()
    write_landing_csv(warehouse.landing, "late.csv", LATE_ARRIVING_CSV_LINE)
    with crash_after_storing(monkeypatch, "silver_outages"):
        ingest_landed_files(warehouse)
    with pytest.raises(RuntimeError, match="stopped midway"):
        medallion.withdraw(warehouse, "other.csv")
    ingest_landed_files(warehouse)
    assert warehouse.table("silver_outages").read().count() == 1
    assert features(warehouse) == [(day(0), 1, 5600.0, 1)]


def test_switch_model_does_not_rewrite_features(open_warehouse, awkward_dir):
    warehouse = open_warehouse(registry_path=str(awkward_dir))
    write_landing_csv(warehouse.landing, "2023.csv", *INITIAL_CSV_LINES)
    medallion.refresh(warehouse)
    unscored_df = warehouse.table(medallion.RISK_TABLE).read()
    features_metadata = warehouse.table("gold_county_day_features").card()

    medallion.switch_model(warehouse, "models:/county_risk/1", 0.5)
    scored_df = warehouse.table(medallion.RISK_TABLE).read()
    assert scored_df.schema == unscored_df.schema
    assert values(scored_df, "model_uri", "high_risk_flag") == [
        ("models:/county_risk/1", 0),
        ("models:/county_risk/1", 1),
    ]
    assert values(
        warehouse.table("gold_county_rankings").read(), "avg_risk_probability"
    ) != [None]
    assert warehouse.table("gold_county_day_features").card() == features_metadata


def test_missing_checkpoint_raises_instead_of_skipping_files(open_warehouse, tmp_path):
    medallion.ingest_bronze(open_warehouse())
    with pytest.raises(RuntimeError, match="progress"):
        medallion.ingest_bronze(
            open_warehouse(progress_path=str(tmp_path / "elsewhere"))
        )


def test_refresh_applies_batch_size_to_all_streams_and_updates_catalog(
    spark, open_warehouse
):
    warehouse = open_warehouse(files_per_batch=1, catalog_database="landed")
    medallion.refresh(warehouse)
    assert spark.table("landed.silver_outages").count() == 0
    for name in "abc":
        write_landing_csv(warehouse.landing, f"{name}.csv", LATE_ARRIVING_CSV_LINE)
    medallion.refresh(warehouse)
    assert warehouse.table("gold_county_day_features").card().batch_no == 2
    for name in EXPECTED_TABLES:
        assert_same_rows(spark.table(f"landed.{name}"), warehouse.table(name).read())
