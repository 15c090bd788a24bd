"""Test that streaming results are consistent across restarts, new input and batch replays."""

from collections.abc import Iterator

import pytest

from darkhours.cli import discover_jobs
from darkhours.operators.cleaning import clean_readings
from darkhours.operators.county_days import county_day_features
from darkhours.operators.history import scoring_frame
from darkhours.plans import streams
from darkhours.plans.job import Job
from darkhours.session import configured
from darkhours.sources.tables import Table
from darkhours.streaming.readings import latest_readings
from darkhours.streaming.risk import LiveRiskTable
from tests import awkward
from tests.builders import utc_timestamp, day, feed, reading, write_tables
from tests.compare import assert_same_rows, run_reference_sql, values
from tests.crashes import crash_after_storing

JOBS = discover_jobs()


@pytest.fixture
def data_dir(spark, tmp_path) -> Iterator:
    """Yield an empty input directory, with a shared base path so jobs resume across runs."""
    with configured(spark, {"outage.base_path": str(tmp_path / "base")}):
        yield tmp_path / "input"


@pytest.fixture(scope="module")
def waves() -> list[dict]:
    """Split the edge-case readings into two incremental loads of several deliveries each."""
    readings = awkward.generate_tables()["outage_readings"]
    cutoff = utc_timestamp("2023-06-01")
    return [
        {"outage_readings": [row for row in readings if (row[-1] > cutoff) == is_later]}
        for is_later in (False, True)
    ]


@pytest.mark.parametrize("name", ["silver_quarantine", "stream_closed_county_days"])
def test_append_job_resumes_without_data_loss_or_duplicates(
    spark, data_dir, waves, name
):
    for increment in (*waves, {}):
        write_tables(data_dir, increment)
        assert_same_rows(JOBS[name](spark, data_dir), run_reference_sql(name, data_dir))


def test_quarantine_job_also_populates_silver_table(spark, data_dir, waves):
    for name, increment in zip(("silver_outages", "silver_quarantine"), waves):
        write_tables(data_dir, increment)
        JOBS[name](spark, data_dir)
    silver_df = (
        Job(spark, data_dir).warehouse("readings").table("silver_outages").read()
    )
    assert_same_rows(silver_df, run_reference_sql("silver_outages", data_dir))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("gold_county_day_features", "gold_county_day_features"),
        ("stream_county_day_revisions", "gold_county_day_revisions"),
        ("stream_county_day_revisions", "gold_revised_county_days"),
        ("stream_major_outage_alerts", "major_outage_alerts"),
        ("stream_latest_reading_upsert", "silver_latest_readings"),
    ],
)
def test_interrupted_batch_is_applied_once(
    spark, data_dir, waves, monkeypatch, name, table
):
    write_tables(data_dir, waves[0])
    JOBS[name](spark, data_dir)
    write_tables(data_dir, waves[1])
    with crash_after_storing(monkeypatch, table):
        JOBS[name](spark, data_dir)
    assert_same_rows(JOBS[name](spark, data_dir), run_reference_sql(name, data_dir))


def test_revised_features_match_full_recompute(spark, data_dir, waves):
    for increment in waves:
        write_tables(data_dir, increment)
        streams.stream_county_day_revisions(spark, data_dir)
    revised_df = (
        Job(spark, data_dir)
        .warehouse("readings")
        .table("gold_revised_county_days")
        .read()
    )
    assert_same_rows(
        revised_df.drop("revision", "received_at"),
        run_reference_sql("gold_county_day_features", data_dir),
    )


def test_latest_readings_are_independent_of_arrival_order(spark, data_dir, waves):
    for increment in (waves[1], waves[0], waves[0]):
        write_tables(data_dir, increment)
        latest_df = streams.stream_latest_reading_upsert(spark, data_dir)
    assert_same_rows(
        latest_df, run_reference_sql("stream_latest_reading_upsert", data_dir)
    )


def test_null_count_replaces_non_null_only_when_strictly_newer(spark):
    rows = [
        reading("2023-01-01", 9, received="2023-01-02"),
        reading("1/1/2023", None, county="Alder Co.", received="2023-01-03"),
        reading("2023-01-02", None, file="a.csv"),
        reading("2023-01-02", 0, file="c.csv"),
        reading("2023-01-02", 0, file="b.csv"),
    ]
    latest_df = latest_readings(clean_readings(feed(spark, "outage_readings", rows)))
    assert values(latest_df, "customers_out", "source_file") == [
        (None, "first.csv"),
        (0, "b.csv"),
    ]


def test_live_state_summary_counts_each_reading_once(
    spark, data_dir, waves, monkeypatch
):
    write_tables(data_dir, waves[0])
    streams.stream_state_summary(spark, data_dir)
    write_tables(data_dir, waves[1])
    with crash_after_storing(monkeypatch, "gold_live_state_summary"):
        streams.stream_state_summary(spark, data_dir)
    summary_df = streams.stream_state_summary(spark, data_dir)

    silver = run_reference_sql("silver_outages", data_dir)
    by_state = silver.filter(silver["fips_code"].is_valid()).group_by("state")
    aggregates = [
        ("fips_code", "count"),
        ("customers_out", "max"),
        ("event_timestamp", "max"),
        ("fips_code", "count_distinct"),
    ]
    assert_same_rows(
        summary_df, by_state.aggregate(aggregates).rename_columns(summary_df.columns)
    )


@pytest.mark.parametrize("last_stored", ["gold_live_county_days", "live_month_sizes"])
def test_live_risk_table_recovers_from_crash_between_table_writes(
    spark, data_dir, waves, monkeypatch, last_stored
):
    def run_stream(**settings):
        job = Job(spark, data_dir, **settings)
        return LiveRiskTable(job.warehouse(), job.scorer).follow(job.silver_stream())

    registry = {
        name: rows
        for name, rows in awkward.generate_tables().items()
        if "model" in name
    }
    write_tables(data_dir, waves[0] | registry)
    run_stream()
    write_tables(data_dir, waves[1])
    with crash_after_storing(monkeypatch, last_stored):
        run_stream()
    risk_df = run_stream().drop("change_type", "merged_in")
    assert_same_rows(risk_df, run_reference_sql("gold_risk_scores", data_dir))
    with pytest.raises(ValueError, match="was scored with"):
        run_stream(model_uri="models:/county_risk/3")


def test_late_reading_scans_only_nearby_month_partitions(
    spark, awkward_dir, monkeypatch
):
    job = Job(spark, awkward_dir)
    live_table = LiveRiskTable(job.empty_warehouse(), job.scorer)
    # July has only one observed day, so a change at the end of June also affects August.
    observed_days = [n for n in range(0, 365, 3) if n == 183 or day(n).month != 7]
    history_rows = [reading(str(day(n)), n) for n in observed_days]
    late_rows = [reading("2023-06-29", 9000)]
    history_df, late_df, combined_df = (
        clean_readings(feed(spark, "outage_readings", rows))
        for rows in (history_rows, late_rows, history_rows + late_rows)
    )
    live_table.merge(history_df, 1)
    scanned_months, original_scan = set(), Table.scan

    def scan_spy(table, months=None):
        if table.path.endswith("gold_live_county_days"):
            scanned_months.update(months or ["all"])
        return original_scan(table, months)

    monkeypatch.setattr(Table, "scan", scan_spy)
    live_table.merge(late_df, 2)
    assert scanned_months == {202305, 202306, 202307, 202308}
    expected_df = job.scorer.risk_table(scoring_frame(county_day_features(combined_df)))
    assert_same_rows(live_table.read().drop("change_type", "merged_in"), expected_df)


def run_incremental_stream(
    spark, data_dir, *input_files: list[tuple]
) -> tuple[list, list]:
    """Run the stream once per file; return closed-day totals and late-row counts per delivery."""
    for rows in input_files:
        write_tables(data_dir, {"outage_readings": rows})
        closed_df = streams.stream_closed_county_days(spark, data_dir)
    report_df = Job(spark, data_dir).warehouse().table("late_data_report").read()
    report_rows = values(report_df, "batch_no", "received_at", "late_rows_dropped")
    return values(closed_df, "event_date", "total_customers_out"), [
        row[2] for row in report_rows
    ]


def test_day_closes_exactly_when_watermark_reaches_end_of_day(spark, data_dir):
    rows = [
        reading("2023-01-01 12:00:00", 1, received="2023-02-01"),
        reading("2023-01-02 23:59:59", 1, received="2023-02-01"),
        reading("2023-01-01 13:00:00", 2, received="2023-02-02"),
        reading("2023-01-03 00:00:00", 1, received="2023-02-02"),
        reading("2023-01-01 14:00:00", 4, received="2023-02-03"),
    ]
    assert run_incremental_stream(spark, data_dir, rows) == ([(day(0), 3)], [0, 0, 1])
    open_days_df = Job(spark, data_dir).warehouse().table("open_county_days").read()
    assert values(open_days_df, "event_date") == [day(1), day(2)]


def test_split_and_out_of_order_deliveries_update_open_days_and_report_late_rows(
    spark, data_dir
):
    first_file = [
        reading("1969-12-30 12:00:00", 7, received="2023-02-02"),
        reading("2023-01-05 12:00:00", 1, received="2023-02-02"),
    ]
    second_file = [reading("2023-01-05 13:00:00", 9000, received="2023-02-02")]
    out_of_order_file = [
        reading("2023-01-05 14:00:00", 20, received="2023-02-01"),
        *[reading("2023-01-01 14:00:00", 300, received="2023-02-01")] * 2,
        reading("2023-01-09 00:00:00", 1, received="2023-02-03"),
    ]
    totals, dropped_counts = run_incremental_stream(
        spark, data_dir, first_file, second_file, out_of_order_file
    )
    assert totals == [(utc_timestamp("1969-12-30").date(), 7), (day(4), 9021)]
    assert dropped_counts == [0, 0, 2, 0]


def test_splitting_deliveries_across_runs_does_not_change_revision_log(spark, data_dir):
    readings = awkward.generate_tables()["outage_readings"]
    for rows in (readings[::2], readings[1::2]):
        write_tables(data_dir, {"outage_readings": rows})
        revisions_df = streams.stream_county_day_revisions(spark, data_dir)
    assert_same_rows(
        revisions_df, run_reference_sql("stream_county_day_revisions", data_dir)
    )
