"""Test dashboard panels and feed reports against hand-computed results on synthetic rows."""

from datetime import date

from darkhours.operators import disturbances, panels, summaries
from tests.builders import COUNTY_DAYS, utc_timestamp, county_day, day, feed, make_df
from tests.compare import values

RANKINGS_SCHEMA = (
    "fips_code string, state string, avg_risk_probability double, worst_observed_outage bigint, "
    "county string, observed_days bigint, major_outage_rate double, avg_customers_out double"
)
SCORES_SCHEMA = (
    "event_date date, fips_code string, state string, county string, risk_probability double, "
    "high_risk_flag int, major_outage int"
)
TIED_RANKING_ROWS = [
    ("a", "X", 0.9, 10),
    ("b", "Y", 0.9 + 1e-12, 30),
    ("c", "X", 0.5, 30),
    ("d", "Y", None, 20),
    ("e", "X", 0.5, None),
    ("f", "X", 0.1, 10),
]


def make_score_row(day_offset, risk, code="01001", county="Alder", major=None):
    high_risk_flag = None if risk is None else int(risk >= 0.7)
    return (day(day_offset), code, "VESNA", county, risk, high_risk_flag, major)


def test_ties_share_rank_with_gaps_and_nulls_are_unranked(spark, many_partitions):
    ranked_df = panels.rank_counties(make_df(spark, RANKINGS_SCHEMA, TIED_RANKING_ROWS))
    assert values(
        ranked_df, "fips_code", "risk_rank", "state_risk_rank", "severity_rank"
    ) == [
        ("a", 1, 1, 4),
        ("b", 1, 1, 1),
        ("c", 3, 2, 1),
        ("d", None, None, 3),
        ("e", 3, 2, None),
        ("f", 5, 4, 4),
    ]


def test_top_n_breaks_ties_by_fips_code_and_excludes_nulls(spark):
    rankings_df = make_df(spark, RANKINGS_SCHEMA, TIED_RANKING_ROWS)
    for top_df, expected_order in (
        (panels.riskiest_counties(rankings_df), "abcef"),
        (panels.most_severe_counties(rankings_df, places=4), "bcda"),
    ):
        assert values(top_df, "place", "fips_code") == list(
            enumerate(expected_order, start=1)
        )


def test_streak_spans_gaps_and_unscored_days_but_resets_on_unflagged_row(spark):
    rows = [
        make_score_row(n, risk)
        for n, risk in ((0, 0.9), (1, 0.2), (2, 0.8), (3, None), (30, 0.7))
    ]
    rows += [
        make_score_row(5, 0.9, "calm"),
        make_score_row(5, 0.1, "calm", "Birch"),
        make_score_row(99, None, "calm"),
    ]
    rows += [
        make_score_row(1, 0.9, "always"),
        make_score_row(9, 0.9, "always"),
        make_score_row(0, None, "unscored"),
    ]
    watch_list_df = panels.watch_list(make_df(spark, SCORES_SCHEMA, rows))
    assert values(
        watch_list_df, "fips_code", "county", "flagged_streak", "days_stale"
    ) == [
        ("01001", "Alder", 2, 0),
        ("always", "Alder", 2, 21),
        ("calm", "Birch", 0, 25),
    ]


def test_monthly_rate_is_not_mean_of_daily_rates(spark):
    rows = [county_day(0, 5000), county_day(31, None)]
    rows += [county_day(1, 4999, code=str(code)) for code in range(3)]
    assert values(panels.major_outage_trend(make_df(spark, COUNTY_DAYS, rows))) == [
        ("day", day(0), 1, 1, 1, 1.0),
        ("day", day(1), 3, 3, 0, 0.0),
        ("day", day(31), 1, 0, 0, None),
        ("month", day(0), 4, 4, 1, 0.25),
        ("month", day(31), 1, 0, 0, None),
    ]


def test_map_cells_round_down_and_skip_counties_without_valid_coordinates(spark):
    coordinates = [
        ("a", 30.9, -97.2),
        ("b", 30.0, -98.0),
        ("c", 91.0, 0.0),
        ("d", None, 0.0),
    ]
    counties_df = make_df(
        spark, "fips_code string, latitude double, longitude double", coordinates
    )
    rows = [
        make_score_row(0, 0.75, "a", major=1),
        make_score_row(1, None, "a"),
        make_score_row(2, 0.25, "b", major=0),
    ]
    rows += [make_score_row(0, 0.9, code) for code in ("c", "d", "unlisted")]
    cells_df = panels.map_cells(make_df(spark, SCORES_SCHEMA, rows), counties_df)
    assert values(cells_df) == [(30, -98, date(2023, 1, 1), 2, 3, 1, 0.5, 0.5)]


def test_disturbance_without_valid_end_time_covers_only_start_date(spark):
    schema = (
        "disturbance_id bigint, began_at timestamp, restored_at timestamp, "
        "affected_states array<string>, customers_affected bigint"
    )
    began_at = utc_timestamp("2023-01-31 23:59")
    event_rows = [
        (1, began_at, utc_timestamp("2023-02-01 00:00"), [" vesna ", "VESNA", None], 7),
        (2, began_at, utc_timestamp("2023-01-30 00:00"), ["Vesna"]),
        (3, began_at, None, ["Vesna"]),
        (4, None, utc_timestamp("2023-02-02 00:00"), ["Vesna"]),
        (5, began_at, utc_timestamp("2023-02-02 00:00"), None),
    ]
    peaks_by_day = {29: 9000, 30: 6000, 31: 7000, 32: 8000, 33: 1}
    county_days_df = make_df(
        spark,
        COUNTY_DAYS,
        [county_day(*day_and_peak) for day_and_peak in peaks_by_day.items()],
    )
    events_df = make_df(spark, schema, event_rows)
    assert values(
        disturbances.summarize_disturbance_outages(events_df, county_days_df)
    ) == [
        (1, 7, 2, 1, 2, 7000),
        (2, None, 1, 1, 1, 6000),
        (3, None, 1, 1, 1, 6000),
        (4, None, 0, 0, 0, None),
        (5, None, 0, 0, 0, None),
    ]
    assert values(
        disturbances.find_unreported_outages(county_days_df, events_df), "event_date"
    ) == [day(29), day(32)]


def test_coverage_uses_max_valid_percentage_for_same_year(spark):
    coverage_rows = [
        (" vesna", 2023, percent) for percent in (25.0, 50.0, 50.0, 101.0, None)
    ]
    coverage_df = feed(
        spark, "coverage_history", [*coverage_rows, ("Vesna", 2024, 0.0)]
    )
    county_days_df = make_df(
        spark, COUNTY_DAYS, [county_day(0, 6000), county_day(1, 10), county_day(400, 3)]
    )
    assert values(summaries.coverage_adjusted_years(county_days_df, coverage_df)) == [
        ("VESNA", 2023, 2, 0.5, 6010, 50.0, 12020.0),
        ("VESNA", 2024, 1, 0.0, 3, None, None),
    ]
