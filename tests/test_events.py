"""Test episodes, clusters and approximate aggregates with hand-written rows and brute-force checks."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from darkhours.operators.cleaning import clean_readings
from darkhours.operators.clusters import regional_clusters
from darkhours.operators.components import connected_components
from darkhours.operators.episodes import daily_state_peaks, build_episodes
from darkhours.operators.reliability import (
    flag_major_event_days,
    compute_restoration_times,
)
from darkhours.plans import events
from tests.builders import utc_timestamp, day, feed, make_df, reading, write_tables
from tests.compare import values


def silver(spark, rows):
    return clean_readings(feed(spark, "outage_readings", rows))


def make_consecutive_readings(start: str, counts: list[int]) -> list[tuple]:
    timestamps = (
        utc_timestamp(start) + timedelta(minutes=15 * index)
        for index in range(len(counts))
    )
    return [
        reading(timestamp.isoformat(), count)
        for timestamp, count in zip(timestamps, counts)
    ]


def test_episode_spans_days_and_ends_at_first_gap(spark):
    rows = [
        *make_consecutive_readings("2023-01-01 23:45", [4] * 50 + [8] * 150),
        reading("2023-01-01 23:45:00", 2, county="Alder Co."),
        reading("2023-01-04 01:45:00", 0),
        reading("2023-01-04 01:45:01", 4),
    ]
    second_start = utc_timestamp("2023-01-04 01:45:01")
    assert values(build_episodes(silver(spark, rows)).drop("fips_code")) == [
        (
            utc_timestamp("2023-01-01 23:45"),
            utc_timestamp("2023-01-04 01:45"),
            200,
            8,
            utc_timestamp("2023-01-02 12:15"),
            350.0,
        ),
        (second_start, second_start + timedelta(minutes=15), 1, 4, second_start, 1.0),
    ]


def test_outage_count_rising_back_above_threshold_delays_restoration(spark):
    rows = [
        *make_consecutive_readings(
            "2023-01-01 23:30", [10, 8000, 4000, 4001, 801, 800, 5]
        ),
        *make_consecutive_readings("2023-01-02 12:00", [4999]),
    ]
    restoration_df = compute_restoration_times(silver(spark, rows)).drop(
        "fips_code", "started_at"
    )
    assert values(restoration_df) == [
        (utc_timestamp("2023-01-01 23:45"), 8000, False, 45, 60, 90)
    ]


def test_missing_data_is_not_restoration_and_last_outage_is_ongoing(spark):
    rows = [
        *make_consecutive_readings("2023-01-01 10:00", [8000]),
        *make_consecutive_readings("2023-01-01 10:30", [7000, 100, None, 100, 0]),
        *make_consecutive_readings("2023-01-02 10:00", [6000, 10]),
    ]
    restoration_df = compute_restoration_times(silver(spark, rows)).drop(
        "fips_code", "started_at"
    )
    assert values(restoration_df) == [
        (utc_timestamp("2023-01-01 10:00"), 8000, False, 75, 75, 90),
        (utc_timestamp("2023-01-02 10:00"), 6000, True, None, None, None),
    ]


def test_total_overflowing_bigint_is_still_daily_peak(spark):
    rows = [reading("2023-01-01 10:00:00", 2**62, code) for code in "ab"]
    peaks_df = daily_state_peaks(
        silver(spark, [*rows, reading("2023-01-01 09:00:00", 5)])
    )
    assert values(peaks_df) == [
        ("VESNA", day(0), None, utc_timestamp("2023-01-01 10:00"), 2)
    ]


def test_major_event_day_threshold_uses_prior_years_only(spark):
    counts_by_date = {"2022-03-01": 1, "2022-03-02": 4, "2022-03-03": 16}
    counts_by_date |= {"2023-01-01": 128, "2023-01-02": 129}
    rows = [reading(event_date, count) for event_date, count in counts_by_date.items()]
    counties_df = feed(spark, "counties", [("01001", "Alder", "Vesna", 40, 15)])
    flagged_df = flag_major_event_days(silver(spark, rows), counties_df).drop(
        "fips_code", "event_date"
    )
    assert values(flagged_df) == [
        (1, None, None),
        (4, None, None),
        (16, None, None),
        (128, pytest.approx(128), False),
        (129, pytest.approx(128), True),
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1000, node) for node in range(1001, 1200)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
    ]
    expected = {}
    for src, dst in edges:
        if src != dst:
            merged = frozenset(expected.get(src, {src}) | expected.get(dst, {dst}))
            expected |= dict.fromkeys(merged, merged)

    assignments = values(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    )
    actual = defaultdict(set)
    for node, component in assignments:
        actual[component].add(node)
    assert len(assignments) == len(expected)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_clusters_handle_asymmetric_adjacency_and_split_at_date_gaps(spark):
    neighbors = {"A": ["B", "B", None], "B": None, "C": ["B", "C"]}
    counties_df = make_df(
        spark, "fips_code string, neighbor_fips array<string>", neighbors.items()
    )
    county_days = [("C", 0), ("B", 1), ("B", 2), ("A", 3), ("A", 5), ("C", 5), ("X", 1)]
    county_days_df = make_df(
        spark,
        "fips_code string, event_date date",
        [(code, day(offset)) for code, offset in county_days],
    )
    chained_cluster = (day(0), "C", day(3), 4, 3)
    assert values(regional_clusters(county_days_df, counties_df)) == [
        ("A", day(3), *chained_cluster),
        ("A", day(5), day(5), "A", day(5), 1, 1),
        ("B", day(1), *chained_cluster),
        ("B", day(2), *chained_cluster),
        ("C", day(0), *chained_cluster),
        ("C", day(5), day(5), "C", day(5), 1, 1),
        ("X", day(1), day(1), "X", day(1), 1, 1),
    ]


@pytest.fixture(scope="module")
def many_readings(tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write readings with a long date gap and enough cardinality to put sketches in estimation mode."""
    rng = random.Random(9)
    data_dir = tmp_path_factory.mktemp("many")
    rows = [
        (
            rng.choice([*range(20), 70, 71]),
            rng.choice([None, *[int(rng.paretovariate(0.3)) % 10**9] * 20]),
            rng.choice([None, "", "hot", *[str(rng.randrange(30_000))] * 6]),
            rng.choice(["A"] * 999 + ["B"]),
        )
        for _ in range(60_000)
    ]
    for batch in (rows[:25_000], rows[25_000:]):
        readings = [
            reading(str(day(offset)), count, code, state=state)
            for offset, count, code, state in batch
        ]
        write_tables(data_dir, {"outage_readings": readings})
    return str(data_dir), rows


def test_approx_quantiles_are_within_rank_tolerance(spark, many_readings):
    data_dir, rows = many_readings
    estimates = values(events.approx_outage_size_quantiles(spark, data_dir))
    assert [estimate[:2] for estimate in estimates] == [("A", 2023), ("B", 2023)]
    for state, _, num_readings, *quantiles, peak in estimates:
        counts = sorted(
            row[1] for row in rows if row[3] == state and row[1] is not None
        )
        assert (num_readings, peak) == (len(counts), counts[-1])
        tolerance = 0.002 * num_readings + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(counts, value) + 1
            max_rank = bisect_right(counts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * num_readings
                <= max_rank + tolerance
            )


def test_approx_distinct_county_counts_are_within_tolerance(spark, many_readings):
    data_dir, rows = many_readings
    estimates = values(events.approx_affected_counties(spark, data_dir))
    assert [estimate[0] for estimate in estimates] == [
        day(offset) for offset in range(72)
    ]
    for offset, (_, num_readings, num_counties, num_major_counties) in enumerate(
        estimates
    ):
        window_rows = [
            row for row in rows if offset - 30 < row[0] <= offset and row[2] is not None
        ]
        major_rows = [row for row in window_rows if (row[1] or 0) >= 5000]
        assert num_readings == len(window_rows)
        assert num_counties == pytest.approx(
            len({row[2] for row in window_rows}), rel=0.05
        )
        assert num_major_counties == pytest.approx(
            len({row[2] for row in major_rows}), rel=0.05
        )
