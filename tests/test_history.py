import random
from itertools import groupby
from statistics import mean

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count

from darkhours.columns import FEATURES, LABEL, OUTAGE_MEASURES
from darkhours.operators.cleaning import clean_readings
from darkhours.operators.county_days import (
    county_day_features,
    county_day_totals,
    features_from_totals,
)
from darkhours.operators.history import (
    fill_calendar_gaps,
    labelled_frame,
    scoring_frame,
)
from darkhours.operators.timeline import (
    LOOK_AHEAD,
    LOOK_BACK,
    select_with_county_window,
    county_window,
)
from tests.builders import COUNTY_DAYS, county_day, day, feed, make_df, reading
from tests.compare import values


def position(row: dict) -> tuple:
    return row["fips_code"], row["event_date"], row["state"], row["county"]


def compute_expected_history(prior_rows: list[dict], row: dict) -> dict:
    previous = prior_rows[-1] if prior_rows else {}
    history = {
        f"previous_{name}": previous.get(name) or 0
        for name in (*OUTAGE_MEASURES, "major_outage")
    }
    for window_size in (3, 7):
        valid_rows = [
            r for r in prior_rows[-window_size:] if r["major_outage"] is not None
        ]
        for feature, agg_func, name in (
            ("max_customers_out", max, "max_customers_out"),
            ("avg_customers_out", mean, "avg_customers_out"),
            ("major_outages", sum, "major_outage"),
        ):
            history[f"rolling_{window_size}_day_{feature}"] = agg_func(
                [r[name] for r in valid_rows] or [0]
            )
    event_date = row["event_date"]
    return history | {
        "days_since_previous_observation": (
            event_date - previous.get("event_date", event_date)
        ).days,
        "event_month": event_date.month,
        "event_day_of_week": event_date.weekday(),
    }


@pytest.fixture(scope="module")
def crowded_days(spark):
    """County-days for two FIPS codes with 0 to 20 county name variants per day, in random order."""
    rng = random.Random(5)
    rows = [county_day(3, 10, code="alone")]
    for code in ("01001", "01003"):
        for num_variants, day_offset in enumerate(rng.sample(range(60), 21)):
            for index in range(num_variants):
                peak = None if rng.random() < 0.15 else rng.randint(0, 9000)
                rows.append(
                    county_day(
                        day_offset, peak, code, f"Name {index}", rng.choice("AB")
                    )
                )
    return make_df(spark, COUNTY_DAYS, rows)


@pytest.mark.parametrize("for_training", [False, True])
def test_features_match_row_by_row_reference(crowded_days, for_training):
    input_rows = sorted(crowded_days.toArrow().to_pylist(), key=position)
    if for_training:
        input_rows = [row for row in input_rows if row["major_outage"] is not None]
    expected = []
    for _, group in groupby(input_rows, key=lambda row: row["fips_code"]):
        rows = list(group)
        rows = [
            row | compute_expected_history(rows[:index], row)
            for index, row in enumerate(rows)
        ]
        if for_training:
            rows = [
                row | {LABEL: next_row["major_outage"]}
                for row, next_row in zip(rows, rows[1:])
            ]
        expected += rows

    result_df = (labelled_frame if for_training else scoring_frame)(crowded_days)
    assert tuple(result_df.columns[4:22]) == FEATURES
    actual = sorted(result_df.toArrow().to_pylist(), key=position)
    assert actual == [pytest.approx(row) for row in expected]


def test_skewed_fips_code_is_split_across_window_partitions(spark):
    num_days, num_variants = 10, 500
    rows = [
        county_day(day_offset, 1, county=f"Note {index}")
        for day_offset in range(num_days)
        for index in range(num_variants)
    ]
    unbounded_window = county_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes = values(
        select_with_county_window(
            make_df(spark, COUNTY_DAYS, rows), count("*").over(unbounded_window)
        )
    )
    assert len(sizes) == len(rows)
    assert set(sizes) == {num_variants, num_days * 2 * (LOOK_BACK + LOOK_AHEAD)}


def test_fill_calendar_gaps_distinguishes_missing_days_from_null_counts(spark):
    rows = [county_day(0, 6000), county_day(2, None), county_day(8, 1)]
    filled_df = fill_calendar_gaps(make_df(spark, COUNTY_DAYS, rows))
    columns = (
        "event_date",
        "observed",
        "max_customers_out",
        "prior_7_day_major_outages",
        LABEL,
    )
    assert values(filled_df, *columns) == [
        (day(0), True, 6000, 0, 0),
        (day(1), False, 0, 1, None),
        (day(2), True, None, 1, 0),
        *((day(day_offset), False, 0, 1, 0) for day_offset in range(3, 8)),
        (day(8), True, 1, 0, None),
    ]


def test_county_day_features_tolerate_bigint_overflow(spark):
    max_bigint = 2**63 - 1
    rows = [
        *[reading("2023-01-01", max_bigint)] * 2,
        reading("2023-01-01", 1, received="2024-02-02"),
    ]
    silver_df = clean_readings(feed(spark, "outage_readings", rows))
    from_totals_df = features_from_totals(county_day_totals(silver_df, "received_at"))
    for features_df in (county_day_features(silver_df), from_totals_df):
        assert values(features_df, *OUTAGE_MEASURES) == [
            (3, pytest.approx(max_bigint / 1.5), max_bigint, None)
        ]
