"""Test the cleaning rules on hand-written rows. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date

from pyspark.sql.functions import col, initcap, lit, regexp_replace, trim
from darkhours.functions.names import standard_county, standard_state, standard_utility
from darkhours.functions.numbers import (
    differs_beyond_tolerance,
    parse_count,
    parse_degrees,
    ceil_percent_of,
)
from darkhours.functions.times import parse_event_time, detect_time_format
from darkhours.operators.cleaning import (
    clean_outages,
    parse_csv_exports,
    get_rejected_rows,
)
from darkhours.plans.job import Job
from darkhours.session import configured
from tests.builders import utc_timestamp, feed, make_df, reading, write_tables
from tests.compare import values


def assert_maps(spark, transform, expected: dict, input_type: str = "string") -> None:
    df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert dict(values(df.withColumn("result", transform(col("given"))))) == expected


def test_standardizes_county_names(spark):
    expected = {
        " alder COUNTY ": "Alder",
        "Alder   County": "Alder",
        "County": "County",
        "county alder": "County Alder",
        "Alder County County": "Alder County",
        "Aldercounty": "Aldercounty",
        "Alder Co.": "Alder Co.",
        "Alder County\t": "Alder County\t",
        "Alder County\n": "Alder County\n",
        "O'DELL-MARSH": "O'dell-marsh",
        "éLA ÑOR": "Éla Ñor",
        "  ": "",
        None: None,
    }
    assert_maps(spark, standard_county, expected)


def test_standardizes_state_and_utility_names(spark):
    assert_maps(
        spark,
        standard_state,
        {" bajá tor ": "BAJÁ TOR", "ulm\xa0": "ULM\xa0", None: None},
    )
    assert_maps(
        spark, standard_utility, {" Ohm ": "OHM", " ": "unknown", None: "unknown"}
    )


def test_parses_event_times(spark):
    expected = {
        "2023-03-04 05:15:00": utc_timestamp("2023-03-04 05:15"),
        "2023-03-04T05:15:00.250Z": utc_timestamp("2023-03-04 05:15:00.250"),
        "2023-03-04T23:15:00-06:00": utc_timestamp("2023-03-05 05:15"),
        "2023-03-04": utc_timestamp("2023-03-04"),
        "3/4/2023 5:15": utc_timestamp("2023-03-04 05:15"),
        "12/31/2023": utc_timestamp("2023-12-31"),
        "2/29/2024": utc_timestamp("2024-02-29"),
    }
    invalid_times = (
        "2023-02-29",
        "2/30/2023",
        "3/4/2023 25:00",
        "05:15:00",
        "now",
        "n/a",
        "",
        None,
    )
    assert_maps(spark, parse_event_time, expected | dict.fromkeys(invalid_times))


def test_detects_time_formats(spark):
    expected = {
        "2023-03-04T05:15:00Z": "iso_datetime",
        "2023-03-04": "iso_date",
        "3/4/2023 5:15": "us_datetime",
        "12/31/2023": "us_date",
        "2023-02-29": "unreadable",
        "": "unreadable",
        None: "missing",
    }
    assert_maps(
        spark, lambda text: detect_time_format(text, parse_event_time(text)), expected
    )


def test_parses_counts_and_degrees(spark):
    counts = {"1,200": 1200, " 7\t": 7, "+8": 8, "-3": -3, str(2**63 - 1): 2**63 - 1}
    assert_maps(
        spark,
        parse_count,
        counts | dict.fromkeys(("1.5", "2.0", "1e3", str(2**63), "")),
    )
    degrees = {" -97.25 ": -97.25, "0": 0.0, ".5": 0.5, "400": 400.0}
    assert_maps(
        spark, parse_degrees, degrees | dict.fromkeys(("41,5", "NaN", "inf", "12d", ""))
    )


def test_percentages_are_rounded_up_exactly(spark):
    expected = {20: 1, 21: 2, 60: 3, 2**63 - 1: -(-(2**63 - 1) // 20), None: None}
    assert_maps(spark, lambda amount: ceil_percent_of(amount, 5), expected, "bigint")


def test_rounding_error_is_within_tolerance(spark):
    expected = {1e6: False, 1e6 + 1e-4: False, 1e6 + 1e-2: True, None: True}
    assert_maps(
        spark,
        lambda value: differs_beyond_tolerance(value, lit(1e6)),
        expected,
        "double",
    )


def test_each_row_is_accepted_or_rejected_with_all_reasons(spark):
    raw_df = feed(
        spark,
        "outage_readings",
        [
            reading("2023-01-01", None),
            reading("2023-01-01", 0, code=None, county=" "),
            *[reading("2023-01-01", 5)] * 2,
            reading("2023-01-01", -1),
            reading("junk", -2, county=None, state=None),
        ],
    )
    assert values(clean_outages(raw_df), "customers_out") == [None, 0, 5, 5]
    assert values(get_rejected_rows(raw_df), "sum", "run_start_time", "reasons") == [
        (-2, "junk", "null_state,null_county,bad_time,negative_count"),
        (-1, "2023-01-01", "negative_count"),
    ]


def test_first_column_alias_takes_precedence_even_when_null(spark):
    columns = (
        "STATE",
        "State",
        "County",
        "Run Start Time",
        "sum",
        "Customers Out",
        "Fips",
        "lng",
    )
    row = ("second", "first", "alder", "1/2/2023", "5", None, "not accepted", "-97.5")
    raw_df = (
        spark.range(1)
        .select(*(lit(value).cast("string") for value in row))
        .toDF(*columns)
    )
    assert values(
        clean_outages(raw_df), "state", "customers_out", "fips_code", "longitude"
    ) == [("FIRST", None, None, -97.5)]


def test_each_csv_export_is_parsed_with_its_own_header(spark):
    exports = [
        (
            "repeated.csv",
            "county,county,state,date,sum\r\nA,B,S,1/2/2023,1,extra\r\n\r\nC,D,S\r\n",
        ),
        (
            "quoted.csv",
            '\ufeff"sum",date,State,County\n"1,200",1/2/2023,S,"a ""b"",\nc"',
        ),
        ("no_county.csv", "state,date,sum\nS,1/2/2023,3\n"),
    ]
    parsed_df = parse_csv_exports(feed(spark, "utility_exports", exports))
    cleaned_df = clean_outages(parsed_df, keep=["source_file"])
    assert values(cleaned_df, "source_file", "county", "customers_out") == [
        ("quoted.csv", 'A "b",\nc', 1200),
        ("repeated.csv", "A", 1),
    ]


def test_dates_use_utc_regardless_of_session_time_zone(spark, tmp_path):
    write_tables(tmp_path, {"outage_readings": [reading("2023-03-05T01:00:00Z", 1)]})
    with configured(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        assert values(
            Job(spark, tmp_path).silver(), "event_date", "processing_time"
        ) == [(date(2023, 3, 5), "2024-01-01 00:00:00")]


def test_county_name_fast_path_matches_full_standardization(spark):
    rng = random.Random(2)
    fragments = [
        "Al",
        "der",
        "B",
        "c",
        " ",
        " ",
        ".",
        "'",
        "-",
        "\n",
        "é",
        "ß",
        " County",
        "county",
    ]
    names = [
        ("".join(rng.choices(fragments, k=rng.randrange(6))),) for _ in range(5000)
    ]
    df = make_df(spark, "name string", [*names, (None,), (" ".join(["Note"] * 5000),)])
    expected_col = regexp_replace(initcap(trim("name")), r"\s+County\z", "")
    actual_col = standard_county(col("name"))
    assert df.filter(~actual_col.eqNullSafe(expected_col)).isEmpty()
    (expression,) = df.select(actual_col).columns
    assert "initcap" not in expression.partition("ELSE")[0]
