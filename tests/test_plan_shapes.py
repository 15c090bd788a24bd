"""Test the physical plan properties that the jobs need to scale on a large cluster."""

import re

import pytest

from darkhours.models import metrics
from darkhours.operators import (
    clusters,
    disturbances,
    labels,
    panels,
    summaries,
    weather,
)
from darkhours.operators.canonical import canonical_county_days
from darkhours.operators.reliability import compute_restoration_times
from darkhours.plans.job import Job
from darkhours.plans.silver import cleaned_exports
from darkhours.session import configured


@pytest.fixture(scope="module")
def job(spark, awkward_dir) -> Job:
    return Job(spark, awkward_dir)


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with configured(spark, conf):
        yield explain


def test_cleaning_avoids_shuffle_and_parses_timestamps_once(job, plan):
    plan_text = plan(job.silver())
    assert "Exchange" not in plan_text
    assert plan_text.count("M/d/yyyy H:mm") == 1


def test_export_records_are_repartitioned_then_parsed_once(job, plan):
    post_shuffle, _ = plan(cleaned_exports(job)).split("Exchange")
    assert post_shuffle.count("regexp_extract_all") == 1
    assert post_shuffle.count("M/d/yyyy H:mm") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(job, plan):
    plan_text = plan(clusters.get_major_outage_days(job.silver()))
    assert (
        "GreaterThanOrEqual(sum,5000)"
        in re.search(r"PushedFilters: \[.*?\]", plan_text)[0]
    )
    assert "source_file" not in re.search(r"ReadSchema: \S+", plan_text)[0]


def test_readings_are_partially_aggregated_before_shuffle(job, plan):
    post_shuffle, pre_shuffle = plan(job.county_days()).split("Exchange")
    assert "partial_count" in pre_shuffle
    assert "Sort" not in post_shuffle + pre_shuffle


def test_logistic_scoring_runs_in_jvm_and_is_evaluated_once(job, plan):
    plan_text = plan(job.risk_scores().filter("high_risk_flag = 1"))
    assert "Python" not in plan_text
    assert plan_text.count("EXP(") == 1
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("Window ["),
    ) == (1, 3, 2)


def test_severe_weather_scans_readings_and_observations_once_each(job, plan):
    plan_text = plan(
        weather.flag_severe_weather(job.county_days(), job.feed("weather_days"))
    )
    assert (plan_text.count("FileScan"), plan_text.count("Join")) == (2, 1)


def test_top_n_avoids_global_sort(job, plan):
    plan_text = plan(
        panels.most_severe_counties(summaries.county_severity(job.county_days()))
    )
    assert "TakeOrderedAndProject" in plan_text


def test_global_ranking_shuffles_only_partition_aggregates_to_single_partition(
    job, plan
):
    plan_text = plan(panels.rank_counties(summaries.county_rankings(job.risk_scores())))
    exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text)
    assert len(exchange_inputs) == 2
    assert all(
        re.search(r"HashAggregate\(keys=\[slice_no#\d+\]", line)
        for line in exchange_inputs
    )
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan_text)


def test_joins_and_sorts_avoid_cross_joins_broadcasts_and_single_partition(job, plan):
    county_days_df = job.county_days()
    counties_df = job.feed("counties")
    scores_df = county_days_df.selectExpr(
        "state", "1 AS label", "avg_customers_out AS probability"
    )
    for df in (
        disturbances.summarize_disturbance_outages(
            job.feed("disturbance_events"), county_days_df
        ),
        disturbances.find_unreported_outages(
            county_days_df, job.feed("disturbance_events")
        ),
        weather.flag_severe_weather(county_days_df, job.feed("weather_days")),
        labels.label_by_population(county_days_df, counties_df),
        labels.label_by_state(county_days_df),
        compute_restoration_times(job.silver()),
        metrics.compute_ranking_metrics(scores_df, ["state"]),
    ):
        assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition", plan(df))


def test_canonical_county_days_shuffles_readings_once(job, plan):
    utility_readings_df = job.silver().selectExpr("*", "customers_out AS utility_id")
    plan_text = plan(
        canonical_county_days(job.silver(), utility_readings_df, job.feed("counties"))
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", plan_text.partition("Union")[0]
    )
    county_day_keys, reading_keys = (re.sub(r"#\d+", "", keys) for keys in shuffles)
    assert (county_day_keys, reading_keys) == ("fips_code", "fips_code, event_date")
