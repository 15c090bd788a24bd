"""Summaries of county-days and reports per state, county, period and utility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    lit,
    trunc,
    try_divide,
    try_sum,
    year,
)

from darkhours.columns import COUNTY_KEY
from darkhours.functions.names import standard_state, standard_utility


def _severity_aggregates() -> list[Column]:
    """Return severity aggregates that weight county-days equally, regardless of reading count."""
    return [
        avg("major_outage").alias("major_outage_rate"),
        avg("avg_customers_out").alias("avg_customers_out"),
        F.max("max_customers_out").alias("worst_observed_outage"),
    ]


def state_summary(county_days: DataFrame) -> DataFrame:
    """Compute county and county-day counts, outage frequency and severity per state."""
    return county_days.groupBy("state").agg(
        count_distinct("fips_code").alias("counties_observed"),
        count("*").alias("county_day_records"),
        *_severity_aggregates(),
    )


def county_severity(county_days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute observed days, severity and any ``extra_aggs`` per county and name variant."""
    observed_days = count("*").alias("observed_days")
    return county_days.groupBy(*COUNTY_KEY).agg(
        observed_days, *_severity_aggregates(), *extra_aggs
    )


def county_rankings(risk_scores: DataFrame) -> DataFrame:
    """Return ``county_severity`` with the mean predicted risk (null when scoring is disabled)."""
    return county_severity(
        risk_scores, avg("risk_probability").alias("avg_risk_probability")
    )


def rollup_state_periods(county_days: DataFrame) -> DataFrame:
    """Roll up the state summary by month and year, with ``all`` totals across time and states.

    County-days are pre-aggregated to county-months before the six grouping sets expand the rows.
    """
    county_months = (
        county_days.groupBy(
            "state", "fips_code", trunc("event_date", "month").alias("start")
        )
        .agg(
            count("*").alias("records"),
            F.sum("major_outage").alias("majors"),
            count("major_outage").alias("labelled"),
            F.sum("avg_customers_out").alias("sum_of_means"),
            count("avg_customers_out").alias("measured"),
            F.max("max_customers_out").alias("worst"),
        )
        .withColumns(
            {
                "month": date_format("start", "yyyy-MM"),
                "year": date_format("start", "yyyy"),
            }
        )
    )
    grouping_sets = [
        area + period
        for area in (["state"], [])
        for period in (["month"], ["year"], [])
    ]
    measures = {
        "counties_observed": count_distinct("fips_code"),
        "county_day_records": F.sum("records"),
        "major_outage_rate": try_divide(F.sum("majors"), F.sum("labelled")),
        "avg_customers_out": try_divide(F.sum("sum_of_means"), F.sum("measured")),
        "worst_observed_outage": F.max("worst"),
    }
    return (
        county_months.groupingSets(grouping_sets, "state", "month", "year")
        .agg(*(value.alias(name) for name, value in measures.items()))
        .select(
            coalesce("state", lit("all")).alias("state"),
            coalesce("month", "year", lit("all")).alias("period"),
            *measures,
        )
    )


def coverage_adjusted_years(county_days: DataFrame, coverage: DataFrame) -> DataFrame:
    """Compute yearly state totals, both as observed and scaled up for incomplete feed coverage.

    If a state-year has several valid coverage percentages, the highest is used, which gives the
    smallest adjustment.
    """
    yearly_coverage = (
        coverage.filter((col("coverage_pct") > 0) & (col("coverage_pct") <= 100))
        .groupBy(
            standard_state(col("state")).alias("state"),
            col("coverage_year").alias("event_year"),
        )
        .agg(F.max("coverage_pct").alias("coverage_pct"))
    )
    adjusted_total = col("total_customers_out") * 100.0 / col("coverage_pct")
    return (
        county_days.groupBy("state", year("event_date").alias("event_year"))
        .agg(
            count("*").alias("county_day_records"),
            avg("major_outage").alias("major_outage_rate"),
            try_sum("total_customers_out").alias("total_customers_out"),
        )
        .join(yearly_coverage, ["state", "event_year"], "left")
        .withColumn("adjusted_total_customers_out", adjusted_total)
    )


def utility_totals(reports: DataFrame) -> DataFrame:
    """Aggregate cleaned reports by utility. Resent reports are exact duplicates and count once."""
    return (
        reports.select(
            "report_id", "utility", "fips_code", "customers_out", "event_timestamp"
        )
        .distinct()
        .groupBy(standard_utility(col("utility")).alias("utility"))
        .agg(
            count("*").alias("reports"),
            count_distinct("fips_code").alias("counties_observed"),
            avg("customers_out").alias("avg_customers_out"),
            F.max("customers_out").alias("worst_observed_outage"),
            F.min("event_timestamp").alias("first_report"),
            F.max("event_timestamp").alias("last_report"),
        )
    )
