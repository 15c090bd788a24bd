"""Source tables for the dashboard panels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    floor,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from darkhours.columns import COUNTY_DAY_KEY, COUNTY_KEY, RISK_COLUMNS
from darkhours.functions.shaping import explode_records
from darkhours.operators.ordering import value_rank_ranges
from darkhours.session import map_concurrently, materialize

TOP_N = 10


def _rounded_mean_risk() -> Column:
    """Round the mean risk to remove floating-point noise caused by summation order."""
    return F.round("avg_risk_probability", 9)


def major_outage_trend(county_days: DataFrame) -> DataFrame:
    """Compute the daily and monthly major-outage rate over labelled county-days."""
    counts = {
        "county_day_records": F.count("*"),
        "labelled_records": F.count("major_outage"),
        "major_outages": count_if(col("major_outage") == 1),
    }
    periods = explode_records(
        [
            {"grain": "day", "period_start": col("event_date")},
            {"grain": "month", "period_start": trunc("event_date", "month")},
        ]
    )
    return (
        county_days.groupBy("event_date")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(periods, *counts)
        .groupBy("grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumn(
            "major_outage_rate", try_divide("major_outages", "labelled_records")
        )
    )


def _top_n(
    counties: DataFrame, measure: Column, output_cols: Sequence[str], places: int
) -> DataFrame:
    """Return the top ``places`` counties by ``measure``.

    Each task keeps only its local top rows, and the window numbers just the limited result.
    """
    order = [measure.desc(), "fips_code", "state", "county"]
    return (
        counties.filter(measure.isNotNull())
        .orderBy(*order)
        .limit(places)
        .select(
            row_number().over(Window.orderBy(*order)).alias("place"),
            *COUNTY_KEY,
            *output_cols
        )
    )


def most_severe_counties(counties: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top ``county_severity`` rows by worst observed outage."""
    output_cols = (
        "observed_days",
        "major_outage_rate",
        "avg_customers_out",
        "worst_observed_outage",
    )
    return _top_n(counties, col("worst_observed_outage"), output_cols, places)


def riskiest_counties(rankings: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top ``county_rankings`` rows by mean predicted risk."""
    output_cols = ("observed_days", "major_outage_rate", "avg_risk_probability")
    return _top_n(rankings, _rounded_mean_risk(), output_cols, places)


def rank_counties(rankings: DataFrame) -> DataFrame:
    """Rank every county by risk, by risk within its state, and by severity.

    Ties share a rank, and null values get a null rank. Ranks are computed per distinct value over
    range partitions, so no single task has to process the whole country or a large state.
    """
    output_cols = (*COUNTY_KEY, "avg_risk_probability", "worst_observed_outage")
    counties = materialize(
        rankings.select(*output_cols, _rounded_mean_risk().alias("risk"))
    )
    rank_specs = {
        "risk_rank": ["risk"],
        "state_risk_rank": ["state", "risk"],
        "severity_rank": ["worst_observed_outage"],
    }

    def compute_ranks(name: str) -> DataFrame:
        *keys, value_col = rank_specs[name]
        rank_ranges = value_rank_ranges(counties, keys, value_col, descending=True)
        return rank_ranges.select(*keys, value_col, col("first_position").alias(name))

    ranked = counties
    for name, ranks in zip(
        rank_specs, map_concurrently(counties.sparkSession, compute_ranks, rank_specs)
    ):
        ranked = ranked.join(ranks, rank_specs[name], "left")
    return ranked.select(*output_cols, *rank_specs)


def watch_list(risk_scores: DataFrame) -> DataFrame:
    """Return each county's latest score, current high-risk streak and staleness in days.

    The streak is the number of flagged rows after the last unflagged one, so it can be computed
    with aggregates and a join rather than a window over all of a county's rows.
    """
    scored = materialize(risk_scores.select(*COUNTY_DAY_KEY, *RISK_COLUMNS).dropna())
    order = ("event_date", "state", "county")
    sort_key = struct(*order)
    is_flagged = col("high_risk_flag") == 1
    counties = scored.groupBy("fips_code").agg(
        F.max(struct(*order, *RISK_COLUMNS)).alias("latest"),
        F.max(when(~is_flagged, sort_key)).alias("last_unflagged"),
    )
    streaks = (
        scored.filter(is_flagged)
        .join(counties, "fips_code")
        .filter(coalesce(sort_key > col("last_unflagged"), lit(True)))
        .groupBy("fips_code")
        .count()
    )
    latest_date = scored.agg(F.max("event_date")).scalar()
    return counties.join(streaks, "fips_code", "left").select(
        "fips_code",
        "latest.*",
        coalesce("count", lit(0)).alias("flagged_streak"),
        datediff(latest_date, "latest.event_date").alias("days_stale"),
    )


def map_cells(risk_scores: DataFrame, counties: DataFrame) -> DataFrame:
    """Aggregate outages and risk by month and one-degree grid cell, using county centroids."""
    cells = counties.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    ).select(
        "fips_code",
        floor("latitude").cast("int").alias("cell_lat"),
        floor("longitude").cast("int").alias("cell_lon"),
    )
    return (
        risk_scores.join(cells, "fips_code")
        .groupBy(
            "cell_lat", "cell_lon", trunc("event_date", "month").alias("month_start")
        )
        .agg(
            count_distinct("fips_code").alias("counties_observed"),
            F.count("*").alias("county_day_records"),
            count_if(col("high_risk_flag") == 1).alias("high_risk_days"),
            avg("major_outage").alias("major_outage_rate"),
            avg("risk_probability").alias("avg_risk_probability"),
        )
    )
