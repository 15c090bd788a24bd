"""Approximate aggregates over all readings, using fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    year,
)

from darkhours.operators.county_days import drop_missing_county_codes
from darkhours.session import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14
TRAILING_DAYS = 30


def county_sketch(fips_col: Column | str = "fips_code") -> Column:
    """Aggregate FIPS codes into a HyperLogLog sketch."""
    # The sketch ignores empty strings, so add a prefix to count them like any other code.
    return hll_sketch_agg(concat(lit("#"), fips_col), SKETCH_BITS)


def outage_size_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact count and peak of readings per state and year."""
    estimates = percentile_approx(
        "customers_out", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        silver.filter(col("customers_out").isNotNull())
        .groupBy("state", year("event_date").alias("event_year"))
        .agg(
            count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("customers_out").alias("max_customers_out"),
        )
    )


def trailing_affected_counties(
    silver: DataFrame, threshold: int, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Count readings and approximate distinct counties in the ``window_days`` ending on each date.

    Each day is sketched once, and the daily sketches are merged for each trailing window.
    """
    daily_sketches = materialize(
        drop_missing_county_codes(silver)
        .groupBy("event_date", "fips_code")
        .agg(count("*").alias("readings"), F.max("customers_out").alias("peak"))
        .groupBy("event_date")
        .agg(
            F.sum("readings").alias("readings"),
            county_sketch().alias("approx_counties"),
            county_sketch(when(col("peak") >= threshold, col("fips_code"))).alias(
                "approx_major_counties"
            ),
        )
    )
    calendar = daily_sketches.agg(
        sequence(F.min("event_date"), F.max("event_date")).alias("days")
    )
    window_end_dates = sequence("event_date", date_add("event_date", window_days - 1))
    window_totals = (
        daily_sketches.withColumn("event_date", explode(window_end_dates))
        .groupBy("event_date")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("approx_counties", "approx_major_counties")
            ),
        )
    )
    date_spine = calendar.select(explode("days").alias("event_date"))
    return date_spine.join(window_totals, "event_date", "left").fillna(0)


def live_state_totals(silver: DataFrame) -> DataFrame:
    """Summarise readings by ``state``, using aggregates with fixed-size streaming state."""
    return (
        drop_missing_county_codes(silver)
        .groupBy("state")
        .agg(
            count("*").alias("readings"),
            F.max("customers_out").alias("worst_observed_outage"),
            F.max("event_timestamp").alias("latest_event"),
            hll_sketch_estimate(county_sketch()).alias("approx_counties"),
        )
    )
