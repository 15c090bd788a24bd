"""Reconciliation of observed outages with disturbances reported to the regulator.

A disturbance covers a date range in a list of states. Exploding it into one row per state and
month turns the range join into an equi-join. Each county-day is then compared only with the
disturbances in its state and month, and a large state is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    sequence,
    to_date,
    transform,
    trunc,
)

from darkhours.columns import COUNTY_DAY_KEY
from darkhours.functions.names import standard_state


def _explode_coverage(disturbances: DataFrame) -> DataFrame:
    states = array_distinct(transform(array_compact("affected_states"), standard_state))
    months = sequence(
        trunc("first_day", "month"),
        trunc("last_day", "month"),
        expr("INTERVAL 1 MONTH"),
    )
    return (
        disturbances.filter(col("began_at").isNotNull())
        .select(
            "disturbance_id",
            to_date("began_at").alias("first_day"),
            to_date(greatest("began_at", "restored_at")).alias("last_day"),
            explode(states).alias("covered_state"),
        )
        .withColumn("covered_month", explode(months))
    )


def _coverage_join_condition() -> Column:
    return (
        (col("state") == col("covered_state"))
        & (trunc("event_date", "month") == col("covered_month"))
        & col("event_date").between(col("first_day"), col("last_day"))
    )


def summarize_disturbance_outages(
    disturbances: DataFrame, county_days: DataFrame
) -> DataFrame:
    """Summarise the outages observed within each disturbance's states and date range.

    A disturbance whose end is null or precedes its start covers only its first day.
    """
    outage_stats = (
        county_days.join(_explode_coverage(disturbances), _coverage_join_condition())
        .groupBy("disturbance_id")
        .agg(
            count("*").alias("county_day_records"),
            count_distinct("fips_code").alias("counties_observed"),
            count_if(col("major_outage") == 1).alias("major_outages"),
            F.max("max_customers_out").alias("worst_observed_outage"),
        )
    )
    return (
        disturbances.select("disturbance_id", "customers_affected")
        .join(outage_stats, "disturbance_id", "left")
        .fillna(0, ["county_day_records", "counties_observed", "major_outages"])
    )


def find_unreported_outages(
    county_days: DataFrame, disturbances: DataFrame
) -> DataFrame:
    """Return the major-outage county-days that match no reported disturbance."""
    return (
        county_days.filter(col("major_outage") == 1)
        .join(_explode_coverage(disturbances), _coverage_join_condition(), "left_anti")
        .select(*COUNTY_DAY_KEY, "max_customers_out", "outage_observations")
    )
