"""Outage episodes and time-based metrics derived from the 15-minute collection runs.

Readings are first aggregated map-side to one level per county and run, so duplicates and skewed
counties don't inflate the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from darkhours.functions.times import utc_date
from darkhours.operators.county_days import drop_missing_county_codes

RUN_MINUTES = 15
_RUN_HOURS = RUN_MINUTES / 60


def _peak_sort_key(value_col: str, timestamp_col: str) -> Column:
    return struct(col(value_col), -unix_micros(timestamp_col))


def outage_runs(silver: DataFrame) -> DataFrame:
    """Return the maximum reading as ``level`` for each county and run with an outage."""
    return (
        drop_missing_county_codes(silver)
        .filter(col("customers_out") > 0)
        .groupBy("fips_code", "event_timestamp")
        .agg(F.max("customers_out").alias("level"))
    )


def _merge_intervals(intervals: DataFrame, *group_keys: str) -> DataFrame:
    """Merge overlapping or adjacent outage intervals within each group."""
    ordered_window = Window.partitionBy(*group_keys).orderBy("started_at")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_contiguous = col("started_at") <= lag("ended_at").over(ordered_window)
    return (
        intervals.withColumn(
            "fresh_start", when(is_contiguous, None).otherwise(col("started_at"))
        )
        .withColumn("started_at", F.max("fresh_start").over(running_window))
        .groupBy(*group_keys, "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("runs").alias("runs"),
            F.max("peak_customers_out").alias("peak_customers_out"),
            max_by("peak_at", _peak_sort_key("peak_customers_out", "peak_at")).alias(
                "peak_at"
            ),
            F.sum("customer_hours").alias("customer_hours"),
        )
    )


def build_episodes(silver: DataFrame) -> DataFrame:
    """Return one row per continuous county outage, with its start, end, peak and customer-hours."""
    return sessionize_runs(outage_runs(silver))


def sessionize_runs(runs: DataFrame, gap_minutes: int = 0) -> DataFrame:
    """Sessionize runs into outages, allowing gaps of up to ``gap_minutes``.

    An outage ends ``gap_minutes`` after its last run ends. Runs are merged within each day and
    then across days, so no task holds more than a day of one county's runs, even in long outages.
    """
    event_time = col("event_timestamp")
    duration_micros = (RUN_MINUTES + gap_minutes) * 60_000_000
    runs = runs.select(
        "fips_code",
        utc_date(event_time).alias("day"),
        event_time.alias("started_at"),
        timestamp_micros(unix_micros(event_time) + duration_micros).alias("ended_at"),
        lit(1).alias("runs"),
        col("level").alias("peak_customers_out"),
        event_time.alias("peak_at"),
        (col("level") * _RUN_HOURS).alias("customer_hours"),
    )
    return _merge_intervals(_merge_intervals(runs, "fips_code", "day"), "fips_code")


def yearly_customer_hours(silver: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute outage customer-hours and minutes per customer served, by county and year."""
    customer_counts = counties.filter(col("customers_served") > 0).select(
        "fips_code", "customers_served"
    )
    return (
        outage_runs(silver)
        .groupBy("fips_code", year("event_timestamp").alias("event_year"))
        .agg(
            count("*").alias("runs"),
            F.sum(col("level") * _RUN_HOURS).alias("customer_hours"),
        )
        .join(customer_counts, "fips_code", "left")
        .withColumn(
            "minutes_per_customer", col("customer_hours") * 60 / col("customers_served")
        )
        .drop("customers_served")
    )


def daily_state_peaks(silver: DataFrame) -> DataFrame:
    """Return the peak number of customers simultaneously without power, per state and day.

    A total that overflows 64 bits still counts as the peak, but its value is reported as null.
    """
    peak_struct = struct(
        col("total").try_cast("bigint").alias("peak_customers_out"),
        col("event_timestamp").alias("peak_at"),
        col("counties").alias("counties_at_peak"),
    )
    return (
        drop_missing_county_codes(silver)
        .filter(col("customers_out").isNotNull())
        .groupBy("state", "event_timestamp", "fips_code")
        .agg(F.max("customers_out").cast("decimal(19,0)").alias("level"))
        .groupBy("state", "event_timestamp")
        .agg(F.sum("level").alias("total"), count("*").alias("counties"))
        .groupBy("state", utc_date("event_timestamp").alias("event_date"))
        .agg(
            max_by(peak_struct, _peak_sort_key("total", "event_timestamp")).alias(
                "peak"
            )
        )
        .select("state", "event_date", "peak.*")
    )
