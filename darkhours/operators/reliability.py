"""Grid reliability metrics: restoration times and major event days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    lit,
    ln,
    sequence,
    stddev,
    timestamp_diff,
    unix_micros,
    when,
    year,
)

from darkhours.functions.times import utc_date
from darkhours.operators.county_days import drop_missing_county_codes
from darkhours.operators.episodes import RUN_MINUTES, sessionize_runs, outage_runs
from darkhours.session import materialize
from darkhours.settings import MAJOR_OUTAGE_THRESHOLD

RESTORED_PERCENTS = (50, 90, 100)
QUIET_MINUTES = 180

# IEEE Std 1366 "2.5 beta" method: a day is a major event day if the log of its outage minutes per
# customer is more than this many standard deviations above the mean of the baseline years.
MAJOR_EVENT_BETAS = 2.5
BASELINE_YEARS = 5


def compute_restoration_times(
    silver: DataFrame,
    threshold: int = MAJOR_OUTAGE_THRESHOLD,
    gap_minutes: int = QUIET_MINUTES,
) -> DataFrame:
    """Compute the minutes from each major outage's peak to sustained 50%, 90% and 100% restoration.

    An outage ends only after a gap longer than ``gap_minutes``, so a missing run doesn't count as
    restoration, and a recurrence resets the timeout. Runs with a null count are treated as
    unrestored. If the data ends before the timeout, ``is_ongoing`` is true and the durations are
    null. Outages are exploded by day and equi-joined to their runs, which spreads a skewed county
    across tasks.
    """
    outage_cols = (
        "fips_code",
        "started_at",
        "peak_at",
        "peak_customers_out",
        "is_ongoing",
    )
    event_time = col("event_timestamp")
    level = col("level")
    grouped_by_run = drop_missing_county_codes(silver).groupBy(
        "fips_code", "event_timestamp"
    )
    runs = materialize(grouped_by_run.agg(F.max("customers_out").alias("level")))
    last_run_micros = lit(runs.agg(F.max(unix_micros(event_time))).first()[0])
    runs = runs.filter(~level.eqNullSafe(0))
    restoration_days = (
        sessionize_runs(runs, gap_minutes)
        .filter(col("peak_customers_out") >= threshold)
        .withColumn("is_ongoing", unix_micros("ended_at") > last_run_micros)
        .withColumn("day", explode(sequence(utc_date("peak_at"), utc_date("ended_at"))))
    )

    def compute_restoration_minutes(percent: int) -> Column:
        exceeds_target = level * 100.0 > col("peak_customers_out") * (100.0 - percent)
        is_unrestored = (level.isNull() | exceeds_target) & ~col("is_ongoing")
        minutes_since_peak = timestamp_diff("MINUTE", "peak_at", event_time)
        minutes = F.max(when(is_unrestored, minutes_since_peak)) + RUN_MINUTES
        return minutes.alias(f"minutes_to_{percent}_percent")

    return (
        runs.withColumn("day", utc_date(event_time))
        .join(restoration_days, ["fips_code", "day"])
        .filter((event_time >= col("peak_at")) & (event_time < col("ended_at")))
        .groupBy(*outage_cols)
        .agg(*map(compute_restoration_minutes, RESTORED_PERCENTS))
    )


def flag_major_event_days(silver: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute minutes per customer for each county-day with an outage and flag major event days.

    The threshold comes from the county's own prior years, so it suits counties of any size and
    never uses future data. It is null unless the baseline contains at least two days.
    Counties with an unknown customer count are excluded.
    """
    customer_counts = counties.filter(col("customers_served") > 0).select(
        "fips_code", "customers_served"
    )
    minutes = col("customer_minutes") / col("customers_served")
    baseline_window = (
        Window.partitionBy("fips_code")
        .orderBy(year("event_date"))
        .rangeBetween(-BASELINE_YEARS, -1)
    )
    alpha, beta = (
        agg_func(ln(minutes)).over(baseline_window) for agg_func in (avg, stddev)
    )
    return (
        outage_runs(silver)
        .groupBy("fips_code", utc_date("event_timestamp").alias("event_date"))
        .agg(F.sum(col("level") * float(RUN_MINUTES)).alias("customer_minutes"))
        .join(customer_counts, "fips_code")
        .select(
            "fips_code",
            "event_date",
            minutes.alias("minutes_per_customer"),
            exp(alpha + MAJOR_EVENT_BETAS * beta).alias("major_event_threshold"),
        )
        .withColumn(
            "is_major_event_day",
            F.round(col("minutes_per_customer") / col("major_event_threshold"), 9) > 1,
        )
    )
