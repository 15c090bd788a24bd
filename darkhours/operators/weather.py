"""Weather enrichment and severe weather indicators for outage data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    isnan,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from darkhours.columns import COUNTY_DAY_KEY, WEATHER_MEASURES
from darkhours.functions.numbers import ceil_percent_of
from darkhours.functions.shaping import named, explode_records

# Sentinel value that stations report for a missing measurement.
MISSING_VALUE = -9999

# Maps each indicator to its measure and the per-county percentile beyond which a day is severe.
SEVERE_PERCENTILES = {
    "high_wind": ("wind_gust_ms", 95),
    "heavy_precip": ("precip_mm", 95),
    "extreme_heat": ("temp_max_c", 95),
    "extreme_cold": ("temp_min_c", 5),
}
INDICATORS = (*SEVERE_PERCENTILES, "any_severe")

_JOIN_KEY = ["fips_code", "event_date"]


def daily_weather(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate station observations to the most extreme values per county and day."""

    def aggregate_extreme(name: str) -> Column:
        valid_value = when(~isnan(name) & (col(name) != MISSING_VALUE), col(name))
        return (
            F.min(valid_value) if name == "temp_min_c" else F.max(valid_value)
        ).alias(name)

    return (
        observations.filter(col("fips_code").isNotNull() & col("obs_date").isNotNull())
        .groupBy("fips_code", col("obs_date").alias("event_date"))
        .agg(*extra_aggs, *map(aggregate_extreme, WEATHER_MEASURES))
    )


def with_weather(county_days: DataFrame, observations: DataFrame) -> DataFrame:
    """Left join daily weather and the count of reporting ``stations``, keeping each row once."""
    weather = daily_weather(
        observations, count_distinct("station_id").alias("stations")
    )
    return county_days.join(weather, _JOIN_KEY, "left").select(
        *county_days.columns,
        coalesce("stations", lit(0)).alias("stations"),
        *WEATHER_MEASURES,
    )


def with_complete_weather(county_days: DataFrame, observations: DataFrame) -> DataFrame:
    """Join daily weather, keeping only rows where all four measures are non-null."""
    return county_days.join(
        daily_weather(observations).dropna(subset=WEATHER_MEASURES), _JOIN_KEY
    )


def flag_severe_weather(county_days: DataFrame, observations: DataFrame) -> DataFrame:
    """Flag severe weather for each county-day using per-county percentile thresholds.

    The percentiles are exact. They are computed after aggregating across stations, so a county's
    collected array holds at most one entry per calendar day. Exploding the collected days restores
    the daily rows, which avoids a second scan of the observations and a join.
    """
    thresholds, flags = {}, {}
    for indicator, (name, percentile) in SEVERE_PERCENTILES.items():
        rank = ceil_percent_of(count(name), percentile).cast("int")
        thresholds[f"{indicator}_limit"] = get(sort_array(collect_list(name)), rank - 1)
        value = col(name)
        threshold = col(f"{indicator}_limit")
        flags[indicator] = (
            value > threshold if percentile > 50 else value < threshold
        ).cast("int")
    flags["any_severe"] = greatest(*flags.values())
    days = collect_list(struct("event_date", *WEATHER_MEASURES)).alias("days")
    flagged_df = (
        daily_weather(observations)
        .groupBy("fips_code")
        .agg(*named(thresholds), days)
        .select("fips_code", *thresholds, inline("days"))
        .select(*_JOIN_KEY, *named(flags))
    )
    return county_days.join(flagged_df, _JOIN_KEY, "left").select(
        *COUNTY_DAY_KEY, "major_outage", *INDICATORS
    )


def outage_rates_by_weather(indicators: DataFrame) -> DataFrame:
    """Compute the major-outage rate with and without each ``flag_severe_weather`` indicator."""
    agg_exprs = {}
    for indicator in INDICATORS:
        severe, other = (
            when(col(indicator) == flag, col("major_outage")) for flag in (1, 0)
        )
        agg_exprs[indicator] = struct(
            count(severe).alias("severe_days"),
            count(other).alias("other_days"),
            avg(severe).alias("severe_major_rate"),
            avg(other).alias("other_major_rate"),
        )
    return (
        indicators.agg(*named(agg_exprs))
        .select(
            explode_records(
                {"indicator": name, "tally": col(name)} for name in INDICATORS
            )
        )
        .select("indicator", "tally.*")
        .withColumn("risk_ratio", try_divide("severe_major_rate", "other_major_rate"))
    )
