"""County-day features and the major-outage label.

Features are derived from *totals*: mergeable partial aggregates (counts, sums and maxima). Batch
jobs, upserts and stateful streams therefore share one definition, and late data can be merged
without rescanning earlier readings. Map-side aggregation limits skew: even a county with a third
of all readings shuffles only one row per day, name variant and task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    lit,
    try_divide,
    try_sum,
    when,
)

from darkhours.columns import INTERNAL_COLUMN_PREFIX, COUNTY_DAY_KEY
from darkhours.functions.numbers import threshold_flag
from darkhours.functions.shaping import named
from darkhours.settings import MAJOR_OUTAGE_THRESHOLD

_MEAN_COLUMNS = ("customers_out", "latitude", "longitude")
# Names of the internal sum and count columns for each mean. These are not features themselves.
_MEAN_SUM_COUNT_COLUMNS = {
    name: (
        f"{INTERNAL_COLUMN_PREFIX}{name}_sum",
        f"{INTERNAL_COLUMN_PREFIX}{name}_count",
    )
    for name in _MEAN_COLUMNS
}
MEAN_TOTAL_COLUMNS = tuple(
    name for pair in _MEAN_SUM_COUNT_COLUMNS.values() for name in pair
)


def reading_aggregates() -> list[Column]:
    """Return the expressions that aggregate silver rows into totals.

    A total that overflows 64 bits becomes null, so extreme counts can't fail a job.
    """
    totals = {
        "outage_observations": count("*"),
        "max_customers_out": F.max("customers_out"),
        "total_customers_out": try_sum("customers_out"),
    }
    for name, (sum_col, count_col) in _MEAN_SUM_COUNT_COLUMNS.items():
        totals[sum_col] = F.sum(col(name).cast("double"))
        totals[count_col] = count(name)
    return named(totals)


def rollup_aggregates(
    wrap_agg: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> list[Column]:
    """Return the expressions that merge totals. Use ``wrap_agg`` to apply each over a window."""
    overflowed = (
        col("max_customers_out").isNotNull() & col("total_customers_out").isNull()
    )
    totals = {
        "outage_observations": wrap_agg(F.sum("outage_observations")),
        "max_customers_out": wrap_agg(F.max("max_customers_out")),
        "total_customers_out": when(
            ~wrap_agg(F.max(overflowed)), wrap_agg(try_sum("total_customers_out"))
        ),
    }
    for name in MEAN_TOTAL_COLUMNS:
        totals[name] = wrap_agg(F.sum(name))
    return named(totals)


def feature_columns(threshold: int) -> list[Column]:
    """Return the expressions that derive the features and label from totals."""
    means = {name: try_divide(*pair) for name, pair in _MEAN_SUM_COUNT_COLUMNS.items()}
    return [
        col("outage_observations"),
        means["customers_out"].alias("avg_customers_out"),
        col("max_customers_out"),
        col("total_customers_out"),
        means["latitude"].alias("avg_latitude"),
        means["longitude"].alias("avg_longitude"),
        threshold_flag(col("max_customers_out"), threshold).alias("major_outage"),
    ]


def drop_missing_county_codes(silver: DataFrame) -> DataFrame:
    """Drop silver rows with a null FIPS code."""
    return silver.filter(col("fips_code").isNotNull())


def select_feature_inputs(silver: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the key, feature inputs and ``extra_cols`` from rows that have a FIPS code."""
    return drop_missing_county_codes(silver).select(
        *COUNTY_DAY_KEY, *_MEAN_COLUMNS, *extra_cols
    )


def county_day_totals(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate readings into totals, grouped by county-day and any ``extra_keys``."""
    return (
        drop_missing_county_codes(silver)
        .groupBy(*COUNTY_DAY_KEY, *extra_keys)
        .agg(*reading_aggregates())
    )


def features_from_totals(
    totals: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD
) -> DataFrame:
    """Merge totals into one feature row per county-day. The result can be merged again."""
    merged = totals.groupBy(*COUNTY_DAY_KEY).agg(*rollup_aggregates())
    return merged.select(
        *COUNTY_DAY_KEY, *feature_columns(threshold), *MEAN_TOTAL_COLUMNS
    )


def county_day_features(
    silver: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD
) -> DataFrame:
    """Aggregate readings into one feature row per date, FIPS code and name variant."""
    return county_day_totals(silver).select(
        *COUNTY_DAY_KEY, *feature_columns(threshold)
    )


def daily_peaks(silver: DataFrame) -> DataFrame:
    """Return the maximum reading per FIPS code and day, across all name variants."""
    peak = F.max("customers_out").alias("max_customers_out")
    return (
        drop_missing_county_codes(silver).groupBy("fips_code", "event_date").agg(peak)
    )


def multi_source_features(
    sources: Sequence[DataFrame], threshold: int = MAJOR_OUTAGE_THRESHOLD
) -> DataFrame:
    """Compute features over the union of silver ``sources``, with a source count per county-day."""
    tagged_sources = (
        select_feature_inputs(silver, lit(1 << index).alias("source_bit"))
        for index, silver in enumerate(sources)
    )
    return (
        reduce(DataFrame.unionByName, tagged_sources)
        .groupBy(*COUNTY_DAY_KEY)
        .agg(*reading_aggregates(), bit_count(bit_or("source_bit")).alias("sources"))
        .select(*COUNTY_DAY_KEY, *feature_columns(threshold), "sources")
    )
