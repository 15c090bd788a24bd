"""Canonical county-days, deduplicated and conformed to the county reference table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    substr,
    when,
)

from darkhours.columns import COUNTY_DAY_KEY, OUTAGE_MEASURES
from darkhours.functions.numbers import threshold_flag
from darkhours.operators.county_days import drop_missing_county_codes
from darkhours.settings import MAJOR_OUTAGE_THRESHOLD

_RUN_KEY = ["event_timestamp", "fips_code", "event_date"]
# Maximum number of FIPS corrections to broadcast, about 25 MB.
_MAX_BROADCAST_REPAIRS = 500_000


def _build_fips_corrections(counties_df: DataFrame) -> DataFrame:
    """Map unknown FIPS codes that lack a leading zero to their reference code in ``listed``."""
    fips_code = col("fips_code")
    unpadded_df = counties_df.filter(fips_code.startswith("0")).select(
        substr(fips_code, lit(2)).alias("fips_code"), fips_code.alias("listed")
    )
    lookup_df = unpadded_df.join(
        counties_df.select("fips_code"), "fips_code", "left_anti"
    )
    # Without the hint, Spark would see that the lookup is small only after shuffling all readings.
    return (
        broadcast(lookup_df)
        if unpadded_df.count() <= _MAX_BROADCAST_REPAIRS
        else lookup_df
    )


def canonical_county_days(
    feed_df: DataFrame,
    itemized_df: DataFrame,
    counties_df: DataFrame,
    threshold: int = MAJOR_OUTAGE_THRESHOLD,
) -> DataFrame:
    """Aggregate the cleaned main and per-utility feeds to one row per day and corrected FIPS code.

    Readings are deduplicated per run and utility, keeping the latest received and breaking ties
    by highest count. A run's total is the sum over its utilities. The main feed is used, as a
    single utility, only for runs with no itemized readings.
    All these steps share one shuffle by FIPS code and date, and none groups by county alone.
    """
    readings_df = feed_df.withColumn("is_itemized", lit(False)).unionByName(
        itemized_df.withColumn("is_itemized", lit(True)), allowMissingColumns=True
    )
    dedup_key = [*_RUN_KEY, "is_itemized", "utility_id"]
    count = col("standing.customers_out").cast("decimal(19,0)")
    is_itemized = col("is_itemized")
    total = when(F.max(is_itemized), F.sum(when(is_itemized, count))).otherwise(
        F.sum(count)
    )
    return (
        drop_missing_county_codes(readings_df)
        .join(_build_fips_corrections(counties_df), "fips_code", "left")
        .withColumn("fips_code", coalesce("listed", "fips_code"))
        .repartition("fips_code", "event_date")
        .groupBy(*dedup_key)
        .agg(F.max(struct("received_at", "customers_out")).alias("standing"))
        .groupBy(*_RUN_KEY)
        .agg(total.alias("level"))
        .groupBy("event_date", "fips_code")
        .agg(
            F.count("*").alias("outage_observations"),
            avg(col("level").cast("double")).alias("avg_customers_out"),
            F.max("level").try_cast("bigint").alias("max_customers_out"),
            F.sum("level").try_cast("bigint").alias("total_customers_out"),
            threshold_flag(F.max("level"), threshold).alias("major_outage"),
        )
        .join(counties_df.select("fips_code", "state", "county"), "fips_code", "left")
        .select(*COUNTY_DAY_KEY, *OUTAGE_MEASURES, "major_outage")
    )
