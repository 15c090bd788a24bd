"""Cluster major outages that are adjacent in space and time into regional events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    monotonically_increasing_id,
    sequence,
    struct,
)

from darkhours.functions.shaping import explode_records
from darkhours.operators.components import connected_components
from darkhours.operators.county_days import drop_missing_county_codes
from darkhours.session import materialize
from darkhours.settings import MAJOR_OUTAGE_THRESHOLD


def get_major_outage_days(
    silver_df: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD
) -> DataFrame:
    """Return distinct county-days with a major outage. The filter is pushed down to the scan."""
    major_df = drop_missing_county_codes(silver_df).filter(
        col("customers_out") >= threshold
    )
    return major_df.select("fips_code", "event_date").distinct()


def _group_consecutive_days(days_df: DataFrame) -> DataFrame:
    """Merge each county's consecutive days into intervals with node IDs, to shorten graph paths."""
    row_number = F.row_number().over(
        Window.partitionBy("fips_code").orderBy("event_date")
    )
    return materialize(
        days_df.withColumn("anchor", date_sub("event_date", row_number))
        .groupBy("fips_code", "anchor")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "fips_code",
            "first_day",
            "last_day",
        )
    )


def _build_adjacency_edges(
    intervals_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    """Link intervals in adjacent counties if one starts during the other or the day after it."""
    fips = col("fips_code")
    neighbor = col("listed")
    adjacency_df = (
        counties_df.select(fips, explode("neighbor_fips").alias("listed"))
        .filter(fips != neighbor)
        .select(
            explode_records(
                [
                    {"fips_code": fips, "neighbor": neighbor},
                    {"fips_code": neighbor, "neighbor": fips},
                ]
            )
        )
        .distinct()
    )
    start_days_df = intervals_df.join(adjacency_df, "fips_code").select(
        col("node").alias("a"), "neighbor", col("first_day").alias("day")
    )
    covered_days_df = intervals_df.select(
        col("node").alias("b"),
        fips.alias("neighbor"),
        explode(sequence("first_day", date_add("last_day", 1))).alias("day"),
    )
    return start_days_df.join(covered_days_df, ["neighbor", "day"]).select("a", "b")


def regional_clusters(days_df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Add the cluster's identifier, date range and size to each ``get_major_outage_days`` row.

    Days are linked if they are at most one day apart in the same or adjacent counties. Each
    cluster is a connected component, identified by its first day and that day's lowest FIPS code.
    """
    intervals_df = _group_consecutive_days(days_df)
    clustered_df = materialize(
        intervals_df.join(
            connected_components(_build_adjacency_edges(intervals_df, counties_df)),
            "node",
            "left",
        ).select(
            coalesce("component", "node").alias("cluster"),
            "fips_code",
            "first_day",
            "last_day",
        )
    )
    cluster_stats_df = clustered_df.groupBy("cluster").agg(
        F.min("first_day").alias("cluster_start"),
        F.min(struct("first_day", "fips_code"))["fips_code"].alias("cluster_fips"),
        F.max("last_day").alias("cluster_end"),
        F.sum(datediff("last_day", "first_day") + 1).alias("cluster_members"),
        count_distinct("fips_code").alias("cluster_counties"),
    )
    return clustered_df.join(cluster_stats_df, "cluster").select(
        "fips_code",
        explode(sequence("first_day", "last_day")).alias("event_date"),
        *cluster_stats_df.drop("cluster").columns,
    )
