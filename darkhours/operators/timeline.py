"""Skew-resistant window functions over each county's rows.

A FIPS code has one row per day and name variant. The number of days is bounded, but the number
of variants is not, since names can contain free text. Each code is therefore sub-partitioned by
``lane``. On a day with many variants, the interior rows only read rows from that day, so they get
a per-day partition. The code's main partition holds the first and last few rows of each day, the
only ones that other days' window frames can reach. Only boundary rows are replicated to both.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, explode, lit, row_number, when

# Maximum number of preceding and following rows that a county window expression may read.
LOOK_BACK = 7
LOOK_AHEAD = 1


def county_window() -> WindowSpec:
    """Return the per-county window for ``select_with_county_window``, ordered by date and name."""
    return Window.partitionBy("fips_code", "lane").orderBy(
        "event_date", "state", "county"
    )


def select_with_county_window(
    county_days: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns``, which may be window functions over ``county_window``.

    The result is equivalent to using a single window partition per FIPS code.
    """
    day_window = Window.partitionBy("fips_code", "event_date").orderBy(
        "state", "county"
    )
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = col("place_in_day")
    rows_in_day = col("spellings_in_day")
    overlap = LOOK_BACK + LOOK_AHEAD
    day_partition_flags = (
        when(rows_in_day <= overlap, lit([False]))
        .when(row_num.between(overlap + 1, rows_in_day - overlap), lit([True]))
        .otherwise(lit([False, True]))
    )
    is_frame_within_day = row_num.between(LOOK_BACK + 1, rows_in_day - LOOK_AHEAD)
    partitioned_df = (
        county_days.withColumns(
            {
                "place_in_day": row_number().over(day_window),
                "spellings_in_day": count("*").over(full_day_window),
            }
        )
        .withColumn("own_lane", explode(day_partition_flags))
        .withColumns(
            {
                "lane": when(col("own_lane"), col("event_date")),
                "is_home_lane": col("own_lane") == is_frame_within_day,
            }
        )
    )
    return (
        partitioned_df.select(*columns, "is_home_lane")
        .filter("is_home_lane")
        .drop("is_home_lane")
    )
