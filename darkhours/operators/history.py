"""Per-county lag and rolling features for training and scoring.

Windows operate on county-days rather than raw readings, and all features share a single sort.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    lag,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    struct,
    weekday,
    when,
)

from darkhours.columns import COUNTY_DAY_KEY, FEATURES, LABEL, OUTAGE_MEASURES
from darkhours.functions.numbers import threshold_flag
from darkhours.functions.shaping import named
from darkhours.operators.timeline import select_with_county_window, county_window
from darkhours.settings import MAJOR_OUTAGE_THRESHOLD

# Rolling window sizes, in preceding rows.
ROLLING_SPANS = (3, 7)


def is_complete() -> Column:
    """Return a predicate for county-days that have all outage measures, and hence all features."""
    return reduce(and_, (col(name).isNotNull() for name in OUTAGE_MEASURES))


def model_features(label_col: str = "major_outage") -> dict[str, Column]:
    """Return the 18 county-day feature expressions, using ``label_col`` as the major-outage flag.

    Lag and rolling features use a county's preceding rows regardless of date gaps, because the
    feed omits days without an outage. They default to 0 when there is no history.
    """
    window = county_window()
    history_features = {"previous_major_outage": lag(label_col).over(window)}
    for name in OUTAGE_MEASURES:
        history_features[f"previous_{name}"] = lag(name).over(window)
    rolling_aggregates = {
        "max_customers_out": F.max("max_customers_out"),
        "avg_customers_out": avg("avg_customers_out"),
        "major_outages": F.sum(label_col),
    }
    for span in ROLLING_SPANS:
        for name, aggregate in rolling_aggregates.items():
            history_features[f"rolling_{span}_day_{name}"] = aggregate.over(
                window.rowsBetween(-span, -1)
            )
    history_features["days_since_previous_observation"] = datediff(
        "event_date", lag("event_date").over(window)
    )
    features = {
        **{name: col(name) for name in OUTAGE_MEASURES},
        "event_month": month("event_date"),
        "event_day_of_week": weekday("event_date"),
        **{name: coalesce(value, lit(0)) for name, value in history_features.items()},
    }
    return {name: features[name] for name in FEATURES}


def scoring_frame(county_days: DataFrame, *more: Column | str) -> DataFrame:
    """Select each county-day's key, features, ``major_outage`` and any columns in ``more``."""
    features = named(model_features())
    return select_with_county_window(
        county_days, *COUNTY_DAY_KEY, *features, "major_outage", *more
    )


def filter_trainable_days(county_days: DataFrame) -> DataFrame:
    """Keep the county-days that have all outage measures and a label."""
    return county_days.filter(is_complete() & col("major_outage").isNotNull())


def labelled_frame(county_days: DataFrame, *more: Column | str) -> DataFrame:
    """Build training rows, labelled by whether the county's next row is a major outage.

    Incomplete days are dropped first, so they don't affect lag or rolling features. Each county's
    last row has no label and is excluded.
    """
    label = lead("major_outage").over(county_window()).alias(LABEL)
    return scoring_frame(filter_trainable_days(county_days), label, *more).filter(
        col(LABEL).isNotNull()
    )


def label_date() -> Column:
    """Return the date of the county-day that supplies each label, for ``labelled_frame``."""
    return lead("event_date").over(county_window()).alias("label_date")


def build_train_serve_features(county_days: DataFrame) -> DataFrame:
    """Return each training row's features, with its serving features in the ``served`` struct."""
    serving_features = struct(*named(model_features())).alias("served")
    serving_df = select_with_county_window(
        county_days, *county_days.columns, serving_features
    )
    return labelled_frame(serving_df, "served").select(*FEATURES, "served")


def fill_calendar_gaps(
    peaks: DataFrame, threshold: int = MAJOR_OUTAGE_THRESHOLD
) -> DataFrame:
    """Fill the missing dates in ``daily_peaks`` between each FIPS code's first and last day.

    A day without readings is treated as having no outage, so here the rolling features cover
    seven calendar days and the label comes from the next calendar day.
    """
    date_window = Window.partitionBy("fips_code").orderBy("event_date")
    prior_week_window = date_window.rowsBetween(-7, -1)
    gap_end = coalesce(date_sub(lead("event_date").over(date_window), 1), "event_date")
    is_observed = col("days_after") == 0
    peak = when(is_observed, col("peak")).otherwise(0)
    return (
        peaks.withColumn("gap_end", gap_end)
        .select(
            "fips_code",
            col("max_customers_out").alias("peak"),
            posexplode(sequence("event_date", "gap_end")).alias(
                "days_after", "event_date"
            ),
        )
        .select(
            "fips_code",
            "event_date",
            is_observed.alias("observed"),
            peak.alias("max_customers_out"),
            threshold_flag(peak, threshold).alias("major_outage"),
        )
        .withColumns(
            {
                "prior_7_day_max_customers_out": F.max("max_customers_out").over(
                    prior_week_window
                ),
                "prior_7_day_major_outages": F.sum("major_outage").over(
                    prior_week_window
                ),
                LABEL: lead("major_outage").over(date_window),
            }
        )
        .fillna(0, ["prior_7_day_max_customers_out", "prior_7_day_major_outages"])
    )
