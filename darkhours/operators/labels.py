"""Alternatives to labelling major outages with a single nationwide customer threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from darkhours.columns import COUNTY_DAY_KEY
from darkhours.functions.numbers import ceil_percent_of, threshold_flag
from darkhours.functions.shaping import explode_records
from darkhours.operators.ordering import exact_percentiles
from darkhours.session import materialize
from darkhours.settings import MAJOR_OUTAGE_THRESHOLD

STATE_PERCENTILE = 95
POPULATION_PERCENT = 5
SENSITIVITY_THRESHOLDS = (500, 1000, 2500, 5000, 10000, 25000)

_PEAK_COLUMN = "max_customers_out"
_OUTPUT_COLUMNS = (*COUNTY_DAY_KEY, _PEAK_COLUMN, "major_outage")


def state_thresholds(county_days: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact percentiles of daily peaks per state, as ``state_p<percentile>`` columns."""
    return (
        exact_percentiles(county_days, ["state"], _PEAK_COLUMN, percentiles)
        .groupBy("state")
        .agg(
            *(
                F.max(when(col("percent") == percentile, col(_PEAK_COLUMN))).alias(
                    f"state_p{percentile}"
                )
                for percentile in percentiles
            )
        )
    )


def population_threshold(percent: int, default: int) -> Column:
    """Return ``percent`` % of the ``population`` column if it is positive, else ``default``."""
    population = col("population")
    return when(population > 0, ceil_percent_of(population, percent)).otherwise(default)


@dataclass(frozen=True)
class LabelRule:
    """A labelling rule based on ``customers``, ``state_percentile`` or ``population_percent``."""

    scheme: str
    level: int

    @classmethod
    def named(cls, name: str) -> LabelRule:
        scheme, _, level = name.rpartition("_")
        is_valid_scheme = scheme in (
            "customers",
            "state_percentile",
            "population_percent",
        )
        if not (is_valid_scheme and level.isdecimal()):
            raise ValueError(
                f"{name!r} is not a label rule such as state_percentile_95"
            )
        return cls(scheme, int(level))

    @property
    def name(self) -> str:
        return f"{self.scheme}_{self.level}"

    def threshold(self, default: int | None) -> Column:
        """Return the major-outage threshold in customers, or ``default`` if it can't be derived."""
        return {
            "customers": lit(self.level),
            "state_percentile": coalesce(f"state_p{self.level}", lit(default)),
            "population_percent": population_threshold(self.level, default),
        }[self.scheme]


def label_by_state(
    county_days: DataFrame, percentile: int = STATE_PERCENTILE
) -> DataFrame:
    """Label county-days using a percentile of their state's daily peaks as the threshold."""
    peaks = materialize(county_days.select(*_OUTPUT_COLUMNS))
    threshold = col(f"state_p{percentile}")
    return peaks.join(state_thresholds(peaks, [percentile]), "state", "left").select(
        *_OUTPUT_COLUMNS,
        threshold.alias("state_threshold"),
        threshold_flag(col(_PEAK_COLUMN), threshold).alias("state_major_outage"),
    )


def label_by_population(
    county_days: DataFrame,
    counties: DataFrame,
    percent: int = POPULATION_PERCENT,
    default: int = MAJOR_OUTAGE_THRESHOLD,
) -> DataFrame:
    """Label county-days using a percentage of the county's population as the threshold."""
    threshold = population_threshold(percent, default)
    return county_days.join(
        counties.select("fips_code", "population"), "fips_code", "left"
    ).select(
        *_OUTPUT_COLUMNS,
        "population",
        threshold.alias("population_threshold"),
        threshold_flag(col(_PEAK_COLUMN), threshold).alias("population_major_outage"),
    )


def threshold_sensitivity(
    county_days: DataFrame, thresholds: Sequence[int] = SENSITIVITY_THRESHOLDS
) -> DataFrame:
    """Count the county-days and counties with a major outage, per state and candidate threshold.

    All thresholds are evaluated in one aggregation per county, and only the counts are unpivoted.
    """
    county_counts = county_days.groupBy("state", "fips_code").agg(
        count(_PEAK_COLUMN).alias("labelled"),
        *(
            count_if(col(_PEAK_COLUMN) >= threshold).alias(f"from_{threshold}")
            for threshold in thresholds
        ),
    )
    unpivoted_counts = explode_records(
        {"threshold": lit(threshold).cast("bigint"), "majors": col(f"from_{threshold}")}
        for threshold in thresholds
    )
    return (
        county_counts.select("state", "labelled", unpivoted_counts)
        .groupBy("state", "threshold")
        .agg(
            F.sum("labelled").alias("labelled_records"),
            F.sum("majors").alias("major_outages"),
            count_if(col("majors") > 0).alias("counties_affected"),
        )
        .withColumn(
            "major_outage_rate", try_divide("major_outages", "labelled_records")
        )
    )
