"""Split labelled data into train and test sets.

Each function scans its input more than once, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    floor,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from darkhours.columns import COUNTY_DAY_KEY, LABEL
from darkhours.operators.history import labelled_frame, filter_trainable_days
from darkhours.operators.ordering import exact_percentiles

SEED = 261
TEST_PERCENT = 20
TIME_BASED = "time_based_holdout"
STRATIFIED = "stratified_random_fallback"
SPLIT_NAMES = ("train", "test")


@dataclass(frozen=True)
class Split:
    """Labelled rows assigned to train or test by a ``side`` column, and the split strategy."""

    rows: DataFrame
    strategy: str
    split_date: date | None = None

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("side") == "test")

    def summary(self) -> DataFrame:
        """Return one row each for train and test, even if empty, with total and class counts."""

        def summarize(split_name: str) -> Column:
            in_split = col("side") == split_name
            return struct(
                lit(split_name).alias("side"),
                lit(self.strategy).alias("validation_strategy"),
                lit(self.split_date).cast("date").alias("split_date"),
                count_if(in_split).alias("row_count"),
                count_if(in_split & (col(LABEL) == 1)).alias("positives"),
                count_if(in_split & (col(LABEL) == 0)).alias("negatives"),
            )

        summary_df = self.rows.agg(array(*map(summarize, SPLIT_NAMES)).alias("sides"))
        return summary_df.select(inline("sides"))


def get_holdout_start_date(df: DataFrame) -> date | None:
    """Return the first of the latest 20% of distinct dates, which are few enough to collect."""
    dates = sort_array(collect_list("event_date"))
    start_index = floor(size(dates) * (100 - TEST_PERCENT) / 100).cast("int")
    return df.select("event_date").distinct().agg(get(dates, start_index)).first()[0]


def time_split(df: DataFrame) -> Split:
    """Hold out the latest dates. No date appears in both the train and test sets."""
    split_date = get_holdout_start_date(df)
    split_name = when(col("event_date") < lit(split_date), "train").otherwise("test")
    return Split(df.withColumn("side", split_name), TIME_BASED, split_date)


def time_holdout(county_days: DataFrame) -> DataFrame:
    """Return the ``time_split`` test set for ``county_days`` without building the training set.

    Every complete day except the last for each FIPS code becomes a labelled row. A date therefore
    has labelled rows unless its row count equals the number of codes ending on it, so the split
    date can be derived from counts alone.
    """
    days_df = filter_trainable_days(county_days).select("fips_code", "event_date")
    last_dates_df = days_df.groupBy("fips_code").agg(
        F.max("event_date").alias("event_date")
    )
    labelled_dates_df = (
        days_df.withColumn("rows", lit(1))
        .unionByName(last_dates_df.withColumn("rows", lit(-1)))
        .groupBy("event_date")
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") > 0)
    )
    split_date = get_holdout_start_date(labelled_dates_df)
    return labelled_frame(county_days).filter(col("event_date") >= lit(split_date))


def stratified_split(df: DataFrame, seed: int = SEED) -> Split:
    """Hold out 20% of each class, to within one row. Single-row classes go to the training set.

    Rows are assigned by a hash of their key, so the split is independent of input order and
    partitioning, and deterministic across task retries.
    """
    hashed_df = df.withColumn("draw", xxhash64(lit(seed), *COUNTY_DAY_KEY))
    cutoffs_df = exact_percentiles(hashed_df, [LABEL], "draw", [TEST_PERCENT])
    is_test = lit(False)
    for cutoff in cutoffs_df.filter(col("group_size") > 1).collect():
        is_test |= (col(LABEL) == cutoff[LABEL]) & (col("draw") <= cutoff.draw)
    split_name = when(is_test, "test").otherwise("train")
    return Split(hashed_df.withColumn("side", split_name).drop("draw"), STRATIFIED)


def validation_split(df: DataFrame) -> Split:
    """Split by time, falling back to a stratified split if train or test is missing a class."""
    temporal_split = time_split(df)
    if temporal_split.rows.select("side", LABEL).distinct().count() == 2 * len(
        SPLIT_NAMES
    ):
        return temporal_split
    return stratified_split(df)
