from collections import Counter

import pytest
from pyspark.sql.functions import rand

from darkhours.columns import LABEL
from darkhours.models import splits
from darkhours.operators.history import labelled_frame
from darkhours.plans.training import stratified_fallback_split
from tests.builders import COUNTY_DAYS, county_day, day, make_df
from tests.compare import assert_same_rows, run_reference_sql, values


def make_labelled_df(spark, rows):
    """Build a training DataFrame from (day offset, FIPS code, label) tuples."""
    schema = (
        f"event_date date, fips_code string, state string, county string, {LABEL} int"
    )
    return make_df(
        spark, schema, [(day(n), str(code), "S", "C", label) for n, code, label in rows]
    )


@pytest.fixture(scope="module")
def early_positives(spark):
    rows = [
        (n, code, int(n < 9 and code < 7)) for n in range(100) for code in range(40)
    ]
    return make_labelled_df(spark, rows)


@pytest.mark.parametrize(("dates", "position"), [(1, 0), (4, 3), (5, 4), (15, 12)])
def test_split_date_depends_on_distinct_dates_not_row_counts(spark, dates, position):
    rows = [(3 * n, 0, 0) for n in range(dates)] + [
        (0, code, 0) for code in range(1, 99)
    ]
    split = splits.time_split(make_labelled_df(spark, rows))
    assert split.split_date == day(3 * position)
    assert min(values(split.test, "event_date")) == split.split_date
    assert all(date < split.split_date for date in values(split.train, "event_date"))


@pytest.mark.parametrize("last_spellings", [0, 1, 2])
def test_time_holdout_matches_time_split_test_set(spark, last_spellings):
    rows = [county_day(day_offset, 1000 * day_offset) for day_offset in range(10)]
    rows += [county_day(20 + n, 5, code=f"only day {n}") for n in range(9)] + [
        county_day(40, None)
    ]
    rows += [
        county_day(50, 5, code="late", county=f"Name {n}")
        for n in range(last_spellings)
    ]
    county_days_df = make_df(spark, COUNTY_DAYS, rows)
    holdout_df = splits.time_holdout(county_days_df)
    assert min(values(holdout_df, "event_date")) == day(8 if last_spellings == 2 else 7)
    assert_same_rows(
        holdout_df, splits.time_split(labelled_frame(county_days_df)).test.drop("side")
    )


def test_stratified_split_holds_out_20_percent_per_class_across_dates(
    early_positives, many_partitions
):
    test_rows = values(
        splits.stratified_split(early_positives).test, LABEL, "event_date"
    )
    assert Counter(label for label, _ in test_rows) == pytest.approx(
        {0: 787.4, 1: 12.6}, abs=1
    )
    assert sum(date < day(50) for _, date in test_rows) == pytest.approx(400, abs=50)


def test_stratified_split_depends_on_seed_not_partitioning(early_positives):
    split_df = splits.stratified_split(early_positives).rows
    shuffled_df = early_positives.orderBy(rand(1)).repartition(7)
    assert_same_rows(splits.stratified_split(shuffled_df).rows, split_df)
    assert values(splits.stratified_split(early_positives, seed=1).rows) != values(
        split_df
    )


def test_falls_back_to_stratified_only_if_train_or_test_lacks_a_class(
    spark, early_positives
):
    fallback_split = splits.validation_split(early_positives)
    assert (fallback_split.strategy, fallback_split.split_date) == (
        splits.STRATIFIED,
        None,
    )
    assert values(fallback_split.summary(), "side", "positives") == [
        ("test", 13),
        ("train", 50),
    ]
    time_split = splits.validation_split(
        early_positives.union(make_labelled_df(spark, [(99, 99, 1)]))
    )
    assert (time_split.strategy, time_split.split_date) == (splits.TIME_BASED, day(80))


def test_stratified_split_job_preserves_all_training_rows(spark, awkward_dir):
    split_df = stratified_fallback_split(spark, awkward_dir)
    labelled_df = split_df.drop("side")
    assert_same_rows(
        labelled_df,
        run_reference_sql("training_frame", awkward_dir).select(labelled_df.columns),
    )
    counts = Counter(values(split_df, LABEL, "side"))
    for label in (0, 1):
        assert (
            abs(
                counts[label, "test"]
                - (counts[label, "test"] + counts[label, "train"]) / 5
            )
            <= 1
        )
