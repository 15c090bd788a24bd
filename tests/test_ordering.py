import random
from math import ceil

import pytest
from pyspark.sql import functions as F

from darkhours.operators.ordering import (
    exact_percentiles,
    value_rank_ranges,
    with_running_aggregates,
)
from tests.builders import make_df
from tests.compare import values

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def groups() -> dict:
    """One large, skewed group that spans several range partitions, plus a few tiny groups."""
    rng = random.Random(11)
    large_group = [rng.randint(-200, 200) for _ in range(600)] + [7] * 300
    return {"large": large_group, "single": [5], "tied": [2, 2, 2], None: [3, 1]}


@pytest.fixture(scope="module")
def rows(spark, groups):
    amount_rows = [
        (name, amount) for name, amounts in groups.items() for amount in amounts
    ]
    return make_df(
        spark,
        "name string, amount bigint",
        [*amount_rows, ("large", None), ("void", None)],
    )


def test_running_totals_accumulate_across_partitions(spark):
    totals_df = with_running_aggregates(spark.range(1, 101), [], ["id"], {"id": F.sum})
    expected = [(n, sum(range(n)) or None, 5050) for n in range(1, 101)]
    assert values(totals_df, "id", "id_before", "id_overall") == expected


def test_rank_ranges_match_sorted_list(rows, groups):
    expected = set()
    for name, amounts in groups.items():
        for amount in set(amounts):
            num_higher = sum(other > amount for other in amounts)
            expected.add(
                (
                    name,
                    amount,
                    num_higher + 1,
                    num_higher + amounts.count(amount),
                    len(amounts),
                )
            )
    actual = values(value_rank_ranges(rows, ["name"], "amount", descending=True))
    assert len(actual) == len(expected)
    assert set(actual) == expected


def test_exact_percentiles_match_sorted_list(rows, groups):
    percents = (1, 20, 50, 95, 100)
    expected = {
        (
            name,
            percent,
            sorted(amounts)[ceil(percent * len(amounts) / 100) - 1],
            len(amounts),
        )
        for name, amounts in groups.items()
        for percent in percents
    }
    actual = values(exact_percentiles(rows, ["name"], "amount", percents))
    assert len(actual) == len(expected)
    assert set(actual) == expected
