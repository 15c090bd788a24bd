"""Test permutation importance on synthetic data against scoring each permuted row individually."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, pmod, when

from darkhours.columns import FEATURES, LABEL
from darkhours.models import importance
from darkhours.models.kinds import LogisticModel, PythonModel, RiskModel, Term
from darkhours.models.portable import NodeForest, RuleOfThumb
from darkhours.operators.history import scoring_frame
from darkhours.session import materialize
from tests.builders import COUNTY_DAYS, county_day, make_df
from tests.compare import assert_same_rows, values

PEAK_FEATURES = (
    "max_customers_out",
    "previous_max_customers_out",
    "rolling_3_day_max_customers_out",
)


def make_forest_model(*node_counts: int) -> PythonModel:
    """Build a forest with the given node counts, whose paths split on a feature repeatedly."""
    rng = random.Random(3)
    nodes = [
        (tree, node, rng.choice(PEAK_FEATURES), 500.0 * rng.randrange(16), rng.random())
        + ((2 * node + 1, 2 * node + 2) if 2 * node + 2 < node_count else (-1, -1))
        for tree, node_count in enumerate(node_counts)
        for node in range(node_count)
    ]
    columns = [
        "tree_no",
        "node_no",
        "feature",
        "cut",
        "probability",
        "left_no",
        "right_no",
    ]
    return PythonModel(NodeForest(pd.DataFrame(nodes, columns=columns)))


MODELS = {
    "forest": make_forest_model(1, 11, 41, 63),
    "linear": LogisticModel(
        -1.0,
        (Term(PEAK_FEATURES[0], 5000, 5000, 1.0), Term(PEAK_FEATURES[1], 9, 0, 3.7e-5)),
    ),
}


@pytest.fixture(scope="module")
def holdout(spark):
    rng = random.Random(1)
    rows = [
        county_day(day_offset, 500 * rng.randrange(16)) for day_offset in range(203)
    ]
    label = (pmod(F.hash("event_date"), lit(5)) == 0) | col("major_outage").eqNullSafe(
        1
    )
    features_df = scoring_frame(make_df(spark, COUNTY_DAYS, rows))
    peak = when(dayofmonth("event_date") > 1, col(PEAK_FEATURES[0]))
    return materialize(
        features_df.withColumns({LABEL: label.cast("int"), PEAK_FEATURES[0]: peak})
    )


def test_blockwise_auc_matches_row_by_row_scoring(holdout, monkeypatch):
    with monkeypatch.context() as patch:
        for model_cls in (LogisticModel, PythonModel):
            patch.setattr(model_cls, "swapper", RiskModel.swapper)
        expected = importance.permutation_importance(holdout, MODELS).toArrow()
    monkeypatch.setattr(importance, "_BLOCK_ROWS", 50)
    monkeypatch.setattr(importance, "_RANGE_ROWS", 60)
    monkeypatch.delattr(importance, "labelled_scores")
    assert_same_rows(importance.permutation_importance(holdout, MODELS), expected)


def test_auc_is_null_for_single_class_with_fewer_rows_than_permutations(holdout):
    single_class_df = materialize(holdout.where(col(LABEL) == 1).limit(2))
    models = MODELS | {"leaf": make_forest_model(1), "rule": PythonModel(RuleOfThumb())}
    importance_df = importance.permutation_importance(single_class_df, models)
    assert values(importance_df, "roc_auc", "auc_drop") == [(None, None)] * 4 * len(
        FEATURES
    )
