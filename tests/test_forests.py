"""Test the large-dataset random forest implementation against Spark ML on synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from darkhours.columns import COUNTY_DAY_KEY, LABEL, OUTAGE_MEASURES
from darkhours.models import fitting, forests
from darkhours.models.kinds import TreeEnsemble, load_saved_model
from darkhours.session import configured
from tests import by_hand
from tests.compare import assert_same_rows, values

FEATURE_COLUMNS = list(OUTAGE_MEASURES)
DETERMINISTIC_PARAMS = {
    "numTrees": 1,
    "bootstrap": False,
    "featureSubsetStrategy": "all",
}


def examples(num_rows: int, distinct: int, seed: int = 0) -> pd.DataFrame:
    """Generate labeled rows with ``distinct`` values per feature; risk depends on three features."""
    rng = np.random.default_rng(seed)
    features = rng.integers(0, distinct, (4, num_rows)) / distinct
    risk = 1 / (1 + np.exp(5 - 4 * features[0] - 4 * features[1] * features[2]))
    columns = dict(zip(FEATURE_COLUMNS, 1000 * features**3)) | dict.fromkeys(
        COUNTY_DAY_KEY, range(num_rows)
    )
    return pd.DataFrame(
        columns | {LABEL: (rng.random(num_rows) < risk).astype("int32")}
    )


def to_spark_df(spark, rows: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(rows))


def train_forest(training_set: fitting.TrainingSet, **params):
    params = fitting.FOREST_SETTINGS | params
    return forests.grow_forest(
        training_set.placed(), FEATURE_COLUMNS, training_set.label_sizes, params
    )


def predict_with_spark_ml(
    spark, training_set: fitting.TrainingSet, rows: pd.DataFrame, **params
) -> np.ndarray:
    model = fitting.fit_forest(training_set, FEATURE_COLUMNS, **params)
    assert isinstance(model, TreeEnsemble)
    return (
        model.score(to_spark_df(spark, rows), "risk")
        .toArrow()
        .sort_by("county")["risk"]
        .to_numpy()
    )


def test_large_dataset_trains_on_all_rows_without_per_row_per_tree_cache(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        fitting.RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("cached every row and tree"),
    )
    peak = col("id") % 2
    bucket = floor(col("id") / 2) % 10
    columns = dict.fromkeys(COUNTY_DAY_KEY, col("id"))
    columns |= {"max_customers_out": peak, LABEL: (bucket < 1 + 2 * peak).cast("int")}
    train_df = spark.range(600_000).withColumns(columns)
    forest = fitting.fit_forest(train_df, ["max_customers_out"], **DETERMINISTIC_PARAMS)
    forest.save(spark, str(tmp_path))

    sample_df = train_df.where("id < 2")
    scores_df = forest.score(sample_df, "risk")
    # A fifth of the rows are major outages, so the positive class has four times the weight.
    assert values(scores_df, "risk") == pytest.approx(
        [4 / (4 + 9), 12 / (12 + 7)], rel=1e-12
    )
    assert_same_rows(
        load_saved_model(spark, str(tmp_path)).score(sample_df, "risk"), scores_df
    )


@pytest.mark.parametrize("depth, leaf_rows", [(1, 1), (4, 5), (10, 200)])
def test_deterministic_tree_matches_spark_ml(spark, depth, leaf_rows):
    train_pdf = examples(20_000, distinct=20)
    training_set = fitting.TrainingSet(to_spark_df(spark, train_pdf), FEATURE_COLUMNS)
    params = DETERMINISTIC_PARAMS | {
        "maxDepth": depth,
        "minInstancesPerNode": leaf_rows,
    }
    expected = predict_with_spark_ml(spark, training_set, train_pdf, **params)
    assert len(set(expected)) > depth
    assert np.allclose(
        train_forest(training_set, **params).risks(train_pdf),
        expected,
        rtol=0,
        atol=1e-9,
    )


def test_forest_matches_spark_ml_within_seed_variation(spark):
    training_set = fitting.TrainingSet(
        to_spark_df(spark, examples(20_000, distinct=5000)), FEATURE_COLUMNS
    )
    test_pdf = examples(5000, distinct=5000, seed=1)
    baseline_risks, reseeded_risks = (
        predict_with_spark_ml(spark, training_set, test_pdf, numTrees=40, seed=seed)
        for seed in (1, 2)
    )
    risks = train_forest(training_set, numTrees=40).risks(test_pdf)
    assert (
        np.abs(risks - baseline_risks).mean()
        < 1.25 * np.abs(reseeded_risks - baseline_risks).mean()
    )
    assert by_hand.roc_auc(test_pdf[LABEL], risks) == pytest.approx(
        by_hand.roc_auc(test_pdf[LABEL], baseline_risks), abs=0.005
    )


def test_seed_determines_forest_regardless_of_parallelism_and_batch_size(
    spark, monkeypatch
):
    train_pdf = examples(20_000, distinct=5000)
    risks = []
    for cores, seed in ((1, 7), (3, 7), (3, -7)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        training_set = fitting.TrainingSet(
            to_spark_df(spark, train_pdf).repartition(cores), FEATURE_COLUMNS
        )
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": f"{cores}000"}
        ):
            risks.append(
                train_forest(training_set, numTrees=5, maxDepth=4, seed=seed).risks(
                    train_pdf
                )
            )
    assert np.array_equal(risks[0], risks[1])
    assert not np.allclose(risks[1], risks[2])


def test_bootstrap_sample_is_unique_per_tree_and_block_and_stable_across_levels():
    num_trees = 2000
    binned_rows = np.arange(64, dtype=np.uint8).tobytes()

    def get_bootstrap_counts(block_id: int, *splits: int) -> np.ndarray:
        splits_by_level = [
            np.full((num_trees, 2**depth), split) for depth, split in enumerate(splits)
        ]
        candidate_features = np.zeros((num_trees, 2 ** len(splits), 1), np.int16)
        batch = pa.RecordBatch.from_pydict(
            {"block": [block_id], "cells": [binned_rows]}
        )
        counts = pa.Table.from_batches(
            forests._compute_histograms(
                1, splits_by_level, candidate_features, 261, [batch]
            )
        )["counts"]
        return (
            np.frombuffer(b"".join(counts.to_pylist()), np.uint32)
            .reshape(num_trees, -1, 64)
            .sum(1)
        )

    root_counts = get_bootstrap_counts(0)
    assert np.array_equal(root_counts, get_bootstrap_counts(0, 15, 7))
    assert (
        len(np.unique(np.vstack([root_counts, get_bootstrap_counts(1)]), axis=0))
        == 2 * num_trees
    )
    stats = root_counts.mean(), root_counts.var(), (root_counts == 0).mean()
    assert stats == pytest.approx((1, 1, np.exp(-1)), rel=0.02)


def test_null_and_constant_features_yield_single_leaf_and_nan_raises(spark):
    train_pdf = examples(200, distinct=1).assign(**{LABEL: np.arange(200) // 150})
    null_feature_df = to_spark_df(spark, train_pdf).withColumn(
        FEATURE_COLUMNS[1], lit(None).cast("double")
    )
    forest = train_forest(
        fitting.TrainingSet(null_feature_df, FEATURE_COLUMNS), **DETERMINISTIC_PARAMS
    )
    assert np.allclose(forest.risks(train_pdf), 0.5)
    with pytest.raises(PythonException, match="finite"):
        train_forest(
            fitting.TrainingSet(
                null_feature_df.withColumn(FEATURE_COLUMNS[1], lit(float("nan"))),
                FEATURE_COLUMNS,
            )
        )


def test_large_dataset_falls_back_to_spark_ml_for_unsupported_params(
    spark, monkeypatch
):
    monkeypatch.setattr(fitting, "LARGE_FOREST_ROWS", 100)
    train_df = to_spark_df(spark, examples(200, distinct=20))
    forest = fitting.fit_forest(
        train_df, FEATURE_COLUMNS, numTrees=2, maxDepth=2, impurity="entropy"
    )
    assert forest.fitted.getImpurity() == "entropy"
