"""Test model loading and scoring. The invalid models are synthetic."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException

from darkhours import Settings
from darkhours.models.kinds import LogisticModel, PythonModel, Term, UnusableModel
from darkhours.models.monitoring import explain_flags
from darkhours.models.registry import ModelRegistry
from darkhours.models.scoring import Scorer, load_valid_models
from darkhours.operators.history import scoring_frame
from darkhours.session import configured, materialize
from tests.builders import COUNTY_DAYS, utc_timestamp, county_day, make_df, write_tables
from tests.compare import values

PEAK_VALUES = (None, 0, 700, 1000)


@pytest.fixture(scope="module")
def rows(spark):
    county_days_df = make_df(
        spark,
        COUNTY_DAYS,
        [county_day(*day_and_peak) for day_and_peak in enumerate(PEAK_VALUES)],
    )
    return materialize(scoring_frame(county_days_df))


@pytest.fixture(scope="module")
def registry(spark, awkward_dir) -> ModelRegistry:
    return ModelRegistry(spark, str(awkward_dir))


def score_rows(model, features_df) -> list[tuple]:
    scores_df = Scorer(model, "test").risk_table(features_df)
    return [
        row[1:]
        for row in values(scores_df, "event_date", "risk_probability", "high_risk_flag")
    ]


def make_stub_estimator(
    classes: list, class_index: int, factor: float = 1
) -> SimpleNamespace:
    """Build an estimator that predicts ``factor * max_customers_out / 1000`` at ``class_index``."""

    def predict_proba(features):
        assert features.shape[1] == 18 and not features.isna().any(axis=None)
        probabilities = np.zeros((len(features), len(classes)))
        probabilities[:, class_index] = factor * features["max_customers_out"] / 1000
        return probabilities

    return SimpleNamespace(classes_=classes, predict_proba=predict_proba)


@pytest.mark.parametrize(
    ("classes", "column"), [([0, 1], 1), ([1, 0], 0), (["a", "b", "c"], 2)]
)
def test_positive_class_is_label_one_or_falls_back_to_last_class(rows, classes, column):
    model = PythonModel(make_stub_estimator(classes, column))
    assert score_rows(model, rows) == [(None, None), (0.0, 0), (0.7, 1), (1.0, 1)]


@pytest.mark.parametrize(
    ("estimator", "status"),
    [(object(), "no_probabilities"), (make_stub_estimator([1], 0), "not_binary")],
)
def test_rejects_model_without_binary_probabilities(estimator, status):
    with pytest.raises(UnusableModel, match=status):
        PythonModel(estimator)


@pytest.mark.parametrize("factor", [1.001, -1, float("nan")])
def test_invalid_probability_fails_job(rows, factor):
    with pytest.raises(PySparkException, match="outside"):
        Scorer(PythonModel(make_stub_estimator([0, 1], 1, factor)), "test").risk_table(
            rows
        ).collect()


def test_wrong_predict_proba_shape_fails_job(rows):
    flat_output_estimator = SimpleNamespace(
        predict_proba=lambda features: np.zeros(len(features))
    )
    with pytest.raises(PySparkException, match="expected 2 probabilities"):
        Scorer(PythonModel(flat_output_estimator), "test").risk_table(rows).collect()


def test_python_model_scores_match_after_registry_round_trip(spark, rows, tmp_path):
    model = PythonModel(make_stub_estimator([1, 0], 0))
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    registry = ModelRegistry(spark, str(tmp_path))
    model_uri = registry.register(
        "own", model_dir, "hand_made", "temporal_history", 0.7
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        row_by_row_scores = score_rows(registry.load(model_uri), rows)
    assert row_by_row_scores == score_rows(model, rows)


def test_extreme_log_odds_saturate_to_zero_and_one(rows):
    model = LogisticModel(
        0.0, (Term("max_customers_out", center=700, spread=0, weight=1e300),)
    )
    assert score_rows(model, rows) == [(None, None), (0.0, 0), (0.5, 0), (1.0, 1)]


def test_model_is_not_loaded_when_scoring_is_disabled(rows, registry):
    scores_df = Scorer.from_settings(
        Settings(model_uri="models:/missing/1"), registry
    ).risk_table(rows)
    assert set(
        values(scores_df, "risk_probability", "high_risk_flag", "model_uri")
    ) == {(None, None, "model_scoring_disabled")}


def test_rejects_unknown_uris_and_unusable_models(registry, tmp_path):
    for model_uri in ("models:/county_risk/99", str(tmp_path)):
        with pytest.raises(LookupError):
            registry.load(model_uri)
    for version, status in ((5, "no_probabilities"), (6, "not_binary")):
        with pytest.raises(UnusableModel, match=status):
            registry.load(f"models:/county_risk/{version}")


@pytest.mark.parametrize(
    "limit", ["registry.MAX_ROWS_IN_MEMORY", "kinds.MAX_PICKLED_BYTES"]
)
def test_rejects_model_too_large_to_ship_to_executors(registry, monkeypatch, limit):
    monkeypatch.setattr(f"darkhours.models.{limit}", 10)
    with pytest.raises(ValueError, match="more than 10 "):
        registry.load("models:/county_risk/2")


def test_oversized_model_does_not_block_validating_other_models(registry, monkeypatch):
    monkeypatch.setattr("darkhours.models.kinds.MAX_PICKLED_BYTES", 10)
    models, rejections = load_valid_models(registry, registry.entries())
    assert list(models) == ["models:/county_risk/1", "models:/county_risk/3"]
    assert rejections["models:/county_risk/2"] == "too_large"


def test_corrupt_model_does_not_block_loading_other_models(spark, tmp_path):
    forest_uris = ("cyclic", "gapped", "treeless", "whole")
    model_types = dict.fromkeys(forest_uris, "random_forest") | {
        "misnamed": "logistic_regression"
    }
    tables = {
        "risk_models": [
            (uri, model_type, "", 2, 0.0, utc_timestamp("2024-01-01"))
            for uri, model_type in model_types.items()
        ],
        "risk_model_terms": [("misnamed", "1) + (2", 0.0, 1.0, 1.0)],
        "risk_model_nodes": [
            ("cyclic", 0, 0, "event_month", 1.0, 0, 0, 0.5),
            ("gapped", 0, 0, "event_month", 1.0, 1, 2, 0.5),
            ("whole", 0, 0, "", 0.0, -1, -1, 0.5),
        ],
    }
    write_tables(tmp_path, tables)
    registry = ModelRegistry(spark, str(tmp_path))
    models, rejections = load_valid_models(registry, registry.entries())
    assert list(models) == ["whole"]
    assert set(rejections) == set(model_types) - {"whole"}


def test_versions_increment_per_name_and_earlier_versions_are_retained(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registered = {}
    for index, name in enumerate(("risk", "risk_2", "risk")):
        model = LogisticModel(index / 3, (Term("event_month", 0.1, 0.7, 1 / 7),))
        model.save(spark, str(tmp_path / str(index)))
        registered[
            registry.register(name, str(tmp_path / str(index)), "any", "any", 0.4)
        ] = model
    assert list(registered) == ["models:/risk/1", "models:/risk_2/1", "models:/risk/2"]
    assert {uri: registry.load(uri) for uri in registered} == registered


def test_explain_flags_reports_only_positive_contributions(rows, registry):
    terms = (Term("max_customers_out", 700, 100, 1.0), Term("event_month", 0, 1, -0.5))
    model = LogisticModel(0.0, terms)
    scores_df = Scorer(model, "test").risk_table(rows)
    reasons_df = explain_flags(scores_df, model)
    assert values(
        reasons_df, "reason_no", "feature", "feature_value", "contribution"
    ) == [(1, "max_customers_out", 1000, 3)]
    with pytest.raises(TypeError):
        explain_flags(scores_df, registry.load("models:/county_risk/2"))
