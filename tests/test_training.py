"""Test fitted models on holdout data, against exact optima, and after reloading."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, rand

from darkhours.columns import COUNTY_DAY_KEY, FEATURES, LABEL, WEATHER_MEASURES
from darkhours.models import fitting
from darkhours.models.kinds import load_saved_model
from darkhours.models.metrics import THRESHOLDS
from darkhours.models.registry import ModelRegistry
from darkhours.operators.history import label_date, labelled_frame
from darkhours.plans import medallion, training
from darkhours.plans.job import Job
from darkhours.session import map_concurrently, configured, materialize
from darkhours.sources.warehouse import Warehouse
from tests import by_hand
from tests.builders import STORMY_POPULATION
from tests.by_hand import LogisticProblem
from tests.compare import assert_same_rows, run_reference_sql, values

KEY_COLUMNS = list(COUNTY_DAY_KEY)


@pytest.fixture(scope="module")
def examples(stormy_dir) -> pd.DataFrame:
    """Return training examples with their split and label date, built from the reference SQL."""
    histories = (
        run_reference_sql("county_histories", stormy_dir)
        .to_pandas()
        .drop(columns=LABEL)
    )
    splits = run_reference_sql("time_holdout_split", stormy_dir).to_pandas()
    return histories.query("purpose == 'training'").merge(splits, on=KEY_COLUMNS)


@pytest.fixture(scope="module")
def train(examples) -> pd.DataFrame:
    return examples.query("side == 'train'")


@pytest.fixture(scope="module")
def holdout(examples) -> pd.DataFrame:
    test_pdf = examples.query("side == 'test'")
    assert test_pdf[LABEL].value_counts().min() >= 50
    assert by_hand.roc_auc(test_pdf[LABEL], test_pdf["max_customers_out"]) >= 0.75
    return test_pdf


@pytest.fixture
def warehouse(spark, stormy_dir, tmp_path) -> Iterator[Warehouse]:
    """Yield a per-test warehouse where jobs store their model runs."""
    with configured(spark, {"outage.base_path": str(tmp_path)}):
        yield Job(spark, stormy_dir, registry_path="").warehouse()


def probabilities(spark, model_uri, pdf: pd.DataFrame) -> np.ndarray:
    """Score ``pdf`` with the model at ``model_uri`` and return probabilities in input order."""
    features_df = spark.createDataFrame(
        pa.Table.from_pandas(pdf[[*KEY_COLUMNS, *FEATURES]])
    )
    scored_df = load_saved_model(spark, str(model_uri)).score(features_df, "reloaded")
    return (
        pdf[KEY_COLUMNS]
        .merge(scored_df.toArrow().to_pandas(), on=KEY_COLUMNS)["reloaded"]
        .to_numpy()
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_logistic_weights_converge_to_optimum(spark, stormy_dir, train, warehouse):
    terms = to_pandas(training.fit_logistic_regression(spark, stormy_dir))
    for name, features in fitting.FEATURE_SETS.items():
        fitted_terms = terms[terms["feature_set"] == name].set_index("term")
        problem = LogisticProblem(train, features)
        assert sorted(fitted_terms.index) == sorted(["intercept", *features])
        assert fitted_terms.loc["intercept", ["center", "spread"]].isna().all()
        assert np.allclose(
            fitted_terms["center"][list(features)], problem.centers, rtol=1e-9
        )
        assert np.allclose(
            fitted_terms["spread"][list(features)], problem.spreads, rtol=1e-9
        )
        loss = problem.loss(fitted_terms["weight"][["intercept", *features]].to_numpy())
        assert loss == pytest.approx(problem.loss(problem.optimum()), rel=1e-3)
    model_uris = values(warehouse.table("model_runs").read(), "model_uri")
    saved_models = (load_saved_model(spark, str(model_uri)) for model_uri in model_uris)
    weights = sorted(term.weight for model in saved_models for term in model.terms)
    assert weights == sorted(terms.query("term != 'intercept'")["weight"])


def test_fit_handles_constant_feature_and_rejects_single_class(spark, awkward_dir):
    df = materialize(
        Job(spark, awkward_dir).training_rows().withColumn("event_month", lit(3))
    )
    month_term = fitting.fit_logistic(df, FEATURES).terms[FEATURES.index("event_month")]
    assert (month_term.center, month_term.spread, month_term.weight) == (3, 1, 0)
    for fit in (fitting.fit_logistic, fitting.fit_forest):
        with pytest.raises(fitting.SingleLabelError):
            fit(df.where(col(LABEL) == 0), FEATURES)


@pytest.mark.parametrize(
    "job", [training.fit_random_forest, training.fit_boosted_trees]
)
def test_tree_models_meet_min_auc_and_reload_unchanged(
    spark, stormy_dir, holdout, warehouse, job
):
    predictions = to_pandas(job(spark, stormy_dir))
    matched = holdout.merge(predictions, on=[*KEY_COLUMNS, LABEL])
    assert len(predictions) == len(matched) == len(holdout)
    assert matched["probability"].between(0, 1).all()
    assert (matched["prediction"] == (matched["probability"] > 0.5)).all()
    assert by_hand.roc_auc(matched[LABEL], matched["probability"]) >= 0.7
    (model_uri,) = values(warehouse.table("model_runs").read(), "model_uri")
    assert np.array_equal(
        probabilities(spark, model_uri, matched), matched["probability"]
    )
    if job is training.fit_boosted_trees:
        (run,) = warehouse.table("model_runs").read().collect()
        assert (run.model_uri, run.parameters["seed"]) == (str(model_uri), "261")
        assert run.metrics["roc_auc"] == pytest.approx(
            by_hand.roc_auc(matched[LABEL], matched["probability"])
        )


def test_seeded_forest_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    df = materialize(Job(spark, awkward_dir).training_rows())
    original_scores_df, shuffled_scores_df = (
        fitting.fit_forest(train_df, FEATURES, numTrees=5, maxDepth=4).score(
            df, "probability"
        )
        for train_df in (df, df.orderBy(rand(1)).repartition(3))
    )
    assert_same_rows(original_scores_df, shuffled_scores_df)


def test_fits_on_shared_training_set_match_independent_fits(spark, awkward_dir):
    df = materialize(Job(spark, awkward_dir).training_rows())
    features = FEATURES[:4]
    sources = df, fitting.TrainingSet(df, FEATURES)
    assert sources[1].placed() is sources[1].placed()
    for fit in (
        fitting.fit_logistic,
        partial(fitting.fit_forest, numTrees=5, maxDepth=4),
    ):
        assert_same_rows(
            *(fit(source, features).score(df, "probability") for source in sources)
        )


def test_forest_is_independent_of_core_count(spark, monkeypatch):
    columns = dict.fromkeys(COUNTY_DAY_KEY, col("id"))
    columns |= {"max_customers_out": col("id") % 97, LABEL: pmod(F.hash("id"), lit(2))}
    scores = []
    for cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = spark.range(60_000, numPartitions=cores).withColumns(columns)
        forest = fitting.fit_forest(df, ["max_customers_out"], numTrees=3, maxDepth=3)
        scores.append(forest.score(df, "probability"))
    assert_same_rows(*scores)


def test_model_selection_matches_saved_model_metrics(
    spark, stormy_dir, train, holdout, warehouse
):
    leaderboard = to_pandas(training.train_and_select_model(spark, stormy_dir))
    runs = {run.run_id: run for run in warehouse.table("model_runs").read().collect()}
    labels = holdout[LABEL].to_numpy()
    assert len(leaderboard) == leaderboard["run_id"].nunique() == 4
    for row in leaderboard.itertuples():
        run = runs.pop(row.run_id)
        scores = probabilities(spark, run.model_uri, holdout)
        sweep = {
            threshold: by_hand.precision_recall_f1(labels, scores >= threshold)
            for threshold in THRESHOLDS
        }
        assert (row.train_rows, row.test_rows) == (len(train), len(holdout))
        assert row.split_date == holdout["event_date"].min()
        assert row.roc_auc == pytest.approx(by_hand.roc_auc(labels, scores))
        assert row.roc_auc == run.metrics["roc_auc"] >= 0.7
        assert row.average_precision == pytest.approx(
            by_hand.average_precision(labels, scores)
        )
        assert (row.precision, row.recall, row.f1) == by_hand.precision_recall_f1(
            labels, scores > 0.5
        )
        assert row.best_threshold_f1 == sweep[row.best_threshold][2]
        assert row.best_threshold_f1 == max(f1 for _, _, f1 in sweep.values())
        assert run.parameters["features"] == ",".join(
            fitting.FEATURE_SETS[row.feature_set]
        )

    (best_model,) = leaderboard[leaderboard["is_best"]].itertuples()
    (summary_run,) = runs.values()
    assert best_model.Index == leaderboard["best_threshold_f1"].idxmax()
    assert summary_run.parameters["best_run_id"] == best_model.run_id
    assert (
        float(summary_run.parameters["selected_threshold"]) == best_model.best_threshold
    )
    report_dir = Path(warehouse.artifacts, summary_run.run_id)
    row_counts = {
        "thresholds": [11] * 4,
        "classification_report": [5],
        "confusion_matrix": [4],
    }
    for name, expected in row_counts.items():
        assert [
            len(pd.read_csv(path)) for path in (report_dir / name).rglob("*.csv")
        ] == expected


def test_registered_best_model_scores_every_county_day(spark, awkward_dir, warehouse):
    scores = to_pandas(training.train_register_and_score(spark, awkward_dir))
    features = run_reference_sql("gold_risk_scores_disabled", awkward_dir).to_pandas()
    joined = features[[*KEY_COLUMNS, *FEATURES]].merge(scores, on=KEY_COLUMNS)
    (entry,) = ModelRegistry(spark, warehouse.registry).entries()
    assert len(joined) == len(scores) == len(features)
    assert (
        set(joined["model_uri"]) == {entry.model_uri} == {"models:/outage_risk_model/1"}
    )
    assert (
        set(joined["high_risk_threshold"])
        == {entry.selected_threshold}
        < set(THRESHOLDS)
    )
    assert joined["risk_probability"].isna().equals(joined["max_customers_out"].isna())

    complete_rows = joined.dropna()
    expected = probabilities(spark, entry.saved_at, complete_rows)
    assert np.array_equal(complete_rows["risk_probability"], expected)
    assert np.array_equal(
        complete_rows["high_risk_flag"], expected >= entry.selected_threshold
    )
    assert sum(
        values(warehouse.table("gold_county_rankings").read(), "observed_days")
    ) == len(joined)


def test_retraining_falls_back_to_stratified_split_and_keeps_earlier_runs(
    spark, stormy_dir, open_warehouse
):
    warehouse = open_warehouse(registered_model_name="risk")
    county_days_df = warehouse.table("gold_county_day_features").replace(
        Job(spark, stormy_dir).county_days()
    )
    no_recent_positives_df = county_days_df.where(
        "event_date < '2023-09-01' OR major_outage = 0"
    )
    no_recent_positives_df.createOrReplaceTempView("calm_end")
    candidates = [("outage_only", fitting.LOGISTIC)]
    medallion.retrain(warehouse, candidates)
    warehouse = open_warehouse(registered_model_name="risk", feature_table="calm_end")
    assert (
        medallion.retrain(warehouse, candidates).settings.model_uri == "models:/risk/2"
    )
    strategies = values(
        warehouse.table("model_runs").read(), "parameters.validation_strategy"
    )
    assert strategies == [
        None,
        None,
        "stratified_random_fallback",
        "time_based_holdout",
    ]


def test_weather_comparison_matches_reference_models(spark, stormy_dir, examples):
    weather = run_reference_sql("county_day_weather", stormy_dir).to_pandas()
    joined = examples.merge(
        weather[[*KEY_COLUMNS, *WEATHER_MEASURES]].dropna(), on=KEY_COLUMNS
    )
    train = joined.query("side == 'train'")
    test = joined.query("side == 'test'")
    result = to_pandas(training.weather_model_comparison(spark, stormy_dir)).set_index(
        "feature_set"
    )
    for name, extra_features in (
        ("temporal_history", ()),
        ("temporal_weather", WEATHER_MEASURES),
    ):
        ranking_metrics = LogisticProblem(
            train, (*FEATURES, *extra_features)
        ).best_ranking(test)
        expected = (len(train), len(test), test[LABEL].sum(), *ranking_metrics)
        assert tuple(result.loc[name]) == pytest.approx(expected, abs=0.02)
    assert (
        result["roc_auc"]["temporal_weather"]
        > result["roc_auc"]["temporal_history"] + 0.03
    )


def test_backtest_trains_only_on_labels_known_before_each_quarter(
    spark, stormy_dir, examples
):
    quarters = (
        pd.to_datetime(examples["event_date"]).dt.to_period("Q").dt.start_time.dt.date
    )
    result = values(training.rolling_backtest(spark, stormy_dir))
    assert [row[0] for row in result] == sorted(set(quarters))[4:] != []
    for start, *actual in result:
        train = examples[examples["label_date"] < start]
        test = examples[quarters == start]
        assert len(train) < (quarters < start).sum()
        ranking_metrics = LogisticProblem(train, FEATURES).best_ranking(test)
        expected = [len(train), len(test), test[LABEL].sum(), *ranking_metrics]
        assert actual == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    "job", [training.weather_model_comparison, training.rolling_backtest]
)
def test_experiments_return_null_metrics_without_major_outages(spark, stormy_dir, job):
    with configured(spark, {"outage.major_outage_threshold": str(10**9)}):
        result = job(spark, stormy_dir)
    assert (
        values(result, "test_positives", "roc_auc", "average_precision")
        == [(0, None, None)] * 2
    )


def test_label_tuning_relabels_retrains_and_selects_best_eligible_rule(
    spark, stormy_dir
):
    result = to_pandas(training.tune_label_thresholds(spark, stormy_dir))
    result = result.set_index(["scheme", "level"]).sort_index()
    (best_rule,) = result[result["is_best"]].itertuples()
    assert best_rule.usefulness == result[result["eligible"]]["usefulness"].max()
    assert best_rule.test_roc_auc >= 0.7
    for scheme in ("state_percentile", "population_percent"):
        assert (result.loc[scheme]["major_outage_rate"].diff().dropna() < 0).all()

    # All counties have the same population, so a population-based rule equals a fixed threshold.
    job = Job(spark, stormy_dir, major_outage_threshold=STORMY_POPULATION // 10)
    pdf = to_pandas(labelled_frame(job.county_days(), label_date()))
    dates = sorted(
        set(values(job.county_days().dropna(subset="major_outage"), "event_date"))
    )
    test_start_idx = len(dates) * 4 // 5
    val_start_date = dates[test_start_idx * 4 // 5]
    is_train = pdf["label_date"] < val_start_date
    is_val = (pdf["event_date"] >= val_start_date) & (
        pdf["label_date"] < dates[test_start_idx]
    )
    train_pdf = pdf[is_train]
    is_test = pdf["event_date"] >= dates[test_start_idx]
    rule = result.loc["population_percent", 10]
    assert rule["major_outage_rate"] == pytest.approx(
        pdf[is_train | is_val][LABEL].mean()
    )
    assert (rule["test_roc_auc"], rule["test_average_precision"]) == pytest.approx(
        LogisticProblem(train_pdf, FEATURES).best_ranking(pdf[is_test]), abs=0.02
    )


def test_forest_fits_on_shared_training_set_run_sequentially(
    spark, awkward_dir, monkeypatch
):
    original_fit = fitting.RandomForestClassifier.fit
    events = []

    def fit_spy(estimator, df):
        events.append("begun")
        model = original_fit(estimator, df)
        events.append("ended")
        return model

    monkeypatch.setattr(fitting.RandomForestClassifier, "fit", fit_spy)
    train_set = fitting.TrainingSet(
        materialize(Job(spark, awkward_dir).training_rows()), FEATURES
    )
    fit_forest = partial(fitting.fit_forest, train_set, numTrees=5, maxDepth=4)
    map_concurrently(spark, fit_forest, [FEATURES[:4], FEATURES])
    assert events == ["begun", "ended"] * 2


def test_forest_checkpointing_is_disabled_by_default_and_does_not_affect_scores(
    spark, awkward_dir
):
    df = materialize(Job(spark, awkward_dir).training_rows())
    fit = partial(
        fitting.fit_forest, fitting.TrainingSet(df, FEATURES), FEATURES, numTrees=5
    )
    forests = fit(), fit(checkpointInterval=2)
    assert forests[0].fitted.getCheckpointInterval() == -1
    assert_same_rows(*(forest.score(df, "probability") for forest in forests))
