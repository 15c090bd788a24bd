"""Test against hand-calculated results for small synthetic datasets."""

import json
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from darkhours.columns import LABEL
from darkhours.models.calibration import with_calibration
from darkhours.models.importance import permutation_importance
from darkhours.models.kinds import LogisticModel, Term
from darkhours.operators import labels, weather
from darkhours.operators.history import scoring_frame
from darkhours.plans import evaluation, features, risk, training
from darkhours.plans.job import Job
from darkhours.session import configured, materialize
from tests.builders import (
    COUNTY_DAYS,
    county_day,
    day,
    feed,
    make_df,
    reading,
    write_tables,
)
from tests.compare import assert_same_rows, values


def test_canonical_features_normalize_fips_codes_and_deduplicate_readings(
    spark, tmp_path
):
    ten_am = "2023-01-01 10:00:00"
    eleven_am = "2023-01-01 11:00:00"
    tables = {
        "counties": [("01001", "Alder County", "Vesna")],
        "outage_readings": [
            reading(ten_am, 99_999),
            reading(eleven_am, 900, received="2023-02-01"),
            reading(
                eleven_am, 100, code="1001", county="Alder Co.", received="2023-02-02"
            ),
            reading(ten_am, None, code="777"),
        ],
        "utility_readings": [
            (utility_id, *reading(ten_am, 3000)) for utility_id in (1, 1, 2)
        ],
    }
    write_tables(tmp_path, tables)
    assert values(features.canonical_county_day_features(spark, tmp_path)) == [
        (day(0), "01001", "Vesna", "Alder County", 2, 3050.0, 6000, 6100, 1),
        (day(0), "777", None, None, 1, None, None, None, None),
    ]


def test_calibration_pools_adjacent_violators_and_interpolates(spark):
    fit_rows = [
        ("calibration", y, p) for y, p in ((0, 0.2), (1, 0.4), (0, 0.6), (1, 0.8))
    ]
    test_rows = [("test", 1, p) for p in (0.1, 0.3, 0.5, 0.9)]
    df = make_df(
        spark,
        f"side string, {LABEL} int, risk_probability double",
        fit_rows + test_rows,
    )
    calibrated_df = with_calibration(df).where("side = 'test'")
    assert values(calibrated_df, "calibrated_probability") == pytest.approx(
        [0, 0.25, 0.5, 1]
    )
    assert values(calibrated_df, "brier_after") == pytest.approx(
        [(1 + 0.75**2 + 0.25) / 4] * 4
    )


def test_recalibration_matches_observed_rate_and_requires_both_classes(
    spark, stormy_dir
):
    calibrated_df = training.recalibrated_risk_scores(spark, stormy_dir)
    means = calibrated_df.toArrow().to_pandas().groupby("side").mean(numeric_only=True)
    assert means["calibrated_probability"].calibration == pytest.approx(
        means[LABEL].calibration
    )
    assert (means["brier_after"] < means["brier_before"]).all()
    with configured(spark, {"outage.major_outage_threshold": str(10**9)}):
        single_class_df = training.recalibrated_risk_scores(spark, stormy_dir)
    assert single_class_df.isEmpty() and single_class_df.dtypes == calibrated_df.dtypes


def test_permuting_sole_model_feature_reduces_auc_to_chance(spark):
    days_df = make_df(spark, COUNTY_DAYS, [county_day(n, 25 * n) for n in range(400)])
    test_df = materialize(scoring_frame(days_df).withColumn(LABEL, col("major_outage")))
    models = {"peak": LogisticModel(0.0, (Term("max_customers_out", 5000, 5000, 1.0),))}
    importance_df = permutation_importance(test_df, models)
    auc_drops = dict(values(importance_df, "feature", "auc_drop"))
    assert auc_drops.pop("max_customers_out") == pytest.approx(0.5, abs=0.04)
    assert list(auc_drops.values()) == [0] * 17
    assert_same_rows(
        permutation_importance(test_df.repartition(3), models), importance_df
    )


def test_95th_percentile_uses_nearest_rank_method(spark):
    rows = [county_day(n, n + 1, state="A") for n in range(20)]
    rows += [county_day(n, n + 1, state="B") for n in range(21)] + [
        county_day(0, None, state="C")
    ]
    labels_df = labels.label_by_state(make_df(spark, COUNTY_DAYS, rows))
    assert set(values(labels_df, "state", "state_threshold")) == {
        ("A", 19),
        ("B", 20),
        ("C", None),
    }


def test_daily_weather_ignores_null_nan_and_sentinel_values(spark):
    station_rows = [
        (1, "01001", day(0), float("nan"), -9999.0, None, 4.0),
        (2, "01001", day(0), 7.0, -3.0, -9999.0, 9.0),
    ]
    daily_df = weather.daily_weather(feed(spark, "weather_days", station_rows))
    assert values(daily_df) == [("01001", day(0), 7.0, -3.0, None, 9.0)]


def test_evaluation_and_signature_jobs_log_runs_and_artifacts(
    spark, awkward_dir, tmp_path, caplog
):
    with configured(spark, {"outage.base_path": str(tmp_path)}):
        evaluation.threshold_sweep(spark, awkward_dir)
        leaderboard_df = evaluation.registered_model_leaderboard(spark, awkward_dir)
        risk.score_by_model_signature(spark, awkward_dir)
        runs_df = Job(spark, awkward_dir).warehouse().table("model_runs").read()
    assert [len(pd.read_csv(path)) for path in tmp_path.rglob("*.csv")] == [11, 11]
    evaluations_df = runs_df.where("run_name = 'registered model evaluation'")
    assert values(evaluations_df, "metrics.roc_auc") == values(
        leaderboard_df, "roc_auc"
    )
    (wind_model_uri,) = values(runs_df.where("run_name = 'wind'"), "model_uri")
    metadata = json.loads(Path(wind_model_uri, "model.json").read_text())
    assert metadata["inputs"][0] == {"name": "wind_gust_ms", "type": "double"}
    assert spark.read.parquet(f"{wind_model_uri}/input_example").count() == 5
    assert "snow_depth_cm" in caplog.text
