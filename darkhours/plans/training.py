"""Jobs for training data preparation, model training and model selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from darkhours.columns import COUNTY_DAY_KEY, LABEL, RISK_COLUMNS
from darkhours.models import diagnostics, experiments, selection, splits
from darkhours.models.calibration import fit_and_calibrate
from darkhours.models.fitting import BOOSTING, FEATURE_SETS, FOREST, LOGISTIC
from darkhours.models.label_search import search_label_rules
from darkhours.models.tracking import RunLog
from darkhours.plans import medallion
from darkhours.plans.job import Job
from darkhours.session import materialize, create_small_df


def _labels(job: Job) -> DataFrame:
    return materialize(job.training_rows().select(*COUNTY_DAY_KEY, LABEL))


def _get_split_and_run_log(job: Job) -> tuple[splits.Split, RunLog]:
    split = splits.validation_split(materialize(job.training_rows()))
    return split, RunLog(job.warehouse())


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set: 18 features and a major-outage label for the next observed day."""
    return Job(spark, data_dir).training_rows()


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution and balanced class weights."""
    return diagnostics.compute_label_balance(Job(spark, data_dir).training_rows())


def time_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows from the last 20% of dates to the test set."""
    split = splits.time_split(_labels(Job(spark, data_dir)))
    return split.rows.withColumn("split_date", lit(split.split_date).cast("date"))


def stratified_fallback_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 20% of each class to the test set."""
    return splits.stratified_split(_labels(Job(spark, data_dir))).rows


def validation_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the time-based or stratified split and return train and test row counts."""
    return splits.validation_split(_labels(Job(spark, data_dir))).summary()


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature skew between training, which drops incomplete days, and scoring."""
    return diagnostics.compute_serving_skew(Job(spark, data_dir).county_days())


def train_test_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and holdout periods."""
    training_df = materialize(Job(spark, data_dir).training_rows())
    return diagnostics.compute_feature_drift(splits.time_split(training_df))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression per feature set, and return scaling and coefficients."""
    split, run_log = _get_split_and_run_log(Job(spark, data_dir))
    fits = selection.train_candidates(
        split, [(name, LOGISTIC) for name in FEATURE_SETS], run_log
    )
    run_log.record(selection.build_candidate_run(split, fit) for fit in fits)
    records = []
    for fit in fits:
        intercept = {"feature": "intercept", "weight": fit.model.intercept}
        terms = [intercept, *map(vars, fit.model.terms)]
        records += [{"feature_set": fit.feature_set, **term} for term in terms]
    schema = "feature_set string, feature string, center double, spread double, weight double"
    return create_small_df(spark, records, schema).withColumnRenamed("feature", "term")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the random forest on all features, and return its holdout predictions."""
    split, run_log = _get_split_and_run_log(Job(spark, data_dir))
    (forest,) = selection.train_candidates(
        split, [("temporal_history", FOREST)], run_log
    )
    run_log.record([selection.build_candidate_run(split, forest)])
    return selection.holdout_predictions(split, forest.model)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and log gradient-boosted trees, and return their holdout predictions."""
    split, run_log = _get_split_and_run_log(Job(spark, data_dir))
    (gbt,) = selection.train_candidates(
        split, [("temporal_history", BOOSTING)], run_log
    )
    predictions_df = materialize(selection.holdout_predictions(split, gbt.model))
    scores_df = predictions_df.withColumns(
        {"run_id": lit(gbt.run_id), "label": col(LABEL)}
    )
    run_log.record(selection.evaluate_candidates(split, [gbt], scores_df))
    return predictions_df


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and log two algorithms on two feature sets, and flag the best model."""
    job = Job(spark, data_dir)
    return selection.select_model(job.county_days(), RunLog(job.warehouse())).comparison


def train_register_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train candidates, register the best, and publish its risk scores with its alert threshold."""
    warehouse = medallion.retrain(Job(spark, data_dir, registry_path="").with_features)
    threshold = lit(warehouse.settings.high_risk_threshold).alias("high_risk_threshold")
    scores_df = warehouse.table(medallion.RISK_TABLE).read()
    return scores_df.select(
        *COUNTY_DAY_KEY, "major_outage", *RISK_COLUMNS, threshold, "model_uri"
    )


def recalibrated_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the class-weighted model to observed rates and compare Brier scores."""
    return fit_and_calibrate(materialize(Job(spark, data_dir).training_rows()))


def weather_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether current-day weather improves predictions for the next observed day."""
    job = Job(spark, data_dir)
    split = splits.time_split(materialize(job.training_rows()))
    return experiments.compare_with_weather(split, job.feed("weather_days"))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, retraining on the data available before each quarter."""
    return experiments.quarterly_backtest(Job(spark, data_dir).county_days())


def tune_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel and retrain with state- and population-based thresholds, and flag the best rule."""
    job = Job(spark, data_dir)
    return search_label_rules(
        job.county_days(),
        job.feed("counties"),
        default=job.settings.major_outage_threshold,
    )
