"""Calibrate a class-balanced model's probabilities to observed event rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit

from darkhours.columns import COUNTY_DAY_KEY, FEATURES, LABEL
from darkhours.models.fitting import SingleLabelError, fit_logistic
from darkhours.models.splits import time_split
from darkhours.session import materialize

_BRIER_SOURCE_COLUMNS = {
    "brier_before": "risk_probability",
    "brier_after": "calibrated_probability",
}


def with_calibration(scores_df: DataFrame) -> DataFrame:
    """Calibrate ``risk_probability`` with isotonic regression fitted on the ``calibration`` split.

    The mapping interpolates linearly between that split's probabilities and is constant outside
    their range. Each row also gets its split's Brier score before and after calibration.
    """
    isotonic = IsotonicRegression(
        featuresCol="risk_probability",
        labelCol=LABEL,
        predictionCol="calibrated_probability",
    )
    calibrated_df = isotonic.fit(
        scores_df.filter(col("side") == "calibration")
    ).transform(scores_df)
    brier_df = calibrated_df.groupBy("side").agg(
        *(
            avg((col(source) - col(LABEL)) ** 2).alias(name)
            for name, source in _BRIER_SOURCE_COLUMNS.items()
        )
    )
    return calibrated_df.join(broadcast(brier_df), "side").select(
        *calibrated_df.columns, *_BRIER_SOURCE_COLUMNS
    )


def fit_and_calibrate(df: DataFrame) -> DataFrame:
    """Fit on the earliest dates, calibrate on the next, and score the calibration and test splits.

    ``df`` holds persisted training rows. The result is empty if the train split is missing a class.
    """
    outer_split = time_split(df)
    inner_split = time_split(outer_split.train)
    scoring_df = inner_split.test.withColumn("side", lit("calibration")).unionByName(
        outer_split.test
    )
    output_cols = (*COUNTY_DAY_KEY, "side", LABEL)
    try:
        model = fit_logistic(inner_split.train, FEATURES)
    except SingleLabelError:
        null_cols = (
            lit(None).cast("double").alias(n)
            for n in (*_BRIER_SOURCE_COLUMNS.values(), *_BRIER_SOURCE_COLUMNS)
        )
        return scoring_df.select(*output_cols, *null_cols).limit(0)
    probability = model.probability().alias("risk_probability")
    return with_calibration(materialize(scoring_df.select(*output_cols, probability)))
