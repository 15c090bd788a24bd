"""Training data diagnostics: class balance, training-serving skew and feature drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop, try_divide, when

from darkhours.columns import FEATURES, LABEL
from darkhours.functions.numbers import differs_beyond_tolerance
from darkhours.functions.shaping import explode_records
from darkhours.models.splits import SPLIT_NAMES, Split
from darkhours.operators.history import build_train_serve_features
from darkhours.session import create_small_df


def _fill_missing_features(stats_df: DataFrame) -> DataFrame:
    """Return a row for every feature, with null statistics for features that have no data."""
    records = ({"feature": name} for name in FEATURES)
    features_df = create_small_df(stats_df.sparkSession, records, "feature string")
    return features_df.join(stats_df, "feature", "left")


def compute_label_balance(df: DataFrame) -> DataFrame:
    """Compute the row count, share of rows and balanced class weight for each label."""
    global_window = Window.partitionBy()
    total = F.sum("row_count").over(global_window)
    return (
        df.groupBy(LABEL)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "share": col("row_count") / total,
                "balanced_weight": total
                / (count("*").over(global_window) * col("row_count")),
            }
        )
    )


def compute_serving_skew(county_days: DataFrame) -> DataFrame:
    """Compute how often and by how much each feature differs between training and serving."""
    value_pairs = explode_records(
        {
            "feature": name,
            "trained": col(name).cast("double"),
            "served": col(f"served.{name}").cast("double"),
        }
        for name in FEATURES
    )
    trained = col("trained")
    served = col("served")
    abs_diff = when(differs_beyond_tolerance(trained, served), F.abs(trained - served))
    stats_df = (
        build_train_serve_features(county_days)
        .select(value_pairs)
        .groupBy("feature")
        .agg(
            count("*").alias("rows_compared"),
            count(abs_diff).alias("rows_differing"),
            F.max(abs_diff).alias("max_difference"),
        )
    )
    return _fill_missing_features(stats_df).fillna(0)


def compute_feature_drift(split: Split) -> DataFrame:
    """Compute each feature's mean and stddev per split, and its drift in train stddevs."""
    feature_values = explode_records(
        {"feature": name, "value": col(name).cast("double")} for name in FEATURES
    )
    agg_exprs = []
    for split_name in SPLIT_NAMES:
        value = when(col("side") == split_name, col("value"))
        agg_exprs += [
            avg(value).alias(f"{split_name}_mean"),
            stddev_pop(value).alias(f"{split_name}_std"),
        ]
    stats_df = (
        split.rows.select("side", feature_values).groupBy("feature").agg(*agg_exprs)
    )
    shift = try_divide(col("test_mean") - col("train_mean"), "train_std")
    return _fill_missing_features(stats_df).withColumn("shift", shift)
