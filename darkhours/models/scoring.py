"""Score DataFrames with models and validate that the outputs are probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from darkhours.columns import COUNTY_DAY_KEY, COUNTY_KEY, LABEL, RISK_COLUMNS
from darkhours.functions.numbers import threshold_flag
from darkhours.functions.shaping import with_pushdown_barrier, explode_records
from darkhours.models.kinds import RiskModel, UnusableModel
from darkhours.models.registry import ModelRegistry
from darkhours.operators.history import is_complete
from darkhours.session import map_concurrently, create_small_df
from darkhours.settings import HIGH_RISK_THRESHOLD, Settings

# Placeholder model URI written to the risk table when scoring is disabled.
SCORING_DISABLED = "model_scoring_disabled"


@dataclass(frozen=True)
class Scorer:
    """Builds the risk table from a scoring frame. Without a model, the risk columns are null."""

    model: RiskModel | None = None
    address: str = SCORING_DISABLED
    threshold: float = HIGH_RISK_THRESHOLD

    @classmethod
    def from_settings(cls, settings: Settings, registry: ModelRegistry) -> Scorer:
        if not settings.scoring_is_on:
            return cls()
        model = registry.load(settings.model_uri)
        return cls(model, settings.model_uri, settings.alert_threshold)

    def risk_table(self, df: DataFrame) -> DataFrame:
        """Add the risk probability, high-risk flag and model URI to ``df``.

        Rows with a null feature get a null probability. Any other value outside [0, 1] fails
        the job. The check is part of the column expression, so it needs no extra pass.
        """
        if self.model is None:
            scored_df = df.withColumn("risk_probability", lit(None).cast("double"))
        else:
            output = col("model_output")
            error_message = lit(f"{self.address} gave a value outside [0, 1]:")
            range_error = raise_error(concat_ws(" ", error_message, output))
            validated = when(output.between(0, 1), output).otherwise(range_error)
            has_features = reduce(and_, map(isnotnull, self.model.required))
            scored_df = (
                self.model.score(df, "model_output")
                .withColumn("model_output", with_pushdown_barrier(output))
                .select(
                    *df.columns, when(has_features, validated).alias("risk_probability")
                )
            )
        return scored_df.withColumns(
            {
                "high_risk_flag": threshold_flag(
                    col("risk_probability"), self.threshold
                ),
                "model_uri": lit(self.address),
            }
        )


def score_with_models(
    df: DataFrame,
    models: Mapping[str, RiskModel],
    key_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row and model, with ``key_col``, ``keep`` and ``probability``.

    ``key_col`` holds the model's key. All models are applied in a single pass over ``df``.
    """
    if not models:
        null_key = lit(None).cast("string")
        null_score = lit(None).cast("double")
        return df.limit(0).select(
            null_key.alias(key_col), *keep, null_score.alias("probability")
        )
    outputs = []
    for index, (key, model) in enumerate(models.items()):
        df = model.score(df, f"output_{index}")
        outputs.append({key_col: key, "probability": col(f"output_{index}")})
    return df.select(*keep, explode_records(outputs)).select(
        key_col, *keep, "probability"
    )


def labelled_scores(
    df: DataFrame,
    models: Mapping[str, RiskModel],
    key_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run ``score_with_models`` on labelled rows, adding the ``label`` column used by metrics."""
    return score_with_models(
        df.withColumn("label", col(LABEL)), models, key_col, (*keep, "label")
    )


def load_valid_models(
    registry: ModelRegistry, entries: Sequence[Row]
) -> tuple[dict[str, RiskModel], dict[str, str]]:
    """Return the loaded models and the statuses of rejected models, both keyed by URI."""
    models, rejections = {}, {}

    def load(entry: Row) -> None:
        try:
            models[entry.model_uri] = registry.load_entry(entry)
        except UnusableModel as error:
            rejections[entry.model_uri] = error.status

    map_concurrently(registry.spark, load, entries)
    return dict(sorted(models.items())), rejections


def model_validation_report(
    df: DataFrame, models: Mapping[str, RiskModel], rejections: Mapping[str, str]
) -> DataFrame:
    """Report each model's ``status`` and score statistics over the complete rows of ``df``."""
    models_df = create_small_df(
        df.sparkSession,
        (
            {"model_uri": uri, "refusal": rejections.get(uri)}
            for uri in (*models, *rejections)
        ),
        "model_uri string, refusal string",
    )
    stats_df = (
        score_with_models(df.filter(is_complete()), models, "model_uri")
        .groupBy("model_uri")
        .agg(
            count("*").alias("rows_scored"),
            count_if(~col("probability").between(0, 1)).alias("rows_out_of_range"),
            F.min("probability").alias("min_probability"),
            F.max("probability").alias("max_probability"),
        )
    )
    range_status = when(col("rows_out_of_range") > 0, "out_of_range").otherwise("ok")
    return models_df.join(stats_df, "model_uri", "left").select(
        "model_uri",
        coalesce("refusal", range_status).alias("status"),
        *(
            when(col("refusal").isNull(), coalesce(name, lit(0))).alias(name)
            for name in ("rows_scored", "rows_out_of_range")
        ),
        "min_probability",
        "max_probability",
    )


def filter_models_by_score_range(
    df: DataFrame, models: Mapping[str, RiskModel]
) -> dict[str, RiskModel]:
    """Keep models that score within [0, 1] on ``df``. ``always_in_range`` models are not run."""
    unverified = {
        uri: model for uri, model in models.items() if not model.always_in_range
    }
    failed = (
        model_validation_report(df, unverified, {})
        .filter(col("status") != "ok")
        .collect()
    )
    rejected_uris = {row.model_uri for row in failed}
    return {uri: model for uri, model in models.items() if uri not in rejected_uris}


def compare_risk_scores(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare mean risk and high-risk flags per county between two versions of the risk table."""
    old_risk_df, new_risk_df = (
        scores_df.select(*COUNTY_DAY_KEY, struct(*RISK_COLUMNS).alias(name))
        for scores_df, name in ((old_df, "old"), (new_df, "new"))
    )
    was_flagged = col("old.high_risk_flag") == 1
    is_flagged = col("new.high_risk_flag") == 1
    return (
        old_risk_df.join(new_risk_df, list(COUNTY_DAY_KEY))
        .groupBy(*COUNTY_KEY)
        .agg(
            count("new.risk_probability").alias("scored_days"),
            avg("old.risk_probability").alias("old_avg_risk"),
            avg("new.risk_probability").alias("new_avg_risk"),
            count_if(~was_flagged & is_flagged).alias("newly_flagged_days"),
            count_if(was_flagged & ~is_flagged).alias("cleared_days"),
            count_if(was_flagged & is_flagged).alias("still_flagged_days"),
        )
    )
