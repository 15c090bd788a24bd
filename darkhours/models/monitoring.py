"""Production model monitoring: alert explanations, alert metrics and baseline comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, posexplode, sort_array, trunc

from darkhours.columns import COUNTY_DAY_KEY, LABEL
from darkhours.functions.shaping import explode_records
from darkhours.models import metrics
from darkhours.models.kinds import LogisticModel, RiskModel
from darkhours.operators.timeline import select_with_county_window, county_window

DEFAULT_TOP_REASONS = 3

# Naive baseline forecasts, each mapped to the column it uses to rank county-days.
BASELINES = {
    "major_today": "major_outage",
    "peak_today": "max_customers_out",
    "recent_major_outages": "rolling_7_day_major_outages",
    "recent_peak": "rolling_7_day_max_customers_out",
}


def explain_flags(
    risk_scores_df: DataFrame, model: RiskModel, top_n: int = DEFAULT_TOP_REASONS
) -> DataFrame:
    """Return each flagged county-day's top positive log-odds contributions, largest first.

    A feature's ``contribution`` is relative to the center value the model uses to scale it.
    """
    if not isinstance(model, LogisticModel):
        raise TypeError(
            "only a logistic model's score is a sum of its features' contributions"
        )
    terms_sql = ", ".join(
        f"struct(-({term.contribution()}), '{term.feature}', double({term.feature}))"
        for term in model.terms
    )
    terms_schema = (
        "array<struct<lowering: double, feature: string, feature_value: double>>"
    )
    top_terms = F.slice(
        sort_array(expr(f"array({terms_sql})").cast(terms_schema)), 1, top_n
    )
    return (
        risk_scores_df.filter(col("high_risk_flag") == 1)
        .select(
            *COUNTY_DAY_KEY,
            "risk_probability",
            posexplode(top_terms).alias("index", "term"),
        )
        .filter(col("term.lowering") < 0)
        .select(
            *COUNTY_DAY_KEY,
            "risk_probability",
            (col("index") + 1).alias("reason_no"),
            "term.feature",
            "term.feature_value",
            (-col("term.lowering")).alias("contribution"),
        )
    )


def compute_monthly_alert_metrics(risk_scores_df: DataFrame) -> DataFrame:
    """Compute alert metrics by month and model, using each county's next row as the outcome.

    Flags are evaluated as published. Rows with a null flag or an unknown outcome are excluded.
    """
    flags_df = select_with_county_window(
        risk_scores_df,
        trunc("event_date", "month").alias("month_start"),
        "model_uri",
        lead("major_outage").over(county_window()).alias("label"),
        col("high_risk_flag").alias("probability"),
    )
    return metrics.compute_alert_metrics(
        flags_df.dropna(), ["month_start", "model_uri"], threshold=1
    )


def compare_with_baselines(
    test_df: DataFrame, model: RiskModel, model_name: str
) -> DataFrame:
    """Compute ranking metrics for the model and each of the ``BASELINES`` on the same test set.

    The model only adds value if it outperforms every baseline.
    """
    forecasts = explode_records(
        {"forecast": forecast, "probability": col(column).cast("double")}
        for forecast, column in {model_name: "model_output", **BASELINES}.items()
    )
    scores_df = model.score(test_df, "model_output").select(
        col(LABEL).alias("label"), forecasts
    )
    return metrics.compute_ranking_metrics(scores_df, ["forecast"]).select(
        "forecast",
        (col("forecast") == model_name).alias("is_model"),
        "row_count",
        "positives",
        "roc_auc",
        "average_precision",
    )
