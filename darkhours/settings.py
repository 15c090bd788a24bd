"""Configuration, read from the Spark session."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

MAJOR_OUTAGE_THRESHOLD = 5000
HIGH_RISK_THRESHOLD = 0.70

_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "bool": lambda text: text.lower() == "true",
}


@dataclass(frozen=True)
class Settings:
    """Storage paths, thresholds and model scoring settings.

    Each field is set by the session key ``outage.<field>``, or by ``spark.outage.<field>``
    because ``spark-submit`` only forwards keys that start with ``spark.``.

    Attributes:
        base_path: Root storage directory. If empty, a new directory under
            ``spark.checkpoint.dir`` is used, so no previous state is resumed.
        source_path: Landing directory for CSV files; ``<base_path>/landing`` if empty.
        progress_path: Streaming checkpoint directory; ``<base_path>/progress`` if empty.
        registry_path: Model registry directory; ``<base_path>/registry`` if empty.
        feature_table: Catalog table to train on instead of the stored feature table.
        major_outage_threshold: Minimum number of customers without power for a major outage.
        label_rule: Labeling rule for the stored feature table: ``state_percentile_<n>``,
            ``population_percent_<n>`` or ``customers_<n>``. Overrides ``major_outage_threshold``.
            If empty, this and ``county_register`` default to the warehouse's last adopted rule.
        county_register: Parquet county reference table, used by population-based rules.
        enable_model_scoring: Whether to score. If unset, this, ``model_uri`` and
            ``high_risk_threshold`` default to the settings of the warehouse's active model.
        model_uri: ``models:/<name>/<version>``, or the directory of a saved model.
        high_risk_threshold: Minimum probability at which a county-day is flagged as high risk.
        registered_model_name: Name under which training registers the best model.
        files_per_batch: Maximum files per micro-batch for every stream; 0 for no limit.
        catalog_database: Session catalog database in which refreshes register the tables.
    """

    base_path: str = ""
    source_path: str = ""
    progress_path: str = ""
    registry_path: str = ""
    feature_table: str = ""
    major_outage_threshold: int = MAJOR_OUTAGE_THRESHOLD
    label_rule: str = ""
    county_register: str = ""
    enable_model_scoring: bool | None = None
    model_uri: str = ""
    high_risk_threshold: float | None = None
    registered_model_name: str = "outage_risk_model"
    files_per_batch: int = 0
    catalog_database: str = ""

    def __post_init__(self) -> None:
        if not 0 <= self.alert_threshold <= 1:
            raise ValueError(
                f"high_risk_threshold {self.high_risk_threshold} is not within [0, 1]"
            )

    @classmethod
    def from_session(cls, spark: SparkSession, **defaults) -> Settings:
        """Load settings from the session config, using ``defaults`` for unset keys."""
        values = dict(defaults)
        for field in fields(cls):
            key = f"outage.{field.name}"
            raw_value = spark.conf.get(key, spark.conf.get(f"spark.{key}", None))
            if raw_value is None:
                continue
            type_name = field.type.removesuffix(" | None")
            try:
                values[field.name] = _PARSERS[type_name](raw_value.strip())
            except ValueError as error:
                raise ValueError(
                    f"{key} must be of type {type_name}, not {raw_value!r}"
                ) from error
        return cls(**values)

    @property
    def rule_name(self) -> str:
        """``label_rule``, or else the rule that ``major_outage_threshold`` amounts to."""
        return self.label_rule or f"customers_{self.major_outage_threshold}"

    @property
    def scoring_is_on(self) -> bool:
        return bool(self.enable_model_scoring and self.model_uri)

    @property
    def alert_threshold(self) -> float:
        """Return ``high_risk_threshold``, or the default if unset."""
        return (
            HIGH_RISK_THRESHOLD
            if self.high_risk_threshold is None
            else self.high_risk_threshold
        )
