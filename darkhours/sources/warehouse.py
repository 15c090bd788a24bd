"""Warehouse directory layout and table descriptions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import SparkSession

from darkhours.session import new_scratch_path, configure_session
from darkhours.settings import Settings
from darkhours.sources.files import Files
from darkhours.sources.tables import Table

DESCRIPTIONS = {
    "bronze_outages": "Every line of every landed file, with its source and time of ingestion.",
    "bronze_rescued_lines": "Lines that didn't fit the declared fields, and why.",
    "silver_outages": "Valid outage readings with standard names, times and counts.",
    "silver_utility_exports": "Valid records of the utilities' export files, of all layouts.",
    "silver_quarantine": "Readings that cleaning rejected, unchanged and with the reasons.",
    "silver_quality_report": "How many readings of each file pass and fail each expectation.",
    "silver_latest_readings": "The current reading of each county and collection run.",
    "gold_county_day_features": "How often and how badly each county lost power, day by day.",
    "gold_revised_county_days": "The county-day features, each with the number of its revision.",
    "gold_county_day_revisions": "Each county-day as it stood after each delivery that touched it.",
    "gold_closed_county_days": "County-days as they stood when their day closed.",
    "open_county_days": "County-days whose day hasn't closed yet.",
    "gold_canonical_county_days": "County-days under the register's names, each report once.",
    "gold_county_day_weather": "County-days with the day's temperature, precipitation and wind.",
    "gold_county_risk_scores": "County-days with their recent history and predicted risk.",
    "gold_live_county_days": "The county-day features that the live risk table follows.",
    "live_month_sizes": "How many live county-days each county code has in each month.",
    "gold_live_risk_scores": "The risk table, kept current by merging deliveries into it.",
    "gold_state_summary": "Outage frequency and severity per state.",
    "gold_state_period_summary": "The state summary by month, by year and for all time.",
    "gold_live_state_summary": "Running totals of the reading stream per state.",
    "gold_county_rankings": "Outage severity and mean predicted risk per county.",
    "major_outage_alerts": "The first reading that made each county-day a major outage.",
    "late_data_report": "Per delivery, the mark that it met and what was dropped as late.",
    "model_runs": "Parameters, metrics and model address of every training or evaluation run.",
}


class Warehouse:
    """Provides access to the directories and tables configured by ``Settings``."""

    def __init__(self, spark: SparkSession, settings: Settings | None = None):
        configure_session(spark)
        self.spark = spark
        self.settings = settings or Settings.from_session(spark)
        self.base = self.settings.base_path.rstrip("/") or new_scratch_path(
            spark, "warehouse"
        )
        self.landing = self.settings.source_path or f"{self.base}/landing"
        self.registry = self.settings.registry_path or f"{self.base}/registry"
        self.artifacts = f"{self.base}/artifacts"
        self._active_model = f"{self.base}/active_model.json"
        self._label_rule = f"{self.base}/label_rule.json"
        self._progress = self.settings.progress_path or f"{self.base}/progress"

    def reopened(self, **overrides) -> Warehouse:
        """Return a warehouse at the same base path with the given settings overridden."""
        return Warehouse(
            self.spark, replace(self.settings, base_path=self.base, **overrides)
        )

    def _activation(self) -> dict:
        content = Files(self.spark).read(self._active_model)
        return json.loads(content) if content else {"model_uri": "", "thresholds": {}}

    def activate(self, model_uri: str, thresholds: Mapping[str, float]) -> None:
        """Set the active model for later refreshes (empty for none) and save model thresholds."""
        merged_thresholds = self._activation()["thresholds"] | dict(thresholds)
        content = json.dumps({"model_uri": model_uri, "thresholds": merged_thresholds})
        Files(self.spark).write(self._active_model, content.encode())

    def scoring_settings(self) -> Settings:
        """Return the settings, defaulting to the active model and its threshold where unset."""
        settings = self.settings
        active = self._activation()
        model_uri = settings.model_uri or active["model_uri"]
        stored = {
            "enable_model_scoring": bool(active["model_uri"]),
            "high_risk_threshold": active["thresholds"].get(model_uri),
        }
        defaults = {
            key: value
            for key, value in stored.items()
            if getattr(settings, key) is None
        }
        return replace(settings, model_uri=model_uri, **defaults)

    def keep_label_rule(self) -> None:
        """Persist the configured label rule for later refreshes, or clear it if none is set."""
        register = self.label_settings().county_register
        content = json.dumps(
            {"label_rule": self.settings.label_rule, "county_register": register}
        )
        Files(self.spark).write(self._label_rule, content.encode())

    def label_settings(self) -> Settings:
        """Return the settings, defaulting to the persisted label rule and register where empty."""
        stored = json.loads(Files(self.spark).read(self._label_rule) or "{}")
        defaults = {
            key: value
            for key, value in stored.items()
            if not getattr(self.settings, key)
        }
        return replace(self.settings, **defaults)

    def create_folders(self) -> None:
        """Create the directories that must exist before the first file lands."""
        fs = Files(self.spark)
        for folder in (self.landing, self._progress, f"{self.base}/tables"):
            fs.make_folder(folder)

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.base}/tables/{name}", DESCRIPTIONS[name])

    def stored_tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        folders = Files(self.spark).children(f"{self.base}/tables")
        tables = {name: self.table(name) for name in DESCRIPTIONS if name in folders}
        return {name: table for name, table in tables.items() if table.exists()}

    def create_views(self) -> None:
        """Register each existing table's current rows as a temp view with the same name."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)

    def list_in_catalog(self) -> None:
        """Create a commented view of each table's current rows in ``catalog_database``, if set."""
        if not (database := self.settings.catalog_database):
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, table in self.stored_tables().items():
            comment = table.description.replace("'", "\\'")
            view = f"VIEW `{database}`.{name} COMMENT '{comment}'"
            self.spark.sql(f"CREATE OR REPLACE {view} AS {table.as_sql()}")

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to the table ``name``."""
        return f"{self._progress}/{name}"
