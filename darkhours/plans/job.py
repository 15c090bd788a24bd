"""Shared context for standalone jobs."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from darkhours.models.registry import ModelRegistry
from darkhours.models.scoring import Scorer
from darkhours.operators.cleaning import clean_readings
from darkhours.operators.county_days import county_day_features
from darkhours.operators.history import labelled_frame, scoring_frame
from darkhours.session import configure_session
from darkhours.settings import Settings
from darkhours.sources.feeds import read_feed, stream_feed
from darkhours.sources.warehouse import Warehouse
from darkhours.streaming.county_days import FEATURE_TABLE, update_features

# Default scoring model, unless overridden in the session config.
CURRENT_MODEL = "models:/county_risk/1"


class Job:
    """Provides access to the input tables in ``data_dir`` and the layers derived from them.

    Layers are evaluated lazily, so a job reads only the columns it needs and writes only what it
    publishes. If a base path is set, all jobs share one stored feature table instead.
    ``defaults`` are settings that the session config can override.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **defaults):
        configure_session(spark)
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        scoring_defaults = {
            "registry_path": self.data_dir,
            "county_register": f"{self.data_dir}/counties.parquet",
            "enable_model_scoring": True,
            "model_uri": CURRENT_MODEL,
        }
        self.settings = Settings.from_session(spark, **(scoring_defaults | defaults))

    def warehouse(self, name: str = "readings") -> Warehouse:
        """Return the warehouse at ``<base_path>/<name>``, which later runs resume from.

        Without a base path, every call returns a new, empty warehouse.
        """
        paths = {
            setting: f"{path.rstrip('/')}/{name}"
            for setting in ("base_path", "progress_path")
            if (path := getattr(self.settings, setting))
        }
        return Warehouse(self.spark, replace(self.settings, source_path="", **paths))

    def empty_warehouse(self) -> Warehouse:
        """Create a warehouse with its own landing directory, ignoring the configured paths."""
        temp_settings = replace(
            self.settings, base_path="", source_path="", progress_path=""
        )
        return Warehouse(self.spark, temp_settings)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the stored rows."""
        return self.warehouse().table(table).replace(df)

    @cached_property
    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.settings.registry_path)

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    def reading_stream(self) -> DataFrame:
        files_per_batch = self.settings.files_per_batch
        return stream_feed(
            self.spark, self.data_dir, "outage_readings", files_per_batch
        )

    def silver(self) -> DataFrame:
        return clean_readings(self.feed("outage_readings"))

    def silver_stream(self) -> DataFrame:
        return clean_readings(self.reading_stream())

    def deliveries(self) -> list[tuple[DataFrame, int]]:
        """Return each delivery's silver rows in order, with ``received_at`` as the batch ID.

        Each batch scans only the files containing its rows, which Spark spreads across all cores.
        """
        readings = self.feed("outage_readings")
        received_at = unix_micros("received_at")
        file_name = col("_metadata.file_name")
        batch_files = (
            readings.filter(received_at.isNotNull())
            .groupBy(received_at)
            .agg(collect_set(file_name))
        )
        return [
            (
                clean_readings(
                    readings.filter(file_name.isin(files) & (received_at == batch_id))
                ),
                batch_id,
            )
            for batch_id, files in sorted(batch_files.collect())
        ]

    def before_and_last_delivery(self) -> list[tuple[DataFrame, int]]:
        """Like ``deliveries``, but combine all deliveries before the last into a single batch."""
        last_id = (
            self.feed("outage_readings")
            .agg(F.max(unix_micros("received_at")))
            .first()[0]
            or 0
        )
        silver = self.silver()
        is_last = col("received_at") >= timestamp_micros(lit(last_id))
        return [
            (silver.filter(~is_last), last_id - 1),
            (silver.filter(is_last), last_id),
        ]

    @cached_property
    def with_features(self) -> Warehouse:
        """The job's warehouse, after merging all new readings into its feature table."""
        warehouse = self.warehouse()
        update_features(self.silver_stream(), warehouse)
        return warehouse

    def county_days(self) -> DataFrame:
        if self.settings.base_path or self.settings.label_rule:
            return self.with_features.table(FEATURE_TABLE).read()
        return county_day_features(self.silver(), self.settings.major_outage_threshold)

    def training_rows(self) -> DataFrame:
        return labelled_frame(self.county_days())

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer.from_settings(self.settings, self.registry)

    def risk_scores(self) -> DataFrame:
        return self.scorer.risk_table(scoring_frame(self.county_days()))
