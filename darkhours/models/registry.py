"""A model registry backed by three Parquet tables in one folder.

``risk_models`` lists the model versions. Versions trained by this library point to a saved model.
Externally trained versions store their weights in ``risk_model_terms`` or their trees in
``risk_model_nodes``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, current_timestamp

from darkhours.models.kinds import (
    NO_PROBABILITIES,
    NOT_BINARY,
    TOO_LARGE,
    LogisticModel,
    PythonModel,
    RiskModel,
    Term,
    UnusableModel,
    load_saved_model,
)
from darkhours.models.portable import NodeForest
from darkhours.session import create_small_df
from darkhours.sources.files import Files

MODEL_URI_SCHEME = "models:/"
# Registry entries and models are collected to the driver, and a model is sent to every task.
MAX_ROWS_IN_MEMORY = 2_000_000

SCHEMAS = {
    "risk_models": (
        "model_uri string, model_name string, feature_set string, class_count int, "
        "intercept double, registered_at timestamp, saved_at string, selected_threshold double"
    ),
    "risk_model_terms": (
        "model_uri string, feature string, center double, spread double, weight double"
    ),
    "risk_model_nodes": (
        "model_uri string, tree_no bigint, node_no bigint, feature string, cut double, "
        "left_no bigint, right_no bigint, probability double"
    ),
}


def _collect_as_arrow(df: DataFrame, source: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising if it exceeds ``MAX_ROWS_IN_MEMORY``."""
    table = df.limit(MAX_ROWS_IN_MEMORY + 1).toArrow()
    if len(table) > MAX_ROWS_IN_MEMORY:
        raise UnusableModel(
            TOO_LARGE, f"{source} has more than {MAX_ROWS_IN_MEMORY} rows"
        )
    return table


class ModelRegistry:
    """Loads models by URI and registers new versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _table(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        if not Files(self.spark).exists(path):
            return create_small_df(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def entries(self) -> list[Row]:
        """Return all registered versions, sorted by model URI."""
        table = _collect_as_arrow(self._table("risk_models"), "the registry").sort_by(
            "model_uri"
        )
        return [Row(**entry) for entry in table.to_pylist()]

    def load(self, uri: str) -> RiskModel:
        """Load a model from a ``models:/<name>/<version>`` URI or a saved model folder."""
        if not uri.startswith(MODEL_URI_SCHEME):
            return load_saved_model(self.spark, uri)
        for entry in self.entries():
            if entry.model_uri == uri:
                return self.load_entry(entry)
        raise LookupError(f"{uri} is not registered in {self.folder}")

    def selected_threshold(self, uri: str) -> float | None:
        """Return the alert threshold that the model was registered with, if any."""
        return {
            entry.model_uri: entry.selected_threshold for entry in self.entries()
        }.get(uri)

    def load_entry(self, entry: Row) -> RiskModel:
        """Load a registry entry's model, raising ``UnusableModel`` if it cannot score."""
        loaders = {
            "logistic_regression": self.logistic_model,
            "random_forest": self._forest,
        }
        if not entry.saved_at and entry.model_name not in loaders:
            raise UnusableModel(
                NO_PROBABILITIES, f"{entry.model_uri} is a {entry.model_name}"
            )
        if entry.class_count < 2:
            raise UnusableModel(
                NOT_BINARY, f"{entry.model_uri} knows fewer than two classes"
            )
        if entry.saved_at:
            return load_saved_model(self.spark, entry.saved_at)
        return loaders[entry.model_name](entry)

    def _parts(self, table_name: str, entry: Row) -> pa.Table:
        df = (
            self._table(table_name)
            .where(col("model_uri") == entry.model_uri)
            .drop("model_uri")
        )
        return _collect_as_arrow(df, entry.model_uri)

    def logistic_model(self, entry: Row) -> RiskModel:
        """Load a logistic regression entry without validating its model type or class count."""
        if entry.saved_at:
            return load_saved_model(self.spark, entry.saved_at)
        terms = self._parts("risk_model_terms", entry).sort_by("feature")
        return LogisticModel(
            entry.intercept, tuple(Term(**term) for term in terms.to_pylist())
        )

    def _forest(self, entry: Row) -> RiskModel:
        nodes = self._parts("risk_model_nodes", entry).to_pandas()
        if not (nodes["node_no"] == 0).any():
            raise UnusableModel(NO_PROBABILITIES, f"{entry.model_uri} has no trees")
        try:
            forest = NodeForest(nodes)
        except ValueError as error:
            raise UnusableModel(
                NO_PROBABILITIES, f"{entry.model_uri}: {error}"
            ) from error
        return PythonModel(forest, forest.always_in_range)

    def register(
        self,
        name: str,
        model_path: str,
        model_name: str,
        feature_set: str,
        threshold: float,
    ) -> str:
        """Register a saved model as the next version of ``name`` and return its URI."""
        prefix = f"{MODEL_URI_SCHEME}{name}/"
        suffixes = (entry.model_uri.removeprefix(prefix) for entry in self.entries())
        version = 1 + max(
            (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
        )
        entry = {
            "model_uri": f"{prefix}{version}",
            "model_name": model_name,
            "feature_set": feature_set,
            "class_count": 2,
            "intercept": 0.0,
            "saved_at": model_path,
            "selected_threshold": threshold,
        }
        entry_df = create_small_df(self.spark, [entry], SCHEMAS["risk_models"])
        entry_df = entry_df.withColumn("registered_at", current_timestamp())
        entry_df.write.mode("append").parquet(f"{self.folder}/risk_models.parquet")
        return entry["model_uri"]
