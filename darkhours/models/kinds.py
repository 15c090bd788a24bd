"""Supported risk model types, and saving and loading of fitted models."""

import json
import pickle
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, pandas_udf, struct

from darkhours.columns import FEATURES, OUTAGE_MEASURES
from darkhours.models.portable import ScaledLogisticScorer, Swapper
from darkhours.sources.files import Files

NO_PROBABILITIES = "no_probabilities"
NOT_BINARY = "not_binary"
TOO_LARGE = "too_large"
MISSING_INPUT = "missing_input"
EXAMPLE_ROWS = 5
# Maximum pickled size of a Python model that is broadcast to the executors.
MAX_PICKLED_BYTES = 512 << 20

_METADATA_FILE = "model.json"
_PICKLE_FILE = "model.pickle"
_ENSEMBLE_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (RandomForestClassificationModel, GBTClassificationModel)
}


class UnusableModel(ValueError):
    """Raised when a model can't produce binary class probabilities. ``status`` holds the reason."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"{status}: {detail}")
        self.status = status


class RiskModel(ABC):
    """Base class for models that predict the probability of a major outage.

    ``always_in_range`` indicates whether the output is guaranteed to be in [0, 1] for any input.
    Rows with a null in any ``required`` column have no probability.
    """

    always_in_range = True
    required: Sequence[str] = OUTAGE_MEASURES

    @abstractmethod
    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability as ``output_col``. Its value is undefined where a feature is null."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path`` in the format read by ``load_saved_model``."""

    def swapper(self) -> Swapper | None:
        """Return an equivalent ``Swapper`` over all features, or None if unsupported."""
        return None


def _write_metadata(spark: SparkSession, path: str, **metadata) -> None:
    Files(spark).write(f"{path}/{_METADATA_FILE}", json.dumps(metadata).encode())


def feature_vector(columns: Sequence[Column | str]) -> Column:
    """Assemble numeric columns into a dense Spark ML vector, replacing nulls with 0."""
    return array_to_vector(array(*(coalesce(column, lit(0.0)) for column in columns)))


def _sql_number(value: float) -> str:
    return f"double('{float(value)!r}')"


@dataclass(frozen=True)
class Term:
    """A feature's scaling parameters and the coefficient applied to its scaled value."""

    feature: str
    center: float
    spread: float
    weight: float

    def __post_init__(self) -> None:
        if not self.feature.isidentifier():
            raise UnusableModel(
                NO_PROBABILITIES, f"{self.feature!r} is not the name of a feature"
            )

    def contribution(self) -> str:
        """Return the feature's log-odds contribution as SQL. A spread of 0 is treated as 1."""
        weight, center, spread = map(
            _sql_number, (self.weight, self.center, self.spread or 1)
        )
        return f"{weight} * ({self.feature} - {center}) / {spread}"


@dataclass(frozen=True)
class LogisticModel(RiskModel):
    """A logistic regression model over scaled features, evaluated as a native column expression."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self) -> Column:
        logit_terms = (
            _sql_number(self.intercept),
            *(term.contribution() for term in self.terms),
        )
        return expr(f"1 / (1 + exp(-({' + '.join(logit_terms)})))")

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.probability())

    def save(self, spark: SparkSession, path: str) -> None:
        _write_metadata(spark, path, kind="logistic", **asdict(self))

    def swapper(self) -> Swapper:
        return ScaledLogisticScorer(self.intercept, map(astuple, self.terms))


@dataclass(frozen=True)
class TreeEnsemble(RiskModel):
    """A fitted Spark ML random forest or gradient-boosted tree model and its feature names."""

    fitted: RandomForestClassificationModel | GBTClassificationModel
    features: tuple[str, ...]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        assembled_df = df.withColumn(
            self.fitted.getFeaturesCol(), feature_vector(self.features)
        )
        positive_probability = vector_to_array(col(self.fitted.getProbabilityCol()))[1]
        return self.fitted.transform(assembled_df).select(
            *df.columns, positive_probability.alias(output_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(f"{path}/trees")
        _write_metadata(
            spark, path, kind=type(self.fitted).__name__, features=self.features
        )


@dataclass(frozen=True)
class _PickledPayload:
    """Pickled bytes that are deserialized when a Python worker first reads the broadcast."""

    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)


class PythonModel(RiskModel):
    """Wraps any Python estimator with ``predict_proba`` to score Arrow batches on the executors.

    The estimator receives a pandas DataFrame of its ``inputs``, in that order, as non-null doubles.
    It must return one probability column per entry in ``classes_``, which defaults to 0 and 1.
    The positive class is 1 if present, otherwise the last class. Each Python worker deserializes
    the estimator only once.

    The model is saved as a pickle, so only load it from a directory whose writers you trust.
    """

    def __init__(
        self,
        estimator: Any,
        always_in_range: bool = False,
        inputs: Sequence[str] = FEATURES,
    ):
        if not callable(getattr(estimator, "predict_proba", None)):
            raise UnusableModel(
                NO_PROBABILITIES, "the model has no predict_proba method"
            )
        self.classes = list(getattr(estimator, "classes_", (0, 1)))
        if len(self.classes) < 2:
            raise UnusableModel(
                NOT_BINARY, f"the model knows only the classes {self.classes}"
            )
        self._pickled = cloudpickle.dumps(estimator)
        if len(self._pickled) > MAX_PICKLED_BYTES:
            raise UnusableModel(
                TOO_LARGE, f"the model takes more than {MAX_PICKLED_BYTES} bytes"
            )
        self.always_in_range = always_in_range
        self.required = tuple(inputs)
        self._swapper = estimator if isinstance(estimator, Swapper) else None

    def swapper(self) -> Swapper | None:
        return self._swapper if self.required == FEATURES else None

    def _inputs(self, df: DataFrame) -> list[Column]:
        if missing := [name for name in self.required if name not in df.columns]:
            raise UnusableModel(
                MISSING_INPUT, f"there is no input {', '.join(missing)}"
            )
        return [col(name).cast("double").alias(name) for name in self.required]

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        inputs = struct(*self._inputs(df))
        estimator_broadcast = df.sparkSession.sparkContext.broadcast(
            _PickledPayload(self._pickled)
        )
        num_classes = len(self.classes)
        positive_index = self.classes.index(1) if 1 in self.classes else -1

        @pandas_udf("double")
        def predict(batch: pd.DataFrame) -> pd.Series:
            non_null_pdf = batch.dropna()
            if non_null_pdf.empty:
                return pd.Series(np.nan, batch.index)
            probabilities = np.asarray(
                estimator_broadcast.value.predict_proba(non_null_pdf), dtype=float
            )
            if probabilities.shape != (len(non_null_pdf), num_classes):
                raise ValueError(
                    f"expected {num_classes} probabilities per row, got shape {probabilities.shape}"
                )
            return pd.Series(
                probabilities[:, positive_index], non_null_pdf.index
            ).reindex(batch.index)

        return df.withColumn(output_col, predict(inputs))

    def save(self, spark: SparkSession, path: str) -> None:
        Files(spark).write(f"{path}/{_PICKLE_FILE}", self._pickled)
        inputs = [{"name": name, "type": "double"} for name in self.required]
        _write_metadata(spark, path, kind="python", inputs=inputs, output="double")

    def save_example(self, df: DataFrame, path: str) -> None:
        """Save a few rows without nulls alongside the model as an input example."""
        example_df = df.select(*self._inputs(df)).dropna().limit(EXAMPLE_ROWS)
        example_df.write.parquet(f"{path}/input_example")


def load_saved_model(spark: SparkSession, path: str) -> RiskModel:
    """Load the model saved in the directory ``path``."""
    metadata_json = Files(spark).read(f"{path}/{_METADATA_FILE}")
    if metadata_json is None:
        raise LookupError(f"no model has been saved at {path}")
    metadata = json.loads(metadata_json)
    if metadata["kind"] == "logistic":
        return LogisticModel(
            metadata["intercept"], tuple(Term(**term) for term in metadata["terms"])
        )
    if metadata["kind"] == "python":
        inputs = (
            [entry["name"] for entry in metadata["inputs"]]
            if "inputs" in metadata
            else FEATURES
        )
        return PythonModel(
            pickle.loads(Files(spark).read(f"{path}/{_PICKLE_FILE}")), inputs=inputs
        )
    return TreeEnsemble(
        _ENSEMBLE_CLASSES[metadata["kind"]].load(f"{path}/trees"),
        tuple(metadata["features"]),
    )
