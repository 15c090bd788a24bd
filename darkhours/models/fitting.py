"""Train class-balanced classifiers on Spark.

Major outages are rare, so every fit weights rows to give both classes the same total weight.
The training data is read more than once; pass a persisted or materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from threading import Lock

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, stddev_pop, when

from darkhours.columns import COUNTY_DAY_KEY, FEATURES, LABEL, OUTAGE_MEASURES
from darkhours.models import forests
from darkhours.models.kinds import (
    LogisticModel,
    PythonModel,
    Term,
    TreeEnsemble,
    feature_vector,
)
from darkhours.models.splits import SEED
from darkhours.session import materialize

FEATURE_SETS = {"outage_only": OUTAGE_MEASURES, "temporal_history": FEATURES}

LOGISTIC_SETTINGS = {"maxIter": 1000, "tol": 1e-5}
FOREST_SETTINGS = {
    "numTrees": 150,
    "maxDepth": 10,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "sqrt",
    "bootstrap": True,
    "seed": SEED,
}
BOOSTING_SETTINGS = {"maxIter": 20, "maxDepth": 4, "stepSize": 0.2, "seed": SEED}

# Each tree training task shuffles statistics for all active nodes regardless of its row count,
# so keep the task count low, within these row limits. The count affects bootstrap sampling,
# so it must depend only on the data and never on the cluster size.
_TARGET_TASK_COUNT = 8
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 500_000
# Spark ML's random forest caches kilobytes per row, exceeding a gigabyte above this row count.
LARGE_FOREST_ROWS = 500_000


class SingleLabelError(ValueError):
    """Raised when the training data does not contain both classes."""


class TrainingSet:
    """Training data that is profiled and partitioned once, for fits on any subset of ``features``.

    Raises:
        SingleLabelError: If the rows do not contain both classes.
    """

    def __init__(self, rows: DataFrame, features: Iterable[str]):
        self.rows = rows
        self._features = list(dict.fromkeys(features))
        self.size, self._positives, means, stddevs = rows.agg(
            count("*"),
            count_if(col(LABEL) == 1),
            array(*map(avg, self._features)),
            array(*map(stddev_pop, self._features)),
        ).first()
        if not 0 < self._positives < self.size:
            raise SingleLabelError(
                f"{self._positives} of {self.size} train rows are major outages"
            )
        self.scales = {
            name: (mean, stddev or 1.0)
            for name, mean, stddev in zip(self._features, means, stddevs)
        }
        self._placed, self._placing = None, Lock()
        # Run tree fits one at a time: each holds several values per row and tree until it finishes.
        self.tree_turn = Lock()

    @classmethod
    def of(cls, train: DataFrame | TrainingSet, features: Sequence[str]) -> TrainingSet:
        return train if isinstance(train, cls) else cls(train, features)

    @property
    def label_sizes(self) -> tuple[int, int]:
        """Row counts for label 0 and label 1."""
        return self.size - self._positives, self._positives

    def examples(self, feature_cols: Sequence[Column | str]) -> list[Column]:
        """Build the Spark ML input columns: feature vector, label and class weight."""
        class_count = when(col(LABEL) == 1, self._positives).otherwise(
            self.size - self._positives
        )
        return [
            feature_vector(feature_cols).alias("features"),
            col(LABEL).cast("double").alias("label"),
            (self.size / 2 / class_count).alias("weight"),
        ]

    def placed(self) -> DataFrame:
        """Return the rows with deterministic partitioning and sort order.

        Bootstrap sampling depends on row position. Fixing it makes the model reproducible for a
        given seed and gives a retried task the same sample. Rows with a similar outage peak take
        similar paths through the trees, so sorting by peak reduces cache misses.
        """
        max_tasks, min_tasks = (
            ceil(self.size / rows) for rows in (_MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK)
        )
        with self._placing:
            if self._placed is None:
                self._placed = materialize(
                    self.rows.repartition(
                        max(min(_TARGET_TASK_COUNT, max_tasks), min_tasks),
                        *COUNTY_DAY_KEY,
                    )
                    .sortWithinPartitions("max_customers_out", *COUNTY_DAY_KEY)
                    .select(*self._features, LABEL)
                )
        return self._placed


def fit_logistic(
    train: DataFrame | TrainingSet, features: Sequence[str], **settings
) -> LogisticModel:
    """Fit on standardized features, minimizing the weighted log loss plus ``||w||^2 / 2``."""
    train = TrainingSet.of(train, features)
    scaling = [(name, *train.scales[name]) for name in features]
    scaled_cols = [(col(name) - mean) / stddev for name, mean, stddev in scaling]
    # Spark normalizes the loss by the sum of the row weights, which equals the row count.
    estimator = LogisticRegression(
        weightCol="weight",
        standardization=False,
        regParam=1 / train.size,
        **(LOGISTIC_SETTINGS | settings),
    )
    model = estimator.fit(train.rows.select(train.examples(scaled_cols)))
    weights = model.coefficients.toArray().tolist()
    terms = (Term(*scale, weight) for scale, weight in zip(scaling, weights))
    return LogisticModel(model.intercept, tuple(terms))


def _fit_trees(
    kind: type, train: DataFrame | TrainingSet, features: Sequence[str], **settings
) -> TreeEnsemble:
    train = TrainingSet.of(train, features)
    estimator = kind(weightCol="weight", cacheNodeIds=True, **settings)
    estimator.setProbabilityCol("class_probabilities")
    with train.tree_turn:
        model = estimator.fit(train.placed().select(train.examples(features)))
    return TreeEnsemble(model, tuple(features))


def fit_forest(
    train: DataFrame | TrainingSet, features: Sequence[str], **settings
) -> TreeEnsemble | PythonModel:
    """Fit a random forest; ``settings`` override ``FOREST_SETTINGS``.

    Above ``LARGE_FOREST_ROWS`` rows, training uses ``forests`` unless a setting requires Spark ML.
    That module implements the same algorithm with its own random sampling.
    """
    train = TrainingSet.of(train, features)
    settings = FOREST_SETTINGS | settings
    if train.size > LARGE_FOREST_ROWS and forests.supports_settings(settings):
        forest = forests.grow_forest(
            train.placed(), features, train.label_sizes, settings
        )
        return PythonModel(forest, forest.always_in_range, features)
    # Skip checkpoints: they copy every row's node id per tree, and lineage is bounded by tree depth.
    settings = {"checkpointInterval": -1} | settings
    return _fit_trees(RandomForestClassifier, train, features, **settings)


def fit_boosting(
    train: DataFrame | TrainingSet, features: Sequence[str], **settings
) -> TreeEnsemble:
    """Fit gradient-boosted trees; ``settings`` override ``BOOSTING_SETTINGS``."""
    return _fit_trees(GBTClassifier, train, features, **(BOOSTING_SETTINGS | settings))


@dataclass(frozen=True)
class Learner:
    """A training function, with the name and hyperparameters recorded in the run log."""

    name: str
    fit: Callable[..., LogisticModel | TreeEnsemble | PythonModel]
    settings: Mapping[str, object]


LOGISTIC = Learner("logistic_regression", fit_logistic, LOGISTIC_SETTINGS)
FOREST = Learner("random_forest", fit_forest, FOREST_SETTINGS)
BOOSTING = Learner("gradient_boosted_trees", fit_boosting, BOOSTING_SETTINGS)
