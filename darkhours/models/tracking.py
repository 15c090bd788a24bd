"""Experiment tracking: the run log and run artifacts."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from darkhours.session import create_small_df
from darkhours.sources.warehouse import Warehouse

_SCHEMA = (
    "run_id string, run_name string, model_uri string, "
    "parameters map<string, string>, metrics map<string, double>"
)


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Run:
    """An entry in the run log."""

    run_name: str
    model_uri: str
    parameters: Mapping[str, object]
    metrics: Mapping[str, float | None]
    run_id: str = field(default_factory=new_run_id)


class RunLog:
    """An append-only table of runs, with an artifact folder for each run."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.table = warehouse.table("model_runs")
        self._artifacts = warehouse.artifacts

    def record(self, runs: Iterable[Run]) -> None:
        records = (
            asdict(run)
            | {"parameters": {key: str(value) for key, value in run.parameters.items()}}
            for run in runs
        )
        runs_df = create_small_df(self.spark, records, _SCHEMA)
        self.table.append(runs_df.withColumn("logged_at", current_timestamp()))

    def artifact(self, run_id: str, name: str) -> str:
        """Return the path of a run artifact."""
        return f"{self._artifacts}/{run_id}/{name}"

    def write_csv(self, df: DataFrame, run_id: str, name: str, per: str) -> None:
        """Write a report as CSV with a header, one file for each value of the ``per`` column."""
        partitioned_df = df.withColumn("of", col(per)).repartition("of")
        partitioned_df.write.partitionBy("of").csv(
            self.artifact(run_id, name), header=True
        )
