"""Spark session helpers for shipping code to executors and checkpointing DataFrames."""

import io
import zipfile
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from darkhours.session import (
    configured,
    new_scratch_path,
    materialize_without_stats,
    configure_session,
)
from darkhours.sources.files import Files

_ARCHIVE_NAME = "darkhours-code.zip"
_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def _iter_source_files(directory, prefix: str):
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size unless already set."""
    configure_session(spark)
    if spark.conf.get(_ARROW_BATCH_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_CONF)
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("darkhours"), "darkhours"
        ):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
    Files(spark).write(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up the upstream shuffle files it no longer needs.

    The result has no size estimate, so Spark broadcasts it only if runtime statistics show it is small.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with configured(df.sparkSession, cleanup_conf):
        # The setting is read at planning time, so add a projection to force a new plan.
        return materialize_without_stats(df.select("*"))
