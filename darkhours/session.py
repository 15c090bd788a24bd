"""SparkSession setup and session utilities shared by all layers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SQL_DEFAULTS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each reading compresses to a few bytes, so 1 MB holds enough rows to justify a task.
    "spark.sql.files.openCostInBytes": "1m",
}
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let jobs and micro-batches reuse generated code without recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, extended or overridden by ``conf``."""
    builder = SparkSession.builder.appName("darkhours")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    configure_session(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> None:
    """Set the session time zone to UTC to match the feeds, and apply defaults for unset keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(SQL_DEFAULTS)
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings within a ``with`` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="darkhours-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/darkhours/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def materialize_without_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and drop the plan's size estimate so only runtime statistics are used.

    A checkpoint inherits the estimate, and a join multiplies the estimates of its inputs. With
    iterative joins, it soon has millions of digits and takes longer to compute than the query.
    """
    spark = df.sparkSession
    checkpoint_jdf = materialize(df)._jdf
    rdd = checkpoint_jdf.queryExecution().logical().rdd()
    jdf = spark._jsparkSession.internalCreateDataFrame(
        rdd, checkpoint_jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory to allow column pruning.

    Use this when many consumers each need a few columns, as checkpoint reads decode whole rows.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "columns")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted weights, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Apply ``func`` to each item, submitting Spark jobs from up to ``max_workers`` threads."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
