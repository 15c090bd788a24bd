"""Helpers for running a stream until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from darkhours.sources.files import Files
from darkhours.sources.warehouse import Warehouse


def get_checkpoint_location(warehouse: Warehouse, table_name: str) -> str:
    """Return the checkpoint location for the table's stream, creating it if needed.

    Raises ``RuntimeError`` if the table exists but its checkpoint is missing. Batch numbers would
    restart from 0, and the table would silently skip the new batches as already committed.
    """
    fs = Files(warehouse.spark)
    checkpoint = warehouse.progress(table_name)
    if not fs.exists(checkpoint):
        if warehouse.table(table_name).exists():
            raise RuntimeError(
                f"the table {table_name} exists, but its progress in {checkpoint} is missing"
            )
        fs.make_folder(checkpoint)
    return checkpoint


def append_new_rows(
    stream_df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Append the stream's new rows to the table exactly once and return its contents."""
    table = warehouse.table(table_name)
    checkpoint = get_checkpoint_location(warehouse, table_name)
    table.declare(stream_df.schema)
    writer = stream_df.writeStream.format("parquet").trigger(availableNow=True)
    writer.start(table.path, checkpointLocation=checkpoint).awaitTermination()
    return table.read()


def process_new_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``handler`` with each new micro-batch and its number, then return the table it writes.

    An interrupted batch is replayed with the same number after a restart, so ``handler`` must be
    idempotent. Spark doesn't push filters or projections in ``handler`` down to the scan, so apply
    them to ``stream_df`` beforehand.
    """
    table = warehouse.table(table_name)
    checkpoint = get_checkpoint_location(warehouse, table_name)
    writer = (
        stream_df.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=checkpoint).awaitTermination()
    if not table.exists():
        # No data has arrived yet. Write an empty batch so downstream steps have a table to read.
        handler(warehouse.spark.createDataFrame([], stream_df.schema).limit(0), -1)
    return table.read()
