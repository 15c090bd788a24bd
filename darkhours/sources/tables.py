"""Parquet tables with a JSON metadata file that tracks the current data directories."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_set,
    element_at,
    input_file_name,
    lit,
    month,
    split,
    year,
)
from pyspark.sql.types import StructType

from darkhours.columns import INTERNAL_COLUMN_PREFIX
from darkhours.sources.files import Files, create_file_stream_reader

# Tombstone flag: true in a delta row whose key has been deleted.
DELETED = f"{INTERNAL_COLUMN_PREFIX}deleted"
# Target file size for compaction. Files under a quarter of this size are considered small.
FILE_BYTES = 128 << 20

_VERSION = f"{INTERNAL_COLUMN_PREFIX}version"
_SNAPSHOT_PREFIX = "edition-"
_MONTH_COLUMN = "month"
_BATCH_COLUMN = "batch"
_MERGE_ON_READ_SQL = f"""
    SELECT {{columns}} FROM {{stored}} LEFT ANTI JOIN {{revised}} USING ({{key}})
    UNION ALL
    SELECT {{columns}} FROM (
        SELECT *, row_number() OVER (PARTITION BY {{key}} ORDER BY {_VERSION} DESC) AS age
        FROM {{revised}}
    ) WHERE age = 1 AND {DELETED} IS NOT TRUE
"""

# Snapshot directories written by this process, which are the only ones it may delete.
_owned_snapshots: set[str] = set()


def month_of(date_col: str) -> Column:
    """Return the month of a date or timestamp column as a yyyyMM integer, such as 202401."""
    return year(date_col) * 100 + month(date_col)


@dataclass(frozen=True)
class TableMetadata:
    """Metadata stored alongside a table's data files.

    Attributes:
        description: One-sentence description of the table.
        schema: Table schema in Spark's JSON format.
        folders: Base data directory for each partition, such as a month.
        revisions: Delta directories for each month. Their rows replace those with the same ``key``.
        key: Primary key columns.
        dated_by: Date or timestamp column that determines a row's month partition.
        version: Number of metadata commits.
        batch_no: ID of the last committed batch.
        properties: Settings that the data depends on.
    """

    description: str = ""
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    revisions: dict[str, list[str]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    dated_by: str = ""
    version: int = 0
    batch_no: int | None = None
    properties: dict = field(default_factory=dict)

    def subfolders(self, partitions: Iterable[str]) -> tuple[list[str], list[str]]:
        """Return the base and delta directories of the given partitions."""
        partitions = [p for p in partitions if p in self.folders]
        delta_dirs = [
            subdir for p in partitions for subdir in self.revisions.get(p, ())
        ]
        return [self.folders[p] for p in partitions], delta_dirs


class Table:
    """A single-writer Parquet table.

    Rows are replaced by writing a new subdirectory and then committing it to the metadata. A
    failed job therefore leaves the table unchanged, and a job can read the rows it overwrites.
    """

    def __init__(self, spark: SparkSession, path: str, description: str = ""):
        self.spark = spark
        self.path = path
        self.description = description
        self._files = Files(spark)
        self._card_path = f"{path}/_table.json"

    def exists(self) -> bool:
        return self._files.exists(self._card_path)

    def card(self) -> TableMetadata:
        raw_json = self._files.read(self._card_path)
        if raw_json is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return TableMetadata(**json.loads(raw_json))

    def property(self, name: str, default=None):
        """Return a table property, or ``default`` if the property or table does not exist."""
        return self._card_or_blank().properties.get(name, default)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Assumes increasing batch IDs."""
        last_batch_id = self._card_or_blank().batch_no
        return last_batch_id is not None and batch_id <= last_batch_id

    def scan(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read rows including internal columns, pruning partitions to ``months`` if given."""
        meta = self.card()
        partitions = (
            meta.folders if months is None else (f"{_MONTH_COLUMN}={m}" for m in months)
        )
        return self._scan(meta, partitions)

    def read(self) -> DataFrame:
        """Read the current rows without internal columns."""
        df = self.scan()
        return df.drop(
            *(name for name in df.columns if name.startswith(INTERNAL_COLUMN_PREFIX))
        )

    def as_sql(self) -> str:
        """Return a self-contained SQL query that reads the current rows directly by path."""
        meta = self.card()
        fields = [
            f
            for f in StructType.fromJson(meta.schema)
            if not f.name.startswith(INTERNAL_COLUMN_PREFIX)
        ]
        base_dirs, delta_dirs = meta.subfolders(meta.folders)

        def build_subquery(dirs: list[str]) -> str:
            path_glob = dirs[0] if len(dirs) == 1 else f"{{{','.join(dirs)}}}"
            return f"(SELECT * FROM parquet.`{self.path}/{path_glob}`)"

        if not any(
            self._files.children(f"{self.path}/{subdir}") for subdir in base_dirs
        ):
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
            )
            return f"SELECT {', '.join(null_exprs)} WHERE false"
        return (
            _MERGE_ON_READ_SQL if delta_dirs else "SELECT {columns} FROM {stored}"
        ).format(
            columns=", ".join(f"`{f.name}`" for f in fields),
            key=", ".join(meta.key),
            stored=build_subquery(base_dirs),
            revised=build_subquery(delta_dirs),
        )

    def declare(self, schema: StructType) -> None:
        """Create an append-only table if none exists. Its files are stored directly in ``path``."""
        if not self.exists():
            self._commit(schema, folders={"all": ""})

    def append(self, rows: DataFrame) -> None:
        self.declare(rows.schema)
        rows.write.mode("append").parquet(self.path)

    def stream(self, files_per_batch: int = 0) -> DataFrame:
        """Read an append-only table as a stream."""
        schema = StructType.fromJson(self.card().schema)
        return create_file_stream_reader(self.spark, schema, files_per_batch).parquet(
            self.path
        )

    def replace(self, rows: DataFrame, **meta_updates) -> DataFrame:
        """Overwrite the table with ``rows`` and read them back."""
        self._commit(
            rows.schema,
            folders={"all": self._write(rows)},
            revisions={},
            **meta_updates,
        )
        return self.read()

    def append_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and read it back. If already committed, return ``rows`` unchanged."""
        if self.has_batch(batch_id):
            return rows
        partition = f"{_BATCH_COLUMN}={batch_id}"
        dirs = self._folders_per(_BATCH_COLUMN) | {partition: self._write(rows)}
        self._commit(rows.schema, folders=dirs, batch_no=batch_id)
        return self._scan(self.card(), [partition])

    def remove_from_batches(self, condition: Column, **meta_updates) -> None:
        """Delete matching rows from a batch-partitioned table, rewriting only affected batches."""
        meta, dirs = self.card(), self._folders_per(_BATCH_COLUMN)
        snapshot = element_at(split(input_file_name(), "/"), -2).alias("edition")
        affected_df = (
            self.scan().filter(condition).select(snapshot).agg(collect_set("edition"))
        )
        affected_snapshots = affected_df.first()[0]
        if partitions := [
            p for p, subdir in dirs.items() if subdir in affected_snapshots
        ]:
            remaining_df = self._scan(meta, partitions).filter(
                ~condition.eqNullSafe(True)
            )
            dirs = {p: dirs[p] for p in dirs if p not in partitions}
            dirs[partitions[0]] = self._write(remaining_df)
        self._commit(StructType.fromJson(meta.schema), folders=dirs, **meta_updates)

    def revise(
        self, rows: DataFrame, keys: Sequence[str], date_col: str, **meta_updates
    ) -> None:
        """Upsert ``rows`` by ``keys``, deleting those flagged as ``DELETED``.

        Only these rows are written, as deltas for months that already exist. ``meta_updates``
        are applied in the same commit.
        """
        meta = self._card_or_blank()
        dirs = self._folders_per(_MONTH_COLUMN)
        changes_df = (
            rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))
        )
        versioned_df = changes_df.withColumn(_VERSION, lit(meta.version).cast("bigint"))
        for partition, subdir in self._write_months(versioned_df, date_col).items():
            if dirs.setdefault(partition, subdir) != subdir:
                meta.revisions.setdefault(partition, []).append(subdir)
        meta_updates |= {
            "revisions": meta.revisions,
            "key": list(keys),
            "dated_by": date_col,
        }
        self._commit(rows.drop(DELETED).schema, folders=dirs, **meta_updates)

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge deltas into their month partitions, or combine batches of small files.

        The data is unchanged. Months without deltas and batches of large files are not rewritten.
        """
        meta = self.card()
        if meta.revisions:
            df = self._scan(meta, meta.revisions)
            dirs = {p: meta.folders[p] for p in meta.folders.keys() - meta.revisions}
            dirs |= self._write_months(df, meta.dated_by)
            self._commit(df.schema, folders=dirs, revisions={})
        elif all(p.startswith(_BATCH_COLUMN) for p in meta.folders):
            self._merge_small_batches(meta, file_bytes)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories left by overwrites and failed writes.

        The result is only valid while no write is in progress.
        """
        meta = self.card()
        active_dirs = set().union(*meta.subfolders(meta.folders))
        active_parents = {
            subdir.partition("/")[0] for subdir in active_dirs
        } - active_dirs
        candidates = []
        for name in self._files.children(self.path):
            if name in active_parents:
                candidates += [
                    f"{name}/{p}" for p in self._files.children(f"{self.path}/{name}")
                ]
            elif name.startswith(_SNAPSHOT_PREFIX):
                candidates.append(name)
        return [
            f"{self.path}/{subdir}"
            for subdir in candidates
            if subdir not in active_dirs
        ]

    def drop_own_superseded(self) -> None:
        """Delete only the ``superseded_folders`` that were written by this process."""
        for path in self.superseded_folders():
            if {path, path.rpartition("/")[0]} & _owned_snapshots:
                self._files.remove_folder(path)

    def data_files(self) -> int:
        """Count the Parquet files under the table path, including superseded files."""
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        return reader.option("recursiveFileLookup", True).load(self.path).count()

    def _merge_small_batches(self, meta: TableMetadata, file_bytes: int) -> None:
        paths = {p: f"{self.path}/{subdir}" for p, subdir in meta.folders.items()}
        sizes = {p: self._files.size(path) for p, path in paths.items()}
        file_counts = {p: len(self._files.children(path)) for p, path in paths.items()}
        to_merge = [p for p in paths if 4 * sizes[p] < file_counts[p] * file_bytes]
        size = sum(sizes[p] for p in to_merge)
        cores = self.spark.sparkContext.defaultParallelism
        # Each task writes one file, so use more files to occupy idle cores unless they'd be small.
        num_files = max(size // file_bytes + 1, min(cores, 3 * size // file_bytes))
        if num_files < sum(file_counts[p] for p in to_merge):
            df = self._scan(meta, to_merge).coalesce(num_files)
            dirs = {p: meta.folders[p] for p in meta.folders.keys() - to_merge}
            self._commit(df.schema, folders=dirs | {to_merge[0]: self._write(df)})

    def _scan(self, meta: TableMetadata, partitions: Iterable[str]) -> DataFrame:
        def read_dirs(dirs: list[str], schema: StructType) -> DataFrame:
            return self.spark.read.schema(schema).parquet(
                *(f"{self.path}/{d}" for d in dirs)
            )

        base_dirs, delta_dirs = meta.subfolders(partitions)
        base_df = read_dirs(base_dirs, StructType.fromJson(meta.schema))
        if not delta_dirs:
            return base_df
        delta_schema = (
            StructType.fromJson(meta.schema)
            .add(_VERSION, "long")
            .add(DELETED, "boolean")
        )
        identifiers = {
            "columns": ", ".join(base_df.columns),
            "key": ", ".join(meta.key),
        }
        query = _MERGE_ON_READ_SQL.format(
            **identifiers, stored="{stored}", revised="{revised}"
        )
        return self.spark.sql(
            query, stored=base_df, revised=read_dirs(delta_dirs, delta_schema)
        )

    def _write(self, rows: DataFrame, *partition_cols: str) -> str:
        snapshot = f"{_SNAPSHOT_PREFIX}{uuid.uuid4().hex}"
        _owned_snapshots.add(f"{self.path}/{snapshot}")
        rows.write.partitionBy(*partition_cols).parquet(f"{self.path}/{snapshot}")
        return snapshot

    def _write_months(self, rows: DataFrame, date_col: str) -> dict[str, str]:
        """Write month partitions, rebalanced so large months use several tasks and small use one."""
        df = rows.withColumn(_MONTH_COLUMN, month_of(date_col)).hint(
            "rebalance", _MONTH_COLUMN
        )
        snapshot = self._write(df, _MONTH_COLUMN)
        partitions = self._files.children(f"{self.path}/{snapshot}")
        return {p: f"{snapshot}/{p}" for p in partitions}

    def _card_or_blank(self) -> TableMetadata:
        return self.card() if self.exists() else TableMetadata()

    def _folders_per(self, unit: str) -> dict[str, str]:
        dirs = self._card_or_blank().folders
        if not all(p.startswith(f"{unit}=") for p in dirs):
            raise ValueError(f"the table at {self.path} is not stored {unit} by {unit}")
        return dirs

    def _commit(self, schema: StructType, **meta_updates) -> None:
        meta = self._card_or_blank()
        meta_updates |= {"description": self.description, "schema": schema.jsonValue()}
        meta = replace(meta, version=meta.version + 1, **meta_updates)
        self._files.write(self._card_path, json.dumps(asdict(meta)).encode())
