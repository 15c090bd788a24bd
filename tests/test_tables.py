from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, xxhash64

from darkhours.sources.tables import Table
from darkhours.streaming.merging import upsert
from tests.builders import day, make_df
from tests.compare import values

JANUARY = day(0)
FEBRUARY = day(31)
MARCH = day(59)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "amounts"), "Amounts per day.")


def add(table: Table, rows: list[tuple], batch_no: int) -> None:
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("amount").alias("amount"))

    updates_df = make_df(table.spark, "day date, amount bigint", rows)
    upsert(table, updates_df, ["day"], "day", sum_by_day, batch_no)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_reader(spark, table):
    snapshot_df = table.replace(spark.range(3))
    table.replace(spark.range(5, 7))
    assert values(snapshot_df) == [0, 1, 2]
    assert values(table.read()) == [5, 6]
    assert table.card().description == "Amounts per day."
    assert values(table.replace(spark.range(0))) == []


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(assert_true(col("id") < 8).cast("int").alias("x"))
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_append_batch_is_idempotent(spark, table):
    for batch_no in (0, 1, 1, 0):
        table.append_batch(spark.range(batch_no, batch_no + 1), batch_no)
    assert values(table.read()) == [0, 1]


def test_compaction_merges_small_batches_and_skips_large_files(spark, table):
    large_files = table.append_batch(
        spark.range(0, 50_000, numPartitions=1), 0
    ).inputFiles()
    for batch_no, start_id in enumerate((50_000, 50_002), start=1):
        table.append_batch(
            spark.range(start_id, start_id + 2, numPartitions=2), batch_no
        )
    table.compact(file_bytes=100_000)
    files = table.read().inputFiles()
    metadata = table.card()
    assert len(files) == 2 and set(large_files) < set(files)
    assert values(table.read()) == list(range(50_004))
    table.compact(file_bytes=100_000)
    assert table.card() == metadata


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(table):
    add(table, [(JANUARY, 1), (FEBRUARY, 2), (day(40), 3)], 0)
    january_files = table.scan([202301]).inputFiles()
    for _ in range(2):
        add(table, [(FEBRUARY, 10), (MARCH, 20)], 1)
    add(table, [], 2)
    assert values(table.read()) == [
        (JANUARY, 1),
        (FEBRUARY, 12),
        (day(40), 3),
        (MARCH, 20),
    ]
    assert table.scan([202301]).inputFiles() == january_files


def test_upsert_rejects_unpartitioned_table(spark, table):
    table.replace(make_df(spark, "day date, amount bigint", [(JANUARY, 1)]))
    with pytest.raises(ValueError, match="month by month"):
        add(table, [(JANUARY, 2)], 0)
    assert values(table.read()) == [(JANUARY, 1)]


def test_superseded_folders_are_listed_but_not_deleted(table):
    add(table, [(JANUARY, 1), (FEBRUARY, 2)], 0)
    (february_file,) = (
        Path(urlparse(uri).path) for uri in table.scan([202302]).inputFiles()
    )
    assert table.superseded_folders() == []
    add(table, [(FEBRUARY, 10)], 1)
    (revision,) = table.card().revisions["month=202302"]
    table.compact()
    expected_dirs = {february_file.parent, Path(table.path, revision).parent}
    assert set(map(Path, table.superseded_folders())) == expected_dirs
    assert february_file.exists()


def test_small_upsert_across_many_partitions_writes_only_changed_rows(spark, table):
    def count_physical_rows() -> int:
        return spark.read.parquet(table.path, recursiveFileLookup=True).count()

    add(table, [(day(offset), 1) for offset in range(360)], 0)
    add(table, [(day(offset), 1) for offset in range(0, 360, 30)], 1)
    expected = [(day(offset), 1 + (offset % 30 == 0)) for offset in range(360)]
    assert (count_physical_rows(), values(table.read())) == (372, expected)
    table.compact()
    table.drop_own_superseded()
    assert (count_physical_rows(), values(table.read())) == (360, expected)


def test_cleanup_preserves_folders_written_by_other_runs(spark, table):
    table.replace(spark.range(3))
    other_run_dir = Path(table.path, "edition-of-another-run")
    other_run_dir.mkdir()
    table.drop_own_superseded()
    assert table.superseded_folders() == [str(other_run_dir)]


def test_compaction_parallelism_is_limited_by_minimum_file_size(
    spark, table, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    df = spark.range(0, 90_000, numPartitions=12).select(xxhash64("id").alias("id"))
    table.append_batch(df, 0)
    table.compact(file_bytes=1_000_000)
    metadata = table.card()
    assert len(table.read().inputFiles()) == 2
    assert values(table.read()) == values(df)
    table.compact(file_bytes=1_000_000)
    assert table.card() == metadata
