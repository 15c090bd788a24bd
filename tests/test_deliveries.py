"""Test how readings are split into delivery batches."""

from darkhours.plans.job import Job
from darkhours.session import configured
from tests.builders import reading, write_tables
from tests.compare import values


def test_delivery_scans_exactly_the_files_containing_its_rows(spark, tmp_path):
    data_dir = tmp_path / "all readings"
    for counts in ([1], [2], [1, 3], [3]):
        rows = [
            reading("2023-01-01", count, received=f"2023-03-0{count}")
            for count in counts
        ]
        write_tables(data_dir, {"outage_readings": rows})
    with configured(spark, {"spark.sql.files.minPartitionNum": "100"}):
        delivery_dfs = [df for df, _ in Job(spark, data_dir).deliveries()]
        assert [df.rdd.getNumPartitions() for df in delivery_dfs] == [2, 1, 2]
    assert [values(df, "customers_out") for df in delivery_dfs] == [[1, 1], [2], [3, 3]]
