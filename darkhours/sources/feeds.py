"""Readers for the input tables, with explicit schemas to avoid schema inference."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.sources.files import Files, create_file_stream_reader

# Timestamps are stored as timezone-naive UTC. Spark reads them as UTC when typed ``timestamp``.
SCHEMAS = {
    "outage_readings": (
        "fips_code string, county string, state string, sum bigint, run_start_time string, "
        "source_file string, received_at timestamp"
    ),
    "utility_readings": (
        "utility_id bigint, fips_code string, county string, state string, sum bigint, "
        "run_start_time string, source_file string, received_at timestamp"
    ),
    "outage_csv_lines": "file_name string, line_no bigint, line_text string",
    "utility_reports": (
        "report_id bigint, county_fips string, event_timestamp string, state string, "
        "county_name string, outage_count bigint, customers_out string, lat string, lng string, "
        "provider string, remarks string"
    ),
    "utility_exports": "file_name string, csv_text string",
    "counties": (
        "fips_code string, county string, state string, population bigint, "
        "customers_served bigint, latitude double, longitude double, neighbor_fips array<string>"
    ),
    "weather_days": (
        "station_id bigint, fips_code string, obs_date date, temp_max_c double, "
        "temp_min_c double, precip_mm double, wind_gust_ms double"
    ),
    "coverage_history": "state string, coverage_year int, coverage_pct double",
    "disturbance_events": (
        "disturbance_id bigint, began_at timestamp, restored_at timestamp, "
        "affected_states array<string>, cause string, customers_affected bigint, narrative string"
    ),
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that processes each file once."""
    path = f"{data_dir}/{name}.parquet"
    if Files(spark).is_file(path):
        # The file stream source requires a directory or glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    return create_file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(
        path
    )
