"""Streaming jobs that process readings as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.plans.job import Job
from darkhours.streaming import closing, county_days, readings


def stream_county_day_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert county-days and log each delivery's revisions, including label changes."""
    job = Job(spark, data_dir)
    return county_days.revise_features(job.silver_stream(), job.warehouse())


def stream_closed_county_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each county-day once, when the 24-hour watermark passes its end, and drop late data."""
    job = Job(spark, data_dir)
    return closing.close_county_days(job.silver_stream(), job.warehouse())


def stream_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of readings per state, with an approximate distinct county count."""
    job = Job(spark, data_dir)
    return readings.update_live_state_summary(job.silver_stream(), job.warehouse())


def stream_major_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per county-day, on the first reading that qualifies as a major outage."""
    job = Job(spark, data_dir)
    return readings.raise_alerts(job.silver_stream(), job.warehouse())


def stream_latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading per county and run, so revised files overwrite earlier values."""
    job = Job(spark, data_dir)
    return readings.update_latest_readings(job.silver_stream(), job.warehouse())
