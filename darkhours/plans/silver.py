"""Jobs that clean the input feeds and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators import quality
from darkhours.operators.cleaning import (
    clean_outages,
    parse_csv_exports,
    get_rejected_rows,
)
from darkhours.operators.county_days import daily_peaks
from darkhours.plans.job import Job
from darkhours.session import map_concurrently
from darkhours.streaming.flows import append_new_rows


def cleaned_reports(job: Job) -> DataFrame:
    cleaned_df = clean_outages(job.feed("utility_reports"), keep=("report_id",))
    return cleaned_df.select("report_id", *cleaned_df.drop("report_id").columns)


def cleaned_exports(job: Job) -> DataFrame:
    return clean_outages(
        parse_csv_exports(job.feed("utility_exports")), keep=("source_file",)
    )


def silver_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid readings to the silver table, with normalized names, timestamps and counts."""
    job = Job(spark, data_dir)
    cleaned_df = job.silver_stream().drop("received_at")
    return append_new_rows(cleaned_df, job.warehouse(), "silver_outages")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading to the silver or quarantine table, and return the quarantined rows.

    Each table has its own stream and checkpoint, so both get exactly-once writes.
    """
    job = Job(spark, data_dir)
    warehouse = job.warehouse()
    streams = {
        "silver_outages": job.silver_stream().drop("received_at"),
        "silver_quarantine": get_rejected_rows(job.reading_stream()),
    }
    map_concurrently(
        spark, lambda name: append_new_rows(streams[name], warehouse, name), streams
    )
    return warehouse.table("silver_quarantine").read()


def silver_utility_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the utility feed, which uses different column names and encodes numbers as strings."""
    return cleaned_reports(Job(spark, data_dir))


def silver_utility_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each utility CSV export using its own header, and write the clean rows to one table."""
    job = Job(spark, data_dir)
    return job.publish("silver_utility_exports", cleaned_exports(job))


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts of passing and failing readings per file and expectation."""
    job = Job(spark, data_dir)
    report = quality.expectation_report(job.feed("outage_readings"))
    return job.publish("silver_quality_report", report)


def timestamp_form_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's timestamp formats and time range to detect format changes."""
    return quality.time_forms(Job(spark, data_dir).feed("outage_readings"))


def repeated_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's duplicate collection runs, which inflate its counts and totals."""
    return quality.repeated_runs(Job(spark, data_dir).silver())


def county_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List FIPS codes whose county-days are still split across name variants after cleaning."""
    return quality.spelling_conflicts(Job(spark, data_dir).county_days())


def county_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List FIPS codes missing from the county reference table or exceeding its customer count."""
    job = Job(spark, data_dir)
    return quality.register_mismatches(daily_peaks(job.silver()), job.feed("counties"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each delivery's readings arrive, to help choose the watermark delay."""
    return quality.delivery_lateness(Job(spark, data_dir).silver())
