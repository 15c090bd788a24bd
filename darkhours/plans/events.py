"""Jobs that analyze outage events: duration, size, geographic extent and reporting status."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators import clusters, disturbances, episodes, reliability, sketches
from darkhours.plans.job import Job


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each county's 15-minute readings into outage episodes with duration and peak."""
    return episodes.build_episodes(Job(spark, data_dir).silver())


def restoration_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each major outage's peak to 50%, 90% and full restoration."""
    job = Job(spark, data_dir)
    return reliability.compute_restoration_times(
        job.silver(), job.settings.major_outage_threshold
    )


def major_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag major event days relative to each county's prior years, following utility practice."""
    job = Job(spark, data_dir)
    return reliability.flag_major_event_days(job.silver(), job.feed("counties"))


def county_customer_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each county's yearly customer outage hours, and normalize per customer for comparison."""
    job = Job(spark, data_dir)
    return episodes.yearly_customer_hours(job.silver(), job.feed("counties"))


def state_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's daily peak number of customers simultaneously without power."""
    return episodes.daily_state_peaks(Job(spark, data_dir).silver())


def regional_outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster major outages across adjacent counties and days into regional events."""
    job = Job(spark, data_dir)
    major_days = clusters.get_major_outage_days(
        job.silver(), job.settings.major_outage_threshold
    )
    return clusters.regional_clusters(major_days, job.feed("counties"))


def disturbance_outage_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported disturbance to the outages observed in its states and date range."""
    job = Job(spark, data_dir)
    return disturbances.summarize_disturbance_outages(
        job.feed("disturbance_events"), job.county_days()
    )


def unreported_major_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List major outages with no matching disturbance report."""
    job = Job(spark, data_dir)
    return disturbances.find_unreported_outages(
        job.county_days(), job.feed("disturbance_events")
    )


def approx_outage_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of outage size per reading, by state and year."""
    return sketches.outage_size_quantiles(Job(spark, data_dir).silver())


def approx_affected_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily trailing 30-day distinct counts of counties with outages and major outages."""
    job = Job(spark, data_dir)
    return sketches.trailing_affected_counties(
        job.silver(), job.settings.major_outage_threshold
    )
