"""Jobs that build, enrich and label county-day features."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.columns import COUNTY_DAY_KEY
from darkhours.operators import labels, weather
from darkhours.operators.canonical import canonical_county_days
from darkhours.operators.cleaning import clean_outages
from darkhours.operators.county_days import daily_peaks, multi_source_features
from darkhours.operators.history import fill_calendar_gaps
from darkhours.plans.job import Job
from darkhours.plans.silver import cleaned_exports, cleaned_reports
from darkhours.streaming.county_days import update_features


def gold_county_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings stream into the table of county-day features and labels."""
    job = Job(spark, data_dir)
    return update_features(job.silver_stream(), job.warehouse())


def multi_source_county_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build county-day features, with mean report coordinates, from all three outage sources."""
    job = Job(spark, data_dir)
    sources = (job.silver(), cleaned_reports(job), cleaned_exports(job))
    return multi_source_features(sources, job.settings.major_outage_threshold)


def canonical_county_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write county-days with canonical names, corrected FIPS codes and deduplicated reports."""
    job = Job(spark, data_dir)
    utility_df = clean_outages(
        job.feed("utility_readings"), keep=("utility_id", "received_at")
    )
    threshold = job.settings.major_outage_threshold
    county_days = canonical_county_days(
        job.silver(), utility_df, job.feed("counties"), threshold
    )
    return job.publish("gold_canonical_county_days", county_days)


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in days without outages so that history features and labels use calendar days."""
    job = Job(spark, data_dir)
    return fill_calendar_gaps(
        daily_peaks(job.silver()), job.settings.major_outage_threshold
    )


def county_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all county-days enriched with daily temperature, precipitation and wind."""
    job = Job(spark, data_dir)
    county_days = job.county_days().select(
        *COUNTY_DAY_KEY, "max_customers_out", "major_outage"
    )
    enriched_df = weather.with_weather(county_days, job.feed("weather_days"))
    return job.publish("gold_county_day_weather", enriched_df)


def severe_weather_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the county-days whose wind, precipitation, heat or cold was extreme for the county."""
    job = Job(spark, data_dir)
    return weather.flag_severe_weather(job.county_days(), job.feed("weather_days"))


def major_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk of a major outage for each type of severe weather."""
    return weather.outage_rates_by_weather(severe_weather_indicators(spark, data_dir))


def state_threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel county-days using the 95th percentile of the state's daily peaks as the threshold."""
    return labels.label_by_state(Job(spark, data_dir).county_days())


def population_threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel county-days using a threshold of 5% of population, so small counties can qualify."""
    job = Job(spark, data_dir)
    return labels.label_by_population(
        job.county_days(),
        job.feed("counties"),
        default=job.settings.major_outage_threshold,
    )


def major_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each state's major-outage rate to the customer threshold."""
    return labels.threshold_sensitivity(Job(spark, data_dir).county_days())
