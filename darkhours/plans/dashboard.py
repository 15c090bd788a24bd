"""Jobs that build the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.operators import panels, summaries
from darkhours.operators.quality import record_reconciliation
from darkhours.plans.job import Job
from darkhours.plans.medallion import RISK_TABLE
from darkhours.plans.silver import cleaned_reports


def gold_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the summary table of outage frequency and severity per state."""
    job = Job(spark, data_dir)
    return job.publish("gold_state_summary", summaries.state_summary(job.county_days()))


def gold_county_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of outage severity and mean predicted risk per county.

    Uses the stored risk table if it exists, regardless of which model scored it.
    """
    job = Job(spark, data_dir)
    risk_table = job.warehouse().table(RISK_TABLE)
    scores = risk_table.read() if risk_table.exists() else job.risk_scores()
    return job.publish("gold_county_rankings", summaries.county_rankings(scores))


def state_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the state summary rollup by month and year, including totals."""
    job = Job(spark, data_dir)
    return job.publish(
        "gold_state_period_summary", summaries.rollup_state_periods(job.county_days())
    )


def total_records_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records at each stage to reconcile the dashboard total."""
    return record_reconciliation(Job(spark, data_dir).feed("outage_readings"))


def major_outage_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and monthly share of county-days with a major outage."""
    return panels.major_outage_trend(Job(spark, data_dir).county_days())


def top_counties_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten counties with the worst observed outage."""
    counties = summaries.county_severity(Job(spark, data_dir).county_days())
    return panels.most_severe_counties(counties)


def top_counties_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten counties with the highest mean predicted risk."""
    return panels.riskiest_counties(
        summaries.county_rankings(Job(spark, data_dir).risk_scores())
    )


def county_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all counties by predicted risk, nationwide and within their state, and by severity."""
    return panels.rank_counties(
        summaries.county_rankings(Job(spark, data_dir).risk_scores())
    )


def latest_county_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each county's latest score, its age, and how long the county has been flagged."""
    return panels.watch_list(Job(spark, data_dir).risk_scores())


def risk_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map layer of outages and predicted risk per one-degree grid cell and month."""
    job = Job(spark, data_dir)
    return panels.map_cells(job.risk_scores(), job.feed("counties"))


def utility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reported outages by utility."""
    return summaries.utility_totals(cleaned_reports(Job(spark, data_dir)))


def coverage_adjusted_state_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each state's yearly totals to full coverage to make states and years comparable."""
    job = Job(spark, data_dir)
    return summaries.coverage_adjusted_years(
        job.county_days(), job.feed("coverage_history")
    )
