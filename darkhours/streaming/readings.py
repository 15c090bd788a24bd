"""Tables built directly from the readings stream: alerts, latest readings and state totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, unix_micros

from darkhours.operators.county_days import drop_missing_county_codes
from darkhours.operators.sketches import live_state_totals
from darkhours.session import materialize
from darkhours.sources.warehouse import Warehouse
from darkhours.streaming.flows import process_new_batches
from darkhours.streaming.merging import upsert

_ALERT_KEY = ["fips_code", "event_date"]
_ALERT_DETAILS = ["received_at", "event_timestamp", "customers_out"]
_RUN_KEY = ["fips_code", "event_timestamp"]
_RUN_DETAILS = ["customers_out", "source_file", "received_at"]


def _first_reading_per_county_day(readings: DataFrame) -> DataFrame:
    """Return each county-day's first received reading; ties go to earliest time, then max count."""
    sort_key = struct("received_at", "event_timestamp", -col("customers_out"))
    first_reading = min_by(struct(*_ALERT_DETAILS), sort_key).alias("reading")
    return (
        readings.groupBy(*_ALERT_KEY)
        .agg(first_reading)
        .select(*_ALERT_KEY, "reading.*")
    )


def raise_alerts(silver_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append an alert for each major outage county-day that has none yet, and return all alerts.

    The alert table is the job's only state, so a reading can raise an alert however late it is.
    """
    table_name = "major_outage_alerts"
    alert_table = warehouse.table(table_name)
    is_major = col("customers_out") >= warehouse.settings.major_outage_threshold
    major_df = (
        drop_missing_county_codes(silver_df)
        .filter(is_major)
        .select(*_ALERT_KEY, *_ALERT_DETAILS)
    )

    def append_alerts(batch_df: DataFrame, batch_no: int) -> None:
        new_alerts = _first_reading_per_county_day(batch_df)
        if alert_table.exists():
            new_alerts = materialize(new_alerts)
            min_date = new_alerts.agg(F.min("event_date")).first()[0]
            existing_alerts = alert_table.read().filter(
                col("event_date") >= lit(min_date)
            )
            new_alerts = new_alerts.join(existing_alerts, _ALERT_KEY, "left_anti")
        alert_table.append_batch(new_alerts, batch_no)

    return process_new_batches(major_df, warehouse, table_name, append_alerts)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the last received reading per county and run; ties go to max count, then file name."""
    # Cleaned counts are non-negative, so -1 ranks a null count below all others.
    sort_key = struct(
        -unix_micros("received_at"), -coalesce("customers_out", lit(-1)), "source_file"
    )
    latest_reading = min_by(struct(*_RUN_DETAILS), sort_key).alias("reading")
    # This is a sort-based aggregation, and timestamps resolve comparisons sooner than FIPS codes.
    by_run = readings.groupBy("event_timestamp", "fips_code")
    return by_run.agg(latest_reading).select(*_RUN_KEY, "reading.*")


def update_latest_readings(silver_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the stream's new rows into the latest readings table and return its contents."""
    table_name = "silver_latest_readings"
    table = warehouse.table(table_name)
    readings = drop_missing_county_codes(silver_df).select(*_RUN_KEY, *_RUN_DETAILS)

    def merge_batch(batch_df: DataFrame, batch_no: int) -> None:
        changes = latest_readings(batch_df)
        upsert(table, changes, _RUN_KEY, "event_timestamp", latest_readings, batch_no)

    return process_new_batches(readings, warehouse, table_name, merge_batch)


def update_live_state_summary(silver_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the running totals per state and return the stored result."""
    table_name = "gold_live_state_summary"

    def overwrite_summary(totals: DataFrame, batch_no: int) -> None:
        warehouse.table(table_name).replace(totals)

    return process_new_batches(
        live_state_totals(silver_df),
        warehouse,
        table_name,
        overwrite_summary,
        "complete",
    )
