"""Emit each county-day once, when an event-time watermark closes its day.

Spark's built-in watermark advances between micro-batches, so the rows it drops depend on how files
are batched. This watermark advances between deliveries, however many a batch contains. Only the
file stream's checkpoint determines what is new, and every new reading is either aggregated or
reported as late.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from darkhours.columns import COUNTY_DAY_KEY, OUTAGE_MEASURES
from darkhours.operators.county_days import (
    select_feature_inputs,
    features_from_totals,
    reading_aggregates,
)
from darkhours.operators.ordering import with_running_aggregates
from darkhours.session import materialize
from darkhours.sources.warehouse import Warehouse
from darkhours.streaming.flows import process_new_batches

CLOSED_TABLE = "gold_closed_county_days"
OPEN_TABLE = "open_county_days"
REPORT_TABLE = "late_data_report"
GRACE_PERIOD = timedelta(hours=24)

_LOG = logging.getLogger(__name__)
_MICROSECOND = timedelta(microseconds=1)


def _is_closed(latest_event: Column, grace: timedelta) -> Column:
    """Check if the day ended ``grace`` or more before ``latest_event`` (micros); false if null."""
    day_end = (unix_date("event_date").cast("bigint") + 1) * (
        timedelta(days=1) // _MICROSECOND
    )
    return (day_end + grace // _MICROSECOND <= latest_event).eqNullSafe(True)


def _aggregate_with_late_flag(
    batch_df: DataFrame, latest_event: int | None, grace: timedelta
) -> DataFrame:
    """Aggregate by county-day and delivery, setting ``is_late`` if the day was already closed."""
    max_event_time = F.max(unix_micros("event_timestamp")).alias("newest")
    totals = materialize(
        batch_df.groupBy(*COUNTY_DAY_KEY, "received_at").agg(
            *reading_aggregates(), max_event_time
        )
    )
    deliveries = totals.groupBy("received_at").agg(F.max("newest").alias("newest"))
    running_max_df = with_running_aggregates(
        deliveries, [], ["received_at"], {"newest": F.max}
    )
    prior_max = greatest("newest_before", lit(latest_event).cast("bigint")).alias(
        "seen"
    )
    return totals.join(
        running_max_df.select("received_at", prior_max), "received_at"
    ).withColumn("is_late", _is_closed(col("seen"), grace))


def _build_late_data_report(
    totals: DataFrame, batch_no: int, grace: timedelta
) -> DataFrame:
    reading_count = col("outage_observations")
    return totals.groupBy(
        lit(batch_no).cast("bigint").alias("batch_no"), "received_at"
    ).agg(
        timestamp_micros(F.max("seen") - grace // _MICROSECOND).alias("mark"),
        F.sum(reading_count).alias("input_rows"),
        F.sum(when(col("is_late"), reading_count).otherwise(0)).alias(
            "late_rows_dropped"
        ),
    )


def close_county_days(
    silver_df: DataFrame, warehouse: Warehouse, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Process the stream's new rows and return all closed county-days.

    A day closes once the latest event time is ``grace`` past its end. It is then removed from the
    open-days table, which is the job's only state. Readings for it from a later delivery or run
    are dropped, and counted per delivery in ``late_data_report``.
    """
    closed_table, open_table, report_table = map(
        warehouse.table, (CLOSED_TABLE, OPEN_TABLE, REPORT_TABLE)
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if open_table.has_batch(batch_no):
            return
        totals = _aggregate_with_late_flag(
            batch_df, open_table.property("latest_event"), grace
        )
        latest_event, has_late_rows = totals.agg(
            F.max(greatest("seen", "newest")), F.max("is_late")
        ).first()
        on_time_df = totals.filter("NOT is_late")
        if open_table.exists():
            on_time_df = on_time_df.unionByName(
                open_table.scan(), allowMissingColumns=True
            )
        county_days = materialize(
            features_from_totals(on_time_df, warehouse.settings.major_outage_threshold)
        )
        is_closed = _is_closed(lit(latest_event).cast("bigint"), grace)
        closed_df = county_days.filter(is_closed).select(
            *COUNTY_DAY_KEY, *OUTAGE_MEASURES, "major_outage"
        )
        # Write the open-days table last: the batch can be replayed as long as it is unchanged.
        closed_table.append_batch(closed_df, batch_no)
        report_table.append_batch(
            _build_late_data_report(totals, batch_no, grace), batch_no
        )
        properties = {
            "latest_event": latest_event
            or open_table.property("latest_event", latest_event)
        }
        open_table.replace(
            county_days.filter(~is_closed), batch_no=batch_no, properties=properties
        )
        if has_late_rows:
            _LOG.warning(
                "batch %d had readings for closed days; see %s", batch_no, REPORT_TABLE
            )

    readings = select_feature_inputs(silver_df, "event_timestamp", "received_at")
    process_new_batches(readings, warehouse, OPEN_TABLE, process_batch)
    return closed_table.read()
