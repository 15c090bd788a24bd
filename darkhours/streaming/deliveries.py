"""Write batches to the silver and feature tables, with support for withdrawing a source file.

Both tables track incoming batch numbers; no stream reads silver's files. Rewriting stored rows for
compaction or a withdrawal is therefore never mistaken for new input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from darkhours.columns import COUNTY_DAY_KEY
from darkhours.operators.county_days import county_day_totals, features_from_totals
from darkhours.session import materialize
from darkhours.sources.tables import DELETED
from darkhours.sources.warehouse import Warehouse
from darkhours.streaming.county_days import (
    FEATURE_TABLE,
    get_label_properties,
    merge_totals,
)
from darkhours.streaming.flows import process_new_batches

SILVER_TABLE = "silver_outages"

_KEY = list(COUNTY_DAY_KEY)


class DeliverySink:
    """Writes cleaned readings to a warehouse's silver and feature tables."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._threshold = warehouse.settings.major_outage_threshold
        self.silver = warehouse.table(SILVER_TABLE)
        self.features = warehouse.table(FEATURE_TABLE)

    def take(self, readings: DataFrame, batch_no: int) -> None:
        """Write cleaned readings, skipping withdrawn files and already committed batches."""
        is_withdrawn = col("source_file").isin(
            self.silver.property("withdrawn_files", [])
        )
        filtered_df = readings.filter(~is_withdrawn.eqNullSafe(True)).drop(
            "received_at"
        )
        stored_df = self.silver.append_batch(filtered_df, batch_no)
        merge_totals(
            self.features, county_day_totals(stored_df), batch_no, self._threshold
        )

    def follow(self, readings: DataFrame) -> None:
        """Process the stream's new micro-batches with ``take``."""
        process_new_batches(readings, self._warehouse, FEATURE_TABLE, self.take)

    def withdraw(self, source_file: str) -> DataFrame:
        """Remove a file's data from both tables and exclude it from later deliveries.

        Only the affected county-days are recomputed, and they are returned with their
        ``withdrawn_readings``. Silver is updated last, so an interrupted withdrawal can be retried.
        Raises ``RuntimeError`` if a batch has been committed only to silver, since its rows would
        be double-counted.
        """
        if not self.features.has_batch(self.silver.card().batch_no):
            raise RuntimeError(
                "a refresh stopped midway; run it again before withdrawing a file"
            )
        is_from_file = col("source_file").eqNullSafe(source_file)
        readings = self.silver.read()
        reading_count = col("outage_observations")
        affected_df = county_day_totals(readings.filter(is_from_file))
        affected_df = materialize(
            affected_df.select(*_KEY, reading_count.alias("withdrawn_readings"))
        )
        min_date, max_date = affected_df.agg(
            F.min("event_date"), F.max("event_date")
        ).first()
        if min_date is not None:
            remaining_df = readings.filter(
                ~is_from_file & col("event_date").between(min_date, max_date)
            )
            # Aggregate to county-days before the join to avoid shuffling individual readings.
            recomputed_df = features_from_totals(
                county_day_totals(remaining_df), self._threshold
            )
            changes = affected_df.select(_KEY).join(recomputed_df, _KEY, "left")
            self.features.revise(
                changes.withColumn(DELETED, reading_count.isNull()),
                _KEY,
                "event_date",
                properties=get_label_properties(self.features, self._threshold),
            )
        files = sorted({source_file, *self.silver.property("withdrawn_files", [])})
        self.silver.remove_from_batches(
            is_from_file, properties={"withdrawn_files": files}
        )
        return affected_df
