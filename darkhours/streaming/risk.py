"""Incrementally update the risk table, rescoring only the affected rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, trunc, when

from darkhours.columns import COUNTY_DAY_KEY, FEATURES
from darkhours.functions.numbers import differs_beyond_tolerance
from darkhours.models.scoring import Scorer
from darkhours.operators.county_days import county_day_totals, select_feature_inputs
from darkhours.operators.history import scoring_frame
from darkhours.operators.timeline import LOOK_BACK, county_window
from darkhours.session import materialize
from darkhours.sources.tables import Table
from darkhours.sources.warehouse import Warehouse
from darkhours.streaming.county_days import merge_totals
from darkhours.streaming.flows import process_new_batches
from darkhours.streaming.merging import get_distinct_months, get_matching_stored_rows

LIVE_FEATURE_TABLE = "gold_live_county_days"
LIVE_SIZE_TABLE = "live_month_sizes"
LIVE_RISK_TABLE = "gold_live_risk_scores"

_KEY = list(COUNTY_DAY_KEY)
_COUNTY_MONTH_KEY = ["fips_code", "month_start"]


def _month_start() -> Column:
    return trunc("event_date", "month").alias("month_start")


def _update_month_counts(
    count_table: Table, feature_table: Table, changes: DataFrame, batch_no: int
) -> None:
    """Update county-day counts per FIPS code and month, recounting only those in ``changes``."""
    if count_table.has_batch(batch_no):
        return
    if count_table.exists():
        county_days = feature_table.scan(
            get_distinct_months(changes, "event_date")
        ).select("fips_code", _month_start())
        county_days = county_days.join(
            changes.select("fips_code", _month_start()), _COUNTY_MONTH_KEY, "left_semi"
        )
    else:
        county_days = feature_table.scan().select("fips_code", _month_start())
    count_table.revise(
        county_days.groupBy(*_COUNTY_MONTH_KEY).count(),
        _COUNTY_MONTH_KEY,
        "month_start",
        batch_no=batch_no,
    )


def _read_context_days(
    feature_table: Table, count_table: Table, changes: DataFrame
) -> DataFrame:
    """Read the stored county-days that ``changes`` can affect, plus their lookback rows.

    A month is required if, according to ``count_table``, fewer than ``LOOK_BACK`` rows lie between
    it and a changed month of the same FIPS code. Other ``feature_table`` partitions are pruned.
    """
    month_window = Window.partitionBy("fips_code").orderBy("month_start")
    forward_window = month_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    start_offset = col("end") - col("count")
    end_offset = col("end")
    is_changed = col("touched")
    rows_between = least(
        start_offset - F.max(when(is_changed, end_offset)).over(month_window),
        F.min(when(is_changed, start_offset)).over(forward_window) - end_offset,
    )
    changed_months = changes.select(
        "fips_code", _month_start(), lit(True).alias("touched")
    ).distinct()
    required_months = materialize(
        count_table.read()
        .join(changed_months, _COUNTY_MONTH_KEY, "left")
        .withColumn("end", F.sum("count").over(month_window))
        .select(*_COUNTY_MONTH_KEY, rows_between.alias("rows_between"))
        .filter(col("rows_between") < LOOK_BACK)
    )
    county_days = feature_table.scan(
        get_distinct_months(required_months, "month_start")
    )
    return county_days.select("*", _month_start()).join(
        required_months, _COUNTY_MONTH_KEY, "left_semi"
    )


def _build_affected_scoring_frame(
    county_days: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the scoring frame for changed rows and rows with a change in their lookback window."""
    lookback_window = county_window().rowsBetween(-LOOK_BACK, 0)
    flagged_df = county_days.join(
        changes.select(*_KEY, lit(True).alias("touched")), _KEY, "left"
    )
    scoring_df = scoring_frame(
        flagged_df, F.max("touched").over(lookback_window).alias("affected")
    )
    return scoring_df.filter("affected").drop("affected")


def features_differ(old: Column, new: Column) -> Column:
    """Check if two structs differ in any feature, comparing averages with a rounding tolerance."""
    conditions = (
        (
            differs_beyond_tolerance(old[name], new[name])
            if "avg_" in name
            else ~old[name].eqNullSafe(new[name])
        )
        for name in FEATURES
    )
    return reduce(or_, conditions)


def _filter_changed_rows(stored_df: DataFrame, rescored_df: DataFrame) -> DataFrame:
    """Return the rescored rows that are new or whose features differ from the stored rows."""
    old = col("old")
    return (
        rescored_df.join(
            stored_df.select(*_KEY, struct(*FEATURES).alias("old")), _KEY, "left"
        )
        .filter(old.isNull() | features_differ(old, struct(*FEATURES)))
        .withColumn("change_type", when(old.isNull(), "inserted").otherwise("updated"))
        .drop("old")
    )


class LiveRiskTable:
    """Incrementally maintains a feature table and the risk table derived from it.

    Each risk row records the batch that last wrote it (``merged_in``) and the ``change_type``:
    ``inserted`` or ``updated``. Rows unaffected by a batch aren't rescored, so the model and both
    thresholds must not change after the table is first written.
    """

    def __init__(self, warehouse: Warehouse, scorer: Scorer):
        self._warehouse = warehouse
        self._scorer = scorer
        self._threshold = warehouse.settings.major_outage_threshold
        self._features = warehouse.table(LIVE_FEATURE_TABLE)
        self._sizes = warehouse.table(LIVE_SIZE_TABLE)
        self._scores = warehouse.table(LIVE_RISK_TABLE)
        self._properties = {
            "model_uri": scorer.address,
            "high_risk_threshold": scorer.threshold,
            "major_outage_threshold": self._threshold,
        }
        if (
            self._scores.exists()
            and (stored := self._scores.card().properties) != self._properties
        ):
            raise ValueError(
                f"{LIVE_RISK_TABLE} was scored with {stored}, not {self._properties}"
            )

    def merge(self, silver_df: DataFrame, batch_no: int) -> None:
        """Merge silver rows into both tables, skipping already committed batches."""
        if self._scores.has_batch(batch_no):
            return
        totals = county_day_totals(silver_df)
        if self._scores.exists():
            totals = materialize(totals)
        merge_totals(self._features, totals, batch_no, self._threshold)
        _update_month_counts(self._sizes, self._features, totals, batch_no)
        if self._scores.exists():
            affected_df = _build_affected_scoring_frame(
                _read_context_days(self._features, self._sizes, totals), totals
            )
            rescored_df = materialize(self._scored(affected_df, batch_no))
            changes = _filter_changed_rows(
                get_matching_stored_rows(self._scores, rescored_df, _KEY, "event_date"),
                rescored_df,
            )
        else:
            changes = self._scored(scoring_frame(self._features.read()), batch_no)
        self._scores.revise(
            changes, _KEY, "event_date", batch_no=batch_no, properties=self._properties
        )

    def follow(self, silver_df: DataFrame) -> DataFrame:
        """Merge the stream's new rows and return the risk table."""
        return process_new_batches(
            select_feature_inputs(silver_df),
            self._warehouse,
            LIVE_RISK_TABLE,
            self.merge,
        )

    def read(self) -> DataFrame:
        return self._scores.read()

    def _scored(self, scoring_df: DataFrame, batch_no: int) -> DataFrame:
        return self._scorer.risk_table(scoring_df).withColumns(
            {"change_type": lit("inserted"), "merged_in": lit(batch_no).cast("bigint")}
        )
