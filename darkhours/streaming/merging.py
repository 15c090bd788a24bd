"""Merge-on-read upserts that write only the changed rows.

A batch of changes is merged with the stored rows that match its keys, scanning only the affected
month partitions. The result is stored alongside those partitions until ``Table.compact`` runs.
The batch number is recorded in the same commit, so each batch is merged exactly once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from darkhours.session import materialize
from darkhours.sources.tables import Table, month_of


def get_distinct_months(df: DataFrame, dated_by: str) -> list[int]:
    """Collect the distinct months in ``df``. The result size is bounded by the date range."""
    return df.agg(collect_set(month_of(dated_by))).first()[0]


def get_matching_stored_rows(
    table: Table, changes: DataFrame, key: Sequence[str], dated_by: str
) -> DataFrame:
    """Return the stored rows that match ``changes`` on ``key``."""
    keys_df = changes.select(*key)
    return table.scan(get_distinct_months(changes, dated_by)).join(
        keys_df, list(key), "left_semi"
    )


def upsert(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    dated_by: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_no: int,
    **properties,
) -> None:
    """Upsert a batch. ``merge_fn`` reduces each key's stored row and changes to its new row."""
    if table.has_batch(batch_no):
        return
    if table.exists():
        changes = materialize(changes)
        stored_df = get_matching_stored_rows(table, changes, key, dated_by)
        changes = changes.unionByName(stored_df.select(changes.columns))
    table.revise(
        merge_fn(changes), key, dated_by, batch_no=batch_no, properties=properties
    )
