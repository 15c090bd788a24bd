"""Filter documents by the row keys an operator selects, without shuffling text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from darkhours.llm.columns import ROW_KEY, with_row_key
from darkhours.llm.runtime import checkpoint_and_release

# Each key is two bigints and takes about 100 bytes in a broadcast hash table.
MAX_BROADCAST_KEYS = 500_000


def _filter_by_keys(documents: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """Filter with a broadcast join if the key count is small enough, otherwise a shuffle join.

    Adaptive query execution would also choose a broadcast, but only after shuffling all the text.
    """
    keys = checkpoint_and_release(named.select(*ROW_KEY).distinct())
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = broadcast(keys)
    return with_row_key(documents).join(keys, ROW_KEY, how).select("row.*")


def without_rows(documents: DataFrame, named: DataFrame) -> DataFrame:
    """Return the ``documents`` whose ``ROW_KEY`` is not in ``named``, unchanged (anti join)."""
    return _filter_by_keys(documents, named, "left_anti")


def only_rows(documents: DataFrame, named: DataFrame) -> DataFrame:
    """Return the ``documents`` whose ``ROW_KEY`` is in ``named``, unchanged (semi join)."""
    return _filter_by_keys(documents, named, "left_semi")
