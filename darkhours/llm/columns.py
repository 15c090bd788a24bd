"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

ROW_KEY = ["doc_no", "row_hash"]


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes, so even malformed text can be passed to Python."""
    return text_or_empty().cast("binary")


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which distinguish texts that share an id."""
    return [
        coalesce(doc_id(), lit(0)).alias("doc_no"),
        xxhash64(doc_id(), text_or_empty()).alias("row_hash"),
    ]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest all input columns in the struct ``row`` to avoid name collisions."""
    return documents.select(*row_key(), struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def array_indices_where(
    array: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices of the elements where ``predicate(element, index)`` is true."""
    return array_compact(transform(array, lambda x, i: when(predicate(x, i), i)))


def array_sum(array: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(array, lit(0).cast("bigint"), lambda acc, x: acc + x)
