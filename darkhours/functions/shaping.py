"""Column expressions for projecting and reshaping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def named(values: Mapping[str, object]) -> list[Column]:
    """Return one column per entry, aliased to its key. Plain values become literals."""
    return [lit(value).alias(name) for name, value in values.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one output row per record."""
    return inline(array(*(struct(*named(record)) for record in records)))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once, even if a downstream filter references it.

    Predicate pushdown inlines an ordinary projection into the pushed filters, but the optimizer
    does not inline the output of a generator.
    """
    return explode(array(value))
