"""Running totals, ranks and exact percentiles over groups of any size.

An ordered window processes each group in a single task. To avoid skew, rows are instead
range-partitioned into slices of similar size, regardless of group boundaries. Each slice is
processed independently, seeded with a carry-in row that aggregates the group's preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    first,
    lit,
    spark_partition_id,
)

from darkhours.functions.numbers import ceil_percent_of
from darkhours.session import materialize

AggregateFunction = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_overall`` for each column in ``aggregates``.

    ``aggregates`` maps a column to ``F.sum``, ``F.max`` or ``F.min``. ``_before`` covers the
    group's preceding rows and is null for the first row; ``_overall`` covers the whole group.
    ``order`` must be unique within a group, so aggregate ties first. This also prevents a very
    frequent value from skewing a partition.
    """
    # Range boundaries are sampled; checkpoint so both consumers below see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "slice_no", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    prior_slices_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rows_window = (
        Window.partitionBy(*keys, "slice_no")
        .orderBy(asc_nulls_last("is_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_cols = {"is_carried": lit(True)}
    output_cols = {}
    for name, agg_func in aggregates.items():
        carry_in_cols[name] = agg_func(name).over(prior_slices_window)
        carry_in_cols[f"{name}_overall"] = agg_func(name).over(group_window)
        output_cols[f"{name}_before"] = agg_func(name).over(prior_rows_window)
        output_cols[f"{name}_overall"] = first(f"{name}_overall").over(
            prior_rows_window
        )
    slice_totals = partitioned.groupBy(*keys, "slice_no").agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items())
    )
    return (
        partitioned.unionByName(
            slice_totals.withColumns(carry_in_cols), allowMissingColumns=True
        )
        .withColumns(output_cols)
        .filter(col("is_carried").isNull())
        .drop("slice_no", "is_carried")
    )


def value_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return the position range of each distinct non-null value of ``value_col`` per group.

    A value spans ``first_position`` to ``last_position`` (1-based, inclusive) in its sorted group
    of ``group_size`` values. ``first_position`` is its rank.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    order = desc(value_col) if descending else asc(value_col)
    preceding_count = coalesce("count_before", lit(0))
    return with_running_aggregates(
        value_counts, keys, [order], {"count": F.sum}
    ).select(
        *keys,
        value_col,
        (preceding_count + 1).alias("first_position"),
        (preceding_count + col("count")).alias("last_position"),
        col("count_overall").alias("group_size"),
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of ``value_col``, with one row per group and percentile.

    Uses the nearest-rank method (rounding up), so the result is always a value from the input.
    """
    position = ceil_percent_of(col("group_size"), col("percent"))
    return (
        value_rank_ranges(df, keys, value_col)
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(position.between(col("first_position"), col("last_position")))
        .select(*keys, "percent", value_col, "group_size")
    )
