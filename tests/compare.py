"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from darkhours.plans import statements


def run_reference_sql(name: str, data_dir: Path | str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return pa.table(connection.sql(statements.build_statement(name)))


def _normalize_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = (
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    table = table.cast(pa.schema(fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, as do the rows, including duplicates."""
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n\nis not\n\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            same = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-12
            )
            same |= actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
        else:
            same = [
                a == b for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
            ]
        if not all(same):
            first_mismatch = [list(same).index(False)]
            raise AssertionError(
                f"{field.name} differs:\n{actual.take(first_mismatch).to_pylist()}\n"
                f"instead of\n{expected.take(first_mismatch).to_pylist()}"
            )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    records = [tuple(record.values()) for record in selected_df.toArrow().to_pylist()]
    records.sort(key=lambda record: [(value is not None, value) for value in record])
    return (
        [record[0] for record in records] if len(selected_df.columns) == 1 else records
    )
