"""Builders for small test inputs. All locations, companies and counts are synthetic."""

import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from darkhours.models import registry
from darkhours.session import create_small_df
from darkhours.sources import feeds

SCHEMAS = feeds.SCHEMAS | registry.SCHEMAS
HEADER = "fips_code,county,state,sum,run_start_time"
COUNTY_DAYS = (
    "event_date date, fips_code string, state string, county string, outage_observations bigint, "
    "avg_customers_out double, max_customers_out bigint, total_customers_out bigint, "
    "major_outage int"
)
STORMY_POPULATION = 120_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=offset)


def _parse_schema(schema: str) -> dict[str, str]:
    return dict(field.split(" ") for field in schema.split(", "))


def _to_records(schema: str, rows: Iterable[Sequence]) -> list[dict]:
    """Convert rows to dicts keyed by column name. Omitted trailing values load as null."""
    return [dict(zip(_parse_schema(schema), row)) for row in rows]


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, _to_records(schema, rows), schema)


def feed(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def reading(
    event_time: str | None,
    customers_out: int | None,
    code: str | None = "01001",
    county: str | None = "Alder",
    state: str | None = "Vesna",
    file: str = "first.csv",
    received: str = "2024-01-01",
) -> tuple:
    """Build an ``outage_readings`` row."""
    return (
        code,
        county,
        state,
        customers_out,
        event_time,
        file,
        utc_timestamp(received),
    )


def county_day(
    offset: int, peak: int | None, code="01001", county="Alder", state="VESNA"
) -> tuple:
    """Build a ``COUNTY_DAYS`` row for a day with a single reading."""
    mean, label = (None, None) if peak is None else (float(peak), int(peak >= 5000))
    return (day(offset), code, state, county, 1, mean, peak, peak, label)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> None:
    """Append one Parquet file to each named input table in ``data_dir``."""
    for name, rows in tables.items():
        dtypes = _parse_schema(SCHEMAS[name])
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype]) for column, dtype in dtypes.items()
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(_to_records(SCHEMAS[name], rows), schema)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_landing_csv(landing_dir: str, filename: str, *lines: str) -> None:
    """Write a CSV file with the standard header to a landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    Path(landing_dir, filename).write_text(
        "\n".join([HEADER, *lines]) + "\n", encoding="utf-8"
    )


def make_stormy_tables(
    counties: int = 12, num_days: int = 540
) -> dict[str, list[tuple]]:
    """Generate training data in which major outages cluster in time and wind predicts them.

    Some days have only null counts, an alternate county spelling or no weather data.
    """
    rng = random.Random(7)
    tables = {"outage_readings": [], "weather_days": [], "counties": []}
    for index in range(counties):
        code = f"{index:05}"
        state = f"State {index % 3}"
        is_stormy = False
        tables["counties"].append((code, "Alder", state, STORMY_POPULATION))
        for offset in sorted(rng.sample(range(num_days), num_days // 2)):
            peak = int(rng.lognormvariate(*((9.5, 0.6) if is_stormy else (5, 1.2)))) + 1
            is_measured = rng.random() < 0.98
            for hour in range(1, rng.randint(2, 5)):
                county = "Alder" if rng.random() < 0.99 else "Alder Co."
                customers_out = peak // hour if is_measured else None
                row = reading(
                    f"{day(offset)} {hour:02}:00:00", customers_out, code, county, state
                )
                tables["outage_readings"].append(row)
            is_stormy = rng.random() < (0.75 if is_stormy else 0.04)
            tmax = rng.gauss(15, 8)
            precip = rng.choice([-9999.0, *range(9)])
            weather = (
                tmax,
                tmax - rng.random() * 9,
                precip,
                rng.gauss(10 + 6 * is_stormy, 3),
            )
            tables["weather_days"].append((index, code, day(offset), *weather))
    return tables
