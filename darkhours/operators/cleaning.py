"""Normalize raw rows from any supported schema to the silver schema, in batch or streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    concat_ws,
    date_format,
    get,
    lit,
    ltrim,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)

from darkhours.functions.csv_text import csv_fields, csv_records, csv_value
from darkhours.functions.names import standard_county, standard_state
from darkhours.functions.numbers import parse_count, parse_degrees
from darkhours.functions.shaping import with_pushdown_barrier, named
from darkhours.functions.times import PROCESSING_TIME_FORMAT, parse_event_time, utc_date

# Accepted column names for each field, in order of preference. Matching is case-sensitive.
COLUMN_ALIASES = {
    "fips_code": ("fips_code", "FIPS", "fips", "county_fips"),
    "event_timestamp": (
        "run_start_time",
        "event_timestamp",
        "Run Start Time",
        "timestamp",
        "date",
        "Date",
    ),
    "state": ("state", "State", "STATE"),
    "county": ("county", "County", "COUNTY", "county_name"),
    "customers_out": (
        "customers_out",
        "Customers Out",
        "customers_out_count",
        "outage_count",
        "sum",
    ),
    "latitude": ("latitude", "Latitude", "lat"),
    "longitude": ("longitude", "Longitude", "lon", "lng"),
    "utility": ("utility", "Utility", "provider", "Provider"),
}

# Target type of each non-string field, and the parser to use when the source type differs.
_TYPED_FIELDS = {
    "event_timestamp": ("timestamp", parse_event_time),
    "customers_out": ("bigint", parse_count),
    "latitude": ("double", parse_degrees),
    "longitude": ("double", parse_degrees),
}


def rejection_conditions() -> dict[str, Column]:
    """Return the named rejection conditions for ``parse_fields`` rows. None evaluates to null."""
    return {
        "null_state": col("state").isNull(),
        "null_county": col("county").isNull(),
        "bad_time": col("event_timestamp").isNull(),
        "negative_count": col("customers_out").isNotNull() & (col("customers_out") < 0),
    }


def parse_fields(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Resolve column aliases and parse each field, nesting ``keep`` columns in a ``raw`` struct.

    Missing or unparseable fields are null. No rows are dropped.
    """
    source_types = dict(raw_df.dtypes)
    # Rename columns by position, because Spark can't distinguish ``state`` from ``State``.
    positional_names = {
        name: f"column_{index}" for index, name in enumerate(raw_df.columns)
    }

    def parse_field(field: str) -> Column:
        target_type, parse = _TYPED_FIELDS.get(field, ("string", lambda text: text))
        source_name = next(
            (name for name in COLUMN_ALIASES[field] if name in source_types), None
        )
        if source_name is None:
            return lit(None).cast(target_type)
        value = col(positional_names[source_name])
        return (
            value
            if source_types[source_name] == target_type
            else parse(value.cast("string"))
        )

    fields = {field: parse_field(field) for field in COLUMN_ALIASES}
    fields["event_timestamp"] = with_pushdown_barrier(fields["event_timestamp"])
    fields["raw"] = struct(*(col(positional_names[name]).alias(name) for name in keep))
    return raw_df.toDF(*positional_names.values()).select(*named(fields))


def clean_outages(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows matching ``rejection_conditions`` and select the silver and ``keep`` columns.

    Duplicates and rows with empty names, missing counts or missing FIPS codes are retained.
    The session time zone must be UTC.
    """
    return (
        parse_fields(raw_df, keep)
        .filter(~reduce(or_, rejection_conditions().values()))
        .select(
            "event_timestamp",
            utc_date("event_timestamp").alias("event_date"),
            "fips_code",
            standard_state(col("state")).alias("state"),
            standard_county(col("county")).alias("county"),
            "customers_out",
            "latitude",
            "longitude",
            "utility",
            "raw.*",
        )
    )


def clean_readings(readings_df: DataFrame) -> DataFrame:
    """Clean the main feed into silver rows with lineage columns and ``received_at``."""
    cleaned_df = clean_outages(readings_df, keep=("source_file", "received_at"))
    return cleaned_df.withColumn(
        "processing_time", date_format("received_at", PROCESSING_TIME_FORMAT)
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_outages`` drops, with comma-separated ``reasons``."""
    conditions = rejection_conditions()
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return (
        parse_fields(raw_df, keep=raw_df.columns)
        .filter(reduce(or_, conditions.values()))
        .select("raw.*", reasons.alias("reasons"))
    )


def parse_csv_exports(files_df: DataFrame) -> DataFrame:
    """Parse whole CSV files (``file_name``, ``csv_text``) into rows using each file's header.

    Each header is resolved to field positions before the records are exploded, so any number of
    schemas can be read in one pass. Records are rebalanced across partitions before being split
    into fields, so a large file doesn't cause task skew.
    """

    def find_position(aliases: Sequence[str]) -> Column:
        first_match = get(array_intersect(lit(list(aliases)), "header"), 0)
        return array_position("header", first_match).cast("int")

    text = ltrim("csv_text", lit("\N{BYTE ORDER MARK}"))
    selected_fields = transform(
        "positions", lambda index: try_element_at("fields", index)
    )
    return (
        files_df.select(
            col("file_name").alias("source_file"), csv_records(text).alias("records")
        )
        .withColumn("header", transform(csv_fields(get("records", 0)), csv_value))
        .withColumn("positions", array(*map(find_position, COLUMN_ALIASES.values())))
        .select(
            "source_file",
            "positions",
            posexplode_outer("records").alias("index", "record"),
        )
        .filter(col("index") > 0)
        .hint("rebalance", "source_file", "index")
        .withColumn("fields", with_pushdown_barrier(csv_fields(col("record"))))
        .withColumn(
            "values", with_pushdown_barrier(transform(selected_fields, csv_value))
        )
        .select(
            "source_file",
            *(
                get("values", index).alias(field)
                for index, field in enumerate(COLUMN_ALIASES)
            ),
        )
    )
