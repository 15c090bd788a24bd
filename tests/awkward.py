"""Generate a complete set of input tables with a high proportion of edge cases.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from tests.builders import HEADER, utc_timestamp

_COUNTIES = {
    "01001": ("Alder", "Vesna"),
    "01003": ("St. Brin's", "Vesna"),
    "01005": ("Éla Ñor, City of", "Vesna"),
    "02001": ("O'Dell-Marsh", "Bajá Tor"),
    "02003": ("County", "Bajá Tor"),
    "1001": ("Alder", "Vesna"),
    "99999": ("Nowhere", "Ulm"),
    "": ("Uncoded", "Ulm"),
}
_START = utc_timestamp("2022-12-20")
_DAYS = [*range(24), *range(368, 384)]
_DELIVERY_TIMES = [_START + timedelta(days=days) for days in (6, 13, 25, 375, 385, 390)]
_TIMESTAMP_FORMATS = (
    *["{0:%Y-%m-%d %H:%M:%S}"] * 12,
    "{0:%Y-%m-%dT%H:%M:%S}.250Z",
    "{0:%Y-%m-%dT%H:%M:%S}-06:00",
    "{0:%Y-%m-%d}",
    "{0.month}/{0.day}/{0.year} {0.hour}:{0:%M}",
    "{0.month}/{0.day}/{0.year}",
)
_INVALID_TIMESTAMPS = (None, "", "soon", "2023-02-30 10:00:00", "13/45/2023 1:00")
_COUNT_STRINGS = (
    "1,200",
    "12.5",
    " 7 ",
    "+8",
    "-3",
    "many",
    "99999999999999999999",
    None,
)
_COORDINATE_STRINGS = ("41.5", " -97.25 ", "0", "41,5", "n/a", "", None)


def _random_spelling(rng: random.Random, name: str) -> str | None:
    variants = (
        name.upper(),
        f" {name.lower()}  county ",
        f"{name} Co.",
        f"{name}\t",
        " ",
        None,
    )
    return rng.choice(variants) if rng.random() < 0.15 else name


def _generate_observations(rng: random.Random) -> list[tuple[datetime, tuple]]:
    """Generate bursts of consecutive runs as (actual event time, five raw fields) pairs."""
    observations = []
    for code, names in _COUNTIES.items():
        for day_offset in rng.sample(_DAYS, 26):
            start = _START + timedelta(
                days=day_offset, minutes=15 * rng.choice((0, 30, 70, 94))
            )
            outage_size = rng.choice((None, 0, 40, 700, 4999, 5000, 30000))
            for run in range(rng.randint(1, 5)):
                event_time = start + timedelta(minutes=15 * run)
                raw_time = rng.choice(_TIMESTAMP_FORMATS).format(event_time)
                count = outage_size and outage_size // rng.choice((1, 1, 2, 20))
                fields = (
                    code if rng.random() < 0.97 else None,
                    *(_random_spelling(rng, name) for name in names),
                    count if rng.random() < 0.95 else -9,
                    (
                        raw_time
                        if rng.random() < 0.95
                        else rng.choice(_INVALID_TIMESTAMPS)
                    ),
                )
                observations += [(event_time, fields)] * rng.choice((1, 1, 1, 2))
    return observations


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for event_time, fields in _generate_observations(rng):
        candidates = [delivery for delivery in _DELIVERY_TIMES if delivery > event_time]
        received_at = rng.choice(candidates) if rng.random() < 0.15 else candidates[0]
        rows.append(
            (*fields, f"{received_at:%Y%m%d}_{rng.randint(0, 1)}.csv", received_at)
        )
    # Add days on which one FIPS code has many county name variants.
    for raw_time, variant_count in (
        ("2023-01-03", 9),
        ("2023-01-04", 25),
        ("2024-01-06", 17),
    ):
        for i in range(variant_count):
            fields = (
                "01001",
                f"Alder note {i}",
                "Vesna",
                rng.choice((None, 9, 8000)),
                raw_time,
            )
            rows.append((*fields, "notes.csv", rng.choice(_DELIVERY_TIMES[-2:])))
    return rows


def _csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_archive(rng: random.Random) -> list[tuple]:
    files = {"outages_late_empty.csv": [HEADER], "outages_late_blank.csv": [" "]}
    for event_time, (code, county, state, count, raw_time) in _generate_observations(
        rng
    ):
        count = count if rng.random() < 0.9 else rng.choice(_COUNT_STRINGS)
        fields = [code, county, state, count, raw_time]
        fields = rng.choice(
            [fields] * 20 + [fields[:3], [*fields, ""], [*fields, 'a "b"']]
        )
        year = event_time.year if rng.random() < 0.9 else "late"
        lines = files.setdefault(
            f"outages_{year}_{rng.randint(0, 1)}.csv", ["", HEADER]
        )
        lines += [_csv_line(fields), *rng.choice([[]] * 30 + [[""], ["  "], [HEADER]])]
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for report_id, (_, fields) in enumerate(
        rng.sample(_generate_observations(rng), 200)
    ):
        code, county, state, count, raw_time = fields
        raw_count = (
            f"{count:,}" if count and rng.random() < 0.7 else rng.choice(_COUNT_STRINGS)
        )
        provider = rng.choice(("Volt & Co", " volt & co ", "Ohm, Inc.", "", None))
        coordinates = (rng.choice(_COORDINATE_STRINGS), rng.choice(_COORDINATE_STRINGS))
        row = (
            report_id,
            code,
            raw_time,
            state,
            county,
            3,
            raw_count,
            *coordinates,
            provider,
        )
        rows += [row] * rng.choice((1, 1, 2))
    return rows


def _generate_exports(rng: random.Random) -> list[tuple]:
    """Generate CSV exports. Each layout maps headers to indexes in a ``_generate_reports`` row."""
    layouts = (
        {
            "FIPS": 1,
            "Date": 2,
            "State": 3,
            "County": 4,
            "Customers Out": 6,
            "Provider": 9,
        },
        {
            "sum": 5,
            "customers_out": 6,
            "lat": 7,
            "lon": 8,
            "COUNTY": 4,
            "STATE": 3,
            "date": 2,
        },
        {
            "id": 0,
            "fips": 1,
            "timestamp": 2,
            "state": 3,
            "county_name": 4,
            "outage_count": 5,
        },
        {"fips": 1, "timestamp": 2, "state": 3, "parish": 4, "sum": 6},
    )
    reports = _generate_reports(rng)
    rows = [("nothing.csv", "")]
    for i, layout in enumerate(layouts * 3):
        records = rng.sample(reports, rng.choice((0, 15, 30)))
        lines = [
            layout,
            *([record[index] for index in layout.values()] for record in records),
        ]
        newline = rng.choice(("\n", "\r\n"))
        rows.append(
            (f"{i}.csv", newline.join(map(_csv_line, lines)) + newline * (i % 3))
        )
    return rows


def _generate_weather(rng: random.Random) -> list[tuple]:
    def generate_measurement() -> float | None:
        missing_values = (None, -9999.0, float("nan"))
        return (
            rng.choice(missing_values)
            if rng.random() < 0.1
            else rng.randint(-40, 80) / 2
        )

    return [
        (
            station,
            code,
            (_START + timedelta(days=day_offset)).date(),
            *(generate_measurement() for _ in range(4)),
        )
        for station, code in enumerate(
            ("01001", "01001", "01003", "02001", "77777", None)
        )
        for day_offset in rng.choices(_DAYS, k=60)
    ]


def _generate_registry() -> dict[str, list[tuple]]:
    def uri(version: int) -> str:
        return f"models:/county_risk/{version}"

    def build_tree(
        version: int, tree_id: int, feature: str, threshold: float, leaf_value: float
    ) -> list[tuple]:
        nodes = (
            (0, feature, threshold, 7, 2, 0.5),
            (7, "", 0.0, -1, -1, 0.125),
            (2, "max_customers_out", 5000.0, 3, 4, 0.5),
            (3, "", 0.0, -1, -1, 0.5),
            (4, "", 0.0, -1, -1, leaf_value),
        )
        return [(uri(version), tree_id, *node) for node in nodes]

    model_types = ("logistic_regression", "random_forest") * 2 + (
        "linear_margin",
        *["random_forest"] * 2,
    )
    return {
        "risk_models": [
            (
                uri(version),
                model_type,
                "temporal_history",
                1 if version == 6 else 2,
                -1.1,
                _START,
            )
            for version, model_type in enumerate(model_types, start=1)
        ],
        "risk_model_terms": [
            (uri(1), "max_customers_out", 900.0, 3100.0, 0.9),
            (uri(1), "rolling_7_day_major_outages", 0.5, 0.0, 0.31),
            (uri(1), "days_since_previous_observation", 2.0, 90.0, -0.2),
            (uri(1), "previous_total_customers_out", 3000.0, 21000.0, 0.17),
            (uri(3), "total_customers_out", 10.0, 3.0, 2.0),
            (uri(5), "max_customers_out", 0.0, 1.0, 1.0),
        ],
        "risk_model_nodes": [
            *build_tree(2, 0, "previous_max_customers_out", 700.0, 1.0),
            *build_tree(2, 1, "event_day_of_week", 2.0, 0.875),
            (uri(2), 2, 0, "", 0.0, -1, -1, 0.75),
            *build_tree(4, 0, "outage_observations", 1e6, 1.5),
            (uri(6), 0, 0, "", 0.0, -1, -1, 0.0),
            *build_tree(7, 0, "outage_observations", 1.0, 1.25),
        ],
    }


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    return {
        "outage_readings": readings,
        "utility_readings": [
            (n % 3, *row) for n, row in enumerate(readings[::2] + readings[::6])
        ],
        "outage_csv_lines": _generate_archive(rng),
        "utility_reports": _generate_reports(rng),
        "utility_exports": _generate_exports(rng),
        "weather_days": _generate_weather(rng),
        "counties": [
            (
                "01001",
                *_COUNTIES["01001"],
                100_001,
                45_000,
                41.2,
                -97.2,
                ["01003", "01003", "01001"],
            ),
            (
                "01003",
                *_COUNTIES["01003"],
                800,
                600,
                41.9,
                -97.9,
                [None, "02001", "99999"],
            ),
            ("01005", *_COUNTIES["01005"], 0, 0, None, -96.0, []),
            ("02001", *_COUNTIES["02001"], None, None, 91.0, 10.0, None),
            ("02003", *_COUNTIES["02003"], -5, 9000, -90.0, 180.0, ["01005"]),
            ("03001", "Quiet", "Ulm", 500, 200, 30.0, -80.0, ["02003"]),
        ],
        "coverage_history": [
            ("Vesna", 2022, 80.0),
            (" vesna ", 2022, 92.5),
            ("VESNA", 2023, 0.0),
            ("bajá tor", 2023, 100.0),
            ("Bajá Tor", 2023, 140.0),
            ("Ulm", 2024, None),
        ],
        "disturbance_events": [
            (
                1,
                utc_timestamp("2022-12-30 23:00"),
                utc_timestamp("2023-01-02 01:00"),
                ["vesna ", "Vesna", None],
                "",
                9,
            ),
            (2, utc_timestamp("2023-01-01 08:00"), None, ["Vesna", "Bajá Tor"]),
            (
                3,
                utc_timestamp("2023-01-09 08:00"),
                utc_timestamp("2023-01-05 08:00"),
                ["ULM", "Atlantis"],
                "Wind",
                0,
            ),
            (4, None, utc_timestamp("2023-01-05 08:00"), ["Vesna"]),
            (
                5,
                utc_timestamp("2023-01-11 00:00"),
                utc_timestamp("2023-12-27 00:00"),
                ["bajá tor"],
            ),
            (
                6,
                utc_timestamp("2023-01-03 00:00"),
                utc_timestamp("2023-01-04 00:00"),
                None,
            ),
            (
                7,
                utc_timestamp("2022-12-21 00:00"),
                utc_timestamp("2023-01-04 00:00"),
                [" "],
            ),
        ],
        **_generate_registry(),
    }
