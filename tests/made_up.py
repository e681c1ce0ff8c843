"""Small synthetic test tables with deliberately malformed and edge-case values."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vitalpanel.columns import SOURCE_COLUMNS, SOURCE_HEADERS
from vitalpanel.sources.tables import TABLE_SCHEMAS, create_small_table

HEADER = ",".join(SOURCE_HEADERS)
START = datetime(2024, 3, 1, tzinfo=UTC)
TYPED_SCHEMA = (
    "record_id bigint, area_id bigint, data_year int, race string, sex string, "
    "life_expectancy float, death_rate float"
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# U+FF5E comes before U+1F600 in code point order, but after it in UTF-16.
EDGE_CASE_RACES = [
    *(None, "", " ", "ash", "ASH ", "N\u00e9v", "Ne\u0301v", "\uff5e", "\U0001f600"),
    *('Fir, "upper"', "it's", "null", "x" * 1500),
]
EDGE_CASE_SEXES = [None, "", "female", "Male ", "F"]
EDGE_CASE_YEARS = [None, " 1950 ", "1950.0", "1950.5", "1950*", "195", "-3.7", "1.95e3"]
EDGE_CASE_NUMBERS = [
    None,
    "n/a",
    " ",
    "70,1",
    "1,234.5",
    " 7.5 ",
    "+7.1E+01",
    "0",
    "-0.0",
    "-1",
    "123.4",
]
DELAYS_IN_MICROS = [-1, 0, 5_500_000, 86_400_000_000, 86_400_000_001]


def create_typed_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a multi-partition DataFrame of cleaned records, with defaults for omitted columns."""
    defaults = {
        "area_id": 1,
        "data_year": 2000,
        "race": "Ash",
        "sex": "Female",
        "life_expectancy": 70.0,
        "death_rate": 900.0,
    }
    records = [
        (record_id, *{**defaults, **row}.values()) for record_id, row in enumerate(rows)
    ]
    return create_small_table(spark, records, TYPED_SCHEMA).repartition(3)


def write_data_dir(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = [field.split() for field in ddl.split(",")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(rows, schema)
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_table = table.take(pa.array(range(part, len(table), 3), pa.int64()))
            pq.write_table(
                part_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all five tables.

    The data is skewed: one area, one file and one duplicate group each account for about a
    third of the rows in their table.
    """
    rng = random.Random(seed)
    return {
        "mortality_records": _records(rng),
        "mortality_revisions": _generate_revisions(rng),
        "scoring_requests": _generate_requests(rng),
        "mortality_csv_lines": _generate_csv_lines(rng),
        "record_populations": _generate_populations(rng),
    }


def _generate_raw_fields(rng: random.Random) -> tuple:
    def maybe_corrupt(value: str, edge_cases: Sequence[str | None]) -> str | None:
        return value if rng.random() < 0.92 else rng.choice(edge_cases)

    year = rng.randrange(1940, 2023, 2) + rng.choice([0, 0, 1])
    race = rng.choice(["Ash", "Ash", "Birch", "Cedar"])
    sex = rng.choice(["Female", "Male", "Both"])
    life_expectancy = (
        55
        + (year - 1940) / 4
        + 4 * (sex == "Female")
        - 3 * (race == "Birch")
        + rng.gauss(0, 2)
    )
    death_rate = 9000 * 0.968**life_expectancy + rng.gauss(0, 30)
    return (
        maybe_corrupt(str(year), EDGE_CASE_YEARS),
        maybe_corrupt(race, EDGE_CASE_RACES),
        maybe_corrupt(sex, EDGE_CASE_SEXES),
        maybe_corrupt(f"{life_expectancy:.1f}", EDGE_CASE_NUMBERS),
        maybe_corrupt(f"{death_rate:.1f}", EDGE_CASE_NUMBERS),
    )


def _generate_timestamp(rng: random.Random) -> datetime | None:
    return (
        START + timedelta(hours=rng.randrange(0, 120, 7))
        if rng.random() < 0.9
        else None
    )


def _records(rng: random.Random) -> list[tuple]:
    records = []
    for record_id in range(-5, 1800):
        area_id = rng.choice([999] * 8 + [None, -1, 2**62, *range(12)])
        reported_at = _generate_timestamp(rng)
        received_at = (reported_at or START) + timedelta(
            microseconds=rng.choice(DELAYS_IN_MICROS)
        )
        records.append(
            (record_id, area_id, *_generate_raw_fields(rng), reported_at, received_at)
        )
    for i, year in enumerate(["2147483647", "-2147483648", "2147483648"]):
        records.append(
            (2**63 - 1 - i, 77, year, "Ash", "Male", "70", "900", START, START)
        )
    return records


def _generate_revisions(rng: random.Random) -> list[tuple]:
    revisions = [
        (
            revision_id,
            rng.choice(
                [None, 3, 3, 3, rng.randrange(1700, 1900), *rng.sample(range(150), 5)]
            ),
            _generate_timestamp(rng),
            rng.choice([True, None, False, False, False, False]),
            rng.choice([None, 999, 4]),
            *_generate_raw_fields(rng),
        )
        for revision_id in range(400)
    ]
    duplicate_revision = (400, 9, START, False, 4, "1990", "Ash", "Male", "7.1", "90.0")
    revisions += rng.sample(revisions, 40) + [duplicate_revision] * 220
    rng.shuffle(revisions)
    return revisions


def _generate_requests(rng: random.Random) -> list[tuple]:
    requests = []
    for request_id in range(300):
        year, race, sex, _, death_rate = _generate_raw_fields(rng)
        requests.append(
            (request_id, _generate_timestamp(rng), year, race, sex, death_rate)
        )
    edge_cases = [
        ("NaN", "Ash", "Male", "Infinity"),
        ("1e39", "Ash", "Male", "900"),
        ("2030", "Unheard", "Unheard", "NaN"),
        ("2030", "Unheard", "Unheard", "900"),
        ("2030", "Unheard", "Male", "900"),
        *(("0", "Ash", sex, "0") for sex in ("Female", "Male", "Both")),
    ]
    requests += [(300 + i, START, *fields) for i, fields in enumerate(edge_cases)]
    return requests + rng.sample(requests, 30) + requests[:1] * 170


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def generate_line(quote_all: bool) -> str:
        fields = [text or "" for text in _generate_raw_fields(rng)] + ["extra", ""]
        num_fields = rng.choice([len(SOURCE_COLUMNS)] * 20 + [2, 4, 6, 7])
        return ",".join(
            (
                '"' + field.replace('"', '\\"') + '"'
                if quote_all or "," in field
                else field
            )
            for field in fields[:num_fields]
        )

    duplicate_line = "1999,Ash,Male,7.2,850.0"
    files = {
        -4: [HEADER],
        0: ["", "   "],
        1: [
            "",
            "  ",
            HEADER,
            *(generate_line(False) for _ in range(500)),
            HEADER,
            "",
            "Note: made up",
        ],
        2: [
            HEADER,
            *(generate_line(True) for _ in range(300)),
            ",,,,",
            "#1950,Ash,Male,60.0,1200.0",
        ],
        2
        ** 62: [
            HEADER,
            *[duplicate_line] * 30,
            *(generate_line(False) for _ in range(400)),
        ],
    }
    lines = [
        (file_id, line_no, text)
        for file_id, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    rng.shuffle(lines)
    return lines


def _generate_populations(rng: random.Random) -> list[tuple]:
    populations = [
        (
            record_id,
            rng.choice([None, 0, -1, 2**31 - 1, *rng.sample(range(1, 90_000), 30)]),
        )
        for record_id in [*rng.sample(range(1900), 1800), 2**63 - 1, 2**63 - 2]
    ]
    return populations + rng.sample(populations, 40) + populations[:1] * 900
