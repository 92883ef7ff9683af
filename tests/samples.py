"""Small test tables covering edge cases. All data, including the malformed lines, is synthetic."""

import csv
import gzip
import io
import json
import random
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grandstand.schemas import EVENT_JSON_KEYS, TABLE_SCHEMAS

FANS = ["F1", "F2", "F3", "F4", "F5", "f1", " F1", "", None, "Ｆ", "\U0001d405"] + [
    "guest"
] * 5
RACES = [
    *[
        "Cup 25",
        "cup-25",
        "CUP_25 final",
        "Cup Extra 25",
        "league:04",
        "league 4",
        "cup ٢٥",
    ],
    *[
        "Night_Show",
        "night show",
        "2026 Gala",
        "Cañón 3",
        "x" * 300,
        'a"b\\$1',
        " :_- ",
        "",
        None,
    ],
]
COUNTRY_NAMES = [
    *[
        "Arland",
        "ARLAND",
        " arland\t",
        "Arlend",
        "Árland",
        "Bo Isles",
        "bo\xa0 isles",
        "Bo Isle",
    ],
    *[
        "Céla",
        "CÉLA",
        "Cela",
        "Dun, Union of",
        "Ex",
        "E",
        "Nova",
        "Atlantis",
        "",
        " ",
        None,
    ],
]
DEVICES = ["Phone"] * 4 + [
    "Laptop",
    " Laptop\n",
    "phone",
    'TV 55"',
    "",
    " ",
    None,
    "other",
]
DEVICES += ["Other", "\u3000Other\x1f"]
SECONDS = [
    1,
    59,
    60,
    600,
    600,
    1800,
    3599,
    3600,
    3601,
    86_400,
    86_401,
    0,
    -5,
    2**40 + 1,
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *[
        "2026-02-30 10:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08 10:00:60",
        "0000-01-01 00:00:00",
    ],
    *[
        "2026-3-8 1:00:00",
        "2026-03-08T01:00:00",
        "2026-03-08 01:00:00\n",
        "1772449584",
        "",
        None,
    ],
    *[
        "04/03/2026 20:14",
        "03/03/2026 20:14",
        "31/02/2026 10:00",
        "2026-03-04T20:32:33Z",
        "9" * 10,
    ],
    *[
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "1500-06-01 12:00:00",
        "9999-01-01 00:00:00",
    ],
]
# Evenings before a DST transition, a week boundary, and the load and model cutoffs.
DELIVERY_TIMES = [
    datetime(2026, *day, 23) for day in [(3, 7), (3, 15), (4, 20), (4, 26), (5, 24)]
]

_DEFAULT_EVENT = {
    "fan_id": "F1",
    "race_id": "Cup 1",
    "event_time": "2026-03-02 10:00:00",
    "viewer_country": "Arland",
    "device_type": "Phone",
    "seconds_watched": 600,
    "prediction_clicked": False,
    "merchandising_clicked": False,
    "delivered_at": datetime(2026, 3, 2, 11),
}


def event(**overrides) -> tuple:
    """Build a typed fan event row from the defaults, overriding the given columns."""
    return tuple((_DEFAULT_EVENT | overrides).values())


def country(
    name, capital="Ar", people="2.5", continent="North", tongue="Arish", money="Ara"
):
    """Build the eleven fields of a country record."""
    gdp = str(40 * len(name or ""))
    return (
        name,
        capital,
        gdp,
        people,
        "0.5",
        people,
        "n/a",
        " 50 ",
        continent,
        tongue,
        money,
    )


def make_line_rows(file_name: str, lines, *extra_values) -> list[tuple]:
    """Build the line table rows for one file, numbering lines from 1."""
    return [
        (file_name, line_no, line, *extra_values)
        for line_no, line in enumerate(lines, start=1)
    ]


def csv_line(fields) -> str:
    """Serialize fields as a single CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        "" if f is None else str(f).replace("\n", " ") for f in fields
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_df(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema).repartition(3)


def write_rows(path: Path, table: str, rows) -> None:
    """Write rows of one of the input tables as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table]), path)


def write_tables(output_dir: Path, **rows) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(output_dir)


def write_files(output_dir: Path, rows) -> str:
    """Recreate the source files from line table rows and return a glob that matches them."""
    output_dir.mkdir(exist_ok=True)
    for name, file_rows in groupby(sorted(rows), key=lambda row: row[0]):
        content = "".join(f"{row[2]}\n" for row in file_rows).encode()
        (output_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return f"{output_dir}/*"


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables with low cardinality so that ties and boundary cases are common."""
    rng = random.Random(seed)
    countries = [
        country("Arland", money="Old"),
        country(" ARLAND ", tongue="Arish, arish , Bonic,"),
        country("Bo  Isles", None, "0", "South", "Bonic"),
        country("bo isles", None, "0", "South", "Bonic"),
        country("Céla", "C", "-3", None, None, None),
        country("Dun, Union of", "D", "1,204.5", "South", "", "Dun"),
        country("Ex", "X", " 7 "),
        country("Arlond", people="12."),
        country(None, "Nowhere", "40"),
    ]
    first_csv = [
        csv_line(country("Arland", 'New "Ar"')),
        csv_line(countries[6]),
        "",
        "a,b",
        " ",
    ]
    first_csv += [
        csv_line(country("Nova")),
        csv_line(country("")) + ",",
        '"Cé"la,b\\,,,,,,,,,"x',
    ]
    second_csv = [csv_line(country("NOVA", "Late")), csv_line(country(" ", "Blank"))]
    revisions = [
        (
            index,
            rng.choice([None, *DELIVERY_TIMES]),
            *country(rng.choice(COUNTRY_NAMES), rng.choice(["Ar", "Ar", "New", None])),
        )
        for index in range(60)
    ]
    return {
        "fan_events": _events(rng, 1_200),
        "fan_lines": _generate_json_lines(rng),
        "fan_csv_lines": _generate_csv_lines(rng),
        "countries": [(index, *fields) for index, fields in enumerate(countries)],
        "country_lines": make_line_rows("b.csv", ["\ufeffheader", *second_csv])
        + make_line_rows("a b+c.csv.gz", [csv_line(country("Header")), *first_csv]),
        "country_revisions": revisions + revisions[:5],
    }


def _events(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        offset = timedelta(
            minutes=30 * rng.randrange(12), seconds=rng.choice([0, 0, 1, 60])
        )
        event_time = rng.choice(DELIVERY_TIMES) + offset
        delay = rng.choice([-1, 0, 0.5, 7_200.9, 7_201, 86_400, 86_401, 900_000])
        row = [
            rng.choice(FANS),
            rng.choice(RACES),
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.1 else str(event_time),
            rng.choice(COUNTRY_NAMES),
            rng.choice(DEVICES),
            rng.choice(SECONDS),
            rng.choice([True, False, None]),
            rng.choice([True, False, None]),
            event_time + timedelta(seconds=delay),
        ]
        if rows and rng.random() < 0.2:
            # Simulate a duplicate, a correction, or the same view from another account.
            changed_indices = rng.choice(
                [(), (8,), (8,), (5, 8), (6, 7), (3, 4), (5,), (0,)]
            )
            original_row = rng.choice(rows)
            row = [
                row[i] if i in changed_indices else old
                for i, old in enumerate(original_row)
            ]
        rows.append(tuple(row))
    return rows


def _generate_json_lines(rng: random.Random) -> list[tuple]:
    extra_fields = [
        '"LocationData": {"Country": "stale"}',
        '"LocationData": "{pending}"',
        '"Player": {"DeviceType": "Other", "stalls": [{"at": 1.5}, []]}',
        '"DeviceType": "Other"',
        '"deviceType": "Other"',
        '"RaceID": 25',
        '"EngagementMetric_secondswatched": 366.0',
        '"PredictionClicked": "true"',
        '"net.loss (%)": null, "ñ": "}, {"',
    ]
    mutations = [
        lambda line: line[:-1] + ", " + rng.choice(extra_fields) + "}",
        lambda line: "{" + rng.choice(extra_fields) + ", " + line[1:],
        lambda line: "{" + rng.choice(extra_fields) + "}",
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line + rng.choice([" ack", "]", line, "," + line]),
        lambda line: rng.choice([line[:-1] + ",}", f"[{line}]", f"\xa0{line} "]),
        lambda line: rng.choice(
            ["", " \t", "{}", "17", "null", "WARN slow", "{'a': 1}"]
        ),
    ]
    rows, contents = [], []
    for index, delivered_at in enumerate([*DELIVERY_TIMES, datetime(2026, 4, 27)]):
        lines = []
        for row in _events(rng, 60):
            line = json.dumps(
                dict(zip(EVENT_JSON_KEYS.values(), row)), ensure_ascii=index % 2
            )
            lines.append(rng.choice(mutations)(line) if rng.random() < 0.5 else line)
        contents.append(lines)
        rows += make_line_rows(
            f"views-{index}.json{'.gz' * (index % 2)}", lines, delivered_at
        )
    rows += make_line_rows("again.json", contents[1][::-1], DELIVERY_TIMES[1])
    rows += make_line_rows("once-more.json", contents[1], DELIVERY_TIMES[3])
    rows += make_line_rows(
        "longer.json", contents[2] + contents[2][:1], DELIVERY_TIMES[3]
    )
    rows += make_line_rows("slow.json", ["", "x"], DELIVERY_TIMES[0]) + [
        ("slow.json", 3, "", DELIVERY_TIMES[4])
    ]
    return rows


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        "  ",
        "a;b",
        'a,"b',
        'F1,"Cup" 1,,,, 12 ,TRUE, false',
        "F1,,,,,+5,yes,t",
        ",,,,,,,,",
    ]
    edge_cases += [
        "F1,,,,,9223372036854775808,,",
        "F1,,,,,1.0,,",
        'F1,a\\,b"c,,,-0,,"true',
        "x\r",
        "x\ry",
    ]
    header = "fan,race,time,country,device,seconds,prediction,shop"
    first_csv, second_csv = (
        [csv_line(row[:8]) for row in _events(rng, 60)] for _ in range(2)
    )
    return [
        *make_line_rows(
            "one 1%.csv",
            ["\ufeff" + header, *first_csv, *edge_cases, header],
            DELIVERY_TIMES[0],
        ),
        *make_line_rows("two.csv.gz", [*second_csv, ""], DELIVERY_TIMES[1]),
        *make_line_rows("bare.csv", [header], DELIVERY_TIMES[1]),
    ]


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
