"""Generate a small synthetic snapshot covering the edge cases that the table schemas allow.

Values are drawn from low-cardinality domains, so every group contains ties, duplicates, nulls and near-identical
strings. The malformed lines and unusual file names are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caskline import schema
from caskline.schema import KEY, SALE_SCHEMA, SALE_COLUMNS
from tests.support import HEADER, NOW

TEXT_VALUES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "É",
    "straße",
    "STRASSE",
    "￮",
    "\U0001f943",
]
DATE_VALUES = [
    None,
    date(2000, 1, 1),
    date(2018, 12, 4),
    date(2018, 12, 5),
    date(2019, 1, 1),
    date(2020, 2, 29),
    date(2021, 1, 1),
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 12, 31),
    date(2023, 12, 31),
    date(2024, 1, 23),
    date(2024, 1, 31),
    date(2030, 12, 31),
]
AMOUNTS = [None, 0.0, 0.1, 0.2, 0.125, 1.005, -1.005, 19.99, -19.99, 123456.78]
COUNTS = [None, 0, 1, 1, 2, 6, -6, 1000]
FILE_NAMES = [
    "plain.csv",
    "PLAIN.CSV",
    "north & south (1).csv",
    "_hidden.csv",
    ".dot.csv",
    "50%25 + more.csv",
    "a:b/c\\d.csv",
    "[x]{y,z}*?.csv",
    "<é>'s #1.csv",
    "a=b.csv.gz",
]
EDGE_CASE_FIELDS = [
    "",
    " ",
    "x",
    "NaN",
    "1e999",
    " 7 ",
    "+6",
    "6.5",
    "-.5",
    "5.",
    "1.2e1",
    "2023-02-29",
    '"1,5"',
    '"',
    '""',
]

TABLE_SCHEMAS = {
    "liquor_landing": schema.LANDING_SCHEMA,
    "liquor_target": schema.TARGET_SCHEMA,
    "landing_changes": schema.CHANGES_SCHEMA,
    "liquor_archive": SALE_SCHEMA,
    "staged_files": schema.STAGED_FILES_SCHEMA,
    "staged_lines": schema.STAGED_LINES_SCHEMA,
    "copy_history": StructType(
        [
            *schema.LOAD_HISTORY_SCHEMA[:5],
            schema.LOAD_HISTORY_SCHEMA["first_error_message"],
        ]
    ),
    "manual_entries": schema.MANUAL_ENTRIES_SCHEMA,
    "delete_requests": schema.DELETE_REQUESTS_SCHEMA,
    "cycle_runs": schema.RUN_LOG_SCHEMA[:3],
}


def write_snapshot(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every snapshot table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    landing, changes = _generate_landing_and_changes(rng)
    audit_times = [None, NOW - timedelta(days=2), NOW - timedelta(days=1)]
    target = [
        {
            **row,
            "created_time": rng.choice(audit_times),
            "updated_time": rng.choice(audit_times),
        }
        for row in [
            *rng.choices(landing, k=120),
            *(_random_sale(rng) for _ in range(120)),
        ]
    ]
    upload_times = [
        NOW - timedelta(hours=hours, microseconds=micros)
        for hours in (20, 12, 3)
        for micros in (0, 1)
    ]
    return {
        "liquor_landing": landing,
        "landing_changes": changes,
        "liquor_target": target + rng.choices(target, k=30),
        "liquor_archive": rng.choices(landing + changes, k=120),
        "staged_files": [
            {"file_name": name, "modified_at": rng.choice(upload_times)}
            for name in FILE_NAMES
        ],
        "staged_lines": _generate_staged_lines(rng),
        "copy_history": rng.choices(
            [_random_load_record(rng) for _ in range(90)], k=120
        ),
        "manual_entries": [
            {"entry_id": i, "entered_at": NOW, "literals": _random_fields(rng)}
            for i in range(60)
        ],
        "delete_requests": [
            {"request_id": i, KEY: _key(rng), "requested_at": NOW} for i in range(40)
        ],
        "cycle_runs": [
            {
                "run_id": i * 3,
                "run_time": _random_timestamp(rng),
                "rows_inserted": rng.choice(COUNTS),
            }
            for i in range(6)
        ],
    }


def _key(rng: random.Random) -> str | None:
    key = f"INV-{rng.randrange(15)}{rng.randrange(20):05d}"
    return rng.choice([key] * 12 + [key.lower(), f"{key} ", None, "", " ", "12345"])


def _random_timestamp(rng: random.Random) -> datetime:
    days = rng.choice([0, 1, 1, 31, 800])
    return NOW - timedelta(
        days=days,
        minutes=30 * rng.randint(-3, 3),
        microseconds=rng.choice([0, 0, 1, -1]),
    )


def _random_sale(rng: random.Random) -> dict:
    values_by_type = {
        schema.TEXT: TEXT_VALUES,
        schema.DATE: DATE_VALUES,
        schema.LONG: COUNTS,
        schema.DOUBLE: AMOUNTS,
    }
    row = {
        field.name: rng.choice(values_by_type[field.dataType]) for field in SALE_SCHEMA
    }
    return row | {
        KEY: _key(rng),
        "store_number": rng.choice([*TEXT_VALUES, *map(str, range(60))]),
        "store_name": rng.choice([*TEXT_VALUES, "GRAND QUILLOVAR DEPOT"]),
        "address": rng.choice([*TEXT_VALUES, *map(str, range(25))]),
    }


def _generate_landing_and_changes(rng: random.Random) -> tuple[list[dict], list[dict]]:
    change_times = [
        NOW - timedelta(minutes=15, microseconds=micros)
        for micros in (60_000_000, 0, -1, -2)
    ]
    landing = []
    changes = []
    sales = [_random_sale(rng) for _ in range(220)]
    for row_id in range(-5, 300):
        row = {"row_id": row_id, **rng.choice(sales)}
        actions = rng.choice(
            [
                (),
                (),
                (),
                (schema.INSERT,),
                (schema.DELETE,),
                (schema.INSERT, schema.DELETE),
            ]
        )
        for action, time in zip(
            actions, sorted(rng.sample(change_times, len(actions)))
        ):
            changes.append(
                {
                    **row,
                    "change_id": 1000 - len(changes),
                    "change_action": action,
                    "changed_at": time,
                }
            )
        if schema.DELETE not in actions:
            row[KEY] = rng.choice([row[KEY]] * 9 + [_key(rng)])
            landing.append(
                {
                    **row,
                    "file_name": rng.choice(TEXT_VALUES),
                    "loaded_at": _random_timestamp(rng),
                }
            )
    return landing, changes


def _random_fields(rng: random.Random) -> list[str | None]:
    row = _random_sale(rng)
    fields = [None if row[name] is None else str(row[name]) for name in SALE_COLUMNS]
    fields[1] = rng.choice([fields[1]] * 8 + ["12/31/2023", "31/12/2023"])
    for _ in range(rng.choice([0, 1, 3])):
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    return (fields + ["extra", '"x"y'])[: rng.choice([24] * 10 + [0, 1, 22, 25, 26])]


def _generate_staged_lines(rng: random.Random) -> list[dict]:
    def random_line() -> str:
        return ",".join(field or "" for field in _random_fields(rng))

    bodies = [
        [random_line() for _ in range(30)] + ["", "   ", "\t", HEADER] for _ in range(4)
    ]
    contents = [[], [HEADER], [HEADER, HEADER], [HEADER, *reversed(bodies[0])]]
    contents += [
        [
            rng.choice([HEADER, f"﻿{HEADER.upper()}", f"{HEADER},", "", random_line()]),
            *body,
        ]
        for body in bodies
    ]
    contents += [["", *bodies[0]], [HEADER.replace("_", " "), *bodies[0]]]
    rng.shuffle(contents)
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in zip(FILE_NAMES, contents, strict=True)
        for line_no, text in enumerate(lines, start=1)
    ]


def _random_load_record(rng: random.Random) -> dict:
    return {
        "file_name": rng.choice([*FILE_NAMES[1:3], *TEXT_VALUES[1:]]),
        "last_load_time": rng.choice(
            [None, *(_random_timestamp(rng) for _ in range(9))]
        ),
        "status": rng.choice(
            [*schema.LOAD_STATUSES, schema.LOAD_FAILED, "Load skipped", "loaded"]
        ),
        "rows_parsed": rng.choice([None, 0, 10]),
        "rows_loaded": rng.choice([None, 0, 3]),
        "first_error_message": rng.choice(
            [None, "", " line 12: bad '<7>' ", "line 3: bad 'x & y'", "٣ <b>"]
        ),
    }
