"""Synthetic tables covering the edge cases that the schemas allow.

The data is skewed: one id and one employer each account for a third of the rows. It also has many
ties, negative numbers, unmatched ids, duplicate lookup names and deliberately malformed exports.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from jobgauge.schema import TABLE_SCHEMAS
from tests.samples import arrow_table

CATEGORIES = {
    1: "Software and Cloud",
    2: "Software and Cloud",
    3: "software and cloud",
    4: "",
    5: "Children's Day Care",
    6: "*",
    7: "\N{FULLWIDTH LATIN CAPITAL LETTER Q}",
    8: "\N{GRINNING FACE}",
    **{number: f"Field {number}" for number in range(9, 16)},
}
TITLES = [
    "Cook",
    " COOK\t",
    "Head  Cook",
    "head\ncook",
    "Caf\xe9 Aid",
    "CAF\xc9 AID",
    " ",
    None,
]
LABELS = [
    "Acme",
    " Acme\xa0",
    "acme",
    "\tAcme",
    "Zed, Ltd",
    "\N{GRINNING FACE}",
    " ",
    "",
    None,
]
NUMBERS = [
    *"0112235",
    "2.5",
    "-1.5",
    " 4 ",
    "1e1",
    "007",
    "3+",
    "1,000",
    "99999999999",
    "",
    None,
]
AMOUNTS = [
    "3000",
    "3000.005",
    "4000.01",
    "4e3",
    "1",
    "0",
    "-2.675",
    "90000",
    "$5",
    "NaN",
    None,
]
DATES = ["2024-03-04", "2024-3-10", "11/3/2024", "2024/03/17 09:00:00", "0224-03-05"]
INVALID_DATES = ["31/02/2024", "2024", None]


def _posting_id(rng: random.Random, num_ids: int) -> str:
    return (
        " "
        if rng.random() < 1 / 3
        else rng.choice(["", "p1", *[f"P{rng.randrange(num_ids)}"] * 98])
    )


def _postings(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_salary():
        cents = rng.choice(
            [-101, 0, 100, 101, 102, 3_000_050, *[300_000, 400_001, 900_050] * 3]
        )
        return maybe_null(Decimal(cents + rng.choice([0, 0, rng.randrange(300)])) / 100)

    def random_row():
        year = rng.choices([2023, 223, 2203], weights=[500, 1, 1])[0]
        posting_date = date(year, 11, 1) + timedelta(days=rng.randrange(200))
        return (
            _posting_id(rng, 1500),
            rng.choice(TITLES),
            maybe_null(1 if rng.random() < 1 / 3 else rng.randrange(2, 70)),
            maybe_null(rng.randrange(1, 5)),
            maybe_null(rng.randrange(1, 5)),
            maybe_null(rng.choice([-1, 0, 1, 1, 2, 3, 21])),
            maybe_null(
                rng.choice(
                    [-1, 0, 1, 1, 2, 2_000_000_000 if rng.random() < 0.02 else 3]
                )
            ),
            random_salary(),
            random_salary(),
            random_salary(),
            maybe_null(rng.randrange(-1, 6)),
            maybe_null(rng.randrange(4)),
            maybe_null(posting_date),
            maybe_null(posting_date),
            maybe_null(posting_date + timedelta(days=rng.randrange(-2, 12))),
        )

    return [random_row() for _ in range(2400)]


def _links(rng: random.Random) -> list[tuple]:
    category_ids = [*range(1, 15), 99]
    return [
        (posting_id, category_id, rng.randrange(1, 4))
        for posting_id in [" ", "", *(f"P{number}" for number in range(1600))]
        for category_id in rng.sample(
            category_ids, 5 if posting_id == " " else rng.randrange(5)
        )
    ]


def _category_cell(rng: random.Random) -> str | None:
    ids = [1, 2, 3, 4, 5, 20, 21, "5", 2.9, "x", "2.5", None, 2**31]
    names = ["One", "One", " Two\t", "Three", "three", "", 7, None]
    length = rng.randrange(6)
    items = [
        {"id": rng.choice(ids), "category": rng.choice(names)} for _ in range(length)
    ]
    variants = [
        repr(items),
        json.dumps([5, *items]),
        json.dumps(items)[:-1],
        repr(tuple(items)),
    ]
    return rng.choice(
        [*[json.dumps(items)] * 6, *variants, *map(json.dumps, items[:1]), None]
    )


def _export_cells(rng: random.Random, num_ids: int) -> tuple:
    return (
        None if rng.random() < 0.03 else _posting_id(rng, num_ids),
        rng.choice(TITLES),
        *rng.choices(LABELS, k=3),
        _category_cell(rng),
        *rng.choices(NUMBERS, k=2),
        *rng.choices(AMOUNTS, k=3),
        *rng.choices(NUMBERS, k=2),
        *rng.choices(DATES + INVALID_DATES, k=3),
        None,
    )


def _updates(rng: random.Random) -> list[tuple]:
    rows = []
    for order in range(1, 1800, 3):
        base_time = datetime(2024, 7, 1) + timedelta(minutes=20 * rng.randrange(300))
        values = _export_cells(rng, 2500)
        for copy_index in range(rng.randrange(1, 4)):
            exported_at = base_time + timedelta(
                minutes=copy_index * rng.choice([0, 5, 25, 1500])
            )
            rows.append(
                (
                    order + copy_index,
                    None if rng.random() < 0.05 else exported_at,
                    *values,
                )
            )
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of each table, keyed by table name."""
    rng = random.Random(seed)
    date_range = date(2024, 3, 1), date(2024, 4, 30)
    return {
        "job_posting": _postings(rng),
        "job_category": _links(rng),
        "category": list(CATEGORIES.items()),
        "company": [
            (1, "Acme"),
            *((n, f"Firm {n // 2 if n < 9 else n}") for n in range(5, 80)),
        ],
        "employment_type": [(1, "Acme"), (2, "Twin"), (3, "Twin")],
        "position_level": [(1, "acme"), (2, "acme"), (3, ""), (40, "Unused")],
        "jobs_raw": [
            (2 * order - 100, *_export_cells(rng, 1500)) for order in range(1800)
        ],
        "job_updates": _updates(rng),
        "filter_selections": [
            (1, [], -5, 30000, -1, 20, None, None, 10, 100, 100),
            (2, [], 3000, 3000, 1, 1, *date_range, 3, 0, 2),
            (
                3,
                [CATEGORIES[1], "", CATEGORIES[1]],
                0,
                9000,
                0,
                2,
                date_range[0],
                None,
                1,
                0,
                0,
            ),
            (4, ["*"], 0, 9000, 0, 20, None, date_range[1], 5, 1, 1),
            (5, [None], 0, 30000, 0, 20, None, None, 5, 0, 0),
            (6, [], 9000, 1000, 3, 0, None, None, 0, 0, 0),
            (7, ["Unknown"], 0, 30000, 0, 20, *date_range, 5, 0, 0),
        ],
    }


def write_rows(table: str, rows: list[tuple], path: Path) -> None:
    """Write rows to a Parquet file using the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def write_tables(tables: dict[str, list[tuple]], folder: Path) -> str:
    """Write every known table as a folder of two Parquet files. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        for part in range(2):
            rows = tables.get(table, [])[part::2]
            write_rows(
                table, rows, folder / f"{table}.parquet" / f"part-{part}.parquet"
            )
    return str(folder)
