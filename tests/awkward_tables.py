"""Small input tables that cover the edge cases their schemas allow.

All data is synthetic, including the malformed CSV records. Values are drawn from small pools so
that nulls, ties, key collisions, boundary values and skewed keys are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from typing import Any

from tests.support import (
    HEADER,
    Values,
    make_csv_records,
    make_csv_line,
    make_date_rows,
    day_key,
)
from tillhouse import schemas
from tillhouse.star.entities import ENTITIES

EDGE_CASE_DATES = [
    date(1970, 1, 1),
    date(2020, 2, 29),
    date(2042, 5, 17),
    *(
        date(2022, 9, 25) + timedelta(days)
        for days in (0, 1, 6, 7, 27, 28, 97, 98, 280, 300, 365)
    ),
    *(date(2023, 9, 30) + timedelta(days) for days in (0, 1, 30, 64, 65, 92, 93)),
]
VALUE_POOLS: dict[Any, list] = {
    schemas.TEXT: [
        *(
            None,
            None,
            "",
            "  ",
            "a",
            "a",
            " a ",
            "A",
            "a\t",
            "a\u00a0",
            "NULL",
            "(none)",
        ),
        *("\u00e9", "e\u0301", "\u00c9", "\uff5e", "\U0001f43e"),
        *('x,"y"', "l1\r\nl2", "back\\", "a||b"),
    ],
    schemas.INT: [None, 0, 1, 1, 2, 3, -2, 2**31 - 1, -(2**31)],
    schemas.BIGINT: [None, 1, 1, 2, 3, -7, 2**63 - 1, -(2**63)],
    schemas.RAW_AMOUNT: [None, "0", "0.10", "0.20", "0.30", "5", "-5", "99999999.99"],
    schemas.AMOUNT: [
        None,
        "0",
        "0.10",
        "0.20",
        "0.30",
        "5",
        "5",
        "-5",
        "12.34",
        "9999999999.99",
    ],
    schemas.RATING: [None, "0.10", "1", "3.30", "5", "9.99", "-9.99"],
    schemas.DATE: [None, None, date(1582, 10, 10), date(9999, 6, 30), *EDGE_CASE_DATES],
}
EDGE_CASE_FIELDS = {
    "id": [
        "9223372036854775807",
        "9223372036854775808",
        "+007",
        "-0",
        "1.0",
        "1e3",
        " 5 ",
        "5\t",
    ],
    "customer_age": [
        "2147483648",
        "-2147483648",
        '""',
        '" "',
        "\u0663",
        "--1",
        '"1\n"',
        "1 2",
    ],
    "product_price": [
        "1.005",
        "-1.005",
        "99999999.994",
        "99999999.995",
        "9999999999.995",
        ".5",
    ],
    "sale_total_price": [
        "5.",
        "NaN",
        '"1,5"',
        "0.004999999999999999999999999",
        "1" * 45,
        "1_0",
    ],
    "product_rating": ["9.994", "9.995", "10", "+4.5"],
    "sale_date": [
        *(
            "2024-02-29",
            "2025-02-29",
            "2/29/2024",
            "02/03/2025",
            "13/1/2025",
            "2025-7-1",
            "1/1/25",
        ),
        *(
            " 7/2/2025 ",
            "2025-07-01T00:00",
            "0000-01-01",
            "20250701",
            "2025-07-02",
            "2025",
        ),
    ],
    "store_phone": [
        "9" * 50,
        "9" * 51,
        "\U0001f43e" * 50,
        " " * 51,
        '"' + '""' * 50 + '"',
    ],
    "product_description": [
        '"cut off',
        'in"side',
        '"a"b',
        ' "a"',
        '"a" ',
        "a\nb",
        '"""',
        "a,b",
    ],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Values]]:
    rng = random.Random(seed)
    raw_sales = _generate_raw_sales(rng)
    return {
        "raw_sales": raw_sales,
        "csv_records": _generate_csv_records(rng, raw_sales),
        **_generate_star_tables(rng),
    }


def _random_row(rng: random.Random, table: schemas.Table) -> dict[str, Any]:
    return {
        column.name: rng.choice(VALUE_POOLS[column.dataType]) for column in table.schema
    }


def _generate_raw_sales(rng: random.Random) -> list[Values]:
    members = [{}, *(_random_row(rng, schemas.RAW_SALES) for _ in range(12))]
    for first, second in (("a||b", "c"), ("a", "b||c")):
        members.append(
            {
                **{entity.identity[1]: first for entity in ENTITIES},
                **{entity.identity[2]: second for entity in ENTITIES},
            }
        )
    rows = []
    for _ in range(200):
        row = _random_row(rng, schemas.RAW_SALES)
        for entity in ENTITIES:
            member = rng.choice(members)
            row.update({name: member.get(name) for name in entity.identity})
        rows.append(row)
    rows += [*members, {}, *rows[:10], *[rows[0]] * 110]
    rng.shuffle(rows)
    return rows


def _generate_csv_records(rng: random.Random, raw_sales: list[Values]) -> list[Values]:
    def format_field(value: Any) -> str:
        if isinstance(value, date) and rng.random() < 0.5:
            value = f"{value.month}/{value.day}/{value.year}"
        text = str(value)
        unquoted = text and not set(text) & set(',"\r\n') and rng.random() < 0.7
        return text if unquoted else '"' + text.replace('"', '""') + '"'

    valid_lines = [
        make_csv_line(
            **{
                name: format_field(value)
                for name, value in row.items()
                if value is not None
            }
        )
        for row in raw_sales[:90]
    ]
    edge_case_lines = [
        make_csv_line(**{name: text})
        for name, texts in EDGE_CASE_FIELDS.items()
        for text in texts
    ]
    long_line = make_csv_line(product_description='"' + 'word, ""word""\n' * 5000 + '"')
    multi_error_line = make_csv_line(id="x", sale_date="x")
    early_arrival = datetime(2023, 11, 1)
    return [
        *make_csv_records("good", "a.csv", HEADER, *valid_lines[:40], long_line),
        *make_csv_records(
            "good",
            "b.csv",
            "\ufeff" + HEADER,
            *valid_lines[30:60],
            arrived_at=early_arrival,
        ),
        *make_csv_records("good", "c.csv", '"open', *valid_lines[60:70]),
        *make_csv_records("good", "headless.csv", HEADER, *valid_lines[70:75])[1:],
        *make_csv_records(
            "resent", "c.csv", HEADER, *valid_lines[60:70], arrived_at=early_arrival
        ),
        *make_csv_records("resent", "c again.csv", HEADER, *valid_lines[60:70]),
        *make_csv_records(
            "resent", "c reversed.csv", HEADER, *reversed(valid_lines[60:70])
        ),
        *make_csv_records("good", "OLD.CSV", HEADER, "not a sale"),
        *make_csv_records(
            "damaged",
            "a.csv",
            HEADER,
            *edge_case_lines,
            "",
            HEADER,
            "1,2",
            multi_error_line,
        ),
        *make_csv_records(
            "damaged", "b.csv", "\ufeff\ufeff" + HEADER, *valid_lines[75:]
        ),
        *make_csv_records("", ".csv", HEADER),
        *make_csv_records("no csv", "a.csv.bak", HEADER, valid_lines[0]),
    ]


def _generate_star_tables(rng: random.Random) -> dict[str, list[Values]]:
    tables = {"dim_dates": make_date_rows([*EDGE_CASE_DATES, date(2001, 1, 1)])}
    foreign_keys = {}
    for entity, size in zip(ENTITIES, (60, 25, 150, 25, 25)):
        key_values = ["", "\uff5e", "\U0001f43e", *(f"k{i}" for i in range(size))]
        dim_rows = [
            {**_random_row(rng, entity.table), entity.key: key}
            for key in key_values[:-3]
        ]
        tables[entity.table.name] = dim_rows
        foreign_keys[entity.key] = key_values[:5] + key_values[8:]
    for product in tables["dim_products"][30:]:
        product["category"] = rng.choice([None, "a", "b"])

    date_keys = [None, 19990101, 19990229, -5, 2**40, *map(day_key, EDGE_CASE_DATES)]

    def make_fact_row(**overrides: Any) -> dict[str, Any]:
        entity_fks = {
            key: rng.choice(key_values) for key, key_values in foreign_keys.items()
        }
        date_fk = {"date_key": rng.choice(date_keys)}
        return {
            **_random_row(rng, schemas.FACT_SALES),
            **entity_fks,
            **date_fk,
            **overrides,
        }

    fact_rows = [make_fact_row() for _ in range(400)]
    for day, size in zip(EDGE_CASE_DATES[3:], (150, 110, 90, 70, 5, 5, 4)):
        basket = {"customer_key": "k0", "store_key": "k0", "date_key": day_key(day)}
        fact_rows += [make_fact_row(**basket) for _ in range(size)]
    null_measures = {
        "sale_quantity": None,
        "sale_total_price": None,
        "product_price": None,
    }
    for row in fact_rows:
        if "k9" in row.values() or row["date_key"] == 20200229:
            row.update(null_measures)
    tables["fact_sales"] = [
        {**row, "sale_key": i**5 - 40} for i, row in enumerate(fact_rows)
    ]
    return tables
