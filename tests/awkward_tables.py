"""Generate a small retail dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the addresses and the malformed fields and messages.
"""

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table, at, payload, sale
from tillbook.schemas import EXTRACT_HEADERS
from tillbook.sources.tables import TABLES

HEADER = tuple(EXTRACT_HEADERS.values())

PLAIN_NAMES = [f"Item {number:02}" for number in range(80)]
STOCKED_NAMES = [
    "Socks",
    "Cr\u00eape Scarf",
    'Belt, 32"',
    "Back\\slash\\",
    "Two\nLines",
    "#1 Hat",
    "NULL",
    "\uff5e Wave",
    "\U0001f9e6" * 40,
    "x" * 41,
]
UNSTOCKED_NAMES = [
    "socks",
    "Socks ",
    " Socks",
    "Sock",
    "Cre\N{COMBINING CIRCUMFLEX ACCENT}pe Scarf",
    "Item 1",
    "Kite",
    "",
    "y" * 40 + " ",
]

# Consecutive IDs this large collide when cast to double.
FIRST_ID = 9_000_000_000_000_000_000

# In America/New_York, the second timestamp falls in a DST gap and the third in a DST overlap.
EDGE_CASE_TIMESTAMPS = [
    "2022-12-31 23:59:59.999999",
    "2023-03-12 02:30",
    "2023-11-05 01:30",
    "2023-04-15 00:00",
    None,
]


def _random_product_name(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choice(
            [["Socks"], STOCKED_NAMES, PLAIN_NAMES[:6], [*UNSTOCKED_NAMES, None]]
        )
    )


def _random_timestamp(rng: random.Random, start_date: str, days: int) -> dt.datetime:
    return at(start_date) + dt.timedelta(minutes=rng.randrange(days * 24 * 60))


def _generate_sale_history(rng: random.Random) -> list[tuple]:
    rows = []
    for order_index in range(350):
        order_time = (
            _random_timestamp(rng, "2022-01-01", 730)
            if order_index % 10
            else at(rng.choice(EDGE_CASE_TIMESTAMPS))
        )
        for _ in range(rng.choice([1, 1, 2, 4, 7])):
            price = rng.choice(
                ["3.00", "3.00", "3.10", "4.99", "9.00", "1.00", "0", "-2", "450", None]
            )
            line_time = (
                order_time
                if rng.random() < 0.9
                else _random_timestamp(rng, "2022-01-01", 730)
            )
            rows.append(
                sale(
                    FIRST_ID + order_index,
                    _random_product_name(rng),
                    rng.choice([1, 1, 2, 3, 0, -2, 25]),
                    price,
                    line_time,
                )
            )
    for order_index, basket_size in enumerate([80, 75, 70, 66]):
        rows += [
            sale(FIRST_ID + 1000 + order_index, name)
            for name in PLAIN_NAMES[:basket_size]
        ]
    rows += [sale(FIRST_ID + 7, "Socks", 1, "3.00", "2023-02-01 12:00")] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return rows


def _generate_order_lines(rng: random.Random, first_id: int, count: int) -> list[tuple]:
    edge_cases_by_field = [
        [
            " 17 ",
            "+18",
            "-19",
            "007",
            "2.0",
            "1e3",
            "#5",
            "9" * 21,
            "\t5",
            "5\n",
            "\u0663",
            " ",
            "",
            None,
        ],
        [" 2 ", "-1", "0", "two", "2.0", "1 pcs", "9" * 16, "", None],
        [
            "7.125",
            "-7.125",
            "0.004",
            "3 ",
            ".5",
            "5.",
            "$6.49",
            "12,40",
            "1e2",
            "9999999999.995",
            "",
            None,
        ],
        [
            "02/30/24 10:15",
            "02/29/24 24:00",
            "03/10/24 02:30",
            "12/31/99 23:59",
            " 02/29/2024 10:15 ",
        ]
        + [
            "2024-03-10 02:30:00",
            "2024-01-01 10:00:60",
            "2024-01-01T10:00:00",
            "2024-01-01",
            "1/5/24 9:05",
            None,
        ],
    ]
    lines = []
    for i in range(count):
        order_time = _random_timestamp(rng, "2024-01-01", 366).strftime(
            rng.choice(["%m/%d/%y %H:%M", "%Y-%m-%d %H:%M:%S"])
        )
        fields = [str(first_id + i // 2), str(rng.randint(1, 900)), "11.95", order_time]
        field_index = rng.randrange(6)
        if field_index < len(edge_cases_by_field):
            fields[field_index] = rng.choice(edge_cases_by_field[field_index])
        address = rng.choice(
            ["1 Elm St, Northtown", 'Flat "B", ' + "long note " * 300, "", None]
        )
        lines.append((fields[0], _random_product_name(rng), *fields[1:], address))
    lines += (
        [(*line[:5], "2 Oak St") for line in lines[:5]]
        + lines[:10]
        + [lines[11]] * (count // 2)
    )
    lines += [
        HEADER,
        HEADER,
        ("ORDER ID", *HEADER[1:]),
        (None, *HEADER[1:]),
        (None,) * 6,
        ("",) * 6,
    ]
    rng.shuffle(lines)
    return lines


def _generate_raw_orders(rng: random.Random) -> list[tuple]:
    return [
        (*line, rng.choice(["b.csv", "a.csv", "B.csv"]))
        for line in _generate_order_lines(rng, FIRST_ID + 200, 600)
    ]


def _generate_extract_files(rng: random.Random) -> list[tuple]:
    def generate_csv(column_indices: list[int], first_id: int, **dialect) -> str:
        lines = [(*HEADER, "Till", "Note")] + [
            (*line, "3", "x") for line in _generate_order_lines(rng, first_id, 60)
        ]
        output = io.StringIO()
        single_line_rows = [
            line for line in lines if not any("\n" in field for field in line if field)
        ]
        csv.writer(output, **dialect).writerows(
            [line[index] for index in column_indices] for line in single_line_rows
        )
        return output.getvalue()

    standard_csv = generate_csv([0, 1, 2, 3, 4, 5], 100, lineterminator="\n")
    return [
        ("standard.csv", standard_csv),
        ("sent_again.csv", standard_csv),
        (
            "reordered.csv",
            "\ufeff\r\n"
            + generate_csv([7, 4, 6, 1, 0, 3, 2, 5], 200, quoting=csv.QUOTE_ALL),
        ),
        (
            "no_address.csv",
            generate_csv([0, 1, 2, 3, 4], 300)
            + "\n,,,\n9,Socks,1\n9,Socks,1,2,,more,cells",
        ),
        (
            "typed.csv",
            'Order ID,Price Each,Order Date,"Big, ""odd""",\n1,2,2024-01-01 10:00:00,'
            + "9" * 20,
        ),
        ("header_only.csv", ",".join(HEADER)),
        ("mark_only.csv", "\ufeff"),
        ("empty.csv", ""),
    ]


def _generate_sale_messages(rng: random.Random) -> list[tuple]:
    valid_payload = payload(1, "Socks")
    malformed_payloads = [
        None,
        b"",
        b"{}",
        b"till restarted",
        b"[" + valid_payload + b"]",
        valid_payload[:-1],
        valid_payload + b" x",
        b"\xff{",
        b"7",
    ]
    overrides = [
        {"Sale_ID": "7"},
        {"Sale_ID": 2**63},
        {"Sale_ID": None},
        {"Quantity_Sold": 2.0},
        {"Quantity_Sold": [1]},
        {"Each_Price": "1.50"},
        {"Each_Price": 1e10},
        {"Each_Price": True},
        {"Sales": 19.470000000000002},
        {"Sales": -0.125},
        {"Sale_Date": "2024-02-30 10:00:00"},
        {"Sale_Date": "2000-01-01 00:00:07"},
        {"Sale_Date": "2024-03-10 02:30:00"},
        {"Sale_Date": 20240101},
        {"SALE_ID": 5, "Till": {"Sale_ID": 6}},
    ]
    gaps_seconds = [0, 0, 0.001, 1, 1799.5, 3599.999, 3600, 3600.001, 130_000]
    rows, message_time = [], at("2023-12-01 08:00")
    for offset in range(900):
        message_time += dt.timedelta(seconds=rng.choice(gaps_seconds))
        sold_at = (
            message_time
            - dt.timedelta(seconds=rng.choice([-5, 0, 3600, 3601, 4_000_000]))
        ).isoformat(" ", "seconds")
        override = rng.choice(overrides) if rng.random() < 0.25 else {}
        new_payload = payload(
            FIRST_ID + rng.randrange(700),
            _random_product_name(rng),
            rng.choice([1, 2, 9, -6, 0]),
            2.5,
            sold_at,
            **override,
        )
        duplicate_payload = rng.choice(rows[-3:])[3] if rows else new_payload
        rows.append(
            (
                rng.randrange(3),
                offset,
                message_time,
                rng.choice(
                    [
                        new_payload,
                        new_payload,
                        new_payload,
                        duplicate_payload,
                        rng.choice(malformed_payloads),
                    ]
                ),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_opening_stock(rng: random.Random) -> list[tuple]:
    return [
        (name, rng.choice([0, 10, 40, 300, 5000]))
        for name in [*STOCKED_NAMES, *PLAIN_NAMES[:20], "Unsold"]
    ]


def _generate_stock_revisions(rng: random.Random) -> list[tuple]:
    rows = []
    for revision_id in range(90):
        revision_time = rng.choice(
            [
                _random_timestamp(rng, "2021-06-01", 1100),
                at("2023-02-01 12:00"),
                at("2023-05-01"),
                None,
            ]
        )
        rows.append(
            (
                _random_product_name(rng),
                rng.choice([0, 30, 200, 2000, None]),
                revision_id,
                revision_time,
            )
        )
    return rows + rows[:10]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all six tables as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        sale_history=_generate_sale_history(rng),
        raw_orders=_generate_raw_orders(rng),
        extract_files=_generate_extract_files(rng),
        sale_messages=_generate_sale_messages(rng),
        opening_stock=_generate_opening_stock(rng),
        stock_revisions=_generate_stock_revisions(rng),
    )
