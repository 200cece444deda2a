"""Tests for parsing cell values, CSV text and messages. The malformed inputs are synthetic."""

import csv
import io
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    payload,
    collect_rows,
    sale,
    table,
)
from tillbook.functions.cells import integer_value, price_value, sale_time_value
from tillbook.operators import extracts
from tillbook.operators.events import decode_events, encode_events
from tillbook.queries.extracts import INFERRED_TYPES_SQL
from tillbook.schemas import EXTRACT_HEADERS, SALES
from tillbook.sources.tables import read_table

INTEGER_CASES = {" +17 ": 17, "-007": -7, str(2**63 - 1): 2**63 - 1}
INTEGER_CASES |= dict.fromkeys(
    [str(2**63), "2.0", "1e3", "two", "1 2", "\t5", "5\n", "-", " ", None]
)

PRICE_CASES = {
    "7": Decimal(7),
    "7.125": Decimal("7.13"),
    " -7.125": Decimal("-7.13"),
    "0.00" + "4" * 60: Decimal(0),
}
PRICE_CASES |= dict.fromkeys(
    ["9999999999.995", ".5", "5.", "1e2", "$6.49", "12,40", "NaN", None]
)

TIMESTAMP_CASES = {
    "2024-03-10 02:30:15": at("2024-03-10 02:30:15"),
    " 02/29/2024 10:15 ": at("2024-02-29 10:15"),
    "12/31/95 23:59": at("2095-12-31 23:59"),
}
TIMESTAMP_CASES |= dict.fromkeys(
    [
        "02/29/23 10:15",
        "31/12/24 09:00",
        "01/01/24 24:00",
        "1/5/24 9:05",
        "01-05-24 09:05",
        "2024-01-01",
    ]
    + [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00Z",
        "0000-01-01 00:00:00",
        None,
    ]
)


@pytest.mark.parametrize(
    "read, expected",
    [
        (integer_value, INTEGER_CASES),
        (price_value, PRICE_CASES),
        (sale_time_value, TIMESTAMP_CASES),
    ],
)
def test_cells_are_parsed_strictly(spark, read, expected):
    cells = spark.createDataFrame([(text,) for text in expected], "cell string")
    assert dict(collect_rows(cells.select("cell", read(F.col("cell"))))) == expected


@pytest.mark.parametrize("lines_per_piece", [7, 10**6])
def test_extract_parsing_matches_csv_module(
    spark, awkward_dir, monkeypatch, lines_per_piece
):
    monkeypatch.setattr(extracts, "LINES_PER_PIECE", lines_per_piece)
    files = read_table(spark, awkward_dir, "extract_files")
    expected = []
    for name, text in collect_rows(files):
        rows = [
            row
            for row in csv.reader(io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}")))
            if row
        ]
        for row in rows[1:]:
            record = dict(zip(rows[0], row))
            expected.append(
                (
                    name,
                    *[
                        record.get(header) or None
                        for header in [*EXTRACT_HEADERS.values(), "Till"]
                    ],
                )
            )
    assert_rows(extracts.union_extracts(files), expected)
    assert_matches_sql(
        extracts.infer_column_types(files), INFERRED_TYPES_SQL, awkward_dir
    )


def _decode(spark, payloads):
    messages = spark.createDataFrame([(value,) for value in payloads], "payload binary")
    return {
        row[0]: row[1:]
        for row in collect_rows(decode_events(messages, keep=["payload"]))
    }


def test_invalid_field_decodes_to_null_without_affecting_others(spark):
    valid_row = sale(1, "Hat", 2, "1.50", "2024-01-01 10:00")
    invalid_values = [
        ("Sale_ID", ["1", 1.0, 2**63, {"a": 1}, None]),
        ("Product", [None]),
        ("Quantity_Sold", ["2", 1.5, True, [2]]),
        ("Each_Price", ["1.5", 1e10, True, {}]),
        (
            "Sale_Date",
            [
                "2024-02-30 10:00:00",
                "03/18/24 16:40",
                " 2024-01-01 10:00:00",
                1704103200,
            ],
        ),
        ("Sales", ["3", 1e16, 1e300, []]),
    ]
    expected = {
        payload(1, "Hat", 2, 1.5, **{key: value}): (
            *valid_row[:index],
            None,
            *valid_row[index + 1 :],
        )
        for index, (key, values) in enumerate(invalid_values)
        for value in values
    }
    assert _decode(spark, expected) == expected


def test_malformed_payload_decodes_to_all_nulls(spark):
    valid = payload(1, "Hat")
    truncated = [valid[:length] for length in range(len(valid))]
    malformed = [
        None,
        b"null",
        b"7",
        b"[" + valid + b"]",
        valid + valid,
        valid + b"}",
        valid.replace(b'"', b"'"),
    ]
    malformed += [valid.replace(b"Hat", b"\xff"), valid.lower()]
    malformed += [
        valid + b',"x":1',
        valid + b',"complete":true} junk',
        valid + b"," + valid,
        valid + b',{"seal":0}] junk',
    ]
    malformed += [
        b'{"Sale_ID":3,"Sales":NaN}',
        b'{"x":Infinity,"Sale_ID":3}',
        b'{"Sale_ID":3,"x":[0',
    ]
    assert set(_decode(spark, truncated + malformed).values()) == {(None,) * 6}


def test_amounts_round_to_cents_half_away_from_zero(spark):
    amounts = {
        "19.470000000000002": "19.47",
        "1.005": "1.01",
        "-0.005": "-0.01",
        "12": "12",
        "1.5e2": "150",
    }
    decoded = _decode(spark, [f' {{"Sales":{text}}}\n'.encode() for text in amounts])
    assert [event[-1] for event in decoded.values()] == [
        Decimal(rounded) for rounded in amounts.values()
    ]


def test_encoding_writes_explicit_nulls_and_truncates_to_seconds(spark):
    sales = table(spark, SALES, [sale(1, "", 2, None, "2024-03-10 02:30:15.9")])
    [(message,)] = collect_rows(encode_events(sales))
    assert list(json.loads(message).items()) == [
        ("Sale_ID", 1),
        ("Product", None),
        ("Quantity_Sold", 2),
        ("Each_Price", None),
        ("Sale_Date", "2024-03-10 02:30:15"),
        ("Sales", None),
    ]
