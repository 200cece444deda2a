"""Helpers for building test tables and comparing results with expected rows or reference SQL."""

import datetime as dt
import json
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.tables import TABLES


def at(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def sale(sale_id, product, quantity=1, price="1.00", time="2023-01-01 10:00") -> tuple:
    """Build a sales row with the amount computed as quantity times unit price."""
    unit_price = None if price is None else Decimal(price).quantize(Decimal("0.01"))
    timestamp = at(time) if isinstance(time, str) else time
    return (
        sale_id,
        product,
        quantity,
        unit_price,
        timestamp,
        None if unit_price is None else unit_price * quantity,
    )


def payload(
    sale_id, product, quantity=1, price=1.0, time="2024-01-01 10:00:00", **overrides
) -> bytes:
    event = {
        "Sale_ID": sale_id,
        "Product": product,
        "Quantity_Sold": quantity,
        "Each_Price": price,
    }
    return json.dumps(
        {**event, "Sale_Date": time, "Sales": quantity * price, **overrides}
    ).encode()


def arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    data = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in data.columns]))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the result matches the expected rows, including duplicates and ignoring order."""
    actual = _sort_rows(collect_rows(result))
    for actual_row, expected_row in zip(actual, _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    schemas = [
        [(field.name, _type_name(field.type)) for field in data.schema]
        for data in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_rows(actual, collect_rows(expected))
