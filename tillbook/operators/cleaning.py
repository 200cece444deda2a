"""Clean raw order lines and parse their string columns into typed sales.

Deduplication runs on the raw strings, before the address is dropped. Lines that differ only in address are separate
sales even though they look identical afterwards, so cleaned sales are never deduplicated again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.cells import (
    integer_value,
    line_amount,
    price_value,
    sale_time_value,
)
from tillbook.operators.frames import with_columns_evaluated_once
from tillbook.schemas import EXTRACT_HEADERS, ORDER_COLUMNS, SALE_COLUMNS
from tillbook.session import materialize


def empty_to_null(df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    return df.withColumns({column: F.nullif(column, F.lit("")) for column in columns})


def is_blank_row() -> Column:
    return F.coalesce(*ORDER_COLUMNS).isNull()


def is_header_row() -> Column:
    """Return whether the row is a repeated header, as found in concatenated files."""
    return F.col("order_id").eqNullSafe(EXTRACT_HEADERS["order_id"])


def drop_empty_rows(raw: DataFrame) -> DataFrame:
    """Drop rows in which every order column is null or empty. Partially filled rows are kept."""
    return empty_to_null(raw).filter(~is_blank_row())


def drop_header_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(~is_header_row())


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate rows on all six order columns."""
    return raw.select(*ORDER_COLUMNS).distinct()


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Add the typed sale columns and ``reason``: the first validation failure, or null if the line is valid."""
    parsed_columns = {
        "sale_id": integer_value(F.col("order_id")),
        "quantity_sold": integer_value(F.col("quantity_ordered")),
        "each_price": price_value(F.col("price_each")),
        "sale_date": sale_time_value(F.col("order_date")),
    }
    parsed = with_columns_evaluated_once(raw, parsed_columns).withColumn(
        "sales", line_amount(F.col("quantity_sold"), F.col("each_price"))
    )
    reason = (
        F.when(F.isnull("sale_id"), "bad_id")
        .when(F.isnull("quantity_sold"), "bad_quantity")
        .when(F.isnotnull("price_each") & F.isnull("each_price"), "bad_price")
        .when(F.isnotnull("order_date") & F.isnull("sale_date"), "bad_date")
        .when(F.isnotnull("each_price") & F.isnull("sales"), "bad_amount")
    )
    return parsed.withColumn("reason", reason)


def select_valid_sales(parsed: DataFrame) -> DataFrame:
    """Select the valid sales from the output of :func:`parse_order_lines`."""
    return parsed.filter(F.isnull("reason")).select(*SALE_COLUMNS)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Return typed sales with blank, header, duplicate and invalid rows removed."""
    return select_valid_sales(
        parse_order_lines(drop_duplicate_rows(drop_header_rows(drop_empty_rows(raw))))
    )


def _select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter(F.isnotnull("reason"))
        .groupBy(*ORDER_COLUMNS, "reason")
        .agg(F.min("source_file").alias("source_file"))
        .select(*ORDER_COLUMNS, "source_file", "reason")
    )


def get_rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the distinct lines rejected by :func:`clean_sales`, each with its first source file and the reason."""
    return _select_rejected_lines(
        parse_order_lines(drop_header_rows(drop_empty_rows(raw)))
    )


def split_valid_and_rejected(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`clean_sales` and :func:`get_rejected_lines`, reading and parsing the input once."""
    parsed = materialize(parse_order_lines(drop_header_rows(drop_empty_rows(raw))))
    return select_valid_sales(
        parsed.drop("source_file").distinct()
    ), _select_rejected_lines(parsed)
