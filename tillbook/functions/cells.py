"""Parse string cells into typed values. Every parser returns null for invalid input.

Spark's casts are lenient (``1e3``, ``2024-1-5``, a time zone suffix), so input is validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import AMOUNT, PRICE

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# yyyy-MM-dd HH:mm:ss
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def integer_value(cell: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, ignoring surrounding spaces."""
    text = F.trim(cell)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_number(cell: Column) -> Column:
    """Return whether the cell consists of digits with an optional sign and an optional fractional part."""
    return F.trim(cell).rlike(_NUMBER_PATTERN)


def price_value(cell: Column) -> Column:
    """Parse a price, rounding to the nearest cent with ties away from zero."""
    return F.when(is_number(cell), F.trim(cell).try_cast(PRICE))


def parse_iso_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, independent of the session time zone."""
    return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def sale_time_value(cell: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss``, ``MM/dd/yyyy HH:mm`` or ``MM/dd/yy HH:mm`` (read as 20yy) timestamp."""
    text = F.trim(cell)

    def format_as_iso(year: Column) -> Column:
        date = F.concat_ws("-", year, F.substring(text, 1, 2), F.substring(text, 4, 2))
        return F.concat(date, F.substring(text, -6, 6), F.lit(":00"))

    return parse_iso_timestamp(
        F.when(
            text.like("__/__/__ __:__"),
            format_as_iso(F.concat(F.lit("20"), F.substring(text, 7, 2))),
        )
        .when(text.like("__/__/____ __:__"), format_as_iso(F.substring(text, 7, 4)))
        .otherwise(text)
    )


def line_amount(quantity: Column, price: Column) -> Column:
    """Return quantity times price, or null if the result overflows the ``AMOUNT`` type."""
    return (quantity * price).try_cast(AMOUNT)
