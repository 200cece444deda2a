"""Serialize and parse checkout messages: one UTF-8 JSON object per order line."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType

from tillbook.functions.cells import parse_iso_timestamp
from tillbook.schemas import SALE_HEADERS, SALES

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Field types for parsing. Spark would coerce quoted numbers to decimals and accept other timestamp formats, so until
# validation, monetary fields stay variants (which preserve the JSON type) and the timestamp stays a string.
_JSON_FIELD_TYPES = {
    "sale_id": "bigint",
    "product": "string",
    "quantity_sold": "bigint",
    "each_price": "variant",
    "sale_date": "string",
    "sales": "variant",
}


def sale_as_json() -> Column:
    """Serialize the six sale columns as single-line JSON, including null fields."""
    fields = [F.col(column).alias(key) for column, key in SALE_HEADERS.items()]
    return F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT},
    )


def payload_text(payload: Column) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def _payload_checksum(payload: Column) -> Column:
    return F.xxhash64(payload)


def parse_payload(payload: Column, columns: Sequence[str]) -> Column:
    """Parse the given sale columns from the payload, as input for :func:`validate_event`.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is parsed as the first
    element of an array whose second element holds the payload's checksum, which the payload itself cannot forge.
    """
    fields = ", ".join(
        f"{SALE_HEADERS[column]}: {_JSON_FIELD_TYPES[column]}" for column in columns
    )
    wrapped_json = F.concat(
        F.lit("["),
        payload_text(payload),
        F.lit(',{"seal":'),
        _payload_checksum(payload).cast("string"),
        F.lit("}]"),
    )
    return F.from_json(
        wrapped_json, f"array<struct<{fields}, seal: bigint>>", _STRICT_JSON_OPTIONS
    )


def validate_event(parsed: Column, payload: Column) -> Column:
    """Return the event struct for :func:`event_field`, or null unless the payload is exactly one JSON object."""
    return F.when(
        (F.size(parsed) == 2)
        & (F.get(parsed, 1)["seal"] == _payload_checksum(payload)),
        F.get(parsed, 0),
    )


def event_field(event: Column, column: str) -> Column:
    """Extract a sale column from an event, returning null if it is missing, of the wrong type, invalid or too large."""
    value = event[SALE_HEADERS[column]]
    data_type = SALES[column].dataType
    if isinstance(data_type, DecimalType):
        value = F.when(
            ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
            value.try_cast(data_type),
        )
    elif isinstance(data_type, TimestampNTZType):
        value = parse_iso_timestamp(value)
    return value
