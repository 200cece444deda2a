"""Checkout messages: encoding, decoding, validation and reconciliation with the sales history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.payloads import (
    event_field,
    parse_payload,
    sale_as_json,
    validate_event,
)
from tillbook.operators.cleaning import empty_to_null
from tillbook.operators.frames import with_columns_evaluated_once
from tillbook.schemas import SALE_COLUMNS, SALE_HEADERS


def encode_events(sales: DataFrame) -> DataFrame:
    """Serialize each sales line as a JSON ``message``."""
    return empty_to_null(sales, ["product"]).select(sale_as_json().alias("message"))


def decode_events(
    messages: DataFrame, columns: Sequence[str] = SALE_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode each batch or streaming message into an event, preceded by the passthrough columns in ``keep``.

    A malformed field becomes null without affecting the others, and a malformed ``payload`` yields all nulls,
    so no message can fail the job. Only the fields in ``columns`` are converted.
    """
    parsed = with_columns_evaluated_once(
        messages, {"_parsed": parse_payload(F.col("payload"), columns)}
    )
    events = parsed.withColumn(
        "_event", validate_event(F.col("_parsed"), F.col("payload"))
    )
    return events.select(
        *keep,
        *[event_field(F.col("_event"), column).alias(column) for column in columns]
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return unreadable, incomplete or inconsistent messages with their raw payloads."""
    events = decode_events(
        messages, keep=["topic_partition", "topic_offset", "payload"]
    )
    null_fields = F.concat_ws(
        ",", *[F.when(F.isnull(column), key) for column, key in SALE_HEADERS.items()]
    )
    checked = with_columns_evaluated_once(events, {"null_fields": null_fields})
    reason = (
        F.when(F.col("null_fields") == ",".join(SALE_HEADERS.values()), "unreadable")
        .when(F.col("null_fields") != "", "incomplete")
        .when(
            F.col("sales") != F.col("quantity_sold") * F.col("each_price"),
            "amount_mismatch",
        )
    )
    classified = checked.select(
        "topic_partition",
        "topic_offset",
        reason.alias("reason"),
        "null_fields",
        "payload",
    )
    return classified.filter(F.isnotnull("reason"))


def reconcile_replay(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Return order-product pairs whose line counts or units differ between the history and its topic replay.

    The replay covers the days from the first message's arrival through the history's last sale.
    """
    replay_start = messages.agg(
        F.min("broker_time").cast("date").cast("timestamp_ntz")
    ).scalar()
    replay_end = history.agg(
        F.date_add(F.max("sale_date").cast("date"), 1).cast("timestamp_ntz")
    ).scalar()
    columns = ["sale_id", "product", "quantity_sold", "sale_date"]
    lines = (
        history.select(*columns, F.lit(True).alias("stored"))
        .unionByName(
            decode_events(messages, columns).withColumn("stored", F.lit(False))
        )
        .dropna(subset=["sale_id", "product"])
        .filter(
            (F.col("sale_date") >= replay_start) & (F.col("sale_date") < replay_end)
        )
    )
    is_history = F.col("stored")
    units = F.zeroifnull("quantity_sold")
    totals = lines.groupBy("sale_id", "product").agg(
        F.count_if(is_history).alias("history_lines"),
        F.count_if(~is_history).alias("message_lines"),
        F.sum(F.when(is_history, units).otherwise(0)).alias("history_units"),
        F.sum(F.when(~is_history, units).otherwise(0)).alias("message_units"),
    )
    status = (
        F.when(F.col("message_lines") == 0, "missing")
        .when(F.col("history_lines") == 0, "unexpected")
        .when(F.col("history_lines") != F.col("message_lines"), "different")
        .when(F.col("history_units") != F.col("message_units"), "different")
    )
    return totals.withColumn("status", status).filter(F.isnotnull("status"))
