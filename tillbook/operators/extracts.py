"""Parsing of CSV extracts with varying schemas, given as rows of ``file_name`` and ``csv_text``.

Spark's CSV reader matches columns by position, so these operators use each file's own header instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.cells import integer_value, is_number, parse_iso_timestamp
from tillbook.functions.csv_text import parse_header, split_cells, split_lines, unquote
from tillbook.operators.cleaning import empty_to_null
from tillbook.operators.frames import (
    with_columns_evaluated_once,
    get_shuffle_partitions,
)
from tillbook.schemas import EXTRACT_HEADERS, OPTIONAL_EXTRACT_HEADERS

LINES_PER_PIECE = 2_000

_KNOWN_HEADERS = EXTRACT_HEADERS | OPTIONAL_EXTRACT_HEADERS


def _split_header_and_body(files: DataFrame, distinct_lines: bool = False) -> DataFrame:
    """Split files into chunks of ``body`` lines with their ``header``, repartitioned to avoid file size skew."""
    body = F.slice("lines", 2, F.size("lines"))
    parsed = with_columns_evaluated_once(
        files, {"lines": split_lines(F.col("csv_text"))}
    ).select(
        "file_name",
        parse_header(F.get("lines", 0)).alias("header"),
        (F.array_distinct(body) if distinct_lines else body).alias("body"),
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("body"), F.lit(1)), F.lit(LINES_PER_PIECE)
    )
    chunks = F.posexplode(
        F.transform(chunk_starts, lambda start: F.slice("body", start, LINES_PER_PIECE))
    )
    chunked = parsed.select("file_name", "header", chunks.alias("piece", "body"))
    return chunked.repartition(
        get_shuffle_partitions(files), "file_name", "piece"
    ).drop("piece")


def union_extracts(files: DataFrame, distinct_within_file: bool = False) -> DataFrame:
    """Union the data lines of all files, aligning columns by header name. Also supports streaming input.

    Missing columns, cells missing from a short line and empty cells become null. ``distinct_within_file`` drops
    duplicate lines within each file up front, so a downstream deduplication does not have to shuffle them.
    """
    positions = F.array(
        *[
            F.array_position("header", name).cast("int") - 1
            for name in _KNOWN_HEADERS.values()
        ]
    )
    lines = (
        _split_header_and_body(files, distinct_within_file)
        .withColumn("positions", positions)
        .select("file_name", "positions", F.explode("body").alias("line"))
    )
    cells = with_columns_evaluated_once(lines, {"cells": split_cells(F.col("line"))})
    aligned_cols = [
        unquote(F.get("cells", F.col("positions")[index])).alias(column)
        for index, column in enumerate(_KNOWN_HEADERS)
    ]
    return empty_to_null(cells.select("file_name", *aligned_cols), list(_KNOWN_HEADERS))


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, timestamp or string) for each column of each file."""
    lines = _split_header_and_body(files).select(
        "file_name", "header", F.explode_outer("body").alias("line")
    )
    values = (
        with_columns_evaluated_once(lines, {"cells": split_cells(F.col("line"))})
        .select(
            "file_name", "cells", F.posexplode("header").alias("index", "column_name")
        )
        .withColumn("value", F.nullif(unquote(F.get("cells", "index")), F.lit("")))
    )
    value, n_values = F.col("value"), F.count("value")
    inferred_type = (
        F.when(n_values == 0, "string")
        .when(F.count(integer_value(value)) == n_values, "bigint")
        .when(F.count_if(is_number(value)) == n_values, "double")
        .when(F.count(parse_iso_timestamp(F.trim(value))) == n_values, "timestamp")
        .otherwise("string")
    )
    return values.groupBy(
        "file_name", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(n_values.alias("n_values"), inferred_type.alias("inferred_type"))
