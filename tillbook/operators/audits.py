"""Data quality audits of the blank, duplicate and header rows that cleaning removes from raw order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import (
    drop_duplicate_rows,
    drop_empty_rows,
    empty_to_null,
    is_blank_row,
    is_header_row,
)
from tillbook.operators.frames import get_shuffle_partitions
from tillbook.schemas import EXTRACT_HEADERS, ORDER_COLUMNS

COPIES_PER_CHUNK = 10_000


def _count_occurrences(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*ORDER_COLUMNS).agg(F.count("*").alias("copies"))


def audit_stages(raw: DataFrame) -> DataFrame:
    """Count rows and nulls per column after each cleaning stage, in a single pass over the data."""
    # The number of rows each distinct line contributes at each stage.
    weights = {
        "raw": F.col("copies"),
        "no_blanks": F.when(~is_blank_row(), F.col("copies")),
        "no_duplicates": F.when(~is_blank_row(), 1),
        "no_headers": F.when(~is_blank_row() & ~is_header_row(), 1),
    }
    dtypes = dict(raw.dtypes)
    column_stats = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(column).alias("column_name"),
            F.lit(dtypes[column]).alias("data_type"),
            F.sum(stage).alias("n_rows"),
            F.lit(len(ORDER_COLUMNS)).alias("n_columns"),
            F.sum(F.when(F.isnotnull(column), F.col(stage))).alias("non_null"),
        )
        for stage in weights
        for column in ORDER_COLUMNS
    ]
    return (
        _count_occurrences(empty_to_null(raw))
        .withColumns(weights)
        .agg(F.array(*column_stats).alias("figures"))
        .select(F.inline("figures"))
        .fillna(0)
        .withColumn("n_null", F.col("n_rows") - F.col("non_null"))
    )


def get_duplicate_rows(raw: DataFrame, chunk_size: int = COPIES_PER_CHUNK) -> DataFrame:
    """Return the n - 1 duplicates of each non-blank row that occurs n times.

    Rows are counted and then exploded in chunks to avoid skew, so no single task has to generate all duplicates of
    a row. The chunk size grows with the square root of the count, keeping both chunk size and chunk count manageable.
    """
    step = F.greatest(F.lit(chunk_size), F.ceil(F.sqrt("copies")))
    chunks = (
        _count_occurrences(drop_empty_rows(raw))
        .filter(F.col("copies") > 1)
        .withColumn("first", F.explode(F.sequence(F.lit(2), "copies", step)))
        .repartition(get_shuffle_partitions(raw), *ORDER_COLUMNS, "first")
    )
    chunk_end = F.least(F.col("first") + step - 1, F.col("copies"))
    return chunks.withColumn("copy", F.explode(F.sequence("first", chunk_end))).select(
        *ORDER_COLUMNS
    )


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Count first occurrences and duplicates among non-blank rows."""
    counts_by_flag = F.create_map(
        F.lit(False), F.count("*"), F.lit(True), F.sum(F.col("copies") - 1)
    )
    return (
        _count_occurrences(drop_empty_rows(raw))
        .agg(counts_by_flag.alias("classes"))
        .select(F.explode("classes").alias("is_duplicate", "n"))
        .filter(F.col("n") > 0)
    )


def count_header_token_patterns(raw: DataFrame) -> DataFrame:
    """Count distinct rows by which columns contain a header name. This also detects altered header rows."""
    flags = [
        F.col(column)
        .isin(*EXTRACT_HEADERS.values())
        .eqNullSafe(True)
        .alias(f"{column}_is_header")
        for column in ORDER_COLUMNS
    ]
    return (
        drop_duplicate_rows(drop_empty_rows(raw))
        .groupBy(*flags)
        .agg(F.count("*").alias("n"))
    )
