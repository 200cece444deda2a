"""Queries that read and audit the order extracts."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import audits, cleaning, extracts
from tillbook.operators.frames import spread
from tillbook.schemas import ORDER_COLUMNS
from tillbook.sources import csv_files
from tillbook.sources.tables import export_csv, read_table


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders").select(*ORDER_COLUMNS)


def scan_csv_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw order lines through a directory of CSV extracts."""
    csv_dir = export_csv(spark, data_dir, "raw_orders")
    return csv_files.read_extracts(spark, csv_dir, multi_line=True).select(
        *ORDER_COLUMNS
    )


ORDER_CELLS_SQL = """
SELECT nullif(COLUMNS(* EXCLUDE (source_file)), '') FROM raw_orders
"""


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines with at least one non-empty field."""
    return cleaning.drop_empty_rows(_read_raw_orders(spark, data_dir))


NON_BLANK_LINES_SQL = f"""
SELECT * FROM ({ORDER_CELLS_SQL}) WHERE coalesce({", ".join(ORDER_COLUMNS)}) IS NOT NULL
"""


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the non-blank raw order lines."""
    return cleaning.drop_duplicate_rows(drop_empty_rows(spark, data_dir))


DISTINCT_LINES_SQL = f"""
SELECT DISTINCT * FROM ({NON_BLANK_LINES_SQL})
"""


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated header rows from the deduplicated, non-blank raw order lines."""
    return cleaning.drop_header_rows(drop_duplicates(spark, data_dir))


ORDER_LINES_SQL = f"""
SELECT * FROM ({DISTINCT_LINES_SQL}) WHERE order_id IS DISTINCT FROM 'Order ID'
"""


def audit_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, data types and null counts of the raw order lines after each cleaning stage."""
    return audits.audit_stages(_read_raw_orders(spark, data_dir))


STAGE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{column}' AS column_name, 'string' AS data_type, count(*) AS n_rows,
           6 AS n_columns, count({column}) AS non_null, count(*) - count({column}) AS n_null
    FROM ({stage_sql})
    """
    for stage, stage_sql in {
        "raw": ORDER_CELLS_SQL,
        "no_blanks": NON_BLANK_LINES_SQL,
        "no_duplicates": DISTINCT_LINES_SQL,
        "no_headers": ORDER_LINES_SQL,
    }.items()
    for column in ORDER_COLUMNS
)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw order lines, excluding the first occurrence of each."""
    return audits.get_duplicate_rows(_read_raw_orders(spark, data_dir))


DUPLICATE_ROWS_SQL = f"""
({NON_BLANK_LINES_SQL}) EXCEPT ALL ({DISTINCT_LINES_SQL})
"""


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first occurrences and duplicates among the raw order lines."""
    return audits.count_duplicates(_read_raw_orders(spark, data_dir))


DUPLICATE_COUNTS_SQL = f"""
SELECT false AS is_duplicate, count(*) AS n FROM ({DISTINCT_LINES_SQL}) HAVING n > 0
UNION ALL
SELECT true, count(*) AS n FROM ({DUPLICATE_ROWS_SQL}) HAVING n > 0
"""


def header_token_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw order lines, grouped by which fields contain a header name."""
    return audits.count_header_token_patterns(_read_raw_orders(spark, data_dir))


HEADER_TOKEN_PATTERNS_SQL = rf"""
SELECT *, count(*) AS n
FROM (
    SELECT coalesce(
        COLUMNS(*) IN ('Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date', 'Purchase Address'),
        false
    ) AS "\0_is_header"
    FROM ({DISTINCT_LINES_SQL})
)
GROUP BY ALL
"""


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all branch extracts, aligning their columns by header name."""
    return extracts.union_extracts(spread(read_table(spark, data_dir, "extract_files")))


SPLIT_FILES_SQL = r"""
SELECT file_name, lines[1] AS header, lines[2:] AS body
FROM (
    SELECT file_name, [
        [
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN string_split_regex(ltrim(csv_text, chr(65279)), '\r?\n') IF line <> ''
    ] AS lines
    FROM extract_files
)
"""

ALIGNED_LINES_SQL = f"""
SELECT file_name,
       nullif(cells[list_position(header, 'Order ID')], '') AS order_id,
       nullif(cells[list_position(header, 'Product')], '') AS product,
       nullif(cells[list_position(header, 'Quantity Ordered')], '') AS quantity_ordered,
       nullif(cells[list_position(header, 'Price Each')], '') AS price_each,
       nullif(cells[list_position(header, 'Order Date')], '') AS order_date,
       nullif(cells[list_position(header, 'Purchase Address')], '') AS purchase_address,
       nullif(cells[list_position(header, 'Till')], '') AS till
FROM (SELECT file_name, header, unnest(body) AS cells FROM ({SPLIT_FILES_SQL}))
"""


def infer_extract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each branch extract."""
    return extracts.infer_column_types(
        spread(read_table(spark, data_dir, "extract_files"))
    )


INFERRED_TYPES_SQL = rf"""
WITH headers AS (
    SELECT file_name, body, unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS position
    FROM ({SPLIT_FILES_SQL})
), cells AS (
    SELECT file_name, position, column_name,
           trim(nullif(unnest([line[position] FOR line IN body] || [NULL]), ''), ' ') AS cell
    FROM headers
)
SELECT file_name, position, column_name, count(cell) AS n_values,
       CASE
           WHEN n_values = 0 THEN 'string'
           WHEN count(try_cast(cell AS BIGINT)) FILTER (cell SIMILAR TO '[+-]?\d+') = n_values THEN 'bigint'
           WHEN bool_and(cell SIMILAR TO '[+-]?\d+(\.\d+)?') THEN 'double'
           WHEN count(*) FILTER (strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell) = n_values
               THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM cells
GROUP BY file_name, position, column_name
"""
