"""CSV readers and writers for order extracts, prepared sales and the stock list.

All files have a header row and escape quotes inside quoted fields by doubling them. Leading and trailing whitespace
is preserved, and empty fields are null. Each output is a directory of part files that is overwritten on rerun.

With ``multi_line``, quoted fields may contain line breaks and each part file is read by one task. Without it, each
line is a row and large files are read in parallel. It is enabled by default for sales and stock, whose part files
are bounded in size, and disabled for extracts, where a stray quote or line ending must not corrupt subsequent rows.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.csv_text import parse_header
from tillbook.operators.frames import broadcast_if_small
from tillbook.schemas import (
    EXTRACT_HEADERS,
    ORDER_COLUMNS,
    SALE_HEADERS,
    SALES,
    STOCK_HEADERS,
    STOCK_LIST,
)
from tillbook.sources import files

ROWS_PER_PART = 2_000_000

_FILE_PATH_COLUMN = "_metadata.file_path"


def _build_csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(
        header=True, escape='"', enforceSchema=False, multiLine=multi_line
    )


def _read_by_name(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    schema: StructType,
    multi_line: bool,
) -> DataFrame:
    """Read typed columns by header name, ignoring extra columns. All part files must have the same header.

    A value that cannot be parsed as its column's type fails the job instead of becoming null.
    """
    actual_headers = _build_csv_reader(spark, multi_line).csv(path).columns
    types = {
        header.lower(): schema[column].dataType for column, header in headers.items()
    }
    if missing := [
        header
        for header in headers.values()
        if header.lower() not in map(str.lower, actual_headers)
    ]:
        raise ValueError(f"The CSV header of {path} lacks {', '.join(missing)}.")
    csv_schema = StructType(
        [
            StructField(header, types.get(header.lower(), StringType()))
            for header in actual_headers
        ]
    )
    df = _build_csv_reader(spark, multi_line).csv(path, csv_schema, mode="FAILFAST")
    return df.select(
        *[F.col(header).alias(column) for column, header in headers.items()]
    )


def _write(
    df: DataFrame, path: str, headers: Mapping[str, str], compressed: bool
) -> None:
    files.require_safe_to_overwrite(df.sparkSession, path)
    output_df = df.select(
        *[
            F.col(column).cast("string").alias(header)
            for column, header in headers.items()
        ]
    )
    write_options = (
        files.COMPRESSED_TEXT_OPTIONS
        if compressed
        else {"maxRecordsPerFile": ROWS_PER_PART}
    )
    output_df.write.options(**write_options).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_header_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1-based header position of each order column per ``file``, or 0 if the column is missing."""
    first_block_df = spark.read.text(folder).filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    )
    return (
        first_block_df.select(
            F.col(_FILE_PATH_COLUMN).alias("file"),
            "value",
            F.monotonically_increasing_id().alias("number"),
        )
        .groupBy("file")
        .agg(parse_header(F.min_by("value", "number")).alias("header"))
        .select(
            "file",
            *[
                F.array_position("header", name).alias(column)
                for column, name in EXTRACT_HEADERS.items()
            ],
        )
    )


def _read_mixed_layouts(
    spark: SparkSession, folder: str, multi_line: bool
) -> DataFrame:
    """Read fields by position, then map them to columns using each file's header."""
    positions_df = broadcast_if_small(_read_header_positions(spark, folder))
    num_columns = positions_df.agg(F.max(F.greatest(*ORDER_COLUMNS))).first()[0] or 1
    positional_schema = StructType(
        [StructField(f"cell_{index}", StringType()) for index in range(num_columns)]
    )
    raw_df = _build_csv_reader(spark, multi_line).csv(
        folder, positional_schema, enforceSchema=True
    )
    values = F.array(*positional_schema.names)
    return (
        raw_df.select(
            "*",
            F.col(_FILE_PATH_COLUMN).alias("file"),
            F.col("_metadata.file_name").alias("source_file"),
        )
        .join(positions_df, "file")
        .select(
            *[
                F.get(values, F.col(name).cast("int") - 1).alias(name)
                for name in ORDER_COLUMNS
            ],
            "source_file",
        )
    )


def read_extracts(
    spark: SparkSession,
    folder: str,
    mixed_layouts: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read all extracts in ``folder`` as six string columns plus ``source_file``.

    By default, a file with a non-standard header fails the read. With ``mixed_layouts``, each file's columns are
    aligned by name instead, at the cost of an extra pass to read the headers.
    """
    if mixed_layouts:
        return _read_mixed_layouts(spark, folder, multi_line)
    csv_schema = StructType(
        [StructField(header, StringType()) for header in EXTRACT_HEADERS.values()]
    )
    raw_df = _build_csv_reader(spark, multi_line).csv(folder, csv_schema)
    return raw_df.select("*", "_metadata.file_name").toDF(
        *EXTRACT_HEADERS, "source_file"
    )


def stream_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream with one row of ``file_name`` and ``csv_text`` per file arriving in ``folder``."""
    files_df = spark.readStream.text(folder, wholetext=True)
    return files_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("csv_text"),
    )


def write_extracts(raw: DataFrame, folder: str, compressed: bool = False) -> None:
    _write(raw, folder, EXTRACT_HEADERS, compressed)


def read_sales(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return _read_by_name(spark, path, SALE_HEADERS, SALES, multi_line)


def write_sales(sales: DataFrame, path: str, compressed: bool = False) -> None:
    _write(sales, path, SALE_HEADERS, compressed)


def read_stock(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    return _read_by_name(spark, path, STOCK_HEADERS, STOCK_LIST, multi_line)


def write_stock(stock: DataFrame, path: str, compressed: bool = False) -> None:
    _write(stock, path, STOCK_HEADERS, compressed)


def read_with_inferred_schema(
    spark: SparkSession,
    path: str,
    as_text: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read any CSV file, using its header for column names. Schema inference costs an extra pass.

    Columns in ``as_text`` are read as strings even if they look numeric, so names such as 007 and 7 stay distinct.
    """
    inferred_schema = (
        _build_csv_reader(spark, multi_line).csv(path, inferSchema=True).schema
    )
    fields = [
        StructField(field.name, StringType()) if field.name in as_text else field
        for field in inferred_schema
    ]
    return _build_csv_reader(spark, multi_line).csv(path, StructType(fields))
