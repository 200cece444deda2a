"""Helpers for building small synthetic corpora in corpus operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "document lines words score terms row carried matches part ids position hash unwanted _salt col "
    "class_id n_links n_bytes payload sha1 cell distance secrets group_size count"
).split() + ["a.b", "two words"]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé".split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    columns = list(zip(*rows)) or [[] for _ in column_types]
    return spark.createDataFrame(pa.table(columns, schema=pa.schema(column_types)))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES],
        F.lit(None).cast("string").alias("lang")
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
