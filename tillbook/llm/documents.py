"""Shared helpers for projecting, batching and filtering document DataFrames."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slices_by_weight
from tillbook.operators.frames import broadcast_if_small


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that sorts by id (nulls first) and distinguishes texts that share an id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_key_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches by ``text`` size to bound task memory. Individual texts are never split."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + 16, max_bytes
        ):
            yield batch[row_slice]


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join with ``excluded`` on ``doc_id``. Texts are shuffled only if the id set is too large to broadcast."""
    ids = broadcast_if_small(
        excluded.select(F.col("doc_id").alias("unwanted")).distinct()
    )
    return documents.join(ids, documents["doc_id"] == ids["unwanted"], "left_anti")
