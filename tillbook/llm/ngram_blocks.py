"""Partition documents into numbered blocks of bounded size, and extract each block's n-grams."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, group_hashes, concat_ranges
from tillbook.llm.documents import select_id_and_text, split_batches
from tillbook.llm.parcels import pack_records, unpack_records
from tillbook.llm.words import hash_ngrams, tokenize_on_whitespace, get_utf8_buffer
from tillbook.operators.frames import broadcast_if_small

# Input text is lower-cased, so no word can collide with these special tokens.
_START, _END = "<S>", "</S>"

_CODE_DTYPE = np.dtype([("code", "<i4")])
_BLOCK_SCHEMA = (
    "struct<doc_ids array<long>, lengths array<int>, words binary, codes binary>"
)

NO_NGRAM = 0


def start_key() -> np.uint64:
    """Return the key of the start token, which is counted as a context but excluded from token totals."""
    return hash_ngrams(tokenize_on_whitespace(pa.array([_START])).hashes, 1)[0]


def _encode(batch: pa.RecordBatch) -> pa.StructArray:
    """Tokenize and dictionary-encode texts, most frequent word first, so later passes need not tokenize them again."""
    padded_texts = pc.binary_join_element_wise(
        _START, pc.ascii_lower(batch["text"].cast(pa.string())), _END, " "
    )
    tokens = pc.ascii_split_whitespace(padded_texts)
    encoded = tokens.flatten().dictionary_encode()
    frequency_order = np.argsort(
        -np.bincount(encoded.indices.to_numpy()), kind="stable"
    )
    index_to_code = np.empty(len(frequency_order), np.int32)
    index_to_code[frequency_order] = np.arange(len(index_to_code))
    words, _ = get_utf8_buffer(
        pc.binary_join_element_wise(encoded.dictionary.take(frequency_order), "", " ")
    )
    fields = {
        "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        "lengths": pa.ListArray.from_arrays([0, len(batch)], tokens.value_lengths()),
        "words": [zstandard.compress(words)],
        "codes": [
            pack_records(
                index_to_code.take(encoded.indices.to_numpy()).view(_CODE_DTYPE)
            )
        ],
    }
    return pa.record_batch(fields).to_struct_array()


def build_blocks(
    documents: DataFrame,
    block_bytes: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one materialized row per block, with its id ``part``, input size ``n_bytes`` and encoded ``documents``."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(split_batches(batches, block_bytes)):
            block_key = {
                "split": [TaskContext.get().partitionId()],
                "number": [block_index],
            }
            yield pa.record_batch(
                {**block_key, "n_bytes": [batch.nbytes], "documents": _encode(batch)}
            )

    schema = f"split long, number long, n_bytes long, documents {_BLOCK_SCHEMA}"
    blocks = materialize(
        select_id_and_text(documents).mapInArrow(encode_blocks, schema)
    )
    # One row per input task, so this is no larger than Spark's own list of those tasks.
    split_counts = blocks.groupBy("split").count()
    split_offsets = split_counts.select(
        "split",
        (F.sum("count").over(Window.orderBy("split")) - F.col("count")).alias("before"),
    )
    part = (F.col("before") + F.col("number")).cast("int")
    return blocks.join(broadcast_if_small(split_offsets), "split").select(
        part.alias("part"), "n_bytes", "documents"
    )


def _ranks(keys: np.ndarray) -> np.ndarray:
    key_order, starts = group_hashes(keys)
    ranks = np.empty(len(keys), np.int32)
    is_new_key = np.zeros(len(keys), bool)
    is_new_key[starts[1:]] = True
    ranks[key_order] = np.cumsum(is_new_key, dtype=np.int32)
    return ranks


class TokenBlock:
    """The tokens of a block: for each document a start token, its words with A-Z lower-cased, and an end token."""

    def __init__(self, encoded_block: pa.StructScalar):
        self.doc_ids = encoded_block["doc_ids"].values
        self.bounds = lengths_to_offsets(encoded_block["lengths"].values.to_numpy())
        self._words = tokenize_on_whitespace(
            pa.array([zstandard.decompress(encoded_block["words"].as_py())])
        ).hashes
        self._codes = unpack_records([encoded_block["codes"]], _CODE_DTYPE)["code"]
        self._hashes = self._words.take(self._codes)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the key of the n-gram ending at each token, or ``NO_NGRAM`` if it would start before its document."""
        keys = np.empty(len(self._hashes), np.uint64)
        keys[n - 1 :] = hash_ngrams(self._hashes, n)
        keys[
            concat_ranges(self.bounds[:-1], np.minimum(np.diff(self.bounds), n - 1))
        ] = NO_NGRAM
        return keys

    def ranks(self, n: int) -> np.ndarray:
        """Return the zero-based dense rank of each n-gram key, in ascending key order."""
        return (
            _ranks(hash_ngrams(self._words, 1)).take(self._codes)
            if n == 1
            else _ranks(self.ngrams(n))
        )

    def predicted(self) -> np.ndarray:
        """Return the positions of all tokens except the start tokens."""
        return concat_ranges(self.bounds[:-1] + 1, np.diff(self.bounds) - 1)
