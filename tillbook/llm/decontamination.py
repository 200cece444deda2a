"""Detect benchmark contamination in documents using prefix filtering on weighted word shingles.

A *window* is a span of a document with the same word count as the benchmark item. Its similarity is the weighted
fraction of the item's distinct shingles that it contains. Weights are IDF across items, to downweight common wording.

1. Select each item's highest-weighted shingles as *anchors*, until the remaining weight is below the threshold.
   Every window that reaches the threshold therefore contains an anchor.
2. Look up each document shingle in the anchor index and merge the windows around the hits into regions.
3. Compute the similarity of every window in a region using prefix sums.

The result matches a brute-force comparison of all windows with all items, regardless of case, whitespace and
punctuation, or where a copy was edited or truncated. The documents are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    lookup_sorted,
    segment_ids,
    concat_ranges,
    run_starts,
    slices_by_weight,
)
from tillbook.llm.documents import (
    select_id_and_text,
    split_batches,
    text_or_empty,
    without,
)
from tillbook.llm.groups import with_group_aggregates
from tillbook.llm.words import TokenHashes, hash_ngrams, tokenize_normalized
from tillbook.operators.frames import union_all
from tillbook.session import materialize

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, start_word long, end_word long, similarity double"
)

_SHINGLE_BATCH_SIZE = 1 << 18
_FILTER_BITS = 20

# Store normalized weights as fixed-point integers so that prefix sums do not accumulate rounding errors.
_WEIGHT_SCALE = 1 << 60


class _BenchmarkIndex:
    """In-memory search index over one chunk of the benchmark, built per task."""

    def __init__(self, items: pa.Table, shingle_size: int, threshold: float):
        self.ids = items["item_id"].combine_chunks()
        self._shingle_size = shingle_size
        self._threshold = threshold
        self._lengths = np.diff(
            tokenize_normalized(items["text"].combine_chunks()).bounds
        )

        shingles = items["shingles"].combine_chunks()
        item_idx = segment_ids(shingles.value_lengths().to_numpy())
        hashes, weights = (field.to_numpy() for field in shingles.flatten().flatten())
        norm_weights = weights / np.bincount(item_idx, weights)[item_idx]
        keys = self._shingle_keys(item_idx, hashes)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._shares = (norm_weights[order] * _WEIGHT_SCALE).astype(np.int64)

        # Each preceding item adds 1 to the cumulative sum. The rounding tolerance can only add anchors.
        weight_order = np.lexsort([norm_weights, item_idx])
        anchors = weight_order[
            np.cumsum(norm_weights[weight_order]) - item_idx >= threshold - 1e-6
        ]
        anchors = anchors[np.argsort(hashes[anchors])]
        self._anchors = hashes[anchors]
        self._anchored_items = item_idx[anchors]
        # Prefilter on the low hash bits to reject most shingles before the binary search.
        self._may_be_anchor = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_anchor[self._anchors & (1 << _FILTER_BITS) - 1] = True

    @staticmethod
    def _shingle_keys(item_idx: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.uint64) + item_idx.view(np.uint64) * HASH_MULTIPLIER

    def _hits(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of anchor hits as (item index, position), each sorted by item, then position."""
        for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[offset : offset + _SHINGLE_BATCH_SIZE].view(np.int64)
            candidates = np.flatnonzero(
                self._may_be_anchor.take(batch & (1 << _FILTER_BITS) - 1)
            )
            starts = np.searchsorted(self._anchors, batch[candidates])
            counts = (
                np.searchsorted(self._anchors, batch[candidates], side="right") - starts
            )
            for chunk in slices_by_weight(counts, _SHINGLE_BATCH_SIZE):
                item_idx = self._anchored_items[
                    concat_ranges(starts[chunk], counts[chunk])
                ]
                order = np.argsort(item_idx, kind="stable")
                yield item_idx[order], offset + np.repeat(
                    candidates[chunk], counts[chunk]
                )[order]

    def _regions(
        self, tokens: TokenHashes, item_idx: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Return (document index, item index, start, end) rows covering every window that contains a hit."""
        doc_idx = np.searchsorted(tokens.bounds, position, side="right") - 1
        within_doc = position + self._shingle_size <= tokens.bounds[doc_idx + 1]
        doc_idx = doc_idx[within_doc]
        item_idx = item_idx[within_doc]
        position = position[within_doc]
        start = np.maximum(
            position + self._shingle_size - self._lengths[item_idx],
            tokens.bounds[doc_idx],
        )
        end = np.minimum(position + self._lengths[item_idx], tokens.bounds[doc_idx + 1])
        new_region = np.ones(len(item_idx), bool)
        new_region[1:] = (item_idx[1:] != item_idx[:-1]) | (start[1:] >= end[:-1])
        return np.column_stack(
            [
                doc_idx[new_region],
                item_idx[new_region],
                start[new_region],
                end[np.roll(new_region, -1)],
            ]
        )

    def _best_windows(
        self,
        shingles: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and similarity of the best window in each region, taking the earliest on ties."""
        counts = end - start - self._shingle_size + 1
        region = segment_ids(counts)
        offsets = lengths_to_offsets(counts)
        matches, key_idx = lookup_sorted(
            self._keys,
            self._shingle_keys(
                item_idx[region], shingles[concat_ranges(start, counts)]
            ),
        )
        order = np.argsort(key_idx, kind="stable")
        matches, key_idx = matches[order], key_idx[order]

        # A shingle contributes from the first window that contains it without an earlier occurrence,
        # through the window that starts with it.
        first_window = np.maximum(
            matches + self._shingle_size - self._lengths[item_idx[region[matches]]],
            offsets[region[matches]],
        )
        first_window[1:] = np.maximum(
            first_window[1:], np.where(key_idx[1:] == key_idx[:-1], matches[:-1] + 1, 0)
        )
        deltas = np.zeros(len(region) + 1, np.int64)
        np.add.at(deltas, first_window, self._shares[key_idx])
        deltas[matches + 1] -= self._shares[key_idx]
        similarity = (np.cumsum(deltas[:-1]) / _WEIGHT_SCALE).round(9)

        best = np.flatnonzero(
            similarity == np.maximum.reduceat(similarity, offsets[:-1])[region]
        )
        best = best[run_starts(region[best])]
        return start + best - offsets[:-1], similarity[best]

    def places(self, tokens: TokenHashes) -> Iterator[list[np.ndarray]]:
        """Yield column batches (document index, item index, start word, end word, similarity) for matching regions."""
        shingles = hash_ngrams(tokens.hashes, self._shingle_size)
        for hits in self._hits(shingles):
            regions = self._regions(tokens, *hits)
            for chunk in slices_by_weight(
                regions[:, 3] - regions[:, 2], _SHINGLE_BATCH_SIZE
            ):
                doc_idx, item_idx, start, end = regions[chunk].T
                start, similarity = self._best_windows(shingles, item_idx, start, end)
                doc_start = tokens.bounds[doc_idx]
                end = np.minimum(start + self._lengths[item_idx], end)
                columns = (
                    doc_idx,
                    item_idx,
                    start - doc_start,
                    end - doc_start,
                    similarity,
                )
                yield [column[similarity >= self._threshold] for column in columns]


def _search_batches(
    part: Broadcast,
    threshold: float,
    shingle_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index = _BenchmarkIndex(part.value, shingle_size, threshold)
    for batch in split_batches(batches):
        if matches := list(index.places(tokenize_normalized(batch["text"]))):
            doc_idx, item_idx, start, end, similarity = map(
                np.concatenate, zip(*matches)
            )
            order = np.lexsort([start, -similarity, item_idx, doc_idx])
            best = order[run_starts((doc_idx * len(index.ids) + item_idx)[order])]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx[best]),
                    "item_id": index.ids.take(item_idx[best]),
                    "start_word": start[best],
                    "end_word": end[best],
                    "similarity": similarity[best].astype(float),
                }
            )


def _weight_benchmark_items(benchmark: DataFrame, shingle_size: int) -> DataFrame:
    """Deduplicate benchmark items and add their IDF-weighted ``shingles``, dropping items that have none."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = tokenize_normalized(batch["text"])
            counts = np.maximum(np.diff(tokens.bounds) - shingle_size + 1, 0)
            hashes = hash_ngrams(tokens.hashes, shingle_size)[
                concat_ranges(tokens.bounds[:-1], counts)
            ]
            yield pa.record_batch(
                {
                    "item": batch["item"].take(segment_ids(counts)),
                    "shingle": hashes.view(np.int64),
                }
            )

    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    shingles = materialize(
        items.mapInArrow(extract_shingles, "item long, shingle long").distinct()
    )
    idf = F.log1p(items.count() / F.col("group_size"))
    by_item = with_group_aggregates(shingles, ["shingle"], {}, ["item"]).groupBy("item")
    return items.join(
        by_item.agg(
            F.sort_array(F.collect_list(F.struct("shingle", idf))).alias("shingles")
        ),
        "item",
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    part_bytes: int = 1 << 19,
) -> DataFrame:
    """Return one row per input row and benchmark item that match with a similarity of at least ``threshold``.

    The output columns are ``doc_id``, ``item_id``, and the best match's ``start_word``, ``end_word`` and
    ``similarity``. Word offsets are zero-based and end-exclusive. Ties go to the earliest match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. It is broadcast in chunks of about ``part_bytes`` of
    text, and the documents are scanned once per chunk. Chunking does not affect the result.

    Null texts, empty texts and items shorter than ``shingle_size`` words never match. Texts are never truncated.
    Duplicate documents each produce their own rows, duplicate items count once, and null ids are passed through.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if threshold <= 0:
        raise ValueError("threshold must be above 0")
    spark = documents.sparkSession
    items = materialize(_weight_benchmark_items(benchmark, shingle_size))
    n_parts = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes
    )
    leaks = []
    for part_idx in range(n_parts):
        if len(
            part := items.filter(F.pmod("item", F.lit(n_parts)) == part_idx).toArrow()
        ):
            search = partial(
                _search_batches,
                spark.sparkContext.broadcast(part),
                threshold,
                shingle_size,
            )
            leaks.append(
                select_id_and_text(documents).mapInArrow(search, _LEAKS_SCHEMA)
            )
    return union_all(leaks) if leaks else spark.createDataFrame([], _LEAKS_SCHEMA)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows whose id is flagged by :func:`find_leaks`, preserving all columns. Rows with a null id are kept."""
    return without(documents, find_leaks(documents, benchmark, **options))
