"""Shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    run_starts,
)
from tillbook.llm.words import hash_ngrams, tokenize_normalized

# The number of MinHash values compared between successive checks of the posterior.
PRUNE_STEP = 16

_WORD_BATCH_SIZE = 1 << 18


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes and their count per text. A text under ``size`` words is one shingle."""
    hashes, bounds = tokenize_normalized(texts)
    lengths = np.maximum(np.diff(bounds), size)
    padded = np.insert(hashes, np.repeat(bounds[1:], lengths - np.diff(bounds)), 0)
    counts = lengths - size + 1
    return (
        hash_ngrams(padded, size)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ],
        counts,
    )


def compute_signatures(
    hashes: np.ndarray, counts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return one MinHash signature row per text, using ``n_permutations`` multiplicative hash functions."""
    multipliers = (
        mix64(
            np.arange(1, n_permutations + 1, dtype=np.uint64) * HASH_MULTIPLIER
        ).astype(np.uint32)
        | 1
    )
    values = hashes.astype(np.uint32) | 1
    starts = lengths_to_offsets(counts)[:-1]
    permuted = np.empty_like(values)
    minima = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    return mix64(
        np.column_stack(minima)
        + np.arange(n_permutations, dtype=np.uint64) * HASH_MULTIPLIER
    )


def min_match_counts(
    n_permutations: int, threshold: float, tolerance: float
) -> list[int]:
    """Return the minimum number of matching values a pair needs after each step to remain a candidate.

    Under a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1) posterior.
    Its mass above the threshold equals P[Binomial(n + 1, threshold) <= m], which must be at least ``tolerance``.
    """
    min_matches = []
    binomial_pmf = np.array([1 - threshold, threshold])
    for n in range(1, n_permutations + 1):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        if n % PRUNE_STEP == 0:
            min_matches.append(
                min(n, int(np.searchsorted(np.cumsum(binomial_pmf), tolerance)))
            )
    return min_matches


def prune_candidates(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: Sequence[int]
) -> np.ndarray:
    """Return the pairs whose ``signatures`` reach ``min_matches`` at every step. Most are pruned at the first step."""
    n_matches = np.zeros(len(pairs), np.int64)
    for step, n_required in enumerate(min_matches):
        chunk = signatures[:, step * PRUNE_STEP : (step + 1) * PRUNE_STEP]
        n_matches += (chunk[pairs[:, 0]] == chunk[pairs[:, 1]]).sum(axis=1)
        pairs = pairs[n_matches >= n_required]
        n_matches = n_matches[n_matches >= n_required]
    return pairs


def jaccard(hashes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair, using bitsets of the shingles shared by multiple texts."""
    n_texts = len(counts)
    dense_ids = np.unique(hashes, return_inverse=True)[1]
    shingle_ids, text_ids = np.divmod(
        distinct(dense_ids * n_texts + segment_ids(counts)), n_texts
    )
    set_sizes = np.bincount(text_ids)

    doc_freqs = np.diff(run_starts(shingle_ids), append=len(shingle_ids))
    bit_indices = segment_ids(doc_freqs[doc_freqs > 1])
    bitsets = np.zeros((n_texts, np.count_nonzero(doc_freqs > 1) // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (text_ids[np.repeat(doc_freqs > 1, doc_freqs)], bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )

    batches = np.array_split(
        pairs, len(pairs) * bitsets.shape[1] // _WORD_BATCH_SIZE + 1
    )
    n_shared = np.concatenate(
        [
            np.bitwise_count(bitsets[batch[:, 0]] & bitsets[batch[:, 1]]).sum(axis=1)
            for batch in batches
        ]
    )
    return n_shared / (set_sizes[pairs].sum(axis=1) - n_shared)
