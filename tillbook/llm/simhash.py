"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from tillbook.llm.arrays import concat_ranges, slices_by_weight

# The (bit offset, width) of each fingerprint block.
_BLOCKS = ((0, 22), (22, 21), (43, 21))
_COMPARISON_BATCH_SIZE = 1 << 20

# Small enough for a batch's counters to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 11


def window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> dict[int, np.ndarray]:
    """Compute the SimHash (per-bit majority vote) of every sliding window of word hashes, for each window size.

    Votes are differences of prefix sums, so the cost per window is independent of its size. Several counters are
    packed into each 64-bit word; their carries cancel in the subtraction.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    fingerprints = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    step = max(_WINDOW_BATCH_SIZE, *sizes)
    for start in range(0, len(hashes), step):
        batch = hashes[start : start + step + max(sizes) - 1]
        bits = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .astype(counter_dtype, copy=False)
            .view(np.uint64)
        )
        prefix_sums = np.zeros((len(batch) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size in sizes:
            votes = (prefix_sums[size:][:step] - prefix_sums[:-size][:step]).view(
                counter_dtype
            )
            fingerprints[size][start : start + step] = np.packbits(
                votes > size // 2
            ).view(np.uint64)
    return fingerprints


class _BlockIndex:
    """Indexes each fingerprint under every key within Hamming distance ``radius`` of one of its blocks."""

    def __init__(self, fingerprints: np.ndarray, shift: int, width: int, radius: int):
        self._shift, self._mask = shift, (1 << width) - 1
        bits = [1 << bit for bit in range(width)]
        flip_masks = np.array(
            [
                sum(flipped)
                for n in range(radius + 1)
                for flipped in combinations(bits, n)
            ]
        )
        keys = (self._values(fingerprints)[:, None] ^ flip_masks).ravel()
        order = np.argsort(keys)
        self._filed_under = keys[order].astype(np.int32)
        self._members = (order // len(flip_masks)).astype(np.int32)
        # A bitmap of occupied keys rejects most probes and is small enough to fit in the CPU cache.
        occupied = np.zeros(1 << width, bool)
        occupied[keys] = True
        self._filled = np.packbits(occupied, bitorder="little")

    def _values(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.int64) >> self._shift & self._mask

    def collisions(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = self._values(probes)
        bits = self._filled.take(keys >> 3) >> (keys.astype(np.uint8) & 7) & 1
        hits = np.flatnonzero(bits.view(bool))
        keys = keys[hits].astype(np.int32)
        starts = np.searchsorted(self._filed_under, keys)
        counts = np.searchsorted(self._filed_under, keys, side="right") - starts
        for batch in slices_by_weight(counts, _COMPARISON_BATCH_SIZE):
            yield np.repeat(hits[batch], counts[batch]), self._members.take(
                concat_ranges(starts[batch], counts[batch])
            )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    The radius is divided among the blocks so that two fingerprints that exceed every per-block radius also exceed
    the overall radius. The search therefore has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        block_radii = [(radius - i) // len(_BLOCKS) for i in range(len(_BLOCKS))]
        self._blocks = [
            _BlockIndex(fingerprints, *block, r)
            for block, r in zip(_BLOCKS, block_radii)
            if r >= 0
        ]

    def search(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, fingerprint indices) within the radius. A pair may appear once per block."""
        for block in self._blocks:
            for probe_indices, candidate_indices in block.collisions(probes):
                distances = np.bitwise_count(
                    probes.take(probe_indices)
                    ^ self._fingerprints.take(candidate_indices)
                )
                if len(matches := np.flatnonzero(distances <= self._radius)):
                    yield probe_indices[matches], candidate_indices[matches]
