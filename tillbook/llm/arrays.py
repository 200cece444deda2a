"""NumPy helpers shared by the executor-side code of several operators."""

from collections.abc import Iterator

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values.copy()
    # Process in chunks so the data stays in the CPU cache across all five steps.
    for start in range(0, len(mixed), _CHUNK_SIZE):
        chunk = mixed[start : start + _CHUNK_SIZE]
        chunk ^= chunk >> np.uint64(30)
        chunk *= np.uint64(0xBF58476D1CE4E5B9)
        chunk ^= chunk >> np.uint64(27)
        chunk *= np.uint64(0x94D049BB133111EB)
        chunk ^= chunk >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is many times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 64-bit hashes and the start index of each run of equal hashes in that order.

    Sorting the hashes with their indices packed into the low bits is several times faster than ``np.argsort``. A cheap
    second sort of the nearly sorted result reorders the few hashes that differ only in those bits.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    sorted_hashes = hashes.take(order)
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    return order, run_starts(sorted_hashes)


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` found in ``sorted_values``, and their positions in that array."""
    positions = np.searchsorted(sorted_values, keys)
    if not len(sorted_values):
        return positions[:0], positions[:0]
    matched_indices = np.flatnonzero(sorted_values.take(positions, mode="clip") == keys)
    return matched_indices, positions[matched_indices]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices of similar total weight, each at most ``limit`` plus its last element's weight."""
    offsets = lengths_to_offsets(weights)
    num_slices = offsets[-1] // limit + 1
    starts = run_starts(offsets[:-1] // (offsets[-1] // num_slices + 1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])
