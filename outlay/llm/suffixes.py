"""Per-task routines for a sparse suffix array: selecting suffixes and sorting within a bucket.

A *window* is a byte sequence of the minimum length that counts as a duplicate. Each window is
represented by the suffix starting at its *seed* (minimizer), the short substring with the smallest
hash. The seed depends only on the window's bytes, so identical windows have their seeds at the same
offset, and adjacent windows usually share a suffix.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_WINDOWS_PER_STEP = 1 << 16
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_BYTES_PER_KEY = 8

SEED_LENGTH = 32


class Windows(NamedTuple):
    """Minimum and maximum window start offsets, measured in bytes before each suffix."""

    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def none(cls, n_suffixes: int) -> "Windows":
        """Create an instance with an empty offset range for every suffix."""
        return cls(np.full(n_suffixes, np.iinfo(np.int32).max), np.full(n_suffixes, -1))

    def add(self, suffix_indices: np.ndarray, offset: int) -> None:
        """Add the windows at ``offset``. Offsets must be added in non-decreasing order."""
        self.nearest[suffix_indices] = np.minimum(self.nearest[suffix_indices], offset)
        self.farthest[suffix_indices] = offset


def select_suffixes(text: bytes, window_size: int) -> Iterator[np.ndarray]:
    """Yield batches of (seed hash, suffix start, first window start, last window end) rows."""
    for base in range(0, len(text) - window_size + 1, _WINDOWS_PER_STEP):
        hashes = _seed_hashes(text[base : base + _WINDOWS_PER_STEP + window_size - 1])
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed_keys, window_size - SEED_LENGTH + 1)
        run_bounds = np.concatenate(
            [
                [0],
                (minimizers[1:] != minimizers[:-1]).nonzero()[0] + 1,
                [len(minimizers)],
            ]
        )
        seed_offsets = (minimizers[run_bounds[:-1]] & _POSITION_MASK).view(np.int64)
        positions = (
            base + seed_offsets,
            base + run_bounds[:-1],
            base + run_bounds[1:] + (window_size - 1),
        )
        yield np.array([hashes[seed_offsets].view(np.int64), *positions]).T


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, SODA 1997).

    Each range of rows is partitioned three ways around an eight-byte pivot, and only rows equal to
    the pivot advance to the next eight bytes. Each step is vectorized across all unsorted ranges.
    """
    keys = strings.view(">u8")
    order = np.arange(len(keys))
    positions = np.arange(len(keys))
    sizes = np.array([len(keys)])
    depths = np.zeros(len(keys), np.intp)
    rng = np.random.default_rng(0)
    while len(positions):
        rows = order[positions]
        key = keys[rows, depths].astype(np.uint64)
        pivot = key[sizes.cumsum() - 1 - rng.integers(sizes)].repeat(sizes)
        partition_ids = (
            (3 * np.arange(len(sizes))).repeat(sizes) + (key >= pivot) + (key > pivot)
        )
        permutation = partition_ids.argsort(kind="stable")
        order[positions] = rows[permutation]
        depths += (key == pivot)[permutation]
        sizes = np.bincount(partition_ids)
        sizes = sizes[sizes > 0]
        is_unsorted = (sizes > 1) & (depths[sizes.cumsum() - 1] < keys.shape[1])
        active_mask = is_unsorted.repeat(sizes)
        positions = positions[active_mask]
        depths = depths[active_mask]
        sizes = sizes[is_unsorted]
    return order


def compare_bucket(
    suffixes: list[bytes], left_contexts: list[bytes], window_size: int
) -> tuple[Windows, Windows]:
    """Return the windows duplicated within a bucket and the candidates for cross-bucket matches.

    ``left_contexts`` holds the bytes preceding each suffix, reversed. Windows starting d bytes
    before two suffixes are equal if the contexts match on d bytes and the suffixes match on the
    remainder. A window can have a duplicate in another bucket only if that remainder is also a
    prefix of this bucket's first or last suffix; one candidate is returned per distinct window.
    """
    n = len(suffixes)
    suffix_lengths, order, lcp = _sorted_with_common_prefixes(suffixes)
    context_lengths, context_order, context_lcp = _sorted_with_common_prefixes(
        left_contexts
    )
    suffix_lengths = suffix_lengths[order]
    context_lengths = context_lengths[order]
    context_ranks = context_order.argsort()[order]
    lcp_with_first = np.minimum.accumulate(np.append(window_size, lcp[1:]))
    lcp_with_last = np.minimum.accumulate(np.append(window_size, lcp[:0:-1]))[::-1]
    boundary_lcp = np.maximum(lcp_with_first, lcp_with_last)

    duplicates = Windows.none(n)
    boundary_candidates = Windows.none(n)
    for offset in range(context_lengths.max() + 1):
        remaining = window_size - offset
        eligible = (
            (suffix_lengths >= remaining) & (context_lengths >= offset)
        ).nonzero()[0]
        group_ids = (lcp < remaining).cumsum()[eligible] * (n + 1)
        group_ids += (context_lcp < offset).cumsum()[context_ranks[eligible]]
        group_order = group_ids.argsort(kind="stable")
        eligible = eligible[group_order]
        is_group_start = np.diff(group_ids[group_order], prepend=-1, append=-2) != 0
        duplicates.add(
            order[eligible[~(is_group_start[:-1] & is_group_start[1:])]], offset
        )
        boundary_candidates.add(
            order[
                eligible[is_group_start[:-1] & (boundary_lcp[eligible] >= remaining)]
            ],
            offset,
        )
    return duplicates, boundary_candidates


def _sorted_with_common_prefixes(strings: list[bytes]) -> tuple[np.ndarray, ...]:
    """Return the lengths, the sort order and the longest common prefix (LCP) array in that order."""
    lengths = np.fromiter(map(len, strings), np.int32)
    width = (lengths.max() // _BYTES_PER_KEY + 1) * _BYTES_PER_KEY
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    order = multikey_quicksort(padded)
    padded = padded[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    return lengths, order, np.append(0, mismatches.argmax(axis=1)).astype(np.int32)


def _seed_hashes(text: bytes) -> np.ndarray:
    """Hash the 32 bytes at each position by combining 8-byte and then 16-byte hashes."""
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=1) * np.uint64(
        _HASH_MULTIPLIERS[0]
    )
    hashes ^= hashes >> 29
    for length, multiplier in zip((8, 16), _HASH_MULTIPLIERS[1:]):
        hashes = hashes[:-length] * np.uint64(multiplier) + hashes[length:]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
