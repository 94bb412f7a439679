"""Suffix sorting with a merge sort that compares suffixes by polynomial hash.

Prefix hashes give the hash of any substring in O(1). A binary search over them finds the longest
common prefix (LCP) of two suffixes, and the next byte determines their order, so a comparison takes
O(log n). Hashes can collide, so the final order is verified against the raw bytes.
"""

from collections.abc import Callable

import numpy as np

from auditlens.llm.arrays import (
    slice_by_weight,
    concat_ranges,
    mark_run_starts,
    find_runs,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_SUFFIX_BATCH_SIZE = 1 << 15
_LEADING_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * num_bytes) for num_bytes in range(9)], np.uint64
)


class HashedText:
    """A text with precomputed polynomial prefix hashes, modulo 2**64. `base` must be odd."""

    def __init__(self, text: bytes, base: int = _HASH_BASE) -> None:
        self.size = len(text)
        self.bytes = np.frombuffer(text + bytes(8), np.uint8)
        self._prefixes = _compute_powers(base, self.size + 1)
        self._prefixes[1:] *= self.bytes[: self.size]
        np.cumsum(self._prefixes, out=self._prefixes)
        self._inverse_powers = _compute_powers(pow(base, -1, 1 << 64), self.size + 1)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of the `length`-byte substring at each offset in `starts`."""
        return (
            self._prefixes[starts + length] - self._prefixes[starts]
        ) * self._inverse_powers[starts]

    def sliding_hashes(self, start: int, stop: int, length: int) -> np.ndarray:
        """Return the hash of the `length`-byte substring at each offset in [start, stop)."""
        window_sums = (
            self._prefixes[start + length : stop + length] - self._prefixes[start:stop]
        )
        return window_sums * self._inverse_powers[start:stop]

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length of each pair of suffixes, capped at `limits`."""
        left_prefix = self._prefixes[left]
        left_scale = self._inverse_powers[left]
        right_prefix = self._prefixes[right]
        right_scale = self._inverse_powers[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limits)
            left_hash = (
                self._prefixes[left + candidate_lcp] - left_prefix
            ) * left_scale
            right_hash = (
                self._prefixes[right + candidate_lcp] - right_prefix
            ) * right_scale
            lcp = np.where(left_hash == right_hash, candidate_lcp, lcp)
        return lcp


def sort_suffixes(
    text: HashedText, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket, then by their first `lengths` bytes.

    Returns the sorted indices and a mask of the suffixes that differ from their predecessor. Both are
    exact: any bucket misordered by a hash collision is re-sorted by its raw bytes.
    """
    order = np.argsort(buckets)
    is_run_start = mark_run_starts(buckets[order])
    bucket_starts, bucket_sizes = find_runs(is_run_start)
    bucket_starts = bucket_starts[bucket_sizes > 1]
    bucket_sizes = bucket_sizes[bucket_sizes > 1]
    for batch in slice_by_weight(bucket_sizes, _SUFFIX_BATCH_SIZE):
        positions = concat_ranges(bucket_starts[batch], bucket_sizes[batch])
        suffixes = order[positions]
        batch_order, is_run_start[positions] = _sort_buckets(
            text, starts[suffixes], lengths[suffixes], is_run_start[positions]
        )
        order[positions] = suffixes[batch_order]
    return order, is_run_start


def _sort_buckets(
    text: HashedText,
    starts: np.ndarray,
    lengths: np.ndarray,
    is_bucket_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes that are already grouped by bucket. Returns the same arrays as `sort_suffixes`."""

    def less_than(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_start = starts[left]
        right_start = starts[right]
        limits = np.minimum(lengths[left], lengths[right])
        lcp = text.common_extensions(left_start, right_start, limits)
        is_next_byte_less = text.bytes[left_start + lcp] < text.bytes[right_start + lcp]
        return np.where(lcp == limits, limits < lengths[right], is_next_byte_less)

    def compare_adjacent() -> np.ndarray:
        left = order[non_start_positions - 1]
        right = order[non_start_positions]
        return _compare_bytes(
            text, starts[left], lengths[left], starts[right], lengths[right]
        )

    bucket_starts, bucket_sizes = find_runs(is_bucket_start)
    non_start_positions = np.flatnonzero(~is_bucket_start)
    order = _merge_sort(less_than, bucket_starts, bucket_sizes)
    signs = compare_adjacent()
    if (signs > 0).any():
        for bucket in np.unique(
            np.searchsorted(bucket_starts, non_start_positions[signs > 0], "right") - 1
        ):
            suffixes = order[bucket_starts[bucket] :][: bucket_sizes[bucket]]
            suffixes[:] = sorted(
                suffixes,
                key=lambda suffix: text.bytes[starts[suffix] :][
                    : lengths[suffix]
                ].tobytes(),
            )
        signs = compare_adjacent()
    is_run_start = is_bucket_start.copy()
    is_run_start[non_start_positions] = signs != 0
    return order, is_run_start


def _merge_sort(
    less_than: Callable[[np.ndarray, np.ndarray], np.ndarray],
    bucket_starts: np.ndarray,
    bucket_sizes: np.ndarray,
) -> np.ndarray:
    """Sort each contiguous bucket with a bottom-up merge sort, vectorized across all merges of the same width."""
    order, width = np.arange(bucket_sizes.sum()), 1
    while (needs_merge := bucket_sizes > width).any():
        bucket_starts = bucket_starts[needs_merge]
        bucket_sizes = bucket_sizes[needs_merge]
        merge_counts = (bucket_sizes + width - 1) // (2 * width)
        middle = (
            np.repeat(bucket_starts, merge_counts)
            + 2 * width * concat_ranges(0, merge_counts)
            + width
        )
        right_size = np.minimum(
            width, np.repeat(bucket_starts + bucket_sizes, merge_counts) - middle
        )
        out_of_order = less_than(order[middle], order[middle - 1])
        left = middle[out_of_order] - width
        right_size = right_size[out_of_order]

        # Binary search the left run for the rank of each right-run item, then fill the gaps with left-run items.
        right_items = order[concat_ranges(left + width, right_size)]
        left_items = order[concat_ranges(left, np.full(len(left), width))]
        rank = np.repeat(left, right_size)
        if width > 1:
            for step in (
                *(width >> shift for shift in range(1, width.bit_length())),
                1,
            ):
                rank += step * ~less_than(right_items, order[rank + step - 1])
        # Ranks only decrease after a hash collision; the running maximum ensures no item is overwritten even then.
        targets = np.maximum.accumulate(rank) + concat_ranges(0, right_size)
        slots = concat_ranges(left, width + right_size)
        order[slots] = -1
        order[targets] = right_items
        order[slots[order[slots] < 0]] = left_items
        width *= 2
    return order


def _compare_bytes(
    text: HashedText,
    left: np.ndarray,
    left_lengths: np.ndarray,
    right: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Compare pairs of substrings lexicographically, without hashing. Returns -1, 0 or 1 per pair."""
    uint64_view = np.ndarray(text.size + 1, ">u8", text.bytes, strides=(1,))
    signs = np.sign(left_lengths - right_lengths)
    limits = np.minimum(left_lengths, right_lengths)
    pending, offset = np.flatnonzero(limits), 0
    while len(pending):
        remaining = limits[pending] - offset
        mask = _LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        left_chunks = uint64_view[left[pending] + offset] & mask
        right_chunks = uint64_view[right[pending] + offset] & mask
        mismatch = left_chunks != right_chunks
        signs[pending[mismatch]] = np.where(
            left_chunks[mismatch] < right_chunks[mismatch], -1, 1
        )
        pending = pending[~mismatch & (remaining > 8)]
        offset = offset + 8
    return signs


def _compute_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)
