"""Index-level and answer-level skipping for an exact set similarity join, run within a single task.

See Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from auditlens.llm.arrays import (
    contains,
    lengths_to_parent_indices,
    slice_by_weight,
    concat_ranges,
    mark_run_starts,
)

Sizes = int | np.ndarray

_PAIR_BATCH_SIZE = 1 << 19
_TOKEN_BATCH_SIZE = 1 << 13


class JaccardThreshold:
    """Overlap and set size bounds implied by a Jaccard threshold, computed with integer arithmetic."""

    def __init__(self, similarity: float) -> None:
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        self._above, self._below = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def overlap_needed(self, size: Sizes, other_size: Sizes) -> Sizes:
        return -(-self._above * (size + other_size) // (self._above + self._below))

    def smallest_partner(self, size: Sizes) -> Sizes:
        return -(-self._above * size // self._below)

    def largest_partner(self, size: Sizes, max_overlap: Sizes) -> Sizes:
        return max_overlap * (self._above + self._below) // self._above - size


def probe_lists(
    probes: np.ndarray, entries: np.ndarray, threshold: JaccardThreshold
) -> Iterator[np.ndarray]:
    """Yield candidate pairs of set IDs that could meet the threshold if a list's token is their first shared token.

    Probes and entries are rows of (inverted list ID, set size, token position in the set, set ID). Each
    list is grouped into blocks by set size, and each block is sorted by position. A probe scans only
    blocks that pass the length filter and whose set size does not exceed its own. It skips the rest of a
    block at the first entry with too few remaining tokens (the position filter).
    """
    entry_list, entry_size, entry_position, entry_set_id = entries[
        np.lexsort(entries.T[::-1])
    ].T
    is_block_start = mark_run_starts(entry_list, entry_size)
    block_starts = np.flatnonzero(is_block_start)
    block_keys = entry_list[is_block_start] << 32 | entry_size[is_block_start]
    entry_keys = np.cumsum(is_block_start) - 1 << 32 | entry_position

    probe_list, probe_size, probe_position, probe_set_id = probes.T
    max_size = np.clip(
        threshold.largest_partner(probe_size, probe_size - probe_position),
        0,
        probe_size,
    )
    first_block = np.searchsorted(
        block_keys, probe_list << 32 | threshold.smallest_partner(probe_size)
    )
    block_counts = np.maximum(
        np.searchsorted(block_keys, probe_list << 32 | max_size, "right") - first_block,
        0,
    )

    for batch in slice_by_weight(block_counts, _PAIR_BATCH_SIZE):
        probe_idx = batch.start + lengths_to_parent_indices(block_counts[batch])
        block_idx = concat_ranges(first_block[batch], block_counts[batch])
        starts = block_starts[block_idx]
        max_position = entry_size[starts] - threshold.overlap_needed(
            probe_size[probe_idx], entry_size[starts]
        )
        candidate_counts = (
            np.searchsorted(entry_keys, block_idx << 32 | max_position, "right")
            - starts
        )
        for pair_batch in slice_by_weight(candidate_counts, _PAIR_BATCH_SIZE):
            candidate_ids = entry_set_id[
                concat_ranges(starts[pair_batch], candidate_counts[pair_batch])
            ]
            yield np.stack(
                [
                    np.repeat(
                        probe_set_id[probe_idx[pair_batch]],
                        candidate_counts[pair_batch],
                    ),
                    candidate_ids,
                ]
            )


class Tile:
    """A group of sets, each delta-encoded as missing and added tokens relative to a similar leader set."""

    def __init__(self, leader_tokens: bytes, members: list[dict]) -> None:
        self.members = members
        self.sizes = np.array([member["size"] for member in members])
        self.copies = np.array([member["copies"] for member in members])
        self._leader = np.frombuffer(leader_tokens, np.int64)
        deltas = [member[kind] for member in members for kind in ("missing", "added")]
        delta_idx = lengths_to_parent_indices([len(tokens) // 8 for tokens in deltas])
        self._tokens = np.frombuffer(b"".join(deltas), np.int64)
        self._owners = delta_idx // 2
        self._signs = delta_idx % 2 * 2 - 1

    def overlaps(self, other: "Tile") -> np.ndarray:
        """Return the intersection size of each set in this tile (rows) with each set in `other` (columns).

        Only the leaders need a full intersection. Each member's overlaps are derived from its leader's by
        subtracting the matches on missing tokens and adding the matches on added tokens.
        """
        leader_overlaps = np.count_nonzero(
            contains(other._leader, self._leader)
        ) + other._gains_in(self._leader)
        overlap_counts = leader_overlaps + self._gains_in(other._leader)[:, None]
        shared_delta_tokens = np.intersect1d(self._tokens, other._tokens)
        for start in range(0, len(shared_delta_tokens), _TOKEN_BATCH_SIZE):
            tokens = shared_delta_tokens[start : start + _TOKEN_BATCH_SIZE]
            overlap_counts = (
                overlap_counts + self._changes_of(tokens) @ other._changes_of(tokens).T
            )
        return overlap_counts.astype(np.int64)

    def _gains_in(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._owners,
            self._signs * contains(tokens, self._tokens),
            len(self.members),
        )

    def _changes_of(self, tokens: np.ndarray) -> np.ndarray:
        deltas = np.zeros((len(self.members), len(tokens)), np.float32)
        mask = contains(tokens, self._tokens)
        deltas[self._owners[mask], np.searchsorted(tokens, self._tokens[mask])] = (
            self._signs[mask]
        )
        return deltas
