"""A vectorised Bloom filter for arrays of hashes."""

import numpy as np

from auditlens.llm.arrays import splitmix64

_BITS_PER_KEY = 16
_NUM_HASHES = 5


class BloomFilter:
    """A blocked Bloom filter with no false negatives and a false positive rate of about 0.5% at capacity.

    All bits of a key are stored in one 64-bit word, so a lookup takes one memory access. Filters of equal
    capacity can be merged with a bitwise OR of their `words`.
    """

    def __init__(self, capacity: int) -> None:
        self.words = np.zeros(self.word_count(capacity), np.uint64)

    def add(self, keys: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self.locate(keys, len(self.words)))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        word_indices, masks = self.locate(keys, len(self.words))
        return self.words[word_indices] & masks == masks

    @staticmethod
    def word_count(capacity: int) -> int:
        return capacity * _BITS_PER_KEY // 64 + 1

    @staticmethod
    def locate(keys: np.ndarray, word_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask for each key."""
        hashes = splitmix64(keys.astype(np.uint64))
        masks = np.zeros(len(keys), np.uint64)
        for hash_idx in range(_NUM_HASHES):
            masks |= np.uint64(1) << (hashes >> 6 * hash_idx & 63)
        return ((hashes >> 32) * word_count >> 32).view(np.int64), masks
