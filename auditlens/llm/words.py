"""Vectorized word tokenization of UTF-8 texts. Only ASCII letters are lowercased."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlens.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_true_spans,
)

_SPACE = ord(" ")
_TEXT_BATCH_BYTES = 1 << 20
_LEADING_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_separator_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps each separator to a space."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_SPLIT_TABLE = _build_separator_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_SPLIT_TABLE = _build_separator_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary so that even invalid UTF-8 can be passed to Python. Null becomes empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts of an Arrow array in batches of about 1 MB. Individual texts are never split."""
    for batch_slice in slice_by_weight(
        pc.binary_length(texts).to_numpy(), _TEXT_BATCH_BYTES
    ):
        yield texts[batch_slice].to_pylist()


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every complete window of `n` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return splitmix64(ngram_hashes)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text `i` has `counts[i]` words starting at `offsets[i]`."""

    def __init__(self, texts: list[bytes], split_table: bytes) -> None:
        self._text = b" ".join([*texts, b" " * 8]).translate(split_table)
        self._bytes = np.frombuffer(self._text, np.uint8)
        self._starts, ends = find_true_spans(self._bytes != _SPACE)
        self.lengths = ends - self._starts
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def text_numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def between(self, start: int, stop: int) -> bytes:
        """Return the words in the index range [start, stop), joined by single spaces."""
        return b" ".join(
            self._text[
                self._starts[start] : self._starts[stop - 1] + self.lengths[stop - 1]
            ].split()
        )

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in a vocabulary of binary strings, or -1 if it is out of vocabulary."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self._text.translate(None, b" ")),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)
        return (
            pc.index_in(words, vocabulary.cast(pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )

    def beginnings(self, prefix_length: int) -> np.ndarray:
        """Return the first `prefix_length` bytes (at most 8) of each word, packed into a uint64."""
        return self._load(self._starts, np.minimum(self.lengths, prefix_length))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = splitmix64(self.beginnings(8)) + self.lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._load(
            self._starts[word_indices] + chunk_offsets,
            np.minimum(self.lengths[word_indices] - chunk_offsets, 8),
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64)),
        )
        return splitmix64(hashes)

    def _load(self, byte_offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        return uint64_view[byte_offsets] & _LEADING_BYTE_MASKS[sizes]
