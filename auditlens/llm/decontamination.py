"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

In both datasets, each window of words is fingerprinted by its minimum k-gram hash. Identical windows have
identical fingerprints, so no shared window is missed, and adjacent windows usually share a fingerprint,
which keeps the fingerprint count low. Document fingerprints are joined to benchmark fingerprints, and
each candidate match is expanded into its surrounding windows, which are then compared exactly.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.arrays import mark_run_starts, find_runs, sliding_window_argmin
from auditlens.llm.bloom import BloomFilter
from auditlens.llm.tables import stored
from auditlens.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    hash_ngrams,
    iter_text_batches,
    to_utf8_bytes,
)
from auditlens.scaling.joins import broadcast_if_small, lookup_join

# Caps the Bloom filter at 16 MB. Exceeding its capacity only lets more false positives through to the join.
_MAX_FILTER_CAPACITY = 1 << 23
_FILTER_HEADROOM = 16

_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "start": pa.int64(),
        "around": pa.binary(),
    }
)
_WINNOWED_SCHEMA = "n_words long, fingerprints array<struct<fingerprint: long, width: int, start: long, around: binary>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_words`, the word `spans` found in `benchmark` and the matching `item_ids` per document.

    Text is tokenised on non-alphanumeric ASCII characters, with A-Z lower-cased. A window is any
    `window_words` consecutive words of a benchmark item's `text`, or the whole item if it is shorter.
    Spans are the maximal ranges of word indices (end exclusive) covered by matching windows.

    Null text has zero words. Each row is evaluated independently, regardless of its id. `item_ids` is
    deduplicated, and items with a null `item_id` contribute to spans but are not listed. Other columns
    are ignored.
    """
    winnowed, matches = _match_windows(docs, benchmark, window_words)
    word_idx = F.explode(
        F.sequence("start", F.col("start") + F.col("width") - 1)
    ).alias("word")
    hits_by_digest = matches.select("digest", "item_id", word_idx).groupBy("digest")
    hits_by_digest = hits_by_digest.agg(
        F.sort_array(F.collect_set("word")).alias("hit"),
        F.collect_set("item_id").alias("item_ids"),
    )
    return lookup_join(
        winnowed.select("doc_id", "n_words", "digest"), hits_by_digest, ["digest"]
    ).select(
        "doc_id",
        "n_words",
        F.coalesce(_merge_into_spans(F.col("hit")), F.array()).alias("spans"),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag and return the rest unchanged."""
    _, matches = _match_windows(docs, benchmark, window_words)
    contaminated = broadcast_if_small(stored(matches.select("digest").distinct()))
    return docs.join(
        contaminated, _text_digest(docs["text"]) == contaminated["digest"], "left_anti"
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the winnowed documents and every occurrence of a benchmark window in them, keyed by text `digest`."""
    items = benchmark.select("item_id", to_utf8_bytes().alias("text"))
    items = items.select(
        "item_id",
        _fingerprint_text(partial(_winnow_items, window_words)).alias("winnowed"),
    )
    windows = stored(
        _extend(items.select("item_id", F.inline("winnowed.fingerprints")))
        .drop("start")
        .distinct()
    )
    num_windows, widths = windows.agg(F.count("*"), F.collect_set("width")).first()
    fingerprints = windows.select("fingerprint").distinct()

    winnow_fn = partial(
        _winnow_documents, widths, _build_bloom_filter(fingerprints, num_windows)
    )
    texts = docs.select("doc_id", to_utf8_bytes().alias("text"))
    winnowed = texts.select(
        "doc_id",
        _text_digest(F.col("text")).alias("digest"),
        _fingerprint_text(winnow_fn).alias("winnowed"),
    )
    winnowed = stored(winnowed.select("doc_id", "digest", "winnowed.*"))

    candidates = (
        winnowed.select("digest", F.inline("fingerprints"))
        .distinct()
        .join(fingerprints, "fingerprint", "left_semi")
    )
    return winnowed, _extend(candidates).join(
        windows.select("window", "item_id"), "window"
    )


def _extend(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with the `window` text and its `start` word index."""
    tokenized = fingerprints.withColumn(
        "around", F.split(F.col("around").cast("string"), " ")
    )
    offsets = F.sequence(F.lit(0), F.size("around") - F.col("width"))
    windows = F.transform(
        offsets,
        lambda offset: F.array_join(F.slice("around", offset + 1, F.col("width")), " "),
    )
    exploded = tokenized.select("*", F.posexplode(windows).alias("shift", "window"))
    return exploded.withColumn("start", F.col("start") + F.col("shift")).drop(
        "around", "shift"
    )


def _build_bloom_filter(fingerprints: DataFrame, expected_count: int) -> BloomFilter:
    """Build a size-capped Bloom filter that drops most non-matching fingerprints before the join."""
    bloom_filter = BloomFilter(
        min(expected_count * _FILTER_HEADROOM, _MAX_FILTER_CAPACITY)
    )
    word_count = len(bloom_filter.words)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = BloomFilter.locate(
                batch["fingerprint"].to_numpy(), word_count
            )
            yield pa.record_batch({"place": word_indices, "bits": masks.view(np.int64)})

    bit_masks = fingerprints.mapInArrow(compute_bit_masks, "place long, bits long")
    merged_masks = (
        bit_masks.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter.words[merged_masks["place"].to_numpy()] = (
        merged_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _fingerprint_text(winnow_fn: partial) -> Column:
    @F.arrow_udf(_WINNOWED_SCHEMA)
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch in iter_text_batches(texts):
            words = TokenizedTexts(batch, PUNCTUATION_SPLIT_TABLE)
            fingerprints = [[] for _ in batch]
            for row_idx, record in winnow_fn(words):
                fingerprints[row_idx].append(record)
            columns = [
                pa.array(words.counts),
                pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE)),
            ]
            chunks.append(
                pa.StructArray.from_arrays(columns, ["n_words", "fingerprints"])
            )
        return pa.concat_arrays(chunks)

    return fingerprint_udf("text")


def _winnow_items(
    window_words: int, words: TokenizedTexts
) -> Iterator[tuple[int, tuple]]:
    widths = np.minimum(words.counts, window_words)
    hashes = words.hashes()
    for width in np.unique(widths[widths > 0]).tolist():
        yield from (
            entry
            for entry in _winnow(words, hashes, width)
            if widths[entry[0]] == width
        )


def _winnow_documents(
    widths: list[int], wanted: BloomFilter, words: TokenizedTexts
) -> Iterator[tuple[int, tuple]]:
    hashes = words.hashes()
    for width in widths:
        yield from _winnow(words, hashes, width, wanted)


def _winnow(
    words: TokenizedTexts,
    hashes: np.ndarray,
    width: int,
    wanted: BloomFilter | None = None,
) -> Iterator[tuple]:
    """Yield (row index, fingerprint record) pairs for windows of `width` words.

    Each record includes the text of the consecutive windows that selected the fingerprint.
    """
    ngram_size = ceil(width / 2)
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    min_indices = sliding_window_argmin(ngram_hashes, width - ngram_size + 1)
    run_starts, run_lengths = find_runs(mark_run_starts(min_indices))
    if wanted is not None:
        is_candidate = wanted.may_contain(ngram_hashes[min_indices[run_starts]])
        run_starts = run_starts[is_candidate]
        run_lengths = run_lengths[is_candidate]

    # Clip each run to the text containing its selected n-gram, since windows cannot cross text boundaries.
    row_indices = words.text_numbers(min_indices[run_starts])
    fingerprints = ngram_hashes[min_indices[run_starts]].view(np.int64)
    starts = np.maximum(run_starts, words.offsets[row_indices])
    stops = np.minimum(
        run_starts + run_lengths + width - 1, words.offsets[row_indices + 1]
    )
    for row_idx, fingerprint, start, stop in np.column_stack(
        [row_indices, fingerprints, starts, stops]
    ).tolist():
        if stop - start >= width:
            yield row_idx, (
                fingerprint,
                width,
                start - words.offsets[row_idx],
                words.between(start, stop),
            )


def _text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(to_utf8_bytes(text), 256))


def _merge_into_spans(word_indices: Column) -> Column:
    """Merge sorted word indices into maximal contiguous ranges (end exclusive)."""
    starts = F.filter(
        word_indices,
        lambda word_idx, i: ~F.get(word_indices, i - 1).eqNullSafe(word_idx - 1),
    )
    ends = F.filter(
        word_indices,
        lambda word_idx, i: ~F.get(word_indices, i + 1).eqNullSafe(word_idx + 1),
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )
