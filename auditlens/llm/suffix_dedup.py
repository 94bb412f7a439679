"""Exact substring deduplication: remove passages found in earlier documents using a distributed suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* (minimiser) is the substring of two
fifths of that length with the smallest hash. Equal windows have equal anchors, so the suffix array can be
partitioned into independent buckets by anchor. Consecutive windows with the same anchor form a *segment*,
which is shuffled as a single byte string.

1. Count anchors across the corpus. A segment with a unique anchor cannot be a duplicate and is not shuffled.
2. Each block sorts and deduplicates its remaining segments, then sends each to its anchor's shard. To avoid
   skew, windows with a very frequent anchor are partitioned by their own hash instead.
   With many shards, packets are routed through relays so that they stay large enough to compress well.
3. Each shard sorts its segments, then all suffixes of the distinct ones. In each run of equal windows,
   those outside the document with the smallest ID are marked as repeats.
4. Each block removes the repeats from its documents.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditlens.llm.arrays import (
    unpack_sequences,
    splitmix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    find_runs,
    find_true_spans,
    pack_sequences,
    sliding_window_argmin,
)
from auditlens.llm.blocks import (
    DocumentBlocks,
    group_by_relay,
    frequency_levels,
    lookup_key_results,
)
from auditlens.llm.suffix_sort import HashedText, sort_suffixes

# `start` is an offset within the block, and `anchor` is an offset within the segment.
_SEGMENT_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("anchor", "i4"),
    ]
)
# Covers `windows` windows from `start`. They are repeats if `twin` is `_REPEAT_MARKER`; otherwise they
# inherit the repeat status of the windows at offset `twin`.
_MATCH_DTYPE = np.dtype([("start", "i4"), ("windows", "i4"), ("twin", "i4")])
_REPEAT_MARKER = -1

# A row holds either serialised segments (`contents`) or match records (`notes`) that pass through the
# shuffle and return to their source block.
_PACKET_SCHEMA = (
    "shard long, block long, segments int, size int, contents binary, notes binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_SHARDS_PER_BLOCK = 2
_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, max_bucket: int = 4096
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` byte ranges (end-exclusive) and `kept` bytes.

    A byte of the UTF-8 `text` is removed if it is part of a `min_bytes`-byte substring that also occurs in a
    document with a smaller `doc_id`. Substrings are matched against the original input and never span
    documents. A removal can split a multi-byte character, so `kept` is binary. `max_bucket` is the anchor
    frequency above which a bucket is split; it does not affect the result.

    Null text is treated as empty. Rows with the same `doc_id` are not deduplicated against each other, and
    rows with a null `doc_id` are excluded from matching and left intact. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    blocks = DocumentBlocks(docs)
    anchor_levels = blocks.poll(
        partial(_anchor_hashes, min_bytes), frequency_levels, ceil(blocks.count / 2)
    )
    shards = blocks.count * _SHARDS_PER_BLOCK
    width = blocks.region_width(shards)
    packets = blocks.apply(
        partial(_send_segments, min_bytes, max_bucket, shards, width),
        anchor_levels,
        _PACKET_SCHEMA,
    )
    if width > 1:
        packets = group_by_relay(packets, width).applyInArrow(
            lambda group: _forward_packets(min_bytes, group), _PACKET_SCHEMA
        )
    matches = packets.groupBy("shard").applyInArrow(
        lambda group: _find_repeats(min_bytes, group), "block long, notes binary"
    )
    return blocks.apply(partial(_remove_repeats, min_bytes), matches, _RESULT_SCHEMA)


def _sort_block(block: pa.Table) -> tuple[pa.ChunkedArray, list[bytes], np.ndarray]:
    """Return a block's IDs, texts and text offsets in a deterministic order, so offsets agree across passes."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = block["text"].to_pylist()
    return block["doc_id"], texts, lengths_to_offsets([len(text) for text in texts])


def _build_segments(block: pa.Table, min_bytes: int) -> tuple[HashedText, np.ndarray]:
    """Return a block's concatenated text and its segments, each with its anchor hash as `key`."""
    doc_ids, texts, offsets = _sort_block(block)
    text = HashedText(b"".join(texts))
    anchor_bytes = _choose_anchor_length(min_bytes)
    num_candidates = min_bytes - anchor_bytes + 1
    anchors = np.empty(max(text.size - min_bytes + 1, 0), np.int32)
    for start in range(0, len(anchors), _WINDOW_BATCH_SIZE):
        stop = min(start + _WINDOW_BATCH_SIZE, len(anchors))
        candidate_hashes = text.sliding_hashes(
            start, stop + num_candidates - 1, anchor_bytes
        )
        anchors[start:stop] = start + sliding_window_argmin(
            candidate_hashes, num_candidates
        )

    is_segment_start = mark_run_starts(anchors)
    boundaries = np.concatenate([offsets, offsets - min_bytes + 1])
    is_segment_start[
        boundaries[(boundaries >= 0) & (boundaries < len(is_segment_start))]
    ] = True
    starts, window_counts = find_runs(is_segment_start)
    rows = lengths_to_parent_indices(np.diff(np.searchsorted(starts, offsets)))
    within_document = (
        starts + min_bytes <= offsets[rows + 1]
    ) & doc_ids.is_valid().to_numpy()[rows]
    starts = starts[within_document]
    window_counts = window_counts[within_document]
    rows = rows[within_document]

    keys = splitmix64(text.hashes(anchors[starts], anchor_bytes))
    segment_doc_ids = doc_ids.fill_null(0).to_numpy()[rows]
    return text, _build_structured_array(
        _SEGMENT_DTYPE,
        keys,
        segment_doc_ids,
        starts,
        window_counts,
        anchors[starts] - starts,
    )


def _choose_anchor_length(min_bytes: int) -> int:
    """Return the anchor length. Shorter anchors give fewer, longer segments but more chance matches."""
    return ceil(0.4 * min_bytes)


def _anchor_hashes(min_bytes: int, block: pa.Table) -> np.ndarray:
    return _build_segments(block, min_bytes)[1]["key"]


def _send_segments(
    min_bytes: int,
    max_bucket: int,
    shards: int,
    width: int,
    block: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Build one packet of segments per `width` shards, and append the matches resolved within the block."""
    text, segments = _build_segments(block, min_bytes)
    anchor_levels = lookup_key_results(segments["key"], replies)
    is_hot_key = anchor_levels >= max_bucket.bit_length()
    hot_windows, _ = _explode_windows(segments[is_hot_key])
    hot_windows["key"], hot_windows["anchor"] = (
        splitmix64(text.hashes(hot_windows["start"], min_bytes)),
        0,
    )
    segments = np.concatenate(
        [segments[(anchor_levels > 0) & ~is_hot_key], hot_windows]
    )

    # Texts are sorted by ID, so a segment's first occurrence is in the document with the smallest ID.
    segments = segments.take(np.argsort(segments["start"], kind="stable"))
    first_idx = _min_over_equal_segments(
        text, segments["start"], segments, min_bytes, np.arange(len(segments))
    )
    is_first = first_idx == np.arange(len(segments))
    reference_starts = np.where(
        segments["doc_id"] == segments["doc_id"][first_idx],
        segments["start"][first_idx],
        _REPEAT_MARKER,
    )
    matches = _build_structured_array(
        _MATCH_DTYPE, segments["start"], segments["windows"], reference_starts
    )[~is_first]

    # Hash keys are incompressible and shards can recompute them, so reuse the field for the shard and block IDs.
    block_id = block["block"][0].as_py()
    outgoing = segments[is_first]
    outgoing["key"] = (outgoing["key"] >> 32) * shards >> 32 << 32 | block_id
    packets = _build_packets(
        block_id, width, text, outgoing["start"], outgoing, min_bytes
    )
    local_matches = _group_matches_by_block(np.full(len(matches), block_id), matches)
    return _append_matches(packets, local_matches)


def _forward_packets(min_bytes: int, relay_packets: pa.Table) -> pa.Table:
    """Repack one band's packets for a region into one packet per shard."""
    packets = _build_packets(
        relay_packets["band"][0].as_py(),
        1,
        *_deserialize_segments(relay_packets, min_bytes),
        min_bytes
    )
    return _append_matches(packets, _extract_matches(relay_packets))


def _find_repeats(min_bytes: int, packets: pa.Table) -> pa.Table:
    """Sort one shard of the suffix array and return the repeated windows, grouped by source block."""
    text, offsets, segments = _deserialize_segments(packets, min_bytes)
    source_blocks = segments["key"].astype(np.uint32).astype(np.int64)
    segments["key"] = text.hashes(
        offsets + segments["anchor"], _choose_anchor_length(min_bytes)
    )
    is_duplicate = (
        _min_over_equal_segments(text, offsets, segments, min_bytes, segments["doc_id"])
        < segments["doc_id"]
    )

    distinct_idx = np.flatnonzero(~is_duplicate)
    _, bucket_idx, bucket_sizes = np.unique(
        segments["key"][distinct_idx], return_inverse=True, return_counts=True
    )
    candidate_idx = distinct_idx[bucket_sizes[bucket_idx] > 1]
    suffixes, parent_idx = _explode_windows(segments[candidate_idx])
    suffix_offsets = concat_ranges(
        offsets[candidate_idx], segments["windows"][candidate_idx]
    )
    min_doc_ids = _min_over_equal_segments(
        text, suffix_offsets, suffixes, min_bytes, suffixes["doc_id"]
    )
    is_repeat = min_doc_ids < suffixes["doc_id"]

    repeats = np.concatenate([segments[is_duplicate], suffixes[is_repeat]])
    block_ids = np.concatenate(
        [
            source_blocks[is_duplicate],
            source_blocks[candidate_idx[parent_idx[is_repeat]]],
        ]
    )
    matches = _group_matches_by_block(
        block_ids,
        _build_structured_array(
            _MATCH_DTYPE, repeats["start"], repeats["windows"], _REPEAT_MARKER
        ),
    )
    return pa.concat_tables([matches, _extract_matches(packets)])


def _remove_repeats(min_bytes: int, block: pa.Table, replies: pa.Table) -> pa.Table:
    doc_ids, texts, offsets = _sort_block(block)
    matches, _ = unpack_sequences(replies["notes"], _MATCH_DTYPE)
    repeats = matches[matches["twin"] == _REPEAT_MARKER]
    references = matches[matches["twin"] != _REPEAT_MARKER]
    is_repeat = np.zeros(offsets[-1], bool)
    is_repeat[concat_ranges(repeats["start"], repeats["windows"])] = True
    is_repeat[concat_ranges(references["start"], references["windows"])] = is_repeat[
        concat_ranges(references["twin"], references["windows"])
    ]

    removed: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row in np.unique(np.searchsorted(offsets, matches["start"], "right") - 1):
        spans = removed[row]
        for start, stop in zip(
            *find_true_spans(is_repeat[offsets[row] : offsets[row + 1]]), strict=True
        ):
            should_merge = spans and start <= spans[-1][1]
            spans.append(
                (spans.pop()[0] if should_merge else start, stop + min_bytes - 1)
            )
        bounds = [0, *(bound for span in spans for bound in span), None]
        texts[row] = b"".join(
            texts[row][start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        )
    spans = pa.array(
        removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "removed": spans,
            "kept": texts,
        }
    )


def _min_over_equal_segments(
    text: HashedText,
    offsets: np.ndarray,
    segments: np.ndarray,
    min_bytes: int,
    values: np.ndarray,
) -> np.ndarray:
    """For each segment, return the minimum of `values` over all segments with identical bytes."""
    lengths = segments["windows"].astype(np.int64) + min_bytes - 1
    buckets = segments["key"] + segments["anchor"].astype(np.uint64)
    order, is_run_start = sort_suffixes(
        text, offsets.astype(np.int64), lengths, buckets
    )
    run_starts, run_lengths = find_runs(is_run_start)
    min_values = np.empty(len(segments), np.int64)
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], run_starts), run_lengths
    )
    return min_values


def _explode_windows(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Explode segments into single-window segments, and return them with their parent segment indices."""
    parent_idx = lengths_to_parent_indices(segments["windows"])
    shifts = concat_ranges(0, segments["windows"])
    exploded = segments.take(parent_idx)
    exploded["start"] += shifts
    exploded["anchor"] -= shifts
    exploded["windows"] = 1
    return exploded, parent_idx


def _build_structured_array(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _build_packets(
    source_id: int,
    width: int,
    text: HashedText,
    offsets: np.ndarray,
    segments: np.ndarray,
    min_bytes: int,
) -> pa.Table:
    """Pack segments and their bytes at `offsets` into one compressed packet per `width` shards.

    The upper 32 bits of each segment's `key` must hold its destination shard.
    """
    destinations = (segments["key"] >> 32).view(np.int64) // width
    order = np.argsort(destinations, kind="stable")
    run_starts, counts = find_runs(mark_run_starts(destinations[order]))
    groups = (
        order[start : start + count]
        for start, count in zip(run_starts, counts, strict=True)
    )
    payloads = [
        _serialize_segments(text, offsets[indices], segments[indices], min_bytes)
        for indices in groups
    ]
    columns = {
        "shard": destinations[order[run_starts]],
        "block": np.full(len(run_starts), source_id),
        "segments": counts.astype(np.int32),
        "size": pa.array([len(payload) for payload in payloads], pa.int32()),
        "contents": pa.array(
            [pa.compress(payload, "zstd", asbytes=True) for payload in payloads],
            pa.binary(),
        ),
    }
    return pa.table(columns)


def _serialize_segments(
    text: HashedText, offsets: np.ndarray, segments: np.ndarray, min_bytes: int
) -> bytes:
    """Serialise segment records followed by their text. Records are byte-transposed to improve compression."""
    records = segments.view(np.uint8).reshape(len(segments), -1).T
    return (
        records.tobytes()
        + text.bytes[
            concat_ranges(offsets, segments["windows"] + min_bytes - 1)
        ].tobytes()
    )


def _deserialize_segments(
    packets: pa.Table, min_bytes: int
) -> tuple[HashedText, np.ndarray, np.ndarray]:
    """Return the concatenated segment text, each segment's offset in it, and the segment records."""
    segment_packets = packets.select(["segments", "size", "contents"]).drop_null()
    records, texts = [], []
    for count, size, compressed in zip(
        *segment_packets.to_pydict().values(), strict=True
    ):
        payload = pa.decompress(compressed, size, "zstd", asbytes=True)
        records.append(
            np.frombuffer(payload, np.uint8, count * _SEGMENT_DTYPE.itemsize)
            .reshape(-1, count)
            .T.tobytes()
        )
        texts.append(payload[count * _SEGMENT_DTYPE.itemsize :])
    segments = np.frombuffer(bytearray().join(records), _SEGMENT_DTYPE)
    return (
        HashedText(b"".join(texts)),
        lengths_to_offsets(segments["windows"] + min_bytes - 1)[:-1],
        segments,
    )


def _group_matches_by_block(block_ids: np.ndarray, matches: np.ndarray) -> pa.Table:
    """Pack match records into one row per block, omitting blocks with no matches."""
    order = np.argsort(block_ids, kind="stable")
    run_starts, counts = find_runs(mark_run_starts(block_ids[order]))
    return pa.table(
        {
            "block": block_ids[order[run_starts]],
            "notes": pack_sequences(matches[order], counts),
        }
    )


def _append_matches(packets: pa.Table, matches: pa.Table) -> pa.Table:
    """Append match rows, assigning them round-robin to shards that already receive a packet."""
    shards = pa.array(np.resize(packets["shard"].to_numpy(), len(matches)))
    return pa.concat_tables(
        [packets, matches.append_column("shard", shards)], promote_options="default"
    )


def _extract_matches(packets: pa.Table) -> pa.Table:
    return packets.select(["block", "notes"]).drop_null()
