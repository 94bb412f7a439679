"""Tests for counting keys across document blocks, with direct and relayed shuffles. All text is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from auditlens.llm.blocks import (
    BLOCK_BYTES_SETTING,
    CELLS_PER_BLOCK_SETTING,
    DocumentBlocks,
    frequency_levels,
    lookup_key_results,
)
from auditlens.llm.suffix_dedup import remove_repeated_passages
from auditlens.llm.tables import stored
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_near_duplicate,
    assign_random_ids,
    generate_text,
)

NUM_SHARDS = 30


def run_word_poll(docs_df):
    """Count words across blocks and return the poll replies and the distinct (word, frequency level) pairs."""

    def extract_words(block):
        return [word for text in block["text"].to_pylist() for word in text.split()]

    def hash_words(block):
        return np.array(
            [xxhash.xxh3_64_intdigest(word) for word in extract_words(block)], np.uint64
        )

    def lookup_word_levels(block, replies):
        levels = lookup_key_results(hash_words(block), replies).astype(np.int32)
        return pa.table(
            {"word": pa.array(extract_words(block), pa.binary()), "level": levels}
        )

    blocks = DocumentBlocks(docs_df)
    replies_df = stored(blocks.poll(hash_words, frequency_levels, NUM_SHARDS))
    return replies_df, {
        tuple(row)
        for row in blocks.apply(
            lookup_word_levels, replies_df, "word binary, level int"
        ).collect()
    }


@pytest.mark.parametrize(
    ("allowed", "most_cells"),
    [(NUM_SHARDS, NUM_SHARDS), (NUM_SHARDS - 1, 5)],
    ids=["direct", "relayed"],
)
def test_every_block_receives_global_word_frequency_levels(
    spark, configure, allowed, most_cells
):
    configure({BLOCK_BYTES_SETTING: 1500, CELLS_PER_BLOCK_SETTING: allowed})
    rng = random.Random(3)
    rows = [
        (doc_id, f"everywhere {generate_text(rng, 60)}") for doc_id in range(80)
    ] + EDGE_CASE_DOCUMENTS
    word_counts = Counter(
        word for _, text in rows for word in (text or "").encode().split()
    )

    replies_df, word_levels = run_word_poll(make_documents_df(spark, rows))
    assert word_levels == {
        (word, (count - 1).bit_length()) for word, count in word_counts.items()
    }
    assert (
        max(Counter(row.block for row in replies_df.collect()).values()) == most_cells
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_relayed_shuffle_without_keys_returns_no_replies(spark, configure, rows):
    configure({CELLS_PER_BLOCK_SETTING: 1})
    replies_df, word_levels = run_word_poll(make_documents_df(spark, rows))
    assert replies_df.isEmpty() and not word_levels


def test_passage_dedup_with_relayed_shuffle_matches_brute_force(spark, configure):
    configure({BLOCK_BYTES_SETTING: 1500, CELLS_PER_BLOCK_SETTING: 1})
    rng = random.Random(4)
    passages = [generate_text(rng, 30) for _ in range(12)]
    texts = [
        f"{generate_text(rng, 20)} {make_near_duplicate(rng, rng.choice(passages), 2)}"
        for _ in range(70)
    ]
    rows = assign_random_ids(rng, [*texts, "ab" * 200, "ab" * 90, passages[0] * 3])

    seen_windows, expected = set(), {}
    for doc_id, text in sorted(rows):
        windows = [text[start : start + 50] for start in range(len(text) - 49)]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(50)
        }
        expected[doc_id] = "".join(
            char
            for position, char in enumerate(text)
            if position not in duplicate_positions
        ).encode()
        seen_windows.update(windows)
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), max_bucket=4
    )
    assert {row.doc_id: row.kept for row in deduplicated_df.collect()} == expected
