"""Tests for suffix sorting against Python's built-in sort, and passage deduplication against a sliding-window reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlens.llm.blocks import BLOCK_BYTES_SETTING
from auditlens.llm.suffix_dedup import remove_repeated_passages
from auditlens.llm.suffix_sort import HashedText, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_near_duplicate,
    assign_random_ids,
    generate_text,
)


def expected_rows(rows, window_size=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window_size]] < doc_id
            ):
                duplicate_mask[start : start + window_size] = b"x" * window_size
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ), retained_bytes


def collect_actual_rows(df):
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


# With base 1 the hash is the sum of the bytes, so all anagrams collide.
@pytest.mark.parametrize("base", [0x9E3779B97F4A7C15, 1])
@settings(deadline=None)
@given(
    text=st.text("ab\x00é", max_size=150).map(str.encode),
    depth=st.integers(1, 200),
    buckets=st.integers(1, 3),
)
def test_suffixes_sort_lexicographically_despite_hash_collisions(
    base, text, depth, buckets
):
    starts = np.arange(len(text))
    lengths = np.minimum(len(text) - starts, depth)
    order, differs_from_previous = sort_suffixes(
        HashedText(text, base), starts, lengths, starts % buckets
    )
    suffixes = [(start % buckets, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and suffixes == sorted(suffixes)
    assert list(differs_from_previous) == [
        suffix != previous for previous, suffix in zip([None, *suffixes], suffixes)
    ]


def test_binary_search_finds_longest_common_extension():
    hashed_text = HashedText(b"abracadabra, abracadabrx")
    extensions = hashed_text.common_extensions(
        np.array([0, 0, 0, 1]), np.array([13, 13, 7, 2]), np.array([11, 6, 9, 9])
    )
    assert list(extensions) == [10, 6, 4, 0]


def test_removes_50_byte_duplicate_but_keeps_49_byte_duplicate(spark):
    passage = "".join(chr(65 + offset) for offset in range(50))
    rows = [
        (1, f"1{passage}1"),
        (2, f"22{passage}22"),
        (3, f"3{passage[:49]}"),
        (4, f"{passage[49:]}4"),
    ]
    assert sorted(
        collect_actual_rows(remove_repeated_passages(make_documents_df(spark, rows)))
    ) == [
        (1, 52, (), rows[0][1].encode()),
        (2, 54, ((2, 52),), b"2222"),
        (3, 50, (), rows[2][1].encode()),
        (4, 2, (), rows[3][1].encode()),
    ]


@pytest.mark.parametrize(
    ("min_bytes", "max_bucket"), [(50, 4096), (50, 4), (13, 64), (1, 4096)]
)
def test_passage_removal_matches_reference(spark, configure, min_bytes, max_bucket):
    configure({BLOCK_BYTES_SETTING: 60_000})
    rng = random.Random(5)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 14)
    long_text = generate_text(rng, 30_000)
    texts = [make_near_duplicate(rng, original, rng.randrange(9)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, 9, 3)} {boilerplate[rng.randrange(30) :]} {generate_text(rng, 9, 3)}"
        for _ in range(120)
    ]
    texts += [
        "".join(rng.choices("ab", [12, 1], k=rng.randrange(200))) for _ in range(60)
    ]
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 30),
        "a" * 100_000,
        "ab" * 300,
        original * 3,
    ]
    rows = assign_random_ids(rng, texts) + EDGE_CASE_DOCUMENTS
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows, "block", "kept"), min_bytes, max_bucket
    )
    assert Counter(collect_actual_rows(result_df)) == Counter(
        expected_rows(rows, min_bytes)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_removes_nothing_when_no_text_reaches_window_size(spark, rows):
    assert sorted(
        collect_actual_rows(remove_repeated_passages(make_documents_df(spark, rows)))
    ) == list(expected_rows(rows))
