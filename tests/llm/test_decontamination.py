"""Tests for winnowing-based contamination detection, using a brute-force n-gram search as the reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from auditlens.llm.arrays import sliding_window_argmin
from auditlens.llm.decontamination import find_contamination, remove_contaminated
from auditlens.scaling.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_near_duplicate,
    assign_random_ids,
    generate_text,
)


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_rows(rows, benchmark_items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, matched_item_ids = tokenize(text), set()
        match_mask = bytearray(len(words))
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    match_mask[start : start + size] = b"x" * size
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        yield doc_id, len(words), tuple(
            match.span() for match in re.finditer(b"x+", match_mask)
        ), tuple(sorted(matched_item_ids - {None}))


def collect_actual_rows(spark, rows, benchmark_items):
    docs_df = make_documents_df(spark, rows, "digest", "item_id", "n_words")
    result_rows = find_contamination(
        docs_df, spark.createDataFrame(benchmark_items, "item_id long, text string")
    ).collect()
    return [
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in result_rows
    ]


def test_matches_ten_shared_words_but_not_nine_ignoring_case_and_punctuation(spark):
    benchmark_items = [
        (7, "one two three four five six seven eight nine ten eleven"),
        (8, "Short item!"),
    ]
    rows = [
        (1, "x ONE, two; three-four five six seven\neight nine ten y short (item)"),
        (2, "one two three four five six seven eight nine"),
        (3, "ten eleven short"),
    ]
    expected = [(1, 14, ((1, 11), (12, 14)), (7, 8)), (2, 9, (), ()), (3, 3, (), ())]
    assert sorted(collect_actual_rows(spark, rows, benchmark_items)) == expected


def test_finds_every_shared_ngram(spark):
    rng = random.Random(6)
    passages = [generate_text(rng, rng.randrange(10, 60)) for _ in range(15)] + [
        generate_text(rng, 30, 2),
        "w0 " * 25,
    ]
    benchmark_items = [
        *enumerate(passages),
        *((20 + n, generate_text(rng, n, 4 if n > 4 else 200)) for n in range(1, 10)),
    ]
    benchmark_items += [
        (3, passages[3]),
        (40, passages[4]),
        (None, "two words"),
        (41, None),
        (42, "?!"),
        (43, "東京 и Москва"),
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {make_near_duplicate(rng, rng.choice(passages), 3)}"
        for _ in range(150)
    ]
    texts += [
        generate_text(rng, 50, vocab_size)
        for vocab_size in (1, 2, 3, 4, 2000)
        for _ in range(20)
    ]
    rows = [
        *assign_random_ids(rng, texts),
        (8000, f"{generate_text(rng, 250_000)} {passages[0]}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert Counter(collect_actual_rows(spark, rows, benchmark_items)) == Counter(
        compute_expected_rows(rows, benchmark_items)
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert collect_actual_rows(spark, rows, items) == list(
        compute_expected_rows(rows, items)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_remove_contaminated_leaves_clean_rows_unchanged(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_SETTING: broadcast_bytes})
    docs_df = make_documents_df(
        spark,
        [
            (1, "a leaked item"),
            (1, "clean"),
            (None, "LEAKED ITEM"),
            (2, None),
            (2, None),
        ],
        "digest",
    )
    clean_df = remove_contaminated(
        docs_df,
        spark.createDataFrame([(1, "leaked item")], "item_id long, text string"),
    )
    assert Counter(map(tuple, clean_df.collect())) == {
        (1, "clean", "digest"): 1,
        (2, None, "digest"): 2,
    }


@pytest.mark.parametrize("width", [1, 2, 6, 26, 99, 200])
def test_sliding_window_argmin_returns_leftmost_minimum(width):
    hashes = np.random.default_rng(7).integers(0, 9, 99).astype(np.uint64) << 32
    assert list(sliding_window_argmin(hashes, width)) == [
        start + hashes[start : start + width].argmin() for start in range(100 - width)
    ]
