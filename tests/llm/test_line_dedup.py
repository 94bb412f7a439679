"""Tests for line deduplication, checked against a dictionary-based reference implementation."""

import random
from collections import Counter

import numpy as np

from auditlens.llm.blocks import BLOCK_BYTES_SETTING
from auditlens.llm.line_dedup import dedupe_lines, seen_twice
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    assign_random_ids,
    generate_text,
)


def compute_expected_rows(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        first_doc_by_line = {
            normalize_line(line): doc_id
            for line in (text or "").split("\n")
            if len(normalize_line(line)) >= 10
        } | first_doc_by_line
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or first_doc_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_duplicate_lines_meeting_min_length_are_kept_only_in_first_document(spark):
    rows = [
        (
            2,
            " ACCEPT all cookies\t\r\nown line of two\nninechars\néééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ",
        ),
        (1, "Accept all cookies\nninechars\nAccept all cookies\néééééééééé\nééééééééé"),
        (3, "accept all cookies"),
    ]
    assert list(
        map(
            tuple,
            dedupe_lines(make_documents_df(spark, rows)).orderBy("doc_id").collect(),
        )
    ) == [
        (1, rows[1][1], 5, 0),
        (2, "own line of two\nninechars\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ", 6, 2),
        (3, "", 1, 1),
    ]


def test_matches_reference_with_multiple_blocks_hot_key_and_edge_cases(
    spark, configure
):
    configure({BLOCK_BYTES_SETTING: 30_000})
    rng = random.Random(3)
    common_lines = [generate_text(rng, rng.randrange(1, 6)) for _ in range(80)]
    texts = [
        "\n".join(
            [
                "The line that all pages have",
                generate_text(rng, 9),
                *rng.choices(common_lines, k=rng.randrange(4)),
                "",
            ]
        )
        for _ in range(300)
    ]
    long_text = (
        "\n".join(generate_text(rng, 3) for _ in range(50_000)) + "\n" + common_lines[0]
    )
    rows = [
        *assign_random_ids(rng, texts),
        (8000, long_text),
        (8001, long_text),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert Counter(
        map(tuple, dedupe_lines(make_documents_df(spark, rows)).collect())
    ) == Counter(compute_expected_rows(rows))


def test_extra_columns_pass_through_regardless_of_name(spark):
    (row,) = dedupe_lines(
        make_documents_df(
            spark, [(1, "a\nb")], "row", "block", "kept", "a.b", "n_lines"
        )
    ).collect()
    passthrough_values = {"row": "row", "block": "block", "kept": "kept", "a.b": "a.b"}
    assert (
        row.asDict()
        == {"doc_id": 1, "text": "a\nb", "n_lines": 2, "n_dropped": 0}
        | passthrough_values
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents_df(spark, [])).collect() == []


def test_prefilter_flags_all_duplicate_hashes_with_few_false_positives():
    distinct_hashes = np.random.default_rng(4).permutation(200_000).astype(np.uint32)
    hashes = np.concatenate(
        [distinct_hashes, distinct_hashes[:1000], distinct_hashes[-5:]]
    )
    counts = np.where(np.arange(len(hashes)) == 1000, 2, 1)
    is_candidate = seen_twice(hashes, counts)
    assert is_candidate[:1001].all() and is_candidate[199_995:].all()
    assert is_candidate[1001:199_995].mean() < 0.01
