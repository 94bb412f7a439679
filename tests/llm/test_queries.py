"""Tests for the built-in corpus queries on a realistic dataset, checked against Python or SQL reference implementations."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from auditlens.llm import queries
from auditlens.llm.license_texts import PHRASES
from tests.comparison import assert_matches_sql
from tests.llm import test_decontamination, test_jaccard_join, test_suffix_dedup


def read(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def docs(small_dir):
    return sorted(read(small_dir, "documents", "doc_id", "text"))


def test_near_duplicate_groups(spark, small_dir, docs):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, small_dir)
    ) == test_jaccard_join.compute_expected_groups(docs)


def test_deduplicated_lines(spark, small_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, small_dir),
        small_dir,
        queries.DEDUPLICATED_LINES_SQL,
    )


def test_deduplicated_passages(spark, small_dir, docs):
    assert collect_sorted_rows(queries.deduplicated_passages(spark, small_dir)) == [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, num_bytes, spans, retained_bytes in test_suffix_dedup.expected_rows(
            docs
        )
    ]


def test_benchmark_contamination(spark, small_dir, docs):
    def hash_item_ids(item_ids):
        return sha256(",".join(sorted(map(str, item_ids))).encode())

    expected = test_decontamination.compute_expected_rows(
        docs, read(small_dir, "benchmark", "item_id", "text")
    )
    assert collect_sorted_rows(queries.benchmark_contamination(spark, small_dir)) == [
        (
            doc_id,
            num_words,
            sum(end - start for start, end in spans),
            len(item_ids),
            hash_item_ids(item_ids),
            bool(spans),
        )
        for doc_id, num_words, spans, item_ids in expected
    ]


def test_license_findings(spark, small_dir, docs):
    label_by_phrase = {
        test_decontamination.tokenize(text): label for label, text in PHRASES
    }
    for row, (doc_id, text) in zip(
        collect_sorted_rows(queries.license_findings(spark, small_dir)),
        docs,
        strict=True,
    ):
        words = test_decontamination.tokenize(text)
        matches = {
            start: label_by_phrase[phrase]
            for start in range(len(words))
            for phrase in label_by_phrase
            if words[start : start + len(phrase)] == phrase
        }
        labels = sorted(set(matches.values()))
        assert row[:5] == (
            doc_id,
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row[5] == ",".join(labels)
            and set(labels) <= set(row[6].split(","))
            and 0 <= row[7] <= 1
        )


def test_source_mixture(spark, small_dir, docs):
    rows = sorted(queries.source_mixture(spark, small_dir).collect())
    assert [(row.doc_id, row.size) for row in rows] == [
        (doc_id, len(text.encode().split())) for doc_id, text in docs
    ]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(row.taken <= 3 * row.size for row in source_rows) and source_rows[
            0
        ].source_size == sum(row.size for row in source_rows)
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.01)


def test_toxicity_scores_on_held_out_labels(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labels = read(medium_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, rows_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out
    )
    assert (
        confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
