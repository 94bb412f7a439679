"""End-to-end pipeline tests on a corpus with one test case per stage. All texts and insults are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from auditlens.llm.tables import read_table, stored
from tests.llm.corpus import make_near_duplicate, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, row string"


def write_tables(spark, data_dir, texts, labels, benchmark_items):
    doc_rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], 0, "x", "y")
        for doc_id, text in texts
    ]
    spark.createDataFrame(doc_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    original = generate_text(rng, 200)
    benchmark_text = generate_text(rng, 20)
    duplicate_text = generate_text(rng, 30)
    texts = [
        (doc_id, generate_text(rng, 40) + " idiot" * (doc_id < 30))
        for doc_id in range(150)
    ]
    texts += [
        (200, f"{generate_text(rng, 40)} 1d10t"),
        (201, f"{original}\nShare this page"),
        (202, "own\nshare this page"),
    ]
    texts += [
        (203, make_near_duplicate(rng, original, 1) + " more"),
        (204, f"{generate_text(rng, 30)} {benchmark_text}"),
        *[(205, duplicate_text)] * 2,
    ]
    texts += [
        (206, None),
        (207, ""),
        (None, generate_text(rng, 20)),
        (208, generate_text(rng, 60_000)),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id < 30)) for doc_id in range(150)],
        [(1, benchmark_text)],
    )

    docs_df, removed_ids_by_stage = read_table(spark, data_dir, "documents"), {}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids_by_stage[stage_name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert list(removed_ids_by_stage.values()) == [
        [*range(30), 200],
        [],
        [203, 205],
        [204],
    ]
    assert tuple(docs_df.filter("doc_id = 202").first()) == (
        202,
        "own",
        None,
        "a",
        3,
        "x",
        "y",
    )

    short_docs_df = docs_df.filter("n_chars < 2000")
    word_counts = Counter()
    for row in corpus_pipeline.mix_sources(spark, short_docs_df, data_dir).collect():
        word_counts[row.source] += len(row.text.split())
    proportions = [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ]
    assert proportions == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.03)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
