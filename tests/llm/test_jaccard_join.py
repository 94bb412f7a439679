"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import subprocess
import sys
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark import cloudpickle

from auditlens.llm.blocks import BLOCK_BYTES_SETTING
from auditlens.llm.jaccard_join import JaccardJoin
from auditlens.llm.set_relations import JaccardThreshold, Tile, probe_lists
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_near_duplicate,
    assign_random_ids,
    generate_text,
    compute_component_ids,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(rows, threshold, width):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    eligible_indices = [
        index
        for index, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[index]
    ]
    overlaps = {
        (a, b): overlap
        for a, b in combinations(eligible_indices, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
    }
    scores = {
        (a, b): Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return shingle_sets, {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def compute_expected_groups(rows, threshold=0.8, width=5):
    shingle_sets, similar_pairs = find_similar_pairs(rows, threshold, width)
    component_ids = compute_component_ids(
        [doc_id for doc_id, _ in rows], list(similar_pairs)
    )
    degrees = Counter(index for pair in similar_pairs for index in pair)
    return [
        (rows[index][0], len(shingle_sets[index]), component_ids[index], degrees[index])
        for index in range(len(rows))
    ]


def make_near_duplicate_corpus():
    """Build a corpus of near-duplicate clusters, a chain of overlapping texts, templated pages, exact duplicates and unrelated texts."""
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(1, 60)) for _ in range(30)]
    for cluster_size, num_words in ((2, 30), (3, 200), (9, 60), (70, 90)):
        original = generate_text(rng, num_words)
        texts += [
            make_near_duplicate(rng, original, rng.randrange(5))
            for _ in range(cluster_size)
        ]
    chain_words = generate_text(rng, 400).split()
    template = generate_text(rng, 70)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{template} {generate_text(rng, rng.randrange(20))}" for _ in range(40)]
    texts += [
        generate_text(rng, rng.randrange(12), vocabulary=2) for _ in range(40)
    ] + [texts[40]] * 25
    return assign_random_ids(rng, texts) + EDGE_CASE_DOCUMENTS


@pytest.mark.parametrize(
    ("similarity", "width", "tile_sets"), [(0.8, 5, 2), (0.55, 2, 256)]
)
def test_groups_link_counts_and_pairs_match_brute_force(
    spark, configure, similarity, width, tile_sets
):
    configure({BLOCK_BYTES_SETTING: 20_000})
    rows = make_near_duplicate_corpus()
    join = JaccardJoin(
        make_documents_df(spark, rows, "block", "size", "component_id"),
        similarity,
        width,
        tile_sets,
    )
    expected = compute_expected_groups(rows, similarity, width)
    assert Counter(map(tuple, join.groups_with_link_counts().collect())) == Counter(
        expected
    )
    assert Counter(map(tuple, join.groups().collect())) == Counter(
        row[:3] for row in expected
    )

    representative_ids = {
        row.doc_id: row.representative_id for row in join.representatives().collect()
    }
    expected_pairs = {
        (*sorted(representative_ids[rows[index][0]] for index in pair), float(score))
        for pair, score in find_similar_pairs(rows, similarity, width)[1].items()
        if representative_ids[rows[pair[0]][0]] != representative_ids[rows[pair[1]][0]]
    }
    assert sorted(map(tuple, join.pairs().collect())) == sorted(expected_pairs)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words_a = [f"a{n}" for n in range(104)]
    words_b = [f"b{n}" for n in range(104)]
    long_text = generate_text(rng, 150_000)
    texts = [
        words_a,
        words_a[:84],
        words_b,
        words_b[:83],
        [long_text],
        [long_text, "end"],
        [long_text, generate_text(rng, 40_000)],
    ]
    groups_df = JaccardJoin(
        make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    ).groups()
    assert [row.component_id for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_pages_differing_only_by_serial_number_share_one_representative(spark):
    template = generate_text(random.Random(3), 60)
    join = JaccardJoin(
        make_documents_df(
            spark, [(doc_id, f"{template} {doc_id}") for doc_id in range(3000)]
        )
    )
    assert join.representatives().select("representative_id").distinct().count() == 1
    assert join.groups_with_link_counts().drop("doc_id").distinct().collect() == [
        (57, 0, 2999)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        JaccardJoin(make_documents_df(spark, [])).groups_with_link_counts().collect()
        == []
    )


def test_probe_applies_size_and_position_filters():
    sizes_and_positions = [
        (100, 0),
        (100, 11),
        (100, 12),
        (90, 5),
        (90, 6),
        (79, 0),
        (101, 0),
    ]
    index_entries = np.array(
        [
            (0, size, position, set_id)
            for set_id, (size, position) in enumerate(sizes_and_positions)
        ]
    )
    (candidate_pairs,) = probe_lists(
        np.array([(0, 100, 3, 99), (1, 100, 0, 98)]),
        index_entries,
        JaccardThreshold(0.8),
    )
    assert sorted(candidate_pairs.T.tolist()) == [[99, 0], [99, 1], [99, 3]]


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['auditlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps([JaccardThreshold, Tile, probe_lists]),
        check=True,
    )
