"""Tests for source mixing: hand-computed targets, token allocation against brute force, and sampling guarantees."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from auditlens.llm.mixing import (
    SourceMixer,
    explode_draws,
    assign_round_robin_weights,
    word_count,
)
from auditlens.llm.token_flow import compute_capped_targets, allocate_tokens
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df


def make_mixer(spark, rows, num_partitions=3, **options):
    docs_df = spark.createDataFrame(
        rows, "doc_id long, sources array<string>, size long"
    ).repartition(num_partitions)
    docs_df = docs_df.withColumns(dict.fromkeys(["row", "pattern", "draws"], F.lit(1)))
    return SourceMixer(docs_df, docs_df.sources, docs_df["size"], **options)


def test_excess_from_capped_sources_is_redistributed_by_weight():
    sizes = {"b": 10, "B": 500, None: 420, "a": 70}
    weights = assign_round_robin_weights(sizes)
    assert weights == {"B": 1, "a": 2, "b": 3, None: 1}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "b": 30,
        "a": 210,
        "B": 380,
        None: 380,
    }


@pytest.mark.parametrize("seed", range(15))
def test_allocation_is_min_cost_max_flow(seed):
    rng = random.Random(seed)
    capacities = {
        pattern: 8 * rng.randrange(3)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",), ("b",)]
    }
    quotas = {source: rng.randrange(11) for source in "abc"}

    def compute_objective(usage):
        cost = sum(
            token * 8 // capacities[pattern]
            for pattern, tokens in usage.items()
            for token in range(tokens)
        )
        return -usage.total(), cost

    def enumerate_allocations(source):
        source_patterns = [pattern for pattern in capacities if source in pattern]
        splits = product(range(quotas[source] + 1), repeat=len(source_patterns))
        return [
            Counter(dict(zip(source_patterns, split, strict=True)))
            for split in splits
            if sum(split) <= quotas[source]
        ]

    usages = [Counter()]
    for source in quotas:
        feasible_usages = (
            usage + allocation
            for allocation in enumerate_allocations(source)
            for usage in usages
            if usage + allocation <= Counter(capacities)
        )
        usages = list(
            {frozenset(usage.items()): usage for usage in feasible_usages}.values()
        )
    flow = allocate_tokens(capacities, quotas, 1)
    assert all(sum(flow[source].values()) <= quotas[source] for source in quotas)
    assert all(source in pattern for source in quotas for pattern in flow[source])
    assert compute_objective(sum(map(Counter, flow.values()), Counter())) == min(
        map(compute_objective, usages)
    )


def test_shared_documents_are_allocated_to_source_without_exclusive_documents():
    flow = allocate_tokens({("a", "b"): 80, ("a",): 80}, {"a": 80, "b": 80}, 3)
    assert flow == {"a": {("a",): 80}, "b": {("a", "b"): 80}}


def test_overlapping_sources_meet_targets_and_sampling_is_deterministic(spark):
    rng = random.Random(10)
    patterns = [
        ["web"],
        ["web"],
        ["web", "code"],
        ["code", "web", "web"],
        ["books", None],
        [None],
    ]
    rows = [
        (doc_id, rng.choice(patterns), rng.randrange(1, 50)) for doc_id in range(4000)
    ]
    rows += [
        rows[0],
        (None, ["web"], 9),
        (-1, None, 9),
        (-2, [], 9),
        (-3, ["web"], None),
        (-4, ["web"], -5),
    ]
    mixer = make_mixer(spark, rows)
    targets = mixer.targets({"web": 1, "code": 6, "books": 3, None: 1})

    def count_draws(mixer, seed):
        mixture = explode_draws(mixer.draw(targets, seed=seed)).collect()
        assert all(
            row.drawn_for in row.sources
            and row.size > 0
            and row.copy < 3
            and row.row == 1
            for row in mixture
        )
        return Counter((row.doc_id, row.drawn_for, row.size) for row in mixture)

    draw_counts = count_draws(mixer, 1)
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    size
                    for _, drawn_for, size in draw_counts.elements()
                    if drawn_for == source
                )
                - target
            )
            < 100
        )
    assert (
        draw_counts
        == count_draws(make_mixer(spark, rows[::-1], 7), 1)
        != count_draws(mixer, 2)
    )


@pytest.mark.parametrize("seed", range(3))
def test_small_sources_with_skewed_sizes_approximate_targets_and_upsample_evenly(
    spark, seed
):
    rng = random.Random(seed)
    patterns = [["a"], ["b"], ["c", None]]
    rows = [
        (doc_id, patterns[doc_id % 3], int(rng.lognormvariate(5, 1)))
        for doc_id in range(180)
    ]
    mixer = make_mixer(spark, [*rows, *rows[:9], (None, ["a"], 0)])
    sampling_rates = {"a": 0.4, "b": 2.5, "c": 0.7, None: 0.8}
    targets = {
        source: rate * mixer.source_sizes[source]
        for source, rate in sampling_rates.items()
    }
    result_rows = mixer.draw(targets, seed=seed).collect()
    assert len(result_rows) == 190
    for source, target in targets.items():
        assert sum(
            row.size * row.draws.count(source) for row in result_rows
        ) == pytest.approx(target, rel=0.01)
    for pattern, expected_draw_counts in zip(
        patterns, [{0, 1}, {2, 3}, {1, 2}], strict=True
    ):
        assert {
            len(row.draws) for row in result_rows if row.sources == pattern and row.size
        } == expected_draw_counts


def test_empty_input_returns_no_rows_and_exceeding_max_patterns_raises(spark):
    mixer = make_mixer(spark, [])
    assert explode_draws(mixer.draw(mixer.targets({}))).collect() == []
    with pytest.raises(ValueError, match="combinations"):
        make_mixer(spark, [(1, ["a"], 1), (2, ["b"], 1)], max_patterns=1)


def test_word_count_handles_edge_cases_and_long_texts(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "word " * 500_000)]
    counts = [
        row[0] for row in make_documents_df(spark, rows).select(word_count()).collect()
    ]
    assert counts == [len((text or "").encode().split()) for _, text in rows]
