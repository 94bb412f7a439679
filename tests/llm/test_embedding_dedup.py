"""Tests for the product quantization index, using brute-force pairwise cosine similarity as the reference."""

from collections import Counter

import numpy as np
import pytest

from auditlens.llm.embedding_dedup import cluster_embeddings, measure_recall
from auditlens.llm.product_quantizer import ProductQuantizer
from tests.llm.corpus import compute_component_ids


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_similarity(rng, vectors, similarities):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return (
        similarities[:, None] * vectors
        + np.sqrt(1 - similarities**2)[:, None] * orthogonal
    )


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, key string, node string"
    return spark.createDataFrame([(*row, "x", "y") for row in rows], schema)


@pytest.fixture(scope="module")
def vectors():
    """Generate random vectors, pairs just above and below the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(9)
    base_vectors = l2_normalize(rng.normal(size=(3000, 48)))
    near_threshold = make_vectors_with_similarity(
        rng, base_vectors[:800], rng.uniform(0.89, 0.92, 800)
    )
    dense_cluster = make_vectors_with_similarity(
        rng, base_vectors[[-1] * 400], rng.uniform(0.93, 1, 400)
    )
    return np.concatenate(
        [base_vectors, 5 * near_threshold, dense_cluster, base_vectors[[0] * 50]]
    )


def test_high_recall_near_threshold_with_no_false_positives(spark, vectors):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    clusters_df = cluster_embeddings(embeddings_df)
    actual_counts = np.array(
        [row.n_links for row in clusters_df.orderBy("vec_id").collect()]
    )
    exact_counts = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9).sum(
        axis=1
    ) - 1
    assert (actual_counts <= exact_counts).all() and actual_counts[
        exact_counts == 1
    ].mean() >= 0.95
    assert measure_recall(embeddings_df, clusters_df) == pytest.approx(
        actual_counts[::50].sum() / exact_counts[::50].sum()
    )


def test_result_is_exact_when_all_inverted_lists_are_probed_and_split(spark, vectors):
    sample = vectors[::10]
    adjacency = l2_normalize(sample) @ l2_normalize(sample).T >= 0.9
    component_ids = compute_component_ids(
        list(range(len(sample))), np.argwhere(adjacency).tolist()
    )
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, enumerate(sample.tolist())), recall=1.0, part_size=32
    )
    assert sorted(map(tuple, clusters_df.collect())) == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2 + [[1.0, 1.0, 0.0]]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None]
    ]
    expected += [(20, 2, 20, True)] + [(21, 2, 20, False)] * 2
    assert Counter(
        map(tuple, cluster_embeddings(make_embeddings_df(spark, rows)).collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_estimated_distances_are_within_quantization_error(vectors):
    unit_vectors = l2_normalize(vectors[:2000])
    quantizer = ProductQuantizer.fit(unit_vectors, 1, 0.9, 0.98)
    _, codes, errors = quantizer.index(unit_vectors[:200])
    estimated_distances = np.sqrt(
        quantizer.squared_distances(0, codes, unit_vectors[200:400])
    )
    exact_distances = np.linalg.norm(
        unit_vectors[:200, None] - unit_vectors[200:400], axis=2
    )
    assert (
        errors.mean() < 0.4
        and (np.abs(estimated_distances - exact_distances) <= errors[:, None]).all()
    )
