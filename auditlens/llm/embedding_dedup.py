"""Detect near-duplicate embeddings using an inverted file index with product quantisation (IVF-PQ).

Identical vectors are deduplicated into one node. Each node is assigned to the inverted list of its nearest
coarse centroid, stored as the PQ codes of its residual, and probes its nearest lists. Lookup tables give
the approximate distance to each list member. Allowing for the member's quantisation error, this prunes
most candidates without dropping a true link. The rest are reranked by exact cosine similarity.

Large lists and their queries are salted to limit skew, and links are counted in the task that finds them,
so no task holds a large group and pairs are never materialised.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from auditlens.llm.arrays import contains, unpack_sequences, pack_sequences
from auditlens.llm.product_quantizer import ProductQuantizer
from auditlens.llm.tables import all_salts, assign_salt, num_salt_buckets, stored
from auditlens.scaling.graph import connected_components
from auditlens.scaling.joins import lookup_join

_SAMPLE_ROWS_PER_LIST = 16
_SAMPLE_MARGIN = 100
_BATCH_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-4
_LINKS_SCHEMA = "node long, links long, neighbour long"


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    max_sample_values: int = 1 << 22,
    part_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    `n_links` counts a row's links to other rows, and `component_id` is the smallest id in its connected
    component. Two rows are linked if the cosine similarity of their `embedding`, in double precision, is at
    least `min_cosine`. There are no false positives. Pairs at the threshold are found with approximately
    the given `recall`, and more similar pairs with higher recall. The index is trained on a sample of at
    most `max_sample_values` scalar values, then populated with every row. `part_size` is the approximate
    maximum number of vectors on each side of a block comparison.

    Vectors that are null, empty or zero, or have a null or non-finite component, have no links. Rows with
    a null id have no links and are kept. Vectors of different dimensions are never linked. Repeated rows
    are treated like any other duplicate. Other columns are ignored.
    """
    keyed_df = _with_vector_key(embeddings)
    nodes = keyed_df.where(F.col("key").isNotNull()).groupBy("key", "vector")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = stored(
        nodes.withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("vector")}
        )
    )

    link_dfs = [embeddings.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(0)]
    for dim, num_nodes in (
        nodes.groupBy("length").count().where(F.col("count") > 1).collect()
    ):
        dim_nodes = nodes.where(F.col("length") == dim)
        sample = _sample_vectors(dim_nodes, num_nodes, max(max_sample_values // dim, 2))
        num_lists = max(min(isqrt(num_nodes), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
        link_dfs.append(
            _search_neighbours(
                dim_nodes,
                ProductQuantizer.fit(sample, num_lists, min_cosine, recall),
                min_cosine,
                part_size,
            )
        )
    links = stored(reduce(DataFrame.union, link_dfs))

    nodes = nodes.select("node", "key", "first_id", "copies")
    nodes = nodes.join(
        connected_components(links.select("node", "neighbour")), "node", "left"
    )
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    nodes = lookup_join(
        nodes,
        nodes.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(keyed_df.select("vec_id", "key"), nodes, ["key"]).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    min_cosine: float = 0.9,
    sample_every: int = 50,
    part_size: int = 2048,
) -> float:
    """Return the fraction of true links counted in `clusters`, for ids divisible by `sample_every`.

    Ground truth comes from a blockwise brute-force comparison of the sampled rows against all rows.
    Returns 1.0 if the sampled rows have no true links.
    """
    valid_df = (
        _with_vector_key(embeddings)
        .where(F.col("key").isNotNull())
        .withColumn("length", F.size("vector"))
    )
    is_query = F.col("vec_id") % sample_every == 0
    salt_counts = valid_df.agg(
        num_salt_buckets(F.count("*"), part_size),
        num_salt_buckets(F.count_if(is_query), part_size),
    ).first()
    valid_df = valid_df.withColumns(
        {"member_parts": F.lit(salt_counts[0]), "query_parts": F.lit(salt_counts[1])}
    )

    def count_links(members: pa.Table, queries: pa.Table) -> pa.Table:
        cosines = (
            _l2_normalize(members["vector"]) @ _l2_normalize(queries["vector"]).T
            if len(members) and len(queries)
            else -np.inf
        )
        return pa.table({"links": [np.count_nonzero(cosines >= min_cosine)]})

    link_counts = _cogroup_cells(
        valid_df, valid_df.where(is_query), "length", "vec_id"
    ).applyInArrow(count_links, "links long")
    num_true_links = (
        link_counts.agg(F.zeroifnull(F.sum("links"))).first()[0]
        - valid_df.where(is_query).count()
    )
    return (
        clusters.where(is_query).agg(F.sum("n_links")).first()[0] / num_true_links
        if num_true_links > 0
        else 1.0
    )


def _with_vector_key(embeddings: DataFrame) -> DataFrame:
    """Select ids and vectors with a 128-bit hash `key`, which is null for invalid vectors and null ids."""
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    key = F.struct(
        F.xxhash64(vector).alias("high"),
        F.xxhash64(F.size(vector), vector).alias("low"),
    )
    key = F.when(is_valid & F.col("vec_id").isNotNull(), key)
    return embeddings.select(
        F.col("vec_id").cast("long"), vector.alias("vector"), key.alias("key")
    )


def _sample_vectors(nodes: DataFrame, num_nodes: int, sample_size: int) -> np.ndarray:
    """Sample up to `sample_size` vectors deterministically by hash key.

    Pre-filtering means that tasks send only slightly more than `sample_size` rows in total.
    """
    candidates = nodes.where(
        F.pmod("key.low", F.lit(num_nodes)) < sample_size + _SAMPLE_MARGIN
    )
    return _l2_normalize(
        candidates.orderBy("key")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )


def _search_neighbours(
    nodes: DataFrame, quantizer: ProductQuantizer, min_cosine: float, part_size: int
) -> DataFrame:
    """Return one row per linked node and cell, with its link count and a `neighbour` in the same component."""
    nodes = nodes.select("node", "copies", "vector")
    schema = nodes.schema.toDDL() + ", lists array<int>, codes binary, error double"
    indexed = stored(nodes.mapInArrow(partial(_index_vectors, quantizer), schema))
    probes = indexed.select(
        *nodes.columns,
        F.col("lists")[0].alias("home"),
        F.explode("lists").alias("list")
    )

    # Safe to broadcast: there is one row per inverted list, and the sample size bounds the number of lists.
    salt_counts = probes.groupBy("list").agg(
        num_salt_buckets(F.count_if(F.col("list") == F.col("home")), part_size).alias(
            "member_parts"
        ),
        num_salt_buckets(F.count("*"), part_size).alias("query_parts"),
    )
    members = indexed.withColumn("list", F.col("lists")[0]).join(
        F.broadcast(salt_counts), "list"
    )
    cells = _cogroup_cells(
        members, probes.join(F.broadcast(salt_counts), "list"), "list", "node"
    )
    return cells.applyInArrow(
        lambda members, queries: _search_cell(quantizer, min_cosine, members, queries),
        _LINKS_SCHEMA,
    )


def _cogroup_cells(
    members: DataFrame, queries: DataFrame, group_col: str, id_col: str
) -> PandasCogroupedOps:
    """Salt and cogroup both sides into cells, one per (member bucket, query bucket) pair within each group."""
    members = members.withColumn("member_part", assign_salt("member_parts", id_col))
    members = members.withColumn("query_part", F.explode(all_salts("query_parts")))
    queries = queries.withColumn("query_part", assign_salt("query_parts", id_col))
    queries = queries.withColumn("member_part", F.explode(all_salts("member_parts")))
    cell_keys = [group_col, "member_part", "query_part"]
    return members.groupBy(*cell_keys).cogroup(
        queries.toDF(*queries.columns).groupBy(*cell_keys)
    )


def _index_vectors(
    quantizer: ProductQuantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch.slice(offset, _BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    ):
        list_ids, codes, errors = quantizer.index(
            _l2_normalize(pa.chunked_array([chunk["vector"]]))
        )
        list_ids = pa.FixedSizeListArray.from_arrays(
            list_ids.ravel(), list_ids.shape[1]
        ).cast(pa.list_(pa.int32()))
        codes = pack_sequences(codes.ravel(), np.full(len(chunk), codes.shape[1]))
        yield pa.record_batch(
            [*chunk.columns, list_ids, codes, errors],
            [*chunk.column_names, "lists", "codes", "error"],
        )


def _search_cell(
    quantizer: ProductQuantizer, min_cosine: float, members: pa.Table, queries: pa.Table
) -> pa.Table:
    if not len(members) or not len(queries):
        return pa.table(
            dict.fromkeys(["node", "links", "neighbour"], np.empty(0, np.int64))
        )
    query_vectors = _l2_normalize(queries["vector"])
    codes = unpack_sequences(members["codes"], np.uint8)[0]
    sq_distances = quantizer.squared_distances(
        members["list"][0].as_py(), codes.reshape(len(members), -1), query_vectors
    )
    max_sq_distances = (
        np.square(np.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy())
        + _ROUNDING_TOLERANCE
    )
    member_idx, query_idx = np.nonzero(
        sq_distances <= max_sq_distances[:, None].astype(np.float32)
    )

    # Nodes that probe each other's lists are paired twice. Deduplicate by keeping the pair with the smaller query id.
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    list_ids = members["lists"].combine_chunks()
    probe_keys = np.sort(
        list_ids.value_parent_indices().to_numpy() << 32 | list_ids.flatten().to_numpy()
    )
    is_mutual = contains(
        probe_keys, member_idx << 32 | queries["home"].to_numpy()[query_idx]
    )
    keep_mask = ~is_mutual | (query_nodes[query_idx] < member_nodes[member_idx])
    member_idx = member_idx[keep_mask]
    query_idx = query_idx[keep_mask]

    (rows, row_idx), (cols, col_idx) = np.unique(
        member_idx, return_inverse=True
    ), np.unique(query_idx, return_inverse=True)
    is_linked = (_l2_normalize(members["vector"])[rows] @ query_vectors[cols].T)[
        row_idx, col_idx
    ] >= min_cosine
    member_idx = member_idx[is_linked]
    query_idx = query_idx[is_linked]

    nodes, node_idx = np.unique(
        np.concatenate([member_nodes, query_nodes]), return_inverse=True
    )
    src = node_idx[member_idx]
    dst = node_idx[len(members) + query_idx]
    link_counts = np.bincount(src, queries["copies"].to_numpy()[query_idx], len(nodes))
    link_counts = (
        link_counts
        + np.bincount(dst, members["copies"].to_numpy()[member_idx], len(nodes))
    ).astype(np.int64)
    neighbours = nodes[_connected_components(src, dst, len(nodes))]
    return pa.table(
        {"node": nodes, "links": link_counts, "neighbour": neighbours}
    ).filter(link_counts > 0)


def _connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _l2_normalize(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return same-dimension vectors as a matrix of unit-norm rows, rescaling first to avoid overflow when squaring."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
