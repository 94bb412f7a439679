"""Graph algorithms as iterative joins. No step collects an adjacency list, so high-degree nodes are safe."""

from collections import deque
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.scaling.joins import lookup_join
from auditlens.session import materialize, new_workspace_path
from auditlens.sources.folders import COMMIT_COLUMN, AppendTable

_PRUNE_INTERVAL_HOPS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`, identified by its smallest node.

    The smallest node of each component is omitted from the output. This is the large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
    rewires edges towards smaller nodes until every component is a star. It converges in about log n
    iterations, even for a long chain, and never increases the number of edges.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    oriented_edges = materialize(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges)).distinct()
        )
    return oriented_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_smaller"), F.count("*").alias("neighbours")
    )
    return nodes.filter(
        (F.col("has_smaller") == 1) & (F.col("neighbours") > 1)
    ).isEmpty()


def bfs_hop_counts(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a breadth-first search over members connected by shared groups.

    `memberships` has the columns `member` and `group`, and `origins` holds the groups to start from.
    Returns each reachable `member` with its `hops` (1 for members of an origin) and the smallest
    `origin` among its shortest paths. Each hop scans the memberships that have not been pruned,
    and avoids shuffling them as long as the frontier is small enough to broadcast.
    """
    memberships = materialize(memberships.distinct())
    levels = AppendTable(
        memberships.sparkSession, new_workspace_path(memberships.sparkSession, "levels")
    )
    shared_groups = memberships.groupBy("group").count().filter(F.col("count") > 1)
    edges = materialize(lookup_join(memberships, shared_groups, ["group"], "left_semi"))

    reached = memberships.join(origins, "group", "left_semi").withColumnRenamed(
        "group", "origin"
    )
    # The graph is undirected, so a revisited member can only come from the last two levels.
    recent_frontiers = deque(maxlen=2)
    for hops in count(1):
        paths = reduce(
            DataFrame.union,
            recent_frontiers,
            reached.select("member", F.lit(hops).alias("hops"), "origin"),
        )
        shortest_paths = paths.groupBy("member").agg(
            F.min(F.struct("hops", "origin")).alias("way")
        )
        newly_visited = shortest_paths.select("member", "way.*").filter(
            F.col("hops") == hops
        )
        frontier = levels.read(paths.schema, levels.append(newly_visited, hops)).drop(
            COMMIT_COLUMN
        )
        if frontier.isEmpty():
            return levels.read(paths.schema).drop(COMMIT_COLUMN)
        if hops % _PRUNE_INTERVAL_HOPS == 0:
            edges = materialize(
                edges.join(
                    levels.read(paths.schema).filter(F.col("hops") < hops),
                    "member",
                    "left_anti",
                )
            )
        recent_frontiers.append(frontier)
        # Materializing gives Spark accurate size statistics for deciding whether to broadcast.
        groups = materialize(
            edges.join(frontier, "member")
            .groupBy("group")
            .agg(F.min("origin").alias("origin"))
        )
        reached = edges.join(groups, "group")
