"""Iterative, join-based graph algorithms. Iterations are materialized to truncate lineage.

The neighbours of a high-degree node are only aggregated or joined, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, try_divide

from brewtally.functions.aggregates import total
from brewtally.operators.joins import skew_safe_join, stack
from brewtally.session import materialize_and_clean_up, materialize

# Most nodes are reached in a few hops, but long chains can take hundreds. The search periodically
# prunes visited nodes to keep the later hops cheap.
HOPS_PER_TRIM = 6

DAMPING = 0.85
RANK_TOLERANCE = 1e-10
PASSES_PER_CHECK = 8


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return skew_safe_join(edges, min_roots, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    rewired_edges = (
        skew_safe_join(edges, min_roots, ["node"])
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return min_roots.union(rewired_edges).toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS up), (root AS id, 0 AS up)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("up").alias("up"), count("id").alias("links")
    )
    return degrees.filter("up = 1 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list.

    The root is the smallest node in its component. Uses the large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
    is logarithmic rather than linear in chain length.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    current_edges = materialize(
        edges.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _expand_frontier(memberships: DataFrame, layers: list[DataFrame]) -> DataFrame:
    min_label = F.min("label").alias("label")
    groups = (
        skew_safe_join(memberships, layers[-1], ["node"], "inner")
        .groupBy("group")
        .agg(min_label)
    )
    neighbours = (
        skew_safe_join(memberships, groups, ["group"], "inner")
        .groupBy("node")
        .agg(min_label)
    )
    # The graph is undirected, so any visited neighbour is in one of the last two layers.
    unvisited = neighbours.join(stack(layers[-2:]), "node", "left_anti")
    return unvisited.withColumn("hops", lit(len(layers)).cast("long"))


def nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a breadth-first search from (node, label) seeds over (node, group) memberships.

    Return (node, label, hops) for every reachable node, using the smallest label among its nearest
    seeds. Traversing the bipartite graph directly avoids expanding groups into node pairs.
    """
    layers = [
        materialize(seeds.select("node", "label", lit(0).cast("long").alias("hops")))
    ]
    while not layers[-1].isEmpty():
        if len(layers) % HOPS_PER_TRIM == 0:
            visited = stack(layers[-HOPS_PER_TRIM - 1 : -1])
            memberships = materialize(
                skew_safe_join(memberships, visited, ["node"], "left_anti")
            )
        layers.append(materialize(_expand_frontier(memberships, layers)))
    return stack(layers)


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, base_ranks: DataFrame
) -> DataFrame:
    joined = skew_safe_join(
        transitions, ranks.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    contributions = joined.selectExpr("target AS node", "share * rank AS rank")
    return (
        contributions.union(base_ranks).groupBy("node").agg(F.sum("rank").alias("rank"))
    )


def _iterate_ranks(edges: DataFrame, damping: float) -> DataFrame:
    endpoints = edges.selectExpr(
        "inline(array((source AS node, weight), (target AS node, 0L AS weight)))"
    )
    nodes = materialize(endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")))
    transitions = skew_safe_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    )
    transition_weight = (damping * col("weight") / col("outflow")).alias("share")
    transitions = materialize(transitions.select("source", "target", transition_weight))
    ranks = nodes.withColumns({"rank": lit(1.0), "old": lit(0.0)})
    while True:
        num_nodes, total_rank, non_dangling_rank, delta = ranks.agg(
            count("*"),
            total("rank"),
            total("rank", where=col("outflow") > 0),
            total(F.abs(col("rank") - col("old"))),
        ).first()
        normalized = ranks.withColumn("rank", try_divide("rank", lit(total_rank)))
        new_ranks = normalized.select("node", "rank")
        if delta < RANK_TOLERANCE:
            return new_ranks
        base_ranks = nodes.select(
            "node", lit((1 - damping * non_dangling_rank / total_rank) / num_nodes)
        )
        for _ in range(PASSES_PER_CHECK):
            new_ranks = _propagate_ranks(new_ranks, transitions, base_ranks)
        ranks = materialize(
            new_ranks.join(
                normalized.selectExpr("node", "outflow", "rank AS old"), "node"
            )
        )


def page_rank(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute PageRank from an edge list with one (source, target, weight) row per node pair.

    Return (node, rank), with ranks summing to 1. Rank lost to damping or dangling nodes is
    redistributed uniformly. The power iteration runs several steps in a single query before
    materializing the ranks and checking for convergence.
    """
    return materialize_and_clean_up(lambda: _iterate_ranks(edges, damping))
