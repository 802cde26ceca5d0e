"""Connected components and shortest paths, each in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from jobgauge.operators.joins import find_hot_keys, lookup_join
from jobgauge.sources.scratch import materialize, materialize_and_count, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) rows for undirected edges (``node``, ``other``).

    A component's id is its smallest node. That node and isolated nodes are omitted from the output.
    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Neighbourhoods are aggregated with ``min`` instead
    of being collected, so there is no limit on node degree.
    """
    edges = materialize(
        input_edges.where("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbourhoods = symmetric_edges.groupBy("node").agg(
            expr("least(node, min(other)) AS lowest"), count("*").alias("degree")
        )
        # At convergence, a node with a smaller neighbour has no other neighbours.
        neighbourhoods, unconverged_count = materialize_and_count(
            neighbourhoods, "lowest < node AND degree > 1"
        )
        if not unconverged_count:
            release(neighbourhoods)
            return edges.withColumnRenamed("other", "component")

        reversed_edges = edges.selectExpr("other AS node", "node AS larger")
        large_star = lookup_join(reversed_edges, neighbourhoods, "node").selectExpr(
            "larger AS node", "lowest AS other"
        )
        min_neighbours = large_star.groupBy("node").agg(F.min("other").alias("lowest"))
        # Large-star only changes each edge's smaller endpoint, so the hot keys stay the same.
        hot_keys = find_hot_keys(edges, neighbourhoods, "node")
        small_star = lookup_join(
            large_star, min_neighbours, "node", hot=hot_keys
        ).selectExpr("IF(other = lowest, node, other) AS node", "lowest AS other")
        previous = edges
        edges = materialize(small_star.distinct())
        release(previous, neighbourhoods)


def shortest_paths(input_edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over directed edges (``origin``, ``target``).

    Returns one row per reachable pair of distinct nodes. ``length`` is the minimum hop count and
    ``via`` is the smallest first hop of any shortest path. A new shortest path of up to twice the
    current depth is a path of exactly that depth followed by a known path, so the depth doubles
    with each iteration.
    """
    edges = input_edges.where("origin <> target").select("origin", "target").distinct()
    paths, frontier_size = materialize_and_count(
        edges.selectExpr("*", "1 AS length", "target AS via")
    )
    depth = 1
    while frontier_size:
        prefixes = paths.where(f"length = {depth}").selectExpr(
            "origin", "target AS middle", "via"
        )
        suffixes = paths.selectExpr(
            "origin AS middle", "target", f"length + {depth} AS length"
        )
        extended = (
            prefixes.join(suffixes, "middle").where("origin <> target").drop("middle")
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("origin", "target")
            .agg(F.min(struct("length", "via")).alias("best"))
            .select("origin", "target", "best.*")
        )
        depth *= 2
        previous = paths
        paths, frontier_size = materialize_and_count(shortest, f"length = {depth}")
        release(previous)
    return paths
