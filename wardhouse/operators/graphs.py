"""Shortest paths and connected components over edge DataFrames.

Each iteration at least doubles the path length covered or shrinks the graph by a similar factor,
so the iteration count is logarithmic in the longest chain. Each result is checkpointed until the
next one is written, which truncates the query plan and lets a job survive executor loss.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.relational import lookup
from wardhouse.sources.scratch import IterationCheckpointer


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source, target, hops`` for distinct nodes connected by ``source, target`` edges.

    Uses path doubling: given all shortest paths of up to ``max_hops`` hops, any longer one of up to
    twice that length is a path of exactly ``max_hops`` hops followed by a known path.
    """
    checkpointer = IterationCheckpointer()
    not_self_loop = F.col("source") != F.col("target")
    paths, frontier_count = checkpointer.advance(
        edges.filter(not_self_loop).distinct().withColumn("hops", F.lit(1)),
        F.count("*"),
    )
    max_hops = 1
    while frontier_count:
        frontier = paths.filter(F.col("hops") == max_hops).select(
            "source", F.col("target").alias("via")
        )
        extended = frontier.join(
            paths.withColumnRenamed("source", "via"), "via"
        ).select("source", "target", (F.col("hops") + max_hops).alias("hops"))
        max_hops *= 2
        paths, frontier_count = checkpointer.advance(
            paths.unionByName(extended.filter(not_self_loop))
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops")),
            F.count_if(F.col("hops") == max_hops),
        )
    return paths


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``source, target, arrived`` edges, one per source, until ``arrived`` is true.

    Returns ``source, target, hops`` for resolved chains and drops dangling or cyclic ones. Stops
    when an iteration resolves no new chain, since none of the remaining ones can then resolve.
    """
    checkpointer = IterationCheckpointer()
    count_expr = F.count_if("arrived")
    chains, resolved_count = checkpointer.advance(
        edges.withColumn("hops", F.lit(1)), count_expr
    )
    previous_count = 0
    while resolved_count > previous_count:
        unresolved = chains.filter(~F.col("arrived")).select(
            "source", F.col("target").alias("via"), F.col("hops").alias("first_hops")
        )
        extended = unresolved.join(
            chains.withColumnRenamed("source", "via"), "via"
        ).select(
            "source",
            "target",
            "arrived",
            (F.col("first_hops") + F.col("hops")).alias("hops"),
        )
        previous_count = resolved_count
        chains, resolved_count = checkpointer.advance(
            chains.filter("arrived").unionByName(extended), count_expr
        )
    return chains.filter("arrived").drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of the ``source, target`` edges.

    A component's root is its minimum node. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Minimum neighbours come
    from partial aggregation, so adjacency lists are never collected, even for high-degree nodes.
    """
    edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    checkpointer = IterationCheckpointer()
    star_steps = cycle([_large_star, _small_star])
    while not _has_converged(edges):
        edges, _ = checkpointer.advance(next(star_steps)(edges), F.count("*"))
    return edges.toDF("node", "root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(unconverged.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    new_low = F.coalesce("least", "low").alias("low")
    return lookup(edges, min_neighbours, "low", "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") != F.col("least"), F.col("low")).otherwise(
        F.col("high")
    )
    return (
        lookup(edges, min_neighbours, "high")
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )
