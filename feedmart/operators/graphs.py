"""Iterative graph algorithms on edge DataFrames with `source` and `target` columns.

Each iteration is written to scratch storage, which truncates lineage and limits recomputation after an executor
failure to one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from feedmart.operators.joins import (
    anti_join_stored,
    broadcast_if_small,
    prepare_lookup,
    estimate_total_bytes,
)
from feedmart.storage import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_table,
)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each distinct `node`, given edges with a `weight` between those nodes.

    Dangling nodes distribute their score uniformly across all nodes. That share and the teleport term are the same
    for every node, so they are tracked as one scalar and only the edge contributions are kept in a DataFrame.
    """
    nodes, metrics = materialize_with_metrics(nodes, nodes=F.count("*"))
    node_count = max(metrics["nodes"], 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = materialize(
        edges.join(prepare_lookup(out_weights), "source").select(
            col("source").alias("node"),
            "target",
            (col("weight") / col("outgoing")).alias("share"),
        )
    )

    base_score = 1 / node_count
    incoming = nodes.select("node", lit(0.0).alias("received")).limit(0)
    for _ in range(iterations):
        contribution = (
            (coalesce("received", lit(0.0)) + base_score) * col("share") * damping
        )
        next_incoming = (
            transitions.join(incoming, "node", "left")
            .groupBy(col("target").alias("node"))
            .agg(F.sum(contribution).alias("received"))
        )
        next_incoming, metrics = materialize_with_metrics(
            next_incoming,
            size=estimate_total_bytes(next_incoming),
            received=F.sum("received"),
        )
        incoming = broadcast_if_small(next_incoming, metrics["size"])
        base_score = (1 - (metrics["received"] or 0.0)) / node_count
    score = coalesce("received", lit(0.0)) + base_score
    return nodes.join(incoming, "node", "left").select("node", score.alias("score"))


def shortest_path_lengths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` to every `node` reachable from the distinct start nodes, with no depth limit.

    Runs a breadth-first search. Each level is written once, as a partition of the result. Earlier levels are
    scanned only to filter out candidates that were already visited.
    """
    output_path = new_scratch_path(start_nodes.sparkSession, "hops")
    reader = start_nodes.sparkSession.read.schema(
        start_nodes.select("node", lit(0).alias("hops")).schema
    )
    level = start_nodes.select("node")
    for hops in count():
        level.write.parquet(f"{output_path}/hops={hops}")
        visited = reader.parquet(output_path)
        frontier = visited.filter(col("hops") == hops).select(
            col("node").alias("source")
        )
        if not (
            frontier_bytes := frontier.agg(estimate_total_bytes(frontier)).first()[0]
        ):
            return visited
        neighbours = edges.join(
            broadcast_if_small(frontier, frontier_bytes), "source"
        ).select(col("target").alias("node"))
        level = anti_join_stored(neighbours.distinct(), visited, ["node"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node, which is itself omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). These steps shorten paths geometrically and never increase the number of edges.
    """
    oriented_edges = _orient_edges(
        edges.select(col("source").alias("high"), col("target").alias("low"))
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = _small_star(_large_star(oriented_edges))
    return oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest("high", "low").alias("high"), least("high", "low").alias("low")
    )
    # Use a scratch table because a checkpoint would inherit the plan's size estimate, which every self-join squares.
    return scratch_table(oriented.filter(col("high") != col("low")).distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_lookup(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return _orient_edges(
        edges.join(min_neighbours, "low", "left").select(
            "high", least("low", "lowest").alias("low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges), "high")
    return _orient_edges(
        joined.select(new_high.alias("high"), col("lowest").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((col("points_down") == 1) & (col("links") > 1)).isEmpty()
