"""Graph algorithms whose iteration count grows only logarithmically with path length."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.frames import union_all
from matchmart.operators.skew import sharded_join
from matchmart.sources.scratch import materialize, workspace


def follow_chains(links: DataFrame) -> DataFrame:
    """Resolve ``node -> target`` links, one per node, to a terminal target with no outgoing link.

    Returns each ``node`` with its terminal ``target``, the number of ``hops`` to it and ``ended``
    set to true. ``ended`` is false for a node that is on a cycle or leads into one.

    Uses pointer jumping: each iteration points an unresolved node at its target's target, doubling
    the distance covered. While an acyclic chain remains, every iteration resolves at least one node,
    so no progress means only cycles are left. Resolved nodes are not reprocessed, and skewed targets
    are sharded.
    """
    count_unresolved = F.count_if(~F.col("ended"))
    chains = links.select(
        "node", "target", F.lit(1).alias("hops"), F.lit(False).alias("ended")
    )
    with workspace(links.sparkSession) as space:
        chains, (remaining,) = space.store_and_measure(chains, count_unresolved)
        resolved, prev_remaining = [], None
        while remaining and remaining != prev_remaining:
            all_chains = union_all([*resolved, chains])
            successors = all_chains.toDF(
                "target", "next_target", "next_hops", "next_ended"
            )
            next_chains = sharded_join(
                chains.where("NOT ended"), successors, "target", "left"
            ).select(
                "node",
                F.coalesce("next_target", "target").alias("target"),
                (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
            resolved.append(chains.where("ended"))
            prev_remaining = remaining
            chains, (remaining,) = space.store_and_measure(
                next_chains, count_unresolved
            )
        return materialize(union_all([*resolved, chains]))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to each ``node``: the minimum node in its connected component."""
    labelled = nodes.join(component_roots(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its root ``component``, the minimum node connected to it.

    ``edges`` has two columns and is undirected; edges with a null endpoint are ignored.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a
    star centred on its minimum node; neither step increases the edge count. The lookup holds only
    nodes that are not yet a centre or a leaf, so it soon becomes small enough to broadcast. Until
    then, high-degree nodes are sharded.
    """
    with workspace(edges.sparkSession) as space:
        edges = space.store(_normalize_edges(edges))
        for star_step in itertools.cycle((_large_star, _small_star)):
            unsettled, (remaining,) = space.store_and_measure(
                _find_unconverged_nodes(edges), F.count("*")
            )
            if not remaining:
                break
            next_edges = space.store(_normalize_edges(star_step(edges, unsettled)))
            space.release(edges, unsettled)
            edges = next_edges
        return materialize(edges.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints as ``high`` and ``low``, drop self-loops and deduplicate."""
    ordered_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return ordered_edges.where(F.col("high") != F.col("low")).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with degree > 1 and a smaller neighbour, with its ``lowest`` neighbour."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes.where("lowest < node AND degree > 1").drop("degree")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = sharded_join(edges, unsettled.toDF("low", "lowest"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour, keeping its own edge to it."""
    joined = sharded_join(edges, unsettled.toDF("high", "lowest"), "high", "left")
    should_reconnect = F.col("low") != F.col("lowest")
    return joined.select(
        F.when(should_reconnect, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.coalesce("lowest", "low").alias("low"),
    )
