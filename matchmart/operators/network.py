"""Solve linear systems that have one unknown per node of a weighted graph.

Both the edges and the unknowns stay in DataFrames. Each iteration is a join and an aggregation, and
only a few scalar aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName, as_column
from matchmart.functions.measures import total
from matchmart.operators.frames import union_all
from matchmart.operators.skew import SkewAwareKeyJoiner, sharded_join
from matchmart.session import choose_partition_count
from matchmart.sources.scratch import materialize, materialize_and_measure, workspace

# Approximate maximum number of one node's edges per task. Higher-degree nodes are sharded.
EDGES_PER_SHARD = 20_000

# In each pass a task emits one partial sum per target node, so fewer tasks shuffle less data.
_EDGES_PER_TASK = 4_000_000


class ConvergenceError(RuntimeError):
    """Raised when a solver hits its iteration limit before its error bound is within tolerance."""


@dataclass(frozen=True)
class ShardedGraph:
    """A graph of weighted edges and nodes that each have an ``id`` and a number of ``shards``."""

    nodes: DataFrame
    links: DataFrame

    def inflow(
        self, nodes: DataFrame, value: Column, weight: ColumnOrName = "weight"
    ) -> DataFrame:
        """Compute each node's ``inflow``, the weighted sum of its in-neighbours' values.

        Merge hints prevent broadcasting the values or the result, which would collect all nodes
        to the driver in every pass.
        """
        source_values_df = nodes.withColumn("value", value).selectExpr(
            "id AS source", "explode(sequence(0, shards - 1)) AS shard", "value"
        )
        messages_df = self.links.join(
            source_values_df.hint("merge"), ["source", "shard"]
        )
        inflow = F.sum(as_column(weight) * F.col("value")).alias("inflow")
        return messages_df.groupBy("id", "shards").agg(inflow).hint("merge")


@contextmanager
def open_network(
    nodes: DataFrame,
    name: str,
    links: DataFrame,
    links_per_shard: int = EDGES_PER_SHARD,
) -> Iterator[ShardedGraph]:
    """Build a cached graph from ``source, target, weight`` edges between named nodes.

    Names are replaced with numeric IDs, high-degree nodes are sharded, and the edges are cached
    partitioned by join key, so each pass shuffles only node values into the join. ``links`` is
    scanned multiple times, and its extra columns are preserved for use as alternative weights.
    """
    edge_attr_cols = links.drop("source", "target").columns
    # A zero-weight self-loop ensures that every node has a row in every pass.
    self_loops_df = nodes.select(name, name, F.lit(0.0)).toDF(
        "source", "target", "weight"
    )
    links = union_all([links, self_loops_df])
    degrees_df = links.groupBy(F.col("source").alias(name)).agg(
        F.count("*").alias("degree")
    )
    num_shards = F.ceil(F.col("degree") / links_per_shard).cast("int")
    indexed_nodes_df = nodes.join(degrees_df, name).withColumns(
        {"shards": num_shards, "id": F.monotonically_increasing_id()}
    )
    nodes, (num_edges,) = materialize_and_measure(indexed_nodes_df, total("degree"))
    num_partitions = choose_partition_count(
        nodes.sparkSession, num_edges // _EDGES_PER_TASK
    )

    node_ids_df = nodes.select(name, "id", "shards")
    with_source_ids_df = sharded_join(
        links, node_ids_df.toDF("source", "source_id", "source_shards"), "source"
    )
    sharded_edges_df = (
        SkewAwareKeyJoiner(links, "target")
        .join(with_source_ids_df, node_ids_df.withColumnRenamed(name, "target"))
        .select(
            F.col("source_id").alias("source"),
            F.pmod(F.hash("id"), "source_shards").alias("shard"),
            *("id", "shards", *edge_attr_cols),
        )
        .repartition(num_partitions, "source", "shard")
        .sortWithinPartitions("source", "shard")
        .persist()
    )
    try:
        sharded_edges_df.count()
        yield ShardedGraph(nodes.drop("degree"), sharded_edges_df)
    finally:
        sharded_edges_df.unpersist()


def solve_damped(
    graph: ShardedGraph,
    damping: float,
    tolerance: float,
    passes_per_step: int = 6,
    max_steps: int = 200,
) -> DataFrame:
    """Solve ``value = 1 + damping * inflow`` for each node, as in PageRank.

    Each node's outgoing weights must sum to at most 1. Every value is within the relative
    ``tolerance``: the change in a step, divided by the first step's result, bounds the remaining
    error. Each step chains several passes in one Spark job.
    """

    def run_step(state_df: DataFrame) -> DataFrame:
        next_value = 1 + damping * F.col("inflow")
        inflow_df = graph.inflow(state_df, F.col("value"))
        for _ in range(passes_per_step - 1):
            inflow_df = graph.inflow(inflow_df, next_value)
        joined_df = state_df.join(inflow_df.drop("shards"), "id")
        return joined_df.withColumns(
            {"previous": F.col("value"), "value": next_value}
        ).drop("inflow")

    # Scaling up the first step is exact where no rank mass leaks, the slowest case to converge.
    decay = damping**passes_per_step
    initial_cols = {"first_step": F.col("value"), "value": F.col("value") / (1 - decay)}
    # Over-relaxation saves about a quarter of the steps. The factor is capped so it can't diverge.
    relaxation_factor = 1 / (1 - min(decay / 2, (1 - decay) / 3))
    delta = F.col("value") - F.col("previous")
    error_bound = F.max(F.abs(delta) / F.col("first_step"))
    with workspace(graph.nodes.sparkSession) as scratch:
        initial_df = run_step(graph.nodes.withColumn("value", F.lit(0.0))).withColumns(
            initial_cols
        )
        state_df = prev_checkpoint_df = scratch.store(initial_df)
        for _ in range(max_steps):
            checkpoint_df, (error,) = scratch.store_and_measure(
                run_step(state_df), error_bound
            )
            if error is None or error <= tolerance:
                return materialize(checkpoint_df.select(*graph.nodes.columns, "value"))
            scratch.release(prev_checkpoint_df)
            state_df, prev_checkpoint_df = (
                checkpoint_df.withColumn(
                    "value", F.col("previous") + relaxation_factor * delta
                ),
                checkpoint_df,
            )
    raise ConvergenceError(
        f"The error may still be {error:.2g} after {max_steps} steps"
    )


def solve_symmetric(
    graph: ShardedGraph,
    diagonal: Column,
    dominance_margin: Column,
    rhs: Column,
    tolerance: float,
    origin: float = 0.0,
    max_steps: int = 5_000,
) -> DataFrame:
    """Solve ``diagonal * x - inflow(x) = rhs`` and return the nodes with ``value = origin + x``.

    Weights must be symmetric and non-negative, and each node's ``diagonal`` must exceed the sum of
    its weights by a positive ``dominance_margin``. The largest residual-to-margin ratio then bounds
    every error, and the solver stops when it is within ``tolerance`` relative to the smallest value.

    Uses the Jacobi-preconditioned conjugate gradient method in the variant of Chronopoulos and
    Gear (1989), which needs a single pass per step.
    """
    residual = F.col("residual")
    inflow = F.col("inflow")
    preconditioned_residual = residual / diagonal
    metric_exprs = (
        F.sum(residual * preconditioned_residual),
        F.sum((residual - inflow) * preconditioned_residual),
        F.max(F.abs(residual) / dominance_margin),
        F.min(F.abs("value")),
    )
    zero = F.lit(0.0)
    state_df = graph.nodes.withColumns(
        {"value": F.lit(origin), "residual": rhs, "direction": zero, "image": zero}
    )
    prev_rho = float("inf")
    alpha = 1.0
    prev_checkpoints = []
    with workspace(graph.nodes.sparkSession) as scratch:
        for _ in range(max_steps):
            inflow_df = graph.inflow(state_df, preconditioned_residual).drop("shards")
            state_df, metrics = scratch.store_and_measure(
                state_df.join(inflow_df, "id"), *metric_exprs
            )
            scratch.release(*prev_checkpoints)
            prev_checkpoints = [state_df]
            rho, curvature, error, min_abs_value = metrics
            if error is None or error <= max(tolerance * min_abs_value, 1e-12):
                return materialize(state_df.select(*graph.nodes.columns, "value"))

            beta, prev_rho = rho / prev_rho, rho
            alpha = rho / (curvature - beta * rho / alpha)
            direction = preconditioned_residual + beta * F.col("direction")
            direction_matvec = residual - inflow + beta * F.col("image")
            updated_cols = {
                "value": F.col("value") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "image": direction_matvec,
            }
            state_df = state_df.withColumns(updated_cols).drop("inflow")
    raise ConvergenceError(
        f"The error may still be {error:.2g} after {max_steps} steps"
    )
