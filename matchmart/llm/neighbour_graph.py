"""Build a nearest-neighbour graph by inner product with NN-descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random links, each iteration
joins every node (the pivot) with the vectors of its forward and reverse neighbours and scores them
pairwise. Pivots are grouped into blocks, and a vector is shuffled once to each block that needs it.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    ArrowColumn,
    RaggedArray,
    numbers,
    run_offsets,
    run_start_mask,
    stable_argsort,
)
from matchmart.operators.ranking import top_n_per_group
from matchmart.sources.scratch import materialize, workspace

# Target number of vector components per block, regardless of dimensionality.
_BLOCK_COMPONENTS = 1 << 18
_BLOCKS_PER_CORE = 3

# Number of top-scoring candidates proposed to each member of a pivot's neighbourhood.
_MAX_PROPOSALS = 3
_PIVOTS_PER_BATCH = 128

# Random links added to the final graph so that a search can escape an isolated cluster.
_NUM_SHORTCUT_LINKS = 2

_NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, scores array<double>"


def choose_block_count(nodes: DataFrame, n_nodes: int, dimensions: int) -> int:
    """Return a block count that bounds the block size and provides a few blocks per core.

    More blocks mean more replication, but a vector never has more copies than neighbours.
    """
    blocks_for_parallelism = (
        _BLOCKS_PER_CORE * nodes.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        math.ceil(n_nodes * dimensions / _BLOCK_COMPONENTS),
        min(blocks_for_parallelism, n_nodes),
        1,
    )


def sample_random_nodes(seed_col: str, n: int, n_nodes: int) -> Column:
    """Sample up to ``n`` distinct node ids, deterministically seeded by ``seed_col``."""
    hashes = F.transform(
        F.sequence(F.lit(1), F.lit(n)), lambda i: F.xxhash64(seed_col, i)
    )
    return F.array_distinct(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(max(n_nodes, 1))))
    )


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    return (
        RaggedArray.from_list(vectors)
        .values.astype(np.float64)
        .reshape(len(vectors), -1)
    )


def top_n_per_owner(
    owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray, n: int
) -> RaggedArray:
    """Return the indices of each owner's top ``n`` distinct nodes, in ascending owner order.

    Ties are broken by the lower node id. Duplicate nodes keep their first occurrence.
    """
    owners, nodes, ranks = (
        np.unique_inverse(array)[1] for array in (owners, nodes, -scores)
    )

    def sort_within_owners(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        indices = indices[stable_argsort(keys[indices])]
        return indices[stable_argsort(owners[indices])]

    indices = sort_within_owners(np.arange(len(nodes)), nodes)
    indices = sort_within_owners(
        indices[run_start_mask(owners[indices], nodes[indices])], ranks
    )
    return RaggedArray(indices, run_offsets(owners[indices])).heads(n)


def run_nn_descent(
    nodes: DataFrame, n_nodes: int, n_blocks: int, degree: int, tolerance: float
) -> DataFrame:
    """Compute the ``links`` of each ``node``. Nodes must be numbered from 0 and have a ``vector``.

    Each node links to its top ``degree`` neighbours, up to ``degree`` reverse neighbours and a few
    random nodes. The loop stops once an iteration replaces at most a ``tolerance`` fraction of all
    neighbours. It always converges because a neighbour is only ever replaced by a better one.
    """
    block = (F.col("node") % n_blocks).alias("block")
    links = nodes.select(
        "node", sample_random_nodes("node", 2 * degree, n_nodes).alias("links")
    )
    with workspace(nodes.sparkSession) as scratch:
        lists = scratch.store(
            nodes.selectExpr(
                "node",
                "array()::array<long> AS neighbours",
                "array()::array<double> AS scores",
            )
        )
        n_replaced = math.inf
        while n_replaced > tolerance * degree * n_nodes:
            min_score = F.coalesce(F.get("scores", degree - 1), F.lit(-math.inf)).alias(
                "floor"
            )
            required_nodes = links.select(
                block, F.explode("links").alias("node")
            ).distinct()
            members = required_nodes.join(
                nodes.join(lists.select("node", min_score), "node"), "node"
            )
            proposals = (
                links.select(block, "links")
                .groupBy("block")
                .cogroup(members.toDF(*members.columns).groupBy("block"))
                .applyInArrow(
                    lambda pivots, block_members: _propose_neighbours(
                        pivots, block_members, degree
                    ),
                    _NEIGHBOUR_LIST_SCHEMA,
                )
            )
            merged, (n_replaced,) = scratch.store_and_measure(
                lists.withColumn("block", block)
                .groupBy("block")
                .cogroup(proposals.withColumn("block", block).groupBy("block"))
                .applyInArrow(
                    partial(_merge_proposals, degree),
                    f"{_NEIGHBOUR_LIST_SCHEMA}, replaced long",
                ),
                F.zeroifnull(F.sum("replaced")),
            )
            scratch.release(lists)
            lists, links = merged, _add_reverse_links(merged, degree)
        shortcuts = sample_random_nodes("node", _NUM_SHORTCUT_LINKS, n_nodes)
        return materialize(links.withColumn("links", F.array_union("links", shortcuts)))


def _add_reverse_links(lists: DataFrame, degree: int) -> DataFrame:
    """Combine each node's neighbours with its top ``degree`` reverse neighbours.

    A hub's incoming edges are pruned before the shuffle; their source nodes still link to the hub.
    """
    edges = lists.select("node", F.inline(F.arrays_zip("neighbours", "scores")))
    top_edges = top_n_per_group(
        edges.toDF("chooser", "node", "score"),
        ["node"],
        [F.desc("score"), "chooser"],
        degree,
    )
    incoming = top_edges.groupBy("node").agg(
        F.collect_list("chooser").alias("choosers")
    )
    links = F.array_union("neighbours", F.coalesce("choosers", F.array()))
    return lists.join(incoming, "node", "left").select(
        "node", F.sort_array(links).alias("links")
    )


def _propose_neighbours(pivots: pa.Table, members: pa.Table, degree: int) -> pa.Table:
    """Return each member's top candidate neighbours among the nodes it shares a pivot with."""
    if not len(members):
        return _to_neighbour_lists(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), degree
        )[0]
    members = members.sort_by("node")
    nodes = numbers(members["node"])
    min_scores = numbers(members["floor"])
    vectors = to_matrix(members["vector"])
    links = RaggedArray.from_list(pivots["links"])
    width = links.lengths.max()
    valid_mask = np.arange(width) < links.lengths[:, None]
    member_indices = np.zeros(valid_mask.shape, np.int64)
    member_indices[valid_mask] = np.searchsorted(nodes, links.values)

    candidates = []
    for start in range(0, len(member_indices), _PIVOTS_PER_BATCH):
        batch, is_valid = (
            array[start : start + _PIVOTS_PER_BATCH]
            for array in (member_indices, valid_mask)
        )
        batch_vectors = vectors[batch]
        scores = batch_vectors @ batch_vectors.swapaxes(1, 2).copy()
        scores[
            ~(is_valid[:, :, None] & is_valid[:, None, :]) | np.eye(width, dtype=bool)
        ] = -np.inf
        threshold = np.sort(scores, axis=2)[:, :, -min(_MAX_PROPOSALS, width)]
        threshold = np.maximum(threshold, np.nextafter(min_scores[batch], np.inf))
        pivot, src, dst = np.nonzero(scores >= threshold[:, :, None])
        candidates.append(
            (
                nodes[batch[pivot, src]],
                nodes[batch[pivot, dst]],
                scores[pivot, src, dst],
            )
        )
    return _to_neighbour_lists(
        *map(np.concatenate, zip(*candidates, strict=True)), degree
    )[0]


def _merge_proposals(degree: int, lists: pa.Table, proposals: pa.Table) -> pa.Table:
    """Merge proposals into each node's top ``degree`` neighbours and count the new entries."""
    combined = pa.concat_tables([lists, proposals], promote_options="permissive")
    neighbours = RaggedArray.from_list(combined["neighbours"])
    scores = RaggedArray.from_list(combined["scores"])
    owners = numbers(combined["node"])[neighbours.owners]
    merged, top_indices = _to_neighbour_lists(
        owners, neighbours.values, scores.values, degree
    )
    return merged.append_column(
        "replaced",
        [top_indices.sums(top_indices.values >= neighbours.offsets[len(lists)])],
    )


def _to_neighbour_lists(
    owners: np.ndarray, nodes: np.ndarray, scores: np.ndarray, degree: int
) -> tuple[pa.Table, RaggedArray]:
    indices, offsets = top_indices = top_n_per_owner(owners, nodes, scores, degree)
    lists = [
        RaggedArray(array[indices], offsets).to_list() for array in (nodes, scores)
    ]
    return (
        pa.table(
            [owners[indices[offsets[:-1]]], *lists], ["node", "neighbours", "scores"]
        ),
        top_indices,
    )
