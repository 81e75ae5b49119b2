"""Approximate maximum inner product search using greedy beam search over a neighbour graph.

Each query keeps a beam of the best nodes visited so far. In each iteration, all queries expand the
nodes newly added to their beams and are shuffled to the blocks that hold the neighbouring vectors.
No task holds more than one block of the graph at a time.

The required beam width depends on the number and distribution of the vectors, so each search
measures recall against an exact scan for a sample of its queries and widens the beam as needed.
"""

from __future__ import annotations

import itertools
import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    Batches,
    RaggedArray,
    limit_batch_bytes,
    numbers,
    pieces,
    run_offsets,
)
from matchmart.llm.corpus import deduplicate_by_id
from matchmart.llm.neighbour_graph import (
    top_n_per_owner,
    choose_block_count,
    run_nn_descent,
    to_matrix,
    sample_random_nodes,
)
from matchmart.operators.frames import union_all
from matchmart.operators.ranking import top_n_per_group
from matchmart.operators.sequences import add_row_numbers
from matchmart.operators.skew import sharded_join
from matchmart.sources.scratch import (
    Workspace,
    materialize,
    materialize_and_measure,
    workspace,
)

# Per-task memory limits: edges expanded per query bucket, and vector components multiplied at once.
_LINKS_PER_LANE = 1 << 20
_COMPONENTS_AT_ONCE = 1 << 17

# Queries sampled to estimate recall, and the margin in standard errors required above the target.
_PROBES, _STANDARD_ERRORS = 256, 3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """Graph index of valid ``rows``, with ``nodes`` for distinct vectors and ``links`` as edges."""

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    n_nodes: int
    dimensions: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, degree: int = 32, tolerance: float = 0.2
    ) -> VectorIndex:
        """Index ``embeddings`` (vec_id, embedding); see :func:`run_nn_descent` for the parameters.

        Vectors that are null, empty or all zeros, or that contain a null or non-finite component,
        are excluded. Shorter vectors are zero-padded, and identical vectors share a single node.
        Rows with a null id are dropped and duplicate ids count once. Extra columns are ignored, and
        empty input produces an empty index.
        """
        max_dimensions = F.coalesce(F.max(F.size("vector")), F.lit(1))
        rows, (dimensions,) = materialize_and_measure(
            _filter_valid_embeddings(embeddings), max_dimensions
        )
        rows = rows.withColumn("vector", _resize_vector(dimensions))
        distinct_vectors = rows.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.lit(0).alias("list")
        )
        numbered = add_row_numbers(
            distinct_vectors, ["list"], ["vec_id"], "number", ["vector"]
        )
        nodes = numbered.select((F.col("number") - 1).alias("node"), "vector")
        nodes, (n_nodes,) = materialize_and_measure(nodes, F.count("*"))
        links = run_nn_descent(
            nodes,
            n_nodes,
            choose_block_count(nodes, n_nodes, dimensions),
            degree,
            tolerance,
        )
        return cls(rows, nodes, links, n_nodes, dimensions)

    def search(
        self, queries: DataFrame, k: int, beam: int = 256, recall: float = 0.95
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query (vec_id, embedding), excluding its own id.

        Returns query_id, a one-based ``rank``, vec_id and the exact ``score``. Ties go to the lower
        vec_id. The ``beam`` width is doubled until the estimated recall reaches ``recall``, and each
        estimate is logged. Queries are validated like the indexed rows, and identical query vectors
        are searched once.
        """
        with workspace(queries.sparkSession) as scratch:
            valid_queries = scratch.store(
                _filter_valid_embeddings(queries).select(
                    "vec_id", _resize_vector(self.dimensions)
                )
            )
            beams = self._widen(scratch, valid_queries, k + 1, max(beam, k + 1), recall)
            top_nodes = F.slice(F.arrays_zip("nodes", "scores"), 1, k + 1).alias("best")
            candidates = sharded_join(
                valid_queries, beams.select("vector", top_nodes), "vector"
            )
            candidates = candidates.select("vec_id", F.inline("best")).toDF(
                "query_id", "node", "score"
            )
            # Among identical vectors, only the k + 1 lowest ids can appear in the results.
            node_members = top_n_per_group(
                self.rows, ["vector"], ["vec_id"], k + 1
            ).join(self.nodes, "vector")
            neighbours = candidates.join(node_members.drop("vector"), "node").where(
                "vec_id != query_id"
            )
            ranked = top_n_per_group(
                neighbours, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )
            return materialize(ranked.select("query_id", "rank", "vec_id", "score"))

    def _widen(
        self,
        scratch: Workspace,
        valid_queries: DataFrame,
        wanted: int,
        beam: int,
        target_recall: float,
    ) -> DataFrame:
        """Return the beams of the first search that meets ``target_recall`` or scores all nodes."""
        n_blocks = choose_block_count(self.nodes, self.n_nodes, self.dimensions)
        sorted_nodes = F.sort_array(F.collect_list(F.struct("node", "vector")))
        blocks = self.nodes.groupBy((F.col("node") % n_blocks).alias("block"))
        blocks = scratch.store(
            blocks.agg(F.flatten(sorted_nodes.vector).alias("vector"))
        )
        distinct_queries = scratch.store(
            valid_queries.groupBy("vector").agg(F.min("vec_id").alias("query"))
        )
        run_beam_search = partial(
            self._walk, scratch, distinct_queries, blocks, n_blocks, wanted
        )

        sampled_queries = valid_queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
            _PROBES
        )
        probes = (
            sampled_queries.join(distinct_queries, "vector").collect()
            if beam < self.n_nodes
            else []
        )
        if not probes:
            return run_beam_search(beam)
        probe_ids = [probe.query for probe in probes]
        thresholds = self._exact_bars(
            np.array([probe.vector for probe in probes]), wanted
        )
        while beam < self.n_nodes:
            beams = run_beam_search(beam)
            probe_beams = beams.where(F.col("query").isin(probe_ids))
            scores = dict(
                probe_beams.select("query", F.slice("scores", 1, wanted)).collect()
            )
            recalls = [
                _compute_recall(scores[query_id], thresholds[i], wanted)
                for i, query_id in enumerate(probe_ids)
            ]
            mean_recall = np.mean(recalls)
            std_error = np.std(recalls) / math.sqrt(len(recalls))
            _log.info(
                "%d nodes, beam %d: recall %.4f +- %.4f",
                self.n_nodes,
                beam,
                mean_recall,
                std_error,
            )
            if mean_recall - _STANDARD_ERRORS * std_error >= target_recall:
                return beams
            scratch.release(beams)
            beam *= 2
        return run_beam_search(beam)

    def _exact_bars(self, probes: np.ndarray, wanted: int) -> list[float]:
        """Return the lowest of each probe's top ``wanted`` scores, using a single exact scan."""
        limit_batch_bytes(self.nodes.sparkSession)
        scores = self.nodes.select("vector").mapInArrow(
            partial(_compute_top_scores, probes, wanted), "probe long, score double"
        )
        top_scores = top_n_per_group(scores, ["probe"], [F.desc("score")], wanted)
        return [
            threshold
            for _, threshold in sorted(
                top_scores.groupBy("probe").min("score").collect()
            )
        ]

    def _walk(
        self,
        scratch: Workspace,
        queries: DataFrame,
        blocks: DataFrame,
        n_blocks: int,
        wanted: int,
        beam: int,
    ) -> DataFrame:
        """Run beam search and return each query's final beam.

        A query converges when an iteration adds nothing to its top ``wanted`` nodes. The entry
        points are random nodes, plus the query's own vector if it is indexed. A beam wide enough to
        hold every node starts from all of them, which makes the search exact.
        """
        entry_points = F.array_append(
            sample_random_nodes("query", beam, self.n_nodes), F.col("node")
        )
        if beam >= self.n_nodes:
            entry_points = F.sequence(F.lit(0).cast("long"), F.lit(self.n_nodes - 1))
        beams = queries.join(self.nodes, "vector", "left").select(
            "query",
            "vector",
            F.array().cast("array<long>").alias("nodes"),
            F.array().cast("array<double>").alias("scores"),
            F.lit(-math.inf).alias("floor"),
            F.array_compact(entry_points).alias("fresh"),
        )
        is_active = F.size("fresh") > 0
        beams = beams.where(F.lit(self.n_nodes > 0))
        beams, (n_active,) = scratch.store_and_measure(beams, F.count_if(is_active))
        max_degree = self.links.agg(F.max(F.size("links"))).first()[0] or 1
        beam_history = [beams]
        while n_active:
            n_buckets = math.ceil(n_active * beam * max_degree / _LINKS_PER_LANE)
            bucket = F.pmod(F.xxhash64("query"), F.lit(n_buckets))
            scored = self._score_links(beams.where(is_active), bucket, blocks, n_blocks)
            next_beams = _cogroup_by_query_bucket(
                beams.where(is_active), scored, bucket
            ).applyInArrow(partial(_advance_beams, wanted, beam), beams.schema)
            beams, (n_active,) = scratch.store_and_measure(
                next_beams, F.count_if(is_active)
            )
            beam_history.append(beams)
        final_beams = scratch.store(union_all(beam_history).where(~is_active))
        scratch.release(*beam_history)
        return final_beams

    def _score_links(
        self, beams: DataFrame, bucket: Column, blocks: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Score frontier nodes and their neighbours, keeping those that qualify for each beam."""
        frontier = beams.select("query", F.explode("fresh").alias("node"))
        candidates = F.array_append(
            F.coalesce("links", F.array().cast("array<long>")), F.col("node")
        )
        reached = frontier.join(self.links, "node", "left").select(
            "query", candidates.alias("links")
        )
        vector_type = beams.schema["vector"].dataType.simpleString()
        requests = _cogroup_by_query_bucket(beams, reached, bucket).applyInArrow(
            partial(_build_score_requests, n_blocks),
            f"block long, query long, vector {vector_type}, floor double, nodes array<long>",
        )
        limit_batch_bytes(beams.sparkSession)
        colocated = union_all([requests, blocks]).repartition("block")
        return colocated.sortWithinPartitions("block", F.isnotnull("query")).mapInArrow(
            partial(_score_requests, n_blocks),
            "query long, nodes array<long>, scores array<double>",
        )


def _cogroup_by_query_bucket(
    beams: DataFrame, candidates: DataFrame, bucket: Column
) -> PandasCogroupedOps:
    """Cogroup beams with their queries' candidates, bucketed to bound the size of each group."""
    bucketed_candidates = candidates.toDF(*candidates.columns).withColumn(
        "lane", bucket
    )
    return (
        beams.withColumn("lane", bucket)
        .groupBy("lane")
        .cogroup(bucketed_candidates.groupBy("lane"))
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for valid, deduplicated rows, preserving their precision."""
    element_type = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    vectors = embeddings.selectExpr(
        "vec_id::long AS vec_id", f"embedding::array<{element_type}> AS vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return deduplicate_by_id(vectors, "vec_id", "vector").where(is_finite & is_nonzero)


def _resize_vector(dimensions: int) -> Column:
    padding = F.array_repeat(F.lit(0).cast("float"), dimensions - F.size("vector"))
    return F.slice(F.concat("vector", padding), 1, dimensions).alias("vector")


def _compute_top_scores(probes: np.ndarray, wanted: int, batches: Batches) -> Batches:
    """Yield each probe's top ``wanted`` scores among the vectors in one partition."""
    top_scores = np.empty((len(probes), 0))
    for batch in batches:
        for chunk in pieces(
            np.full(len(batch), max(probes.shape)), _COMPONENTS_AT_ONCE
        ):
            scores = probes @ to_matrix(batch["vector"][chunk]).T
            scores[np.isnan(scores)] = -np.inf
            top_scores = np.sort(np.hstack([top_scores, scores]))[:, -wanted:]
    probe_indices = np.repeat(np.arange(len(probes)), top_scores.shape[1])
    yield pa.record_batch({"probe": probe_indices, "score": top_scores.ravel()})


def _compute_recall(scores: list[float], threshold: float, wanted: int) -> float:
    """Compute one query's recall, counting ties at ``threshold`` and excluding the self-match slot."""
    is_hit = np.greater_equal(scores, threshold) | np.isclose(
        scores, threshold, rtol=1e-12, atol=0
    )
    return max(1 - (wanted - is_hit.sum()) / max(wanted - 1, 1), 0.0)


def _build_score_requests(
    n_blocks: int, beams: pa.Table, reached: pa.Table
) -> pa.Table:
    """Build one request per query and block, with the nodes to score and the minimum score."""
    beams = beams.sort_by("query")
    reached = reached.sort_by("query")
    links = RaggedArray.from_list(reached["links"])
    # Renumber nodes in block-major order so each query's nodes sort into one run per block.
    stride = links.values.max() // n_blocks + 1
    block_major_ids = links.values % n_blocks * stride + links.values // n_blocks
    candidates = RaggedArray(
        block_major_ids, links.offsets[run_offsets(numbers(reached["query"]))]
    ).sets()
    blocks, local_indices = np.divmod(candidates.values, stride)
    offsets = run_offsets(candidates.owners, blocks)
    query_indices = candidates.owners[offsets[:-1]]
    return pa.table(
        {
            "block": blocks[offsets[:-1]],
            "query": beams["query"].take(query_indices),
            "vector": beams["vector"].take(query_indices),
            "floor": beams["floor"].take(query_indices),
            "nodes": RaggedArray(local_indices * n_blocks + blocks, offsets).to_list(),
        }
    )


def _score_requests(n_blocks: int, batches: Batches) -> Batches:
    """Score requests by block. A row with a null query holds the vectors for the rows after it."""
    block_vectors = np.empty(0)
    for batch in batches:
        for start, end in itertools.pairwise(
            run_offsets(numbers(batch["block"])).tolist()
        ):
            if not batch["query"][start].is_valid:
                block_vectors = to_matrix(batch["vector"][start : start + 1])
                start = start + 1
            if start < end:
                yield _build_score_responses(batch[start:end], block_vectors, n_blocks)


def _build_score_responses(
    requests: pa.RecordBatch, block_vectors: np.ndarray, n_blocks: int
) -> pa.RecordBatch:
    queries = to_matrix(requests["vector"])
    nodes = RaggedArray.from_list(requests["nodes"])
    vectors = block_vectors.reshape(-1, queries.shape[1])
    query_indices = nodes.owners
    scores = np.empty(len(query_indices))
    local_indices = nodes.values // n_blocks
    for chunk in pieces(
        np.full(len(query_indices), queries.shape[1]), _COMPONENTS_AT_ONCE
    ):
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[query_indices[chunk]], vectors[local_indices[chunk]]
        )
    scores[np.isnan(scores)] = -np.inf
    meets_threshold = scores >= numbers(requests["floor"])[query_indices]
    list_columns = [
        array.where(meets_threshold).to_list()
        for array in (nodes, RaggedArray(scores, nodes.offsets))
    ]
    return pa.record_batch(
        [requests["query"], *list_columns], ["query", "nodes", "scores"]
    )


def _advance_beams(
    wanted: int, beam: int, beams: pa.Table, scored: pa.Table
) -> pa.Table:
    """Merge scored nodes into the beams and set the next frontier for unconverged queries."""
    beams = beams.sort_by("query")
    combined = pa.concat_tables([beams, scored], promote_options="permissive")
    nodes = RaggedArray.from_list(combined["nodes"])
    scores = RaggedArray.from_list(combined["scores"])
    beam_indices = top_n_per_owner(
        numbers(combined["query"])[nodes.owners], nodes.values, scores.values, beam
    )
    n_existing = nodes.offsets[len(beams)]
    top_indices = beam_indices.heads(wanted)
    has_improved = top_indices.sums(top_indices.values >= n_existing) > 0
    beam_nodes = RaggedArray(nodes.values[beam_indices.values], beam_indices.offsets)
    min_scores = scores.values[beam_indices.values[beam_indices.offsets[1:] - 1]]
    return pa.table(
        {
            "query": beams["query"],
            "vector": beams["vector"],
            "nodes": beam_nodes.to_list(),
            "scores": RaggedArray(
                scores.values[beam_indices.values], beam_indices.offsets
            ).to_list(),
            "floor": np.where(beam_indices.lengths == beam, min_scores, -np.inf),
            "fresh": beam_nodes.where(
                (beam_indices.values >= n_existing) & has_improved[beam_indices.owners]
            ).to_list(),
        }
    )
