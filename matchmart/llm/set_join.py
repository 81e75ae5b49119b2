"""Exact Jaccard similarity self-join of sets, using blocked sparse matrix multiplication.

Given an incidence matrix with one row per set and one column per element, multiplying it by its
transpose gives the intersection size of every pair. Almost all of that work can be pruned:

1. Deduplicate identical sets into a single row.
2. Apply prefix filtering, with columns ordered by ascending frequency. Two similar sets must share
   a minimum number of prefix elements, determined by their sizes. Drop rows that share too few.
3. Partition the remaining rows into blocks of bounded size, co-locating similar rows.
4. Apply the same bounds to counts aggregated per pair of blocks (a tile) to find candidate tiles.
5. Multiply only the candidate tiles, using the full sets. Each tile emits per-row link counts and a
   spanning forest instead of pairs, so a large cluster of near-duplicates is spread across many
   tasks and still produces few rows.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    ArrowColumn,
    Batches,
    RaggedArray,
    compute_bucket_counts,
    map_batches,
    map_chunks,
)
from matchmart.llm.corpus import bloom_might_contain
from matchmart.llm.shared_keys import find_shared_keys
from matchmart.llm.tiles import label_connected_components, similar_pair_mask
from matchmart.operators.graph import component_roots
from matchmart.operators.skew import sharded_join
from matchmart.session import run_concurrently
from matchmart.sources.scratch import Workspace

# Maps each column value to its elements: uniformly distributed 64-bit hashes, duplicates allowed.
ElementExtractor = Callable[[ArrowColumn], RaggedArray]

# Require one additional prefix match per this many elements of minimum overlap.
_ELEMENTS_PER_REQUIRED_MATCH = 20


class SetLinks(NamedTuple):
    """Materialized join results: a profile per item, a matrix row per distinct set, and the links.

    ``links`` has one record per tile and linked row, with the row's ``n_links`` and component
    ``root`` within that tile.
    """

    profiles: DataFrame
    rows: DataFrame
    links: DataFrame

    def groups(self) -> DataFrame:
        """Return each item's ``id``, set ``size``, ``component`` and ``n_links``.

        Each connected component is labeled with its lowest id.
        """
        roots = component_roots(self.links.select("id", "root")).toDF("id", "component")
        link_counts = self.links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        component = F.coalesce("component", "id").alias("component")
        n_links = F.zeroifnull("n_links")
        linked_sets = (
            self.rows.join(link_counts, "id", "left")
            .join(roots, "id", "left")
            .select(
                "fingerprint",
                component,
                (n_links + F.col("copies") - 1).alias("n_links"),
            )
            .where("n_links > 0")
        )
        items = self.profiles.select("id", "fingerprint", "size")
        joined = sharded_join(items, linked_sets, "fingerprint", "left")
        return joined.select("id", "size", component, n_links.alias("n_links"))


def link_similar_sets(
    space: Workspace,
    items: DataFrame,
    column: str,
    extract_elements: ElementExtractor,
    threshold: float,
    block_rows: int = 512,
    block_elements: int = 1 << 18,
    frequency_bits: int = 20,
) -> SetLinks:
    """Link items whose sets have a Jaccard similarity of at least ``threshold``.

    Each item must have a unique ``id``. Empty sets never match. Blocks are limited to roughly
    ``block_rows`` sets or ``block_elements`` elements. Element frequencies are estimated with
    2 ** ``frequency_bits`` counters, which are sent to every task. These three parameters affect
    performance only, never the result.
    """
    min_jaccard = threshold_to_fraction(threshold)
    profiles = space.store(
        _build_set_profiles(
            items, column, extract_elements, min_jaccard, frequency_bits
        )
    )
    prefix_bytes = F.zeroifnull(F.sum(F.length("prefix")))
    rows, (n_bytes,) = space.store_and_measure(
        _deduplicate_sets(profiles), prefix_bytes
    )

    with_shared_keys = rows.join(
        find_shared_keys(rows, "prefix", unpack, n_bytes // 8), "id"
    )
    linkable = with_shared_keys.where("size(keys) >= needed").drop(
        "fingerprint", "prefix"
    )
    linkable, (n_linkable,) = space.store_and_measure(linkable, F.count("*"))
    with_blocking_key = space.store(_add_blocking_key(linkable))
    members = space.store(_assign_blocks(with_blocking_key, block_rows, block_elements))

    candidates = items.where(bloom_might_contain(members, n_linkable, "id"))
    tiles, blocks = run_concurrently(
        items.sparkSession,
        lambda: space.store(_find_candidate_tiles(members, min_jaccard)),
        lambda: space.store(
            _build_block_matrices(candidates, column, extract_elements, members)
        ),
    )
    return SetLinks(
        profiles, rows, space.store(_multiply_tiles(tiles, blocks, min_jaccard))
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction, so rounding never drops pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def unpack(column: ArrowColumn) -> RaggedArray:
    """Decode a binary column of packed 64-bit hashes into one set per row."""
    return RaggedArray.from_binary(column, np.uint64)


def _build_set_profiles(
    items: DataFrame,
    column: str,
    extract_elements: ElementExtractor,
    bar: Fraction,
    frequency_bits: int,
) -> DataFrame:
    """Compute each set's fingerprint, size, prefix (rarest elements) and ``needed`` prefix matches."""
    shift = np.uint64(64 - frequency_bits)

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> shift).view(np.int64)

    counts = compute_bucket_counts(
        items,
        column,
        lambda chunk: to_buckets(extract_elements(chunk).values),
        1 << frequency_bits,
    )
    ranks = np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)

    def compute_profiles(batches: Batches) -> Batches:
        for batch in batches:
            hashes, offsets = extract_elements(batch[column])
            # Replace the bucket bits with the bucket's rank so hashes sort by frequency and stay unique.
            ranked = hashes ^ ((hashes >> shift ^ ranks[to_buckets(hashes)]) << shift)
            sets = RaggedArray(ranked, offsets).sets()
            min_overlap = -(-sets.lengths * bar.numerator // bar.denominator)
            prefix_lengths = (
                sets.lengths
                - min_overlap
                + 1
                + sets.lengths // _ELEMENTS_PER_REQUIRED_MATCH
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "fingerprint": [xxhash.xxh3_128_digest(row) for row in sets.rows()],
                    "size": sets.lengths,
                    "needed": 1 + (min_overlap - 1) // _ELEMENTS_PER_REQUIRED_MATCH,
                    "prefix": sets.heads(prefix_lengths).to_binary(),
                }
            )

    schema = "id long, fingerprint binary, size long, needed long, prefix binary"
    return map_chunks(items.select("id", column), column, compute_profiles, schema)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its lowest id and number of ``copies``."""
    grouped = profiles.where("size > 0").groupBy(
        "fingerprint", "size", "needed", "prefix"
    )
    return grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))


def _add_blocking_key(rows: DataFrame) -> DataFrame:
    """Add ``leader``, the most frequent of each row's ``keys``, to co-locate near-duplicates."""
    entries = rows.select("id", F.explode("keys").alias("key"))
    # Break ties with a fractional term; unlike a struct, it keeps the aggregation hash-based.
    score = F.col("count") + F.pmod("key", F.lit(1 << 20)) / (1 << 20)
    with_counts = sharded_join(entries, entries.groupBy("key").count(), "key")
    return rows.join(
        with_counts.groupBy("id").agg(F.max_by("key", score).alias("leader")), "id"
    )


def _assign_blocks(
    members: DataFrame, block_rows: int, block_elements: int
) -> DataFrame:
    """Hash-partition the rows of each blocking key into enough blocks to meet the size limits."""
    required_blocks = F.greatest(
        F.count("*") / block_rows, F.sum("size") / block_elements
    )
    block_counts = members.groupBy("leader").agg(
        F.ceil(required_blocks).alias("n_blocks")
    )
    block = F.xxhash64("leader", F.pmod(F.xxhash64("id"), "n_blocks"))
    assigned = sharded_join(members, block_counts, "leader").withColumn("block", block)
    return assigned.drop("leader", "n_blocks")


def _find_candidate_tiles(members: DataFrame, bar: Fraction) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that pass the size and prefix filters."""
    incidence = (
        members.withColumn("key", F.explode("keys"))
        .groupBy("key", "block")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.min("needed").alias("needed"),
        )
    )
    size_filter = " AND ".join(
        f"{lhs}.largest * {bar.denominator} >= {rhs}.smallest * {bar.numerator}"
        for lhs, rhs in ("ab", "ba")
    )
    has_pairs = "a.block < b.block OR a.block = b.block AND a.n_rows + b.n_rows > 2"
    return (
        incidence.alias("a")
        .join(incidence.alias("b"), "key")
        .where(f"({has_pairs}) AND {size_filter}")
        .groupBy(F.col("a.block").alias("left"), F.col("b.block").alias("right"))
        .agg(
            (F.count("*") >= F.min(F.greatest("a.needed", "b.needed"))).alias(
                "is_possible"
            )
        )
        .where("is_possible")
        .drop("is_possible")
    )


def _build_block_matrices(
    items: DataFrame,
    column: str,
    extract_elements: ElementExtractor,
    members: DataFrame,
) -> DataFrame:
    """Return one row per block, with the id, copy count and full set of each member."""

    def extract_sets(batches: Batches) -> Batches:
        for batch in batches:
            sets = extract_elements(batch[column]).sets().to_binary()
            yield batch.drop_columns(column).append_column("elements", sets)

    block_items = items.join(members, "id").select("block", "id", "copies", column)
    sets = map_chunks(
        block_items,
        column,
        extract_sets,
        "block long, id long, copies long, elements binary",
    )
    return sets.groupBy("block").agg(
        F.collect_list(F.struct("id", "copies", "elements"))
    )


def _multiply_tiles(tiles: DataFrame, blocks: DataFrame, bar: Fraction) -> DataFrame:
    """Join each tile to its two blocks and compute its links, repartitioning by tile to avoid skew."""
    with_left_block = tiles.join(blocks.toDF("left", "left_rows"), "left")
    operands = with_left_block.join(blocks.toDF("right", "right_rows"), "right")
    repartitioned = operands.repartition("left", "right")
    return map_batches(
        repartitioned,
        partial(_compute_tile_links, bar),
        "id long, n_links long, root long",
    )


def _compute_tile_links(bar: Fraction, batches: Batches) -> Batches:
    def unpack_block(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
        ids, copies, sets = rows.values.flatten()
        return ids.to_numpy(), copies.to_numpy(), unpack(sets)

    def compute_links(
        left_rows: pa.ListScalar, right_rows: pa.ListScalar
    ) -> np.ndarray:
        (ids, copies, left), (right_ids, right_copies, right) = map(
            unpack_block, (left_rows, right_rows)
        )
        adjacency = similar_pair_mask(left, right, bar) & (ids[:, None] != right_ids)
        src, dst = np.nonzero(adjacency)
        n_links = adjacency @ right_copies
        if ids[0] != right_ids[0]:
            dst = dst + len(ids)
            ids = np.append(ids, right_ids)
            n_links = np.append(n_links, copies @ adjacency)
        sorted_ids, inverse = np.unique(ids, return_inverse=True)
        roots = sorted_ids[
            label_connected_components(len(ids), inverse[src], inverse[dst])[inverse]
        ]
        return np.stack([ids, n_links, roots])[:, n_links > 0]

    for batch in batches:
        links = np.hstack(
            list(map(compute_links, batch["left_rows"], batch["right_rows"]))
        )
        yield pa.record_batch(list(links), names=["id", "n_links", "root"])
