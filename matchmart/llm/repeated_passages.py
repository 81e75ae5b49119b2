"""Detect and remove duplicate passages in a corpus using MinHash LSH over paragraphs.

1. Compute LSH band keys for every paragraph and drop the keys that occur only once.
2. Recompute the shingles of paragraphs that still have a key, and group identical shingle sets.
3. Join groups that share a key and verify the candidate pairs by exact Jaccard similarity. An
   oversized bucket would produce too many pairs, so its groups use the exact set join instead.
4. Keep the first paragraph of each connected component and mark the others as duplicates.
5. Extend each duplicate span in both directions while its words match the retained copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    ArrowColumn,
    Batches,
    RaggedArray,
    map_chunks,
    mix_hash64,
    numbers,
    run_offsets,
)
from matchmart.llm.corpus import (
    bloom_might_contain,
    deduplicate_by_id,
    unpack_row,
    pack_row,
)
from matchmart.llm.extension import extend_matches, merge_adjacent_matches
from matchmart.llm.paragraphs import LshBanding, ParagraphSplitter
from matchmart.llm.set_join import threshold_to_fraction, link_similar_sets, unpack
from matchmart.llm.shared_keys import find_shared_keys
from matchmart.llm.spans import merge_spans
from matchmart.operators.frames import union_all
from matchmart.operators.graph import component_roots
from matchmart.operators.skew import sharded_join
from matchmart.session import run_concurrently
from matchmart.sources.scratch import Workspace, materialize, workspace

_WORD_AND_SPACE_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_LEADING_SPACE_PATTERN = r"^[\x20\x09-\x0D]*"

# Split the largest shuffle (grouping paragraphs by shingle set) into parts to reduce disk usage.
_NUM_PARTS = 3


def find_repeats(
    documents: DataFrame,
    passage_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    max_bucket: int = 8,
) -> DataFrame:
    """Find passages in ``documents`` (doc_id, text) that duplicate an earlier passage.

    Returns each duplicate's doc_id, its zero-based word span [``start``, ``end``), and the
    ``kept_doc_id`` and ``kept_start`` of its first occurrence, ordered by doc_id and position.

    Exact duplicates of at least ``passage_words`` words are always found and extend as far as they
    match the retained copy; passages under half that length are never reported. Non-identical
    paragraphs are linked only if their shingles meet the Jaccard ``threshold``, and then with
    probability at least ``recall``, so an edit within a line splits a passage in two. An LSH bucket
    with more than ``max_bucket`` distinct shingle sets is treated as oversized. The input is scanned
    several times and should be materialized.

    Null, empty and short texts produce no paragraphs, and long texts are not truncated. Duplicates
    within a single document are also detected. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    splitter = ParagraphSplitter(passage_words, shingle_words)
    banding = LshBanding.tuned(threshold, recall)
    if splitter.stride < max(shingle_words, 2):
        raise ValueError("A passage must be at least two shingles long")
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long").alias("id"), "text"), "id"
    )
    with workspace(documents.sparkSession) as space:
        collisions = _find_colliding_keys(texts, splitter, banding)
        collisions, (n_texts,) = space.store_and_measure(collisions, F.count("*"))
        candidates = texts.where(bloom_might_contain(collisions, n_texts, "id")).join(
            collisions, "id"
        )
        paragraphs = space.store(
            _find_colliding_paragraphs(candidates, splitter, banding)
        )
        space.release(collisions)
        groups = union_all(
            space.store(_group_by_shingle_set(paragraphs, part))
            for part in range(_NUM_PARTS)
        )
        positions = space.store(paragraphs.drop("shingles", "keys"))
        space.release(paragraphs)

        roots = component_roots(
            _link_similar_groups(space, groups, threshold, max_bucket)
        )
        clustered = groups.join(roots.toDF("id", "cluster"), "id", "left").select(
            "fingerprint", "first", F.coalesce("cluster", "id").alias("cluster")
        )
        clustered = space.store(clustered)
        first_per_cluster = clustered.groupBy("cluster").agg(
            F.min("first").alias("kept")
        )
        canonical = sharded_join(clustered, first_per_cluster, "cluster").select(
            "fingerprint", "kept"
        )
        # A paragraph that overlaps the retained one is the same occurrence, not a duplicate.
        repeats = sharded_join(positions, canonical, "fingerprint").where(
            "doc_id != kept.doc_id OR start >= kept.end"
        )
        matches = materialize(merge_adjacent_matches(repeats))
    return extend_matches(texts, matches, splitter)


def remove_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the words in duplicate spans, and their trailing whitespace, from ``text``.

    Adds or replaces the ``removed_spans`` column. All other columns and text, including nulls, are
    unchanged. Ids are handled as in :func:`find_repeats`.
    """

    def is_outside_spans(_: Column, position: Column) -> Column:
        return ~F.exists(
            "spans", lambda span: (span.start <= position) & (position < span.end)
        )

    documents = deduplicate_by_id(documents)
    with_spans = documents.select("doc_id", pack_row(documents)).join(
        merge_spans(repeats), "doc_id", "left"
    )
    words = F.filter(
        F.regexp_extract_all("row.text", F.lit(_WORD_AND_SPACE_PATTERN), 0),
        is_outside_spans,
    )
    remaining_text = F.concat(
        F.regexp_extract("row.text", _LEADING_SPACE_PATTERN, 0), F.array_join(words, "")
    )
    text = F.when(F.col("spans").isNotNull(), remaining_text).otherwise(
        F.col("row.text")
    )
    cleaned = with_spans.select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce("spans", F.array()).alias("removed_spans"),
    )
    return unpack_row(cleaned, "removed_spans")


def _find_colliding_keys(
    texts: DataFrame, splitter: ParagraphSplitter, banding: LshBanding
) -> DataFrame:
    """Return each document's band ``keys`` that also occur in another, non-overlapping paragraph."""

    def compute_band_keys(column: ArrowColumn) -> RaggedArray:
        doc_indices, starts, ends, shingles = splitter.cut(column)
        keys = banding.keys(shingles).ravel()
        # Overlapping paragraphs share keys without being duplicates, so only count the first.
        doc_scoped_keys = keys + np.repeat(doc_indices, banding.bands).view(np.uint64)
        order = np.argsort(doc_scoped_keys)
        runs = RaggedArray(order // banding.bands, run_offsets(doc_scoped_keys[order]))
        first_in_run = np.repeat(
            np.minimum.reduceat(runs.values, runs.offsets[:-1]), runs.lengths
        )
        keep_mask = np.empty(len(keys), bool)
        keep_mask[order] = (runs.values == first_in_run) | (
            starts[runs.values] >= ends[first_in_run]
        )
        offsets = (
            np.searchsorted(doc_indices, np.arange(len(column) + 1)) * banding.bands
        )
        return RaggedArray(keys, offsets).where(keep_mask)

    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    return find_shared_keys(
        texts,
        "text",
        compute_band_keys,
        splitter.paragraphs_in(n_bytes) * banding.bands,
    )


def _find_colliding_paragraphs(
    texts: DataFrame, splitter: ParagraphSplitter, banding: LshBanding
) -> DataFrame:
    """Return paragraphs matching any of their document's ``keys``, with those keys and shingles."""

    def extract_paragraphs(batches: Batches) -> Batches:
        for batch in batches:
            doc_indices, starts, ends, shingles = splitter.cut(batch["text"])
            keys = banding.keys(shingles).view(np.int64)
            collision_mask = np.isin(keys, RaggedArray.from_list(batch["keys"]).values)
            selected = np.flatnonzero(collision_mask.any(axis=1))
            sets = shingles.take(selected).sets()
            hash_sums = [
                np.add.reduceat(hashes, sets.offsets[:-1])
                for hashes in (sets.values, mix_hash64(sets.values))
            ]
            fingerprints = RaggedArray(
                np.column_stack(hash_sums).ravel(), 2 * np.arange(len(selected) + 1)
            )
            colliding_keys = RaggedArray.of_lengths(
                keys[collision_mask], collision_mask.sum(axis=1)[selected]
            )
            yield pa.record_batch(
                {
                    "doc_id": numbers(batch["id"])[doc_indices[selected]],
                    "start": starts[selected],
                    "end": ends[selected],
                    "fingerprint": fingerprints.to_binary(),
                    "shingles": sets.to_binary(),
                    "keys": colliding_keys.to_list(),
                }
            )

    span_schema = "doc_id long, start long, end long"
    schema = f"{span_schema}, fingerprint binary, shingles binary, keys array<long>"
    return map_chunks(texts, "text", extract_paragraphs, schema)


def _group_by_shingle_set(paragraphs: DataFrame, part: int) -> DataFrame:
    """Return one row per distinct shingle set in ``part``, with its ``first`` paragraph and an id.

    The id is only stable once the result is materialized.
    """
    first = F.min(F.struct("doc_id", "start", "end")).alias("first")
    part_paragraphs = paragraphs.where(
        F.pmod(F.xxhash64("fingerprint"), _NUM_PARTS) == part
    )
    groups = part_paragraphs.groupBy("fingerprint", "shingles", "keys").agg(first)
    return groups.withColumn("id", F.monotonically_increasing_id() * _NUM_PARTS + part)


def _link_similar_groups(
    space: Workspace, groups: DataFrame, threshold: float, max_bucket: int
) -> DataFrame:
    """Return edges connecting all colliding groups whose shingle similarity meets the threshold.

    Groups whose first paragraphs all overlap come from the same span of text and need no edge.
    """
    members = groups.select("id", "first.*", F.explode("keys").alias("key"))
    has_disjoint_spans = (F.min("doc_id") != F.max("doc_id")) | (
        F.max("start") >= F.min("end")
    )
    buckets = (
        members.groupBy("key")
        .agg(F.when(has_disjoint_spans, F.count("*")).alias("count"))
        .dropna()
    )
    members = sharded_join(members.select("id", "key"), buckets, "key")
    is_oversized = F.col("count") > max_bucket
    members, (n_oversized,) = space.store_and_measure(members, F.count_if(is_oversized))
    sets = space.store(groups.select("id", "shingles").join(members, "id", "left_semi"))

    def verify_small_buckets() -> DataFrame:
        small_buckets = members.where(~is_oversized).select("key", "id")
        pairs = small_buckets.join(small_buckets.toDF("key", "other"), "key").where(
            "id < other"
        )
        pairs = pairs.select("id", "other").distinct()
        pairs_with_shingles = pairs.join(sets, "id").join(
            sets.toDF("other", "other_shingles"), "other"
        )
        return space.store(_verify_candidate_pairs(pairs_with_shingles, threshold))

    def join_oversized_buckets() -> DataFrame:
        oversized_sets = space.store(
            sets.join(members.where(is_oversized), "id", "left_semi")
        )
        set_links = link_similar_sets(
            space, oversized_sets, "shingles", unpack, threshold
        )
        return set_links.links.select("id", "root").toDF("id", "other")

    jobs = [verify_small_buckets, *([join_oversized_buckets] if n_oversized else [])]
    return union_all(run_concurrently(groups.sparkSession, *jobs))


def _verify_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the (``id``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    min_jaccard = threshold_to_fraction(threshold)

    def filter_similar(batches: Batches) -> Batches:
        for batch in batches:
            shingles = unpack(batch["both"])
            union_sizes = shingles.sets().lengths
            is_similar = (
                shingles.lengths - union_sizes
            ) * min_jaccard.denominator >= union_sizes * min_jaccard.numerator
            yield batch.drop_columns("both").filter(is_similar)

    concatenated = pairs.select(
        "id", "other", F.concat("shingles", "other_shingles").alias("both")
    )
    return map_chunks(concatenated, "both", filter_similar, "id long, other long")
