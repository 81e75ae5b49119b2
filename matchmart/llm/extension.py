"""Extend paragraph matches word by word to the boundaries of the duplicated passage.

Only the context words around each match are shuffled, never a full document per match. One passage
length of context is enough: copies that agree for longer share additional paragraphs, which are
matches themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    Batches,
    RaggedArray,
    map_chunks,
    numbers,
    gather_slices,
)
from matchmart.llm.corpus import bloom_might_contain
from matchmart.llm.paragraphs import ParagraphSplitter
from matchmart.llm.spans import merge_spans
from matchmart.llm.words import split_words
from matchmart.operators.skew import sharded_join
from matchmart.sources.scratch import materialize, workspace


def merge_adjacent_matches(duplicates: DataFrame) -> DataFrame:
    """Merge matches that are consecutive in both documents into one (own, kept) location pair."""
    alignment = F.struct(
        F.col("doc_id").alias("own"),
        F.col("kept.doc_id").alias("kept"),
        (F.col("kept.start") - F.col("start")).alias("start_shift"),
        (F.col("kept.end") - F.col("end")).alias("end_shift"),
    )
    runs = merge_spans(duplicates.select(alignment.alias("doc_id"), "start", "end"))
    runs = runs.select("doc_id.*", F.inline("spans"))
    return runs.select(
        _place(runs.own, runs.start, runs.end).alias("own"),
        _place(
            runs.kept, runs.start + runs.start_shift, runs.end + runs.end_shift
        ).alias("kept"),
    )


def extend_matches(
    texts: DataFrame, matches: DataFrame, splitter: ParagraphSplitter
) -> DataFrame:
    """Extend materialized matches in ``texts`` (id, text) in both directions while words agree."""
    with workspace(texts.sparkSession) as scratch:
        locations = matches.select(F.inline(F.array("own", "kept"))).distinct()
        doc_spans = locations.groupBy(F.col("doc_id").alias("id")).agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        doc_spans = doc_spans.select("id", "spans.start", "spans.end")
        doc_spans, (n_texts,) = scratch.store_and_measure(doc_spans, F.count("*"))
        matched_texts = texts.where(bloom_might_contain(doc_spans, n_texts, "id")).join(
            doc_spans, "id"
        )
        contexts = scratch.store(
            _extract_context_hashes(matched_texts, splitter.passage_words)
        )
        with_kept_context = sharded_join(
            matches, contexts.toDF("kept", "kept_before", "kept_after"), "kept"
        )
        with_contexts = with_kept_context.join(
            contexts.toDF("own", "before", "after"), "own"
        )

        own, kept = F.col("own"), F.col("kept")
        # Within one document, the removed span must not extend back into the retained paragraph.
        max_left_extension = F.greatest(
            own.start - kept.start - splitter.paragraph_words, F.lit(0)
        )
        left_extension = _common_prefix_length(
            F.reverse("before"), F.reverse("kept_before")
        )
        left_extension = F.least(
            left_extension, F.when(own.doc_id == kept.doc_id, max_left_extension)
        )
        right_extension = _common_prefix_length(F.col("after"), F.col("kept_after"))
        extended = with_contexts.withColumn("back", left_extension).select(
            own.doc_id.alias("doc_id"),
            (own.start - F.col("back")).alias("start"),
            (own.end + right_extension).alias("end"),
            kept.doc_id.alias("kept_doc_id"),
            (kept.start - F.col("back")).alias("kept_start"),
        )
        return materialize(extended.distinct())


def _place(doc_id: Column, start: Column, end: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), start.alias("start"), end.alias("end"))


def _extract_context_hashes(texts: DataFrame, context_words: int) -> DataFrame:
    """Return the hashes of up to ``context_words`` words before and after each span."""

    def extract_contexts(batches: Batches) -> Batches:
        for batch in batches:
            word_hashes = split_words(batch["text"]).hashes
            starts = RaggedArray.from_list(batch["start"])
            ends = RaggedArray.from_list(batch["end"]).values
            doc_indices, starts = starts.owners, starts.values
            hashes = word_hashes.values.view(np.int64)
            doc_offsets = word_hashes.offsets[doc_indices]
            n_before, n_after = np.minimum(
                [starts, word_hashes.lengths[doc_indices] - ends], context_words
            )
            yield pa.record_batch(
                {
                    "id": numbers(batch["id"])[doc_indices],
                    "start": starts,
                    "end": ends,
                    "before": gather_slices(
                        hashes, doc_offsets + starts - n_before, n_before
                    ).to_list(),
                    "after": gather_slices(
                        hashes, doc_offsets + ends, n_after
                    ).to_list(),
                }
            )

    schema = "id long, start long, end long, before array<long>, after array<long>"
    contexts = map_chunks(texts, "text", extract_contexts, schema)
    return contexts.select(
        _place(contexts.id, contexts.start, contexts.end).alias("place"),
        "before",
        "after",
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    is_equal = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(is_equal, False), False) - 1
