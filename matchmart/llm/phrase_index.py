"""A positional inverted index of a corpus, for exact phrase and proximity search.

The corpus is indexed in segments of a few million words, so even the most frequent term has short
posting lists and the build needs no shuffle. The index is a Parquet table with one row per segment
and term, holding the term's delta-encoded positions, plus one null-term row per segment that lists
its documents. A search routes each phrase to the segments that contain its rarest term.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    Batches,
    RaggedArray,
    map_chunks,
    numbers,
    pieces,
    concat_ranges,
    run_start_mask,
)
from matchmart.llm.corpus import deduplicate_by_id
from matchmart.llm.memory import returning_memory
from matchmart.llm.words import ALPHANUMERIC, split_words
from matchmart.sources.scratch import materialize, materialize_and_measure

_INDEX_SCHEMA = "segment long, term long, n long, gaps binary, doc_ids array<long>, words array<long>"
_MATCH_COLUMNS = ("doc_id", "phrase_id", "start", "end")

# Limits on per-task memory: phrases per hash bucket (lane), and candidate positions per batch.
_PHRASES_PER_LANE = 200_000
_CANDIDATES_AT_ONCE = 1 << 20

# A posting packs its term index, shifted left by this many bits, with its position in the segment.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class PhraseIndex:
    """A positional inverted index stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        rows = spark.read.schema(_INDEX_SCHEMA).parquet(path)
        self._postings = rows.where("term IS NOT NULL").select(
            "segment", "term", "n", "gaps"
        )
        self._segments = rows.where("term IS NULL").select(
            "segment", "doc_ids", "words"
        )

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_words: int = 1 << 21
    ) -> PhraseIndex:
        """Index the documents (doc_id, text) and write the result to ``path``, which must not exist.

        Null text is treated as empty, and a long document can push its segment past
        ``segment_words``. Null ids are dropped and duplicate ids are indexed once. Other columns
        are ignored.
        """
        texts = deduplicate_by_id(
            documents.select(F.col("doc_id").cast("long"), "text")
        )
        rows = map_chunks(
            texts, "text", partial(_build_inverted_index, segment_words), _INDEX_SCHEMA
        )
        rows.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the ``doc_id`` and ``n_words`` of every indexed document."""
        return self._segments.select(F.inline(F.arrays_zip("doc_ids", "words"))).toDF(
            "doc_id", "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases (``phrase_id``, ``terms``); see :func:`with_terms`.

        Returns doc_id, phrase_id and the zero-based word span from ``start`` to ``end``
        (exclusive). With ``slop``, the terms must appear in order with at most that many other
        words in total between them, and only minimal spans, which contain no shorter match, are
        returned. Phrases with no terms or a null id are ignored.
        """
        valid_phrases = phrases.where("phrase_id IS NOT NULL AND size(terms) > 0")
        valid_phrases = valid_phrases.select(
            F.col("phrase_id").cast("long"), "terms"
        ).distinct()
        phrases, (n_phrases,) = materialize_and_measure(valid_phrases, F.count("*"))
        n_buckets = n_phrases // _PHRASES_PER_LANE + 1
        bucket = F.pmod(F.xxhash64("terms"), F.lit(n_buckets)).cast("int")
        phrase_terms = phrases.withColumns({"lane": bucket, "term": F.explode("terms")})

        postings = self._postings.join(
            materialize(phrase_terms.select("term", "lane").distinct()), "term"
        )
        frequencies = postings.groupBy("term", "lane").agg(
            F.sum("n").alias("frequency")
        )
        rarest_terms = (
            phrase_terms.join(frequencies, ["term", "lane"], "left")
            .groupBy("phrase_id", "terms", "lane")
            .agg(
                F.min_by("term", F.struct(F.zeroifnull("frequency"), "term")).alias(
                    "term"
                )
            )
        )
        probes = rarest_terms.join(
            postings.select("term", "lane", "segment"), ["term", "lane"]
        )
        segments = self._segments.withColumn(
            "lane", F.explode(F.lit(list(range(n_buckets))))
        )
        index_rows = postings.unionByName(segments, allowMissingColumns=True)

        def find_matches(segment: pa.Table, segment_probes: pa.Table) -> pa.Table:
            with returning_memory():
                return _search_segment(segment, segment_probes, slop)

        return (
            index_rows.groupBy("segment", "lane")
            .cogroup(probes.toDF(*probes.columns).groupBy("segment", "lane"))
            .applyInArrow(
                find_matches, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
            )
        )


def with_terms(rows: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``terms``, tokenized and hashed as in the index."""

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            hashes, offsets = split_words(batch["text"], ALPHANUMERIC).hashes
            terms = RaggedArray(hashes.view(np.int64), offsets).to_list()
            yield batch.append_column("terms", terms).drop_columns("text")

    rows = rows.drop("terms")
    schema = (
        rows.drop("text").withColumn("terms", F.lit(None).cast("array<long>")).schema
    )
    return map_chunks(rows, "text", tokenize_batches, schema)


def _build_inverted_index(segment_words: int, batches: Batches) -> Batches:
    """Yield the index rows for one partition of documents."""
    first_segment = TaskContext.get().partitionId() << 32
    for segment, (doc_ids, words) in enumerate(
        _segments(batches, segment_words), first_segment
    ):
        encoded = pa.array(words.values.view(np.int64)).dictionary_encode()
        terms = numbers(encoded.indices).astype(np.int64)
        positions = np.sort(terms << _POSITION_BITS | np.arange(len(terms))).astype(
            np.uint32
        )
        gaps = RaggedArray.of_lengths(
            np.diff(positions, prepend=np.uint32(0)), np.bincount(terms)
        )
        gaps.values[gaps.offsets[:-1]] = positions[gaps.offsets[:-1]]
        postings = {
            "term": encoded.dictionary,
            "n": gaps.lengths,
            "gaps": gaps.to_binary(),
        }
        doc_metadata = {"doc_ids": [doc_ids], "words": [words.lengths]}
        rows = pa.concat_tables(
            map(pa.table, (postings, doc_metadata)), promote_options="default"
        )
        yield from rows.add_column(
            0, "segment", [np.full(len(rows), segment)]
        ).to_batches()


def _segments(batches: Batches, limit: int) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield ids and word hashes in segments of about ``limit`` words, keeping documents whole."""
    buffer, n_words = [], 0

    def concat_buffer() -> tuple[np.ndarray, RaggedArray]:
        doc_ids, hashes, lengths = map(np.concatenate, zip(*buffer, strict=True))
        return doc_ids, RaggedArray.of_lengths(hashes, lengths)

    for batch in batches:
        words = split_words(batch["text"], ALPHANUMERIC).hashes
        buffer.append((numbers(batch["doc_id"]).copy(), words.values, words.lengths))
        n_words += len(words.values) + words.n_rows
        if n_words >= limit:
            yield concat_buffer()
            buffer, n_words = [], 0
    if buffer:
        yield concat_buffer()


class _PostingLists:
    """A subset of a segment's posting lists, packed into one sorted array for binary search."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.filter(rows["term"].is_valid()).sort_by("term")
        gaps = RaggedArray.from_binary(rows["gaps"], np.uint32)
        prefix_sums = np.cumsum(gaps.values, dtype=np.int64)
        preceding_sums = np.concatenate(([0], prefix_sums))[gaps.offsets[:-1]]
        shifts = np.repeat(
            (np.arange(gaps.n_rows) << _POSITION_BITS) - preceding_sums, gaps.lengths
        )
        # Sentinels at both ends ensure that every probe has a predecessor and a successor.
        self._postings = np.concatenate(([-1 << 62], prefix_sums + shifts, [1 << 62]))
        self._terms = numbers(rows["term"])
        self._starts = gaps.offsets + 1
        self._lengths = gaps.lengths

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's posting list id and length. The length is 0 for a missing term."""
        list_ids = np.minimum(np.searchsorted(self._terms, terms), len(self._terms) - 1)
        return list_ids, np.where(
            self._terms[list_ids] == terms, self._lengths[list_ids], 0
        )

    def positions(self, list_ids: np.ndarray) -> RaggedArray:
        """Return all positions in each posting list."""
        indices = concat_ranges(self._starts[list_ids], self._lengths[list_ids])
        return RaggedArray.of_lengths(
            self._postings[indices] & _POSITION_MASK, self._lengths[list_ids]
        )

    def first_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, else a large sentinel."""
        base = list_ids << _POSITION_BITS
        probes = base + np.clip(positions, 0, _POSITION_MASK)
        return np.minimum(
            self._postings[np.searchsorted(self._postings, probes)] - base,
            _POSITION_MASK,
        )

    def last_until(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's last position at or before the given one, else a negative sentinel."""
        base = list_ids << _POSITION_BITS
        indices = np.searchsorted(
            self._postings, base + np.maximum(positions, -1), side="right"
        )
        return np.maximum(self._postings[indices - 1] - base, -_POSITION_MASK)


def _search_segment(segment: pa.Table, probes: pa.Table, slop: int) -> pa.Table:
    matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(probes):
        postings = _PostingLists(segment)
        phrases = RaggedArray.from_list(probes["terms"])
        phrase_ids = numbers(probes["phrase_id"])
        doc_ids = RaggedArray.from_list(segment["doc_ids"]).values
        doc_starts = np.concatenate(
            ([0], np.cumsum(RaggedArray.from_list(segment["words"]).values))
        )
        for length in np.unique(phrases.lengths):
            group_indices = np.flatnonzero(phrases.lengths == length)
            list_ids, counts = postings.look_up(
                phrases.take(group_indices).values.reshape(-1, length)
            )
            for chunk in pieces(counts.min(axis=1), _CANDIDATES_AT_ONCE):
                phrase_idx, first, last = _find_phrase_occurrences(
                    postings, list_ids[chunk], counts[chunk], slop
                )
                doc_idx = np.searchsorted(doc_starts, first, side="right") - 1
                span = np.stack([first, last + 1]) - doc_starts[doc_idx]
                rows = np.vstack(
                    [
                        doc_ids[doc_idx],
                        phrase_ids[group_indices[chunk][phrase_idx]],
                        span,
                    ]
                )
                matches.append(rows[:, last < doc_starts[doc_idx + 1]])
    return pa.table(list(np.hstack(matches)), names=_MATCH_COLUMNS)


def _find_phrase_occurrences(
    postings: _PostingLists, list_ids: np.ndarray, counts: np.ndarray, slop: int
) -> np.ndarray:
    """Match equal-length phrases and return each match's phrase index, first and last position."""
    length = list_ids.shape[1]
    rarity_order = np.argsort(counts, axis=1, kind="stable")
    candidates = np.flatnonzero(counts.min(axis=1))
    anchors = postings.positions(list_ids[candidates, rarity_order[candidates, 0]])
    phrase_idx = candidates[anchors.owners]
    start = anchors.values - rarity_order[phrase_idx, 0]
    for rank in range(1, length):
        term_idx = rarity_order[phrase_idx, rank]
        expected = start + term_idx
        within_slop = (
            postings.first_from(list_ids[phrase_idx, term_idx], expected - slop)
            <= expected + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    if slop == 0:
        return np.stack([phrase_idx, start, start + length - 1])

    # All terms are within slop of their expected positions. Check order outwards from the rarest.
    anchor_idx = rarity_order[phrase_idx, 0]
    first = last = start + anchor_idx
    for right in range(1, length):
        left = length - 1 - right
        last = np.where(
            right > anchor_idx,
            postings.first_from(list_ids[phrase_idx, right], last + 1),
            last,
        )
        first = np.where(
            left < anchor_idx,
            postings.last_until(list_ids[phrase_idx, left], first - 1),
            first,
        )
    spans = np.stack([phrase_idx, first, last])[:, last - first < length + slop]
    # Starts and ends are non-decreasing across a phrase's anchors, so keeping the first span per
    # start and the last span per end leaves the minimal spans.
    spans = spans[:, run_start_mask(spans[0], spans[1])][:, ::-1]
    return spans[:, run_start_mask(spans[0], spans[2])]
