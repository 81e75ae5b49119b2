"""Detect benchmark contamination: training documents that contain passages from test items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.phrase_index import PhraseIndex, with_terms
from matchmart.llm.spans import merge_spans, count_span_words
from matchmart.operators.skew import sharded_join
from matchmart.sources.scratch import materialize, workspace


def scan_for_leaks(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Run :func:`find_leaks` against a temporary index that is dropped afterwards."""
    with workspace(documents.sparkSession) as scratch:
        return find_leaks(
            PhraseIndex.build(documents, scratch.path("index")), benchmark, window, slop
        )


def find_leaks(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Search the indexed documents for every ``window``-word n-gram of each benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item shorter than ``window`` is a
    single n-gram. ``slop`` is the number of extra words allowed within a match. Returns one row per
    document with ``n_words``, the matched word ``spans``, the number of words they cover
    (``n_hit``), and the matching ``item_ids`` in ascending order.

    Null or empty text has no words in either input, and long text is not truncated. An n-gram
    shared by several items counts for each of them, and duplicate items count once. An item with a
    null id still contributes spans but is omitted from ``item_ids``. Extra columns are ignored. An
    empty benchmark produces no hits, and an empty index returns no rows.
    """
    terms = F.col("terms")
    ngram_starts = F.sequence(
        F.lit(1), F.greatest(F.size(terms) - window + 1, F.lit(1))
    )
    ngram = F.explode(
        F.transform(ngram_starts, lambda start: F.slice(terms, start, window))
    )
    items = with_terms(benchmark.select("item_id", "text")).where(F.size(terms) > 0)
    with workspace(benchmark.sparkSession) as scratch:
        ngrams = items.select("item_id", ngram.alias("terms"))
        ngrams = scratch.store(ngrams.withColumn("phrase_id", F.xxhash64(terms)))
        matches = scratch.store(index.search(ngrams, slop))
        leaked_items = sharded_join(
            matches, ngrams.select("phrase_id", "item_id"), "phrase_id"
        )
        leaked_items = leaked_items.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("ids")
        )
        hits = merge_spans(matches).join(leaked_items, "doc_id")
        spans = F.coalesce("spans", F.array())
        report = index.documents().join(hits, "doc_id", "left")
        return materialize(
            report.select(
                "doc_id",
                "n_words",
                spans.alias("spans"),
                count_span_words(spans).alias("n_hit"),
                F.coalesce("ids", F.array()).alias("item_ids"),
            )
        )
