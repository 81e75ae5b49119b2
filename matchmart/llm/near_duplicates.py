"""Cluster near-duplicate documents by exact n-gram similarity, using a sparse matrix product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import ArrowColumn, RaggedArray
from matchmart.llm.corpus import deduplicate_by_id
from matchmart.llm.set_join import link_similar_sets
from matchmart.llm.words import shingles, split_words
from matchmart.sources.scratch import materialize, workspace


def jaccard_join(
    documents: DataFrame, n: int = 5, threshold: float = 0.8, **tuning_options: int
) -> DataFrame:
    """Link documents (doc_id, text) by the Jaccard similarity of their ``n``-word shingle sets.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Returns one row per document
    with ``n_shingles``, ``component_id`` (the lowest doc_id in its connected component) and
    ``n_links``. ``tuning_options`` are passed to :func:`link_similar_sets`.

    Pairs with a similarity at or above ``threshold`` are linked. Text with fewer than ``n`` words
    is a single shingle, and long text is not truncated. Null or empty documents are never linked,
    even to each other. Rows with a null id are dropped and duplicate ids count once. Extra columns
    are ignored, and empty input returns no rows.
    """

    def compute_shingles(column: ArrowColumn) -> RaggedArray:
        return shingles(split_words(column).hashes, n)

    texts = deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), "text"))
    with workspace(documents.sparkSession) as scratch:
        items = texts.toDF("id", "text")
        components = link_similar_sets(
            scratch, items, "text", compute_shingles, threshold, **tuning_options
        ).groups()
        return materialize(
            components.toDF("doc_id", "n_shingles", "component_id", "n_links")
        )
