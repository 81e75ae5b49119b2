"""Shared classifier utilities: holdout folds, bounded sampling and text scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import ArrowColumn, split_batches, limit_batch_bytes
from matchmart.llm.memory import returning_memory
from matchmart.sources.scratch import materialize


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(doc_id as string) % n_folds`` equals ``fold``; false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Other values are ignored; conflicts resolve to 1."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def bounded_sample(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Sample roughly ``limit`` rows, or return all rows if ``n_rows`` is within the limit.

    Rows are selected by hashing their unique ``doc_id``, which is deterministic and shuffle-free.
    """
    bucket = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(max(n_rows, 1)))
    return df.where(bucket < limit)


def join_sample_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Join sampled ids to their texts, materializing the sample so that Spark can broadcast it."""
    return documents.select("doc_id", "text").join(
        materialize(sample.hint("rebalance")), "doc_id"
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def with_scores(
    df: DataFrame, text_col: str, score_fn: Callable[[ArrowColumn], np.ndarray]
) -> DataFrame:
    """Add a ``score`` column by applying ``score_fn`` to ``text_col``, without a shuffle."""

    @F.arrow_udf("double")
    def score_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with returning_memory():
            for texts in text_batches:
                batch = pa.record_batch({"text": texts})
                chunk_scores = [
                    score_fn(chunk["text"]) for chunk in split_batches([batch], "text")
                ]
                yield pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    limit_batch_bytes(df.sparkSession)
    # Spark would inline a deterministic UDF into a downstream filter and evaluate it twice.
    return df.withColumn("score", score_udf.asNondeterministic()(text_col))
