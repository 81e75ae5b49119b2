"""Stream deduplication with no limit on how late or how often a duplicate arrives."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from matchmart.functions.keys import row_digest


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives."""
    return deduplicate_by_digest(deduplicate_within_arrow_batches(df))


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Drop previously seen rows, keeping only a digest of each row in the state store."""
    hashed_df = df.withColumn("_digest", row_digest(df.columns))
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate of a row to one
    task. This step adds the missing map-side partial aggregation.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct_table = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_table.cast(table.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
