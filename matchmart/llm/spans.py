"""Utilities for half-open word spans [``start``, ``end``) within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    with_group_start = spans.withColumn("opening", group_start).select(
        "doc_id", F.max("opening").over(doc_window).alias("start"), "end"
    )
    merged = with_group_start.groupBy("doc_id", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def count_span_words(spans: Column) -> Column:
    """Count the words covered by an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
