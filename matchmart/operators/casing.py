"""Derive a canonical spelling for each name from the data and normalise its case variants."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.text import is_all_caps, is_blank
from matchmart.operators.frames import stack_values, trim_columns
from matchmart.operators.sieve import drop_duplicate_rows, apply_name_lookup
from matchmart.operators.skew import SkewAwareNameJoiner, is_broadcastable


def count_spellings(sources: Iterable[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Count the ``occurrences`` of each trimmed, non-blank ``raw_name`` in the given columns."""
    return (
        stack_values(sources, "name")
        .where(~is_blank("name"))
        .groupBy(F.trim("name").alias("raw_name"))
        .agg(F.count("*").alias("occurrences"))
    )


def select_canonical_names(spellings: DataFrame) -> DataFrame:
    """Assign one ``canonical_name`` to each group of spellings that differ only in case.

    All-caps spellings are the most common corruption, so they rank last. Ties are broken by highest
    frequency, then lexicographically. A name seen only in all caps is title-cased. The input is
    pre-aggregated to one row per spelling, so frequent names do not skew the window.
    """
    sort_key = F.struct(
        is_all_caps("raw_name").alias("all_caps"),
        (-F.col("occurrences")).alias("rarity"),
        F.col("raw_name").alias("spelling"),
    )
    best_candidate = F.min(sort_key).over(Window.partitionBy(F.lower("raw_name")))
    spelling = F.col("winner.spelling")
    canonical = F.when(F.col("winner.all_caps"), F.initcap(spelling)).otherwise(
        spelling
    )
    return spellings.withColumn("winner", best_candidate).select(
        "raw_name", canonical.alias("canonical_name"), "occurrences"
    )


def repair_names(
    rows: DataFrame,
    name_map: DataFrame,
    columns: Sequence[str],
    joiner: SkewAwareNameJoiner | None = None,
) -> DataFrame:
    """Trim the given columns and replace names found in ``name_map`` with their canonical spelling.

    Identity mappings are filtered out before the joins to keep the lookup small. Streaming input
    needs a ``joiner`` built from a static DataFrame, since its names can't be counted in advance.
    """
    joiner = joiner or SkewAwareNameJoiner(rows, columns)
    corrections = _filter_corrections(name_map).select(
        F.col("raw_name").alias("_wrong"), F.col("canonical_name").alias("_right")
    )
    rows = trim_columns(rows, columns)
    for col_name in columns:
        rows = (
            joiner.left_join(rows, col_name, corrections)
            .withColumn(col_name, F.coalesce("_right", col_name))
            .drop("_wrong", "_right")
        )
    return rows


def repair_names_with_prefilter(
    rows: DataFrame,
    name_map: DataFrame,
    columns: Sequence[str],
    joiner: SkewAwareNameJoiner | None = None,
) -> DataFrame:
    """Apply :func:`repair_names`, joining a large ``name_map`` only to the rows it may change."""
    rows = trim_columns(rows, columns)
    corrections = _filter_corrections(name_map)
    return apply_name_lookup(
        rows, repair_names, corrections, "raw_name", columns, joiner, reused=True
    )


def repair_and_deduplicate(
    rows: DataFrame,
    name_map: DataFrame,
    columns: Sequence[str],
    joiner: SkewAwareNameJoiner | None = None,
) -> DataFrame:
    """Repair names, then deduplicate the rows."""
    repaired = repair_names_with_prefilter(rows, name_map, columns, joiner)
    # Check the size of the input, since Spark overestimates the size of the join output.
    return (
        repaired.distinct() if is_broadcastable(rows) else drop_duplicate_rows(repaired)
    )


def _filter_corrections(name_map: DataFrame) -> DataFrame:
    return name_map.where(F.col("raw_name") != F.col("canonical_name"))
