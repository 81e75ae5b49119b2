"""Audit name spellings: the variants that casing repair merges and the near matches it misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import TEAM_COLUMNS
from matchmart.functions.measures import sum_where
from matchmart.operators.casing import count_spellings, select_canonical_names
from matchmart.operators.similarity import find_one_edit_pairs
from matchmart.plans.tables import SPELLING_COUNT_FIELDS, SILVER
from matchmart.sources.table import Table

SCORER_MAP = Table(
    SILVER,
    "scorer_name_map",
    "Every spelling of a goalscorer's name, with the spelling to use in its place.",
    key=("raw_name",),
    fields=SPELLING_COUNT_FIELDS,
)


def build_scorer_name_map(goals: DataFrame) -> DataFrame:
    """Map each scorer spelling in the raw goals to its canonical name and occurrence count."""
    return select_canonical_names(count_spellings([(goals, ["scorer"])]))


def find_casing_variants(spellings: DataFrame) -> DataFrame:
    """Return the names with casing variants and the number of mentions the repair changes."""
    is_variant = F.col("raw_name") != F.col("canonical_name")
    variant_sort_key = F.when(is_variant, F.struct(-F.col("occurrences"), "raw_name"))
    return (
        spellings.groupBy("canonical_name")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("occurrences").alias("mentions"),
            sum_where(is_variant, "occurrences").alias("repaired_mentions"),
            F.min(variant_sort_key)["raw_name"].alias("commonest_variant"),
        )
        .where(F.col("repaired_mentions") > 0)
    )


def find_similar_team_names(results: DataFrame) -> DataFrame:
    """Return all pairs of lowercased team names one edit apart, with their mention counts."""
    name_counts = (
        count_spellings([(results, TEAM_COLUMNS)])
        .groupBy(F.lower("raw_name").alias("name"))
        .agg(F.sum("occurrences").alias("mentions"))
    )
    pairs = find_one_edit_pairs(name_counts, "name").select(
        "a.name", "b.name", "a.mentions", "b.mentions"
    )
    return pairs.toDF("name_a", "name_b", "mentions_a", "mentions_b")
