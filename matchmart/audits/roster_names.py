"""Distinguish qualified teams with no match history from roster name mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.text import name_key
from matchmart.operators.frames import union_all
from matchmart.operators.ranking import top_n_per_group
from matchmart.operators.similarity import find_one_edit_pairs
from matchmart.sources.scratch import materialize

# Reasons a roster name can match a known team, in descending order of priority.
MATCH_REASONS = ("casing", "renamed", "one_keystroke")


def suggest_teams(
    participants: DataFrame, stats: DataFrame, former_names: DataFrame
) -> DataFrame:
    """Suggest the most likely known team for each named participant without match history.

    Matching is case-insensitive. Ties are broken by most matches played, then by name ascending.
    Participants with no candidate get nulls. The inputs are scanned multiple times.
    """
    unmatched = participants.where(~F.col("has_history")).select("team").distinct()
    unmatched = unmatched.withColumn("written", name_key("team")).dropna()
    known_teams = stats.select(F.col("team").alias("suggestion"), "matches_played")
    known_teams = known_teams.withColumn("meant", name_key("suggestion")).dropna()

    names = unmatched.select("written", F.lit(True).alias("is_sought"))
    names = names.union(known_teams.select("meant", F.lit(False)))
    names = names.groupBy("written").agg(F.max("is_sought").alias("is_sought"))
    fuzzy_pairs = find_one_edit_pairs(names, "written", probe=F.col("is_sought"))
    fuzzy_pairs = materialize(
        fuzzy_pairs.select("a.written", F.col("b.written").alias("meant"))
    )
    pairs_by_reason = {
        "casing": unmatched.select("written", "written"),
        "renamed": former_names.select(
            name_key("former"), name_key("current")
        ).distinct(),
        "one_keystroke": fuzzy_pairs.union(fuzzy_pairs.select("meant", "written")),
    }
    candidates = union_all(
        pairs.toDF("written", "meant").withColumn("reason", F.lit(reason))
        for reason, pairs in pairs_by_reason.items()
    )
    tie_breakers = [F.desc("matches_played"), "suggestion"]
    best_candidates = top_n_per_group(
        candidates.join(
            top_n_per_group(known_teams, ["meant"], tie_breakers, 1), "meant"
        ),
        ["written"],
        [F.array_position(F.lit(list(MATCH_REASONS)), F.col("reason")), *tie_breakers],
        1,
    )
    return unmatched.join(best_candidates, "written", "left").select(
        "team", "suggestion", "reason", "matches_played"
    )
