"""Rankings and group-level aggregates for the qualified teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.measures import safe_ratio, total
from matchmart.operators.ranking import RankSpec, add_ranks

_RANKINGS = {
    "win_rank": RankSpec("win_pct"),
    "form_rank": RankSpec("recent_win_pct_last20"),
    "defence_rank": RankSpec("clean_sheet_pct"),
    "pedigree_rank": RankSpec("wc_goal_difference"),
    "group_win_rank": RankSpec("win_pct", within=("group_name",)),
}


def rank_participants(participants: DataFrame) -> DataFrame:
    """Rank the qualified teams on each metric independently, without a composite score."""
    return add_ranks(participants, _RANKINGS).select(
        "team",
        "group_name",
        "fifa_ranking",
        *[F.col(rank_col).cast("int") for rank_col in _RANKINGS],
    )


def compute_group_strength(participants: DataFrame) -> DataFrame:
    """Aggregate the teams' historical results by tournament group and by confederation."""
    group_labels = F.create_map(
        F.lit("group"), "group_name", F.lit("confederation"), "confederation"
    )
    total_matches = F.sum("matches_played")
    return (
        participants.select("*", F.explode(group_labels).alias("grouped_by", "label"))
        .groupBy("grouped_by", "label")
        .agg(
            F.count("*").alias("teams"),
            F.count_if("has_history").alias("with_history"),
            F.count_if("is_host").alias("hosts"),
            F.min("fifa_ranking").alias("best_ranking"),
            safe_ratio(F.sum("fifa_ranking"), F.count("fifa_ranking")).alias(
                "avg_ranking"
            ),
            *[
                total(name).alias(name)
                for name in ("matches_played", "goal_difference", "wc_wins")
            ],
            safe_ratio(F.sum("goals_for"), total_matches).alias("avg_goals_for"),
            safe_ratio(F.sum("goals_against"), total_matches).alias(
                "avg_goals_against"
            ),
        )
    )
