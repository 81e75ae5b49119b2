"""Reshape matches into one row per team (a "side"), or key them by unordered team pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.domain import SCORE_COLUMNS, TEAM_COLUMNS
from matchmart.functions.measures import is_played, match_outcome

TEAM_PAIR_COLUMNS = ("team_a", "team_b")


def explode_sides(
    matches_df: DataFrame, team_cols: Sequence[str] = TEAM_COLUMNS
) -> DataFrame:
    """Explode each match into a home row and an away row in a single scan.

    Adds ``is_home``, ``team``, ``opponent``, ``goals_for``, ``goals_against`` and ``result``.
    """
    is_home = F.col("is_home")
    sides_df = matches_df.withColumn(
        "is_home", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            **_order_column_pair(is_home, team_cols, ("team", "opponent")),
            **_order_column_pair(
                is_home, SCORE_COLUMNS, ("goals_for", "goals_against")
            ),
        }
    )
    return sides_df.withColumn("result", match_outcome("goals_for", "goals_against"))


def played_sides(
    matches_df: DataFrame, team_cols: Sequence[str] = TEAM_COLUMNS
) -> DataFrame:
    """Return the home and away rows of every match that has both scores."""
    return explode_sides(matches_df.where(is_played()), team_cols)


def get_known_team_sides(matches_df: DataFrame) -> DataFrame:
    """Return the sides of played matches where ``team`` is not null."""
    return played_sides(matches_df).where(F.col("team").isNotNull())


def add_team_pair_columns(matches_df: DataFrame) -> DataFrame:
    """Add ``team_a`` and ``team_b``, sorted by name, with their ``a_score`` and ``b_score``."""
    home_sorts_first = F.col("home_team") <= F.col("away_team")
    return matches_df.withColumns(
        {
            **_order_column_pair(home_sorts_first, TEAM_COLUMNS, TEAM_PAIR_COLUMNS),
            **_order_column_pair(
                home_sorts_first, SCORE_COLUMNS, ("a_score", "b_score")
            ),
        }
    )


def filter_valid_matches(matches_df: DataFrame) -> DataFrame:
    """Return the matches played between two distinct, non-null teams."""
    return matches_df.where(is_played() & (F.col("home_team") != F.col("away_team")))


def is_win() -> Column:
    """Return whether a side won its match."""
    return F.col("result") == "W"


def team_record_aggregates() -> list[Column]:
    """Return the match count, win/draw/loss and goal aggregates for a group of sides."""
    return [
        F.count("*").alias("matches_played"),
        F.count_if(is_win()).alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    ]


def latest_first_order() -> list[Column]:
    """Return the latest-first sort order for a team's sides, with deterministic tie-breakers."""
    return [F.desc("date"), F.asc("match_id"), F.desc("is_home")]


def _order_column_pair(
    keep_order: Column, input_cols: Sequence[str], output_cols: Sequence[str]
) -> dict[str, Column]:
    """Map two columns to new names, swapping them unless ``keep_order`` is true."""
    first, second = map(F.col, input_cols)
    return {
        output_cols[0]: F.when(keep_order, first).otherwise(second),
        output_cols[1]: F.when(keep_order, second).otherwise(first),
    }
