"""Ordered match logs, rolling form and streaks for each team."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from matchmart.domain import RECENT_MATCHES
from matchmart.functions.measures import safe_ratio, sum_where
from matchmart.operators.sequences import (
    add_lookahead_columns,
    add_row_numbers,
    add_running_totals,
)
from matchmart.operators.sides import is_win, latest_first_order, get_known_team_sides

_LOG_COLUMNS = (
    "match_id",
    "date",
    "is_home",
    "opponent",
    "goals_for",
    "goals_against",
    "result",
    "is_world_cup",
)


def build_match_log(
    matches: DataFrame, columns: Sequence[str] = _LOG_COLUMNS
) -> DataFrame:
    """Return one row per team and played match, where ``recency`` 1 is the team's latest match."""
    return add_row_numbers(
        get_known_team_sides(matches),
        ["team"],
        latest_first_order(),
        "recency",
        columns,
    )


def compute_rolling_form(
    matches: DataFrame, window_size: int = RECENT_MATCHES
) -> DataFrame:
    """Compute each team's record over each match and up to ``window_size - 1`` preceding matches."""

    def rolling_aggregates(recency_window: WindowSpec) -> dict[str, Column]:
        frame = recency_window.rowsBetween(0, window_size - 1)
        return {
            "matches": F.count("*").over(frame),
            "wins": F.count_if(is_win()).over(frame),
            "goals_for": F.sum("goals_for").over(frame),
            "goals_against": F.sum("goals_against").over(frame),
        }

    match_log = build_match_log(
        matches, ["match_id", "date", "result", "goals_for", "goals_against"]
    )
    return add_lookahead_columns(
        match_log, ["team"], "recency", window_size - 1, rolling_aggregates
    ).select(
        *(
            "team",
            "recency",
            "match_id",
            "date",
            "matches",
            "wins",
            "goals_for",
            "goals_against",
        ),
        safe_ratio("wins", "matches").alias("win_pct"),
    )


def compute_result_runs(matches: DataFrame) -> DataFrame:
    """Return one row per team and run of consecutive identical results, with its length and dates.

    ``recency`` refers to the run's latest match. ``losses_since`` counts the team's losses from
    the start of the run onward, so all runs within one unbeaten streak share the same value.
    """
    result = F.col("result")
    indicators = {"wins": is_win().cast("int"), "losses": (result == "L").cast("int")}
    match_log = add_running_totals(
        build_match_log(matches, ["date", "result"]), ["team"], "recency", indicators
    )
    # Gaps and islands: the running count of other results is constant within a run.
    other_result_count = (
        F.when(is_win(), F.col("recency") - F.col("wins"))
        .when(result == "L", F.col("recency") - F.col("losses"))
        .otherwise(F.col("wins") + F.col("losses"))
    )
    return match_log.groupBy("team", "result", other_result_count.alias("run")).agg(
        F.count("*").alias("length"),
        F.min("recency").alias("recency"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("losses").alias("losses_since"),
    )


def compute_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak."""
    is_loss = F.col("result") == "L"
    winning_run = F.struct("length", -F.col("recency"), "first_date", "last_date")
    streak_groups = (
        compute_result_runs(matches)
        .groupBy("team", "losses_since")
        .agg(
            F.max(F.when(is_win(), winning_run)).alias("winning"),
            sum_where(~is_loss, "length").alias("unbeaten"),
            sum_where(is_loss, "length").alias("losing"),
            F.min(F.struct("recency", "result", "length")).alias("latest"),
        )
    )
    longest_winning_run = F.max("winning")
    current_run = F.min("latest")
    return streak_groups.groupBy("team").agg(
        F.coalesce(longest_winning_run["length"], F.lit(0)).alias("longest_winning"),
        F.max("unbeaten").alias("longest_unbeaten"),
        F.max("losing").alias("longest_losing"),
        longest_winning_run["first_date"].alias("winning_from"),
        longest_winning_run["last_date"].alias("winning_to"),
        current_run["result"].alias("current_result"),
        current_run["length"].alias("current_length"),
    )
