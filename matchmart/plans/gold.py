"""Silver-to-Gold transformations that build the fact and dimension tables for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import RECENT_MATCHES
from matchmart.functions.measures import (
    min_max_dates,
    count_distinct_where,
    safe_ratio,
    sum_where,
)
from matchmart.operators.lookups import left_join_with_flag
from matchmart.operators.ranking import top_n_per_group
from matchmart.operators.sides import (
    is_win,
    latest_first_order,
    played_sides,
    team_record_aggregates,
)
from matchmart.operators.sieve import BloomFilter
from matchmart.operators.skew import is_broadcastable
from matchmart.plans.tables import (
    EDITIONS,
    PARTICIPANT_METRICS,
    PARTICIPANTS,
    TEAM_STATS,
)
from matchmart.sources.scratch import materialize


def filter_world_cup_matches(matches: DataFrame) -> DataFrame:
    """Return World Cup finals matches, both played and scheduled."""
    return matches.where(F.col("is_world_cup"))


def compute_lifetime_records(team_matches: DataFrame) -> DataFrame:
    """Aggregate overall and World Cup totals and rates per team. Null teams form one group."""
    is_world_cup = F.col("is_world_cup")
    totals = team_matches.groupBy("team").agg(
        *team_record_aggregates(),
        *min_max_dates("first_match", "last_match"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        count_distinct_where(is_world_cup, "year").alias("wc_appearances"),
        F.count_if(is_world_cup).alias("wc_matches_played"),
        F.count_if(is_world_cup & is_win()).alias("wc_wins"),
        sum_where(is_world_cup, "goals_for").alias("wc_goals_for"),
        sum_where(is_world_cup, "goals_against").alias("wc_goals_against"),
    )
    return totals.withColumns(
        {
            "win_pct": safe_ratio("wins", "matches_played"),
            "goal_difference": F.col("goals_for") - F.col("goals_against"),
            "avg_goals_for": safe_ratio("goals_for", "matches_played"),
            "avg_goals_against": safe_ratio("goals_against", "matches_played"),
            "clean_sheet_pct": safe_ratio("clean_sheets", "matches_played"),
            "wc_win_pct": safe_ratio("wc_wins", "wc_matches_played"),
            "wc_goal_difference": F.col("wc_goals_for") - F.col("wc_goals_against"),
        }
    )


def compute_recent_form(
    team_matches: DataFrame, recent_matches: int = RECENT_MATCHES
) -> DataFrame:
    """Compute each non-null team's win rate over up to ``recent_matches`` latest matches.

    Large inputs are ranked by date only, which keeps the long match key out of the shuffle. Only
    teams that may have a date tie at the cutoff are ranked again with the full sort order.
    """
    team_matches = team_matches.dropna(subset="team")
    position = F.col("position")
    is_recent = position <= recent_matches
    win_rate = safe_ratio(F.count_if(is_recent & is_win()), F.count_if(is_recent))
    recent_win_pct = win_rate.alias(f"recent_win_pct_last{recent_matches}")

    def compute_with_tiebreak(df: DataFrame) -> DataFrame:
        return (
            top_n_per_group(df, ["team"], latest_first_order(), recent_matches)
            .groupBy("team")
            .agg(recent_win_pct)
        )

    if is_broadcastable(team_matches):
        return compute_with_tiebreak(team_matches)
    last_included_date, first_excluded_date = (
        F.max(F.when(position == rank, F.col("date")))
        for rank in (recent_matches, recent_matches + 1)
    )
    is_tied = (F.count("*") > recent_matches) & last_included_date.eqNullSafe(
        first_excluded_date
    )
    latest_matches = top_n_per_group(
        team_matches, ["team"], [F.desc("date")], recent_matches + 1
    )
    form_by_date = materialize(
        latest_matches.groupBy("team").agg(recent_win_pct, is_tied.alias("is_tied"))
    )
    maybe_tied = BloomFilter.of(form_by_date.where("is_tied"), ["team"]).may_hold(
        "team"
    )
    return (
        form_by_date.where(~maybe_tied)
        .drop("is_tied")
        .unionByName(compute_with_tiebreak(team_matches.where(maybe_tied)))
    )


def aggregate_team_sides(team_matches: DataFrame) -> DataFrame:
    """Aggregate rows at team-match grain into per-team statistics."""
    stats = compute_lifetime_records(team_matches).join(
        compute_recent_form(team_matches), "team", "left"
    )
    return stats.select(*TEAM_STATS.columns)


def build_team_stats(matches: DataFrame) -> DataFrame:
    """Build statistics for every team that has played. Scans ``matches`` up to three times."""
    return aggregate_team_sides(played_sides(matches))


def build_participants(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join team statistics to the roster. Teams with no history get nulls, not zeros."""
    history = stats.select("team", *PARTICIPANT_METRICS)
    return left_join_with_flag(roster, history, ["team"], "has_history").select(
        *PARTICIPANTS.columns
    )


def build_team_editions(world_cup_matches: DataFrame) -> DataFrame:
    """Aggregate played matches into one record per team and World Cup year."""
    return (
        played_sides(world_cup_matches)
        .groupBy("team", F.col("year").alias("wc_year"))
        .agg(*team_record_aggregates())
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
        .select(*EDITIONS.columns)
    )
