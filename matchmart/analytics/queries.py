"""Entry points for the analytics reports.

``data_dir`` is either a refreshed warehouse or a directory of raw tables. Only the score history
requires the raw tables, because it reads the report feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.analytics import editions, form, goals, records, rivalries, roster
from matchmart.analytics.score_history import build_score_history
from matchmart.plans.feed import parse_distinct_reports
from matchmart.plans.mart import open_mart
from matchmart.plans.tables import (
    EDITIONS,
    GOALS,
    MATCHES,
    PARTICIPANTS,
    TEAM_STATS,
    WORLD_CUP_FACTS,
)
from matchmart.sources.delivery import Delivery


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's played matches, numbered from most recent to oldest."""
    return form.build_match_log(open_mart(spark, data_dir).rows(MATCHES))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling 20-match form as of every match it has played."""
    return form.compute_rolling_form(open_mart(spark, data_dir).rows(MATCHES))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return form.compute_streaks(open_mart(spark, data_dir).rows(MATCHES))


def team_decade_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's record by decade and rank teams by wins within each decade."""
    return records.compute_decade_records(open_mart(spark, data_dir).rows(MATCHES))


def tournament_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise scoring, draws and home advantage by tournament and decade, with subtotals."""
    return records.summarize_tournaments(open_mart(spark, data_dir).rows(MATCHES))


def team_shootout_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's penalty shootout record."""
    return records.compute_shootout_records(open_mart(spark, data_dir).rows(MATCHES))


def approx_team_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of team metrics, for comparing a team against all teams."""
    return records.estimate_metric_percentiles(
        open_mart(spark, data_dir).rows(TEAM_STATS)
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of teams that have met."""
    return rivalries.compute_head_to_head_records(
        open_mart(spark, data_dir).rows(MATCHES)
    )


def fixture_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each unplayed match with both teams' win rates, form and prior head-to-head record."""
    tables = open_mart(spark, data_dir)
    return rivalries.build_match_previews(
        tables.stored(MATCHES), tables.stored(TEAM_STATS)
    )


def edition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness for each World Cup, as a check before comparing editions."""
    tables = open_mart(spark, data_dir)
    return editions.compute_edition_coverage(
        tables.stored(WORLD_CUP_FACTS), tables.rows(GOALS)
    )


def edition_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each team's results across its World Cup appearances, with running totals."""
    return editions.compute_team_progression(open_mart(spark, data_dir).rows(EDITIONS))


def edition_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the consistency of each team's World Cup results and find its best and worst years."""
    return editions.compute_team_consistency(open_mart(spark, data_dir).rows(EDITIONS))


def pre_edition_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's point-in-time record and form before each of its World Cup appearances."""
    return editions.compute_pre_edition_records(
        open_mart(spark, data_dir).stored(MATCHES)
    )


def participant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the qualified teams by win rate, form, defence and World Cup goal difference."""
    return roster.rank_participants(open_mart(spark, data_dir).stored(PARTICIPANTS))


def roster_group_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tournament groups and confederations by their teams' aggregated historical results."""
    return roster.compute_group_strength(open_mart(spark, data_dir).rows(PARTICIPANTS))


def leading_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's top ten goalscorers."""
    return goals.rank_top_scorers(open_mart(spark, data_dir).rows(GOALS))


def goal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the goal distribution by minute band per decade, for World Cup and other matches."""
    tables = open_mart(spark, data_dir)
    return goals.compute_goal_timing(tables.rows(GOALS), tables.rows(WORLD_CUP_FACTS))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find come-from-behind wins by reconstructing each match's running score."""
    tables = open_mart(spark, data_dir)
    return goals.find_comeback_wins(tables.rows(MATCHES), tables.rows(GOALS))


def fixture_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each fixture's score versions and their validity intervals from the report feed."""
    return build_score_history(
        parse_distinct_reports(Delivery.from_folder(spark, data_dir).feed)
    )
