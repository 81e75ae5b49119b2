"""Model entry points. ``data_dir`` is a refreshed warehouse or a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchmart.models import ratings
from matchmart.models.elo import compute_yearly_ratings
from matchmart.models.expected_goals import predict_goals
from matchmart.models.group_stage import forecast_groups
from matchmart.models.outcomes import predict_outcomes
from matchmart.models.styles import cluster_styles
from matchmart.plans.mart import open_mart
from matchmart.plans.tables import MATCHES, PARTICIPANTS, TEAM_STATS

# Default split date: models train on the matches before it and predict the rest.
CUTOFF = date(2018, 1, 1)


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the match graph's connected components; records are not comparable across them."""
    return ratings.find_team_components(open_mart(spark, data_dir).rows(MATCHES))


def win_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams by PageRank on the win graph, so that beating a strong team is worth more."""
    return ratings.compute_win_pagerank(open_mart(spark, data_dir).rows(MATCHES))


def opponent_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team by its results, adjusted for strength of schedule."""
    return ratings.compute_colley_ratings(open_mart(spark, data_dir).rows(MATCHES))


def yearly_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each team's strength over time with Elo ratings updated once a year."""
    return compute_yearly_ratings(open_mart(spark, data_dir).rows(MATCHES))


def match_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train a win/draw/loss classifier and predict later matches, including unplayed fixtures."""
    return predict_outcomes(open_mart(spark, data_dir).stored(MATCHES), cutoff)


def expected_goals_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit each team's attack and defence factors and predict both teams' goals in later matches."""
    return predict_goals(open_mart(spark, data_dir).stored(MATCHES), cutoff)


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams with at least 20 matches into five clusters by playing style."""
    return cluster_styles(open_mart(spark, data_dir).rows(TEAM_STATS))


def group_stage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each qualified team's points and probabilities of a first or top-two group finish."""
    mart = open_mart(spark, data_dir)
    mart.stored(MATCHES)
    return forecast_groups(mart.rows(PARTICIPANTS))
