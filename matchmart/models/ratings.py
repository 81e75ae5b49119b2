"""Graph-based team ratings, with teams as nodes and matches as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import TEAM_COLUMNS
from matchmart.functions.measures import is_played
from matchmart.operators.frames import stack_values
from matchmart.operators.graph import connected_components
from matchmart.operators.network import open_network, solve_damped, solve_symmetric
from matchmart.operators.sides import (
    filter_valid_matches,
    team_record_aggregates,
    explode_sides,
)
from matchmart.operators.skew import sharded_join
from matchmart.sources.scratch import materialize

# Maximum relative error of a rating against the exact solution.
TOLERANCE = 0.0009

_COUNT_COLUMNS = ("matches_played", "wins", "losses")


def find_team_components(matches: DataFrame) -> DataFrame:
    """Return each team's connected component (``pool``) in the graph of played matches.

    A component is labelled with its minimum team name.
    """
    edges = materialize(matches.where(is_played()).select(*TEAM_COLUMNS).distinct())
    teams = stack_values([(edges, TEAM_COLUMNS)], "node").dropna().distinct()
    components = materialize(connected_components(teams, edges).toDF("team", "pool"))
    sizes = materialize(components.groupBy("pool").agg(F.count("*").alias("pool_size")))
    return sharded_join(components, sizes, "pool").select("team", "pool", "pool_size")


def compute_win_pagerank(matches: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank on the graph with edges from loser to winner. Scores sum to 1.

    Unbeaten teams are dangling nodes. Redistributing their score uniformly only rescales the
    solution, so the final normalisation accounts for it.
    """
    matchups, teams = _aggregate_matchups_and_teams(matches)
    total_losses = teams.select("team", F.col("losses").alias("all_losses"))
    loss_edges = sharded_join(
        matchups.where(F.col("losses") > 0), total_losses, "team"
    ).select("team", "opponent", F.col("losses") / F.col("all_losses"))
    with open_network(
        teams, "team", loss_edges.toDF("source", "target", "weight")
    ) as graph:
        solution = solve_damped(graph, damping, TOLERANCE / 2)
    score = F.col("value") / solution.agg(F.sum("value")).scalar()
    return solution.select("team", "wins", "losses", score.alias("score"))


def compute_colley_ratings(matches: DataFrame) -> DataFrame:
    """Compute Colley ratings, centred on 1, which adjust results for opponent strength.

    For every team, (2 + matches) * rating = 2 + (wins - losses) / 2 + the sum of its opponents'
    ratings, counted once per match. ``schedule_strength`` is the mean of those opponent ratings.
    """
    matchups, teams = _aggregate_matchups_and_teams(matches)
    edges = matchups.select("team", "opponent", "matches_played").toDF(
        "source", "target", "weight"
    )
    matches_played = F.col("matches_played")
    prior = F.lit(2)
    half_net_wins = (F.col("wins") - F.col("losses")) / 2
    with open_network(teams, "team", edges) as graph:
        solution = solve_symmetric(
            graph, prior + matches_played, prior, half_net_wins, TOLERANCE, origin=1.0
        )
        ratings = solution.join(graph.inflow(solution, F.col("value")), "id").select(
            "team",
            *_COUNT_COLUMNS,
            F.col("value").alias("rating"),
            (F.col("inflow") / matches_played).alias("schedule_strength"),
        )
        return materialize(ratings)


def _aggregate_matchups_and_teams(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return match, win and loss counts per (team, opponent) pair and per team."""
    records = (
        explode_sides(filter_valid_matches(matches))
        .groupBy("team", "opponent")
        .agg(*team_record_aggregates())
    )
    matchups = materialize(records.select("team", "opponent", *_COUNT_COLUMNS))
    teams = matchups.groupBy("team").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return matchups, materialize(teams)
