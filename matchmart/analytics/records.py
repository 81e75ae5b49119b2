"""Aggregates by decade and tournament, shootout records and team metric percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.measures import (
    is_played,
    total_goals,
    approx_percentiles,
    safe_ratio,
)
from matchmart.operators.ranking import RankSpec, add_ranks
from matchmart.operators.sides import (
    is_win,
    get_known_team_sides,
    team_record_aggregates,
    explode_sides,
)
from matchmart.sources.scratch import materialize

# Metrics that are comparable across teams, and the percentiles reported for each.
COMPARABLE_METRICS = (
    "matches_played",
    "win_pct",
    "avg_goals_for",
    "avg_goals_against",
    "clean_sheet_pct",
    "recent_win_pct_last20",
)
PERCENTILES = (10, 25, 50, 75, 90, 99)


def compute_decade_records(matches: DataFrame) -> DataFrame:
    """Compute each team's record per decade, including its World Cup win rate and rank by wins."""
    is_world_cup = F.col("is_world_cup")
    records = (
        get_known_team_sides(matches)
        .groupBy("team", "decade")
        .agg(
            *team_record_aggregates(),
            safe_ratio(F.count_if(is_win()), F.count("*")).alias("win_pct"),
            F.count_if(is_world_cup).alias("wc_matches_played"),
            safe_ratio(
                F.count_if(is_world_cup & is_win()), F.count_if(is_world_cup)
            ).alias("wc_win_pct"),
        )
    )
    return add_ranks(
        materialize(records), {"wins_rank": RankSpec("wins", within=("decade",))}
    )


def summarize_tournaments(matches: DataFrame) -> DataFrame:
    """Summarise scoring, draws and home advantage by tournament and decade, with all subtotals.

    The subtotals are rolled up from the finest grain, so each match is aggregated only once.
    """
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    is_non_neutral = ~F.col("neutral")
    base_aggregates = (
        matches.where(is_played())
        .groupBy("tournament_clean", "decade")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(home_score == away_score).alias("draws"),
            F.sum(total_goals()).alias("goals"),
            F.count_if(is_non_neutral).alias("hosted"),
            F.count_if(is_non_neutral & (home_score > away_score)).alias("home_wins"),
        )
    )
    grain_labels = F.lit(["tournament_decade", "tournament", "decade", "total"])
    cubed = base_aggregates.cube("tournament_clean", "decade").agg(
        F.sum("matches").alias("matches"),
        F.sum("draws").alias("draws"),
        F.sum("goals").alias("goals"),
        safe_ratio(F.sum("goals"), F.sum("matches")).alias("avg_goals"),
        F.sum("hosted").alias("home_ground_matches"),
        safe_ratio(F.sum("home_wins"), F.sum("hosted")).alias("home_win_pct"),
        F.get(grain_labels, F.grouping_id().cast("int")).alias("grain"),
    )
    return cubed.select("grain", *cubed.columns[:-1])


def compute_shootout_records(matches: DataFrame) -> DataFrame:
    """Compute each team's penalty shootout record, which regular win/draw/loss counts exclude."""
    winner = F.col("shootout_winner")
    is_world_cup = F.col("is_world_cup")
    is_winner = winner == F.col("team")
    wins = F.count_if(is_winner)
    losses = F.count_if(~is_winner & (winner == F.col("opponent")))
    return (
        explode_sides(matches.where(F.col("had_shootout")))
        .dropna(subset="team")
        .groupBy("team")
        .agg(
            F.count("*").alias("shootouts"),
            wins.alias("won"),
            losses.alias("lost"),
            (F.count("*") - wins - losses).alias("undecided"),
            safe_ratio(wins, wins + losses).alias("win_pct"),
            F.count_if(is_world_cup).alias("wc_shootouts"),
            F.count_if(is_world_cup & is_winner).alias("wc_won"),
            F.max("date").alias("last_shootout"),
        )
    )


def estimate_metric_percentiles(
    team_stats: DataFrame,
    metrics: Sequence[str] = COMPARABLE_METRICS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of team metrics, using quantile sketches to avoid a sort."""
    metric_values = team_stats.dropna(subset="team").select(
        *[F.col(name).cast("double") for name in metrics]
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), F.col("marks"))
    return (
        metric_values.unpivot([], list(metrics), "metric", "value")
        .groupBy("metric")
        .agg(
            F.count("*").alias("teams"),
            approx_percentiles("value", percentiles).alias("marks"),
        )
        .select(
            "metric", "teams", F.explode(percentile_map).alias("percentile", "estimate")
        )
        .select("metric", "percentile", "teams", "estimate")
    )
