"""Check that shootouts and goals are consistent with the matches they reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import FIXTURE_KEY, TEAM_COLUMNS
from matchmart.functions.measures import is_played, sum_where
from matchmart.operators.casing import repair_and_deduplicate, repair_names
from matchmart.operators.frames import union_all
from matchmart.plans.silver import SHOOTOUT_TEAM_COLUMNS, parse_result_columns


def audit_shootouts(
    shootouts: DataFrame, results: DataFrame, name_map: DataFrame
) -> DataFrame:
    """Check that each distinct shootout follows a drawn match and was won by one of its teams."""
    shootout_key = (*FIXTURE_KEY, "winner")
    fixtures = (
        repair_and_deduplicate(results, name_map, TEAM_COLUMNS)
        .withColumns(parse_result_columns())
        .groupBy(*FIXTURE_KEY)
        .agg(F.count("*"), F.count_if(F.col("home_score") == F.col("away_score")))
        .toDF("date", "first", "second", "matches", "draws")
    )
    home = F.col("home_team")
    away = F.col("away_team")
    is_swapped = F.col("swapped")
    shootouts_both_orders = (
        repair_names(shootouts, name_map, SHOOTOUT_TEAM_COLUMNS)
        .groupBy(*shootout_key)
        .agg(F.count("*").alias("copies"))
        .withColumn("swapped", F.explode(F.lit([False, True])))
        .withColumn("first", F.when(is_swapped, away).otherwise(home))
        .withColumn("second", F.when(is_swapped, home).otherwise(away))
    )
    match_rows = sum_where(~is_swapped, "matches")
    status = (
        F.when(F.count("matches") == 0, "orphan")
        .when(match_rows == 0, "swapped")
        .when(~F.col("winner").isin(home, away).eqNullSafe(True), "bad_winner")
        .when(sum_where(~is_swapped, "draws") == 0, "not_drawn")
        .otherwise("ok")
    )
    return (
        shootouts_both_orders.join(fixtures, ["date", "first", "second"], "left")
        .groupBy(*shootout_key, "copies")
        .agg(match_rows.alias("match_rows"), status.alias("status"))
    )


def reconcile_goals(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Reconcile each fixture's score with its goal records.

    The tables are unioned and aggregated rather than joined, so a duplicate fixture in either
    causes no fan-out.
    """
    team = F.col("team")
    side = F.when(team == F.col("home_team"), "home").when(
        team == F.col("away_team"), "away"
    )
    scores_and_goals = union_all(
        [
            matches.where(is_played()).select(*FIXTURE_KEY, "home_score", "away_score"),
            goals.select(*FIXTURE_KEY, side.otherwise("other").alias("side")),
        ]
    )
    goal_counts = {
        name: F.count_if(F.col("side") == name) for name in ("home", "away", "other")
    }
    goals_match_score = (goal_counts["home"] == F.sum("home_score")) & (
        goal_counts["away"] == F.sum("away_score")
    )
    status = (
        F.when(F.count("home_score") == 0, "no_match")
        .when(goals_match_score & (goal_counts["other"] == 0), "complete")
        .when(sum(goal_counts.values()) == 0, "no_goal_rows")
        .otherwise("mismatch")
    )
    return (
        scores_and_goals.dropna(subset=list(FIXTURE_KEY))
        .groupBy(*FIXTURE_KEY)
        .agg(
            F.count("home_score").alias("matches"),
            F.sum("home_score").alias("home_score"),
            F.sum("away_score").alias("away_score"),
            *[count.alias(f"{name}_goals") for name, count in goal_counts.items()],
            status.alias("status"),
        )
    )
