"""Comparisons across World Cup editions. Window partitions hold at most one row per team and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.domain import FIXTURE_KEY, RECENT_MATCHES
from matchmart.functions.measures import min_max_dates, is_played, safe_ratio, sum_where
from matchmart.operators.lookups import left_join_with_flag
from matchmart.operators.ranking import top_n_per_group
from matchmart.operators.sides import (
    is_win,
    latest_first_order,
    get_known_team_sides,
    explode_sides,
)
from matchmart.operators.sieve import BloomFilter, split
from matchmart.operators.skew import SkewAwareNameJoiner
from matchmart.sources.scratch import materialize


def compute_edition_coverage(cup_matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Count matches, teams and matches with goal records per edition. Reads ``cup_matches`` twice."""
    candidate_goals, _ = split(
        goals.select(*FIXTURE_KEY),
        BloomFilter.of(cup_matches, FIXTURE_KEY).may_hold(*FIXTURE_KEY),
    )
    fixtures_with_goals = candidate_goals.distinct()
    is_home = F.col("is_home")
    return (
        explode_sides(
            left_join_with_flag(
                cup_matches, fixtures_with_goals, FIXTURE_KEY, "has_goal_rows"
            )
        )
        .groupBy(F.col("year").alias("wc_year"))
        .agg(
            F.count_if(is_home).alias("matches"),
            F.count_if(is_home & is_played()).alias("played"),
            F.count_if(is_home & F.col("had_shootout")).alias("shootouts"),
            F.count_distinct("team").alias("teams"),
            sum_where(is_played(), "goals_for").alias("goals"),
            *min_max_dates("first_match", "last_match"),
            F.count_if(is_home & is_played() & F.col("has_goal_rows")).alias(
                "with_goal_rows"
            ),
        )
    )


def compute_team_progression(editions: DataFrame) -> DataFrame:
    """Compute each team's running totals by edition and the change since its previous appearance."""
    team_window = Window.partitionBy("team").orderBy("wc_year")
    goal_diff = F.col("goal_difference")
    return editions.dropna(subset="team").select(
        "team",
        "wc_year",
        F.row_number().over(team_window).alias("appearance"),
        safe_ratio("wins", "matches_played").alias("win_pct"),
        "goal_difference",
        F.lag("wc_year").over(team_window).alias("previous_year"),
        (goal_diff - F.lag(goal_diff).over(team_window)).alias(
            "goal_difference_change"
        ),
        F.sum("matches_played").over(team_window).alias("matches_so_far"),
        F.sum("wins").over(team_window).alias("wins_so_far"),
    )


def compute_team_consistency(editions: DataFrame) -> DataFrame:
    """Compute each team's win rate mean and range across editions, and its best and worst years."""
    win_rate = F.col("wins") / F.col("matches_played")
    year = F.col("wc_year")
    return (
        editions.dropna(subset="team")
        .groupBy("team")
        .agg(
            F.count("*").alias("editions"),
            F.count_if(F.col("wins") > 0).alias("editions_with_win"),
            F.avg(win_rate).alias("mean_win_pct"),
            (F.max(win_rate) - F.min(win_rate)).alias("win_pct_range"),
            F.max_by(year, F.struct(win_rate, "goal_difference", year)).alias(
                "best_year"
            ),
            F.min_by(year, F.struct(win_rate, "goal_difference", -year)).alias(
                "worst_year"
            ),
        )
    )


def compute_pre_edition_records(
    matches: DataFrame, window_size: int = RECENT_MATCHES
) -> DataFrame:
    """Compute each team's record and form as of the day before its first match at each World Cup.

    A team's opening dates split its history into intervals. Each match is assigned only to the
    interval ending at the next opening date, and the interval totals are then summed cumulatively.
    Form needs only the latest ``window_size`` results per interval. Reads ``matches`` several times.
    """
    sides = get_known_team_sides(matches)
    interval_key = ["team", "opening_date"]
    results = sides.select(
        "team", "date", "match_id", "is_home", "goals_for", "goals_against", "result"
    )
    opening_dates = materialize(
        sides.where(F.col("is_world_cup"))
        .groupBy("team", "year")
        .agg(F.min("date").alias("opening_date"))
        .groupBy("team")
        .agg(F.collect_list("opening_date").alias("openings"))
    )
    next_opening = F.array_min(
        F.filter("openings", lambda opening: opening > F.col("date"))
    )
    prior_results = (
        SkewAwareNameJoiner(results, ["team"])
        .left_join(results, "team", opening_dates.toDF("_team", "openings"))
        .where(F.col("date") < F.array_max("openings"))
        .withColumn("opening_date", next_opening)
    )
    interval_totals = prior_results.groupBy(*interval_key).agg(
        F.count("*").alias("matches"),
        F.count_if(is_win()).alias("wins"),
        (F.sum("goals_for") - F.sum("goals_against")).alias("goal_difference"),
    )
    latest_results = (
        top_n_per_group(prior_results, interval_key, latest_first_order(), window_size)
        .groupBy(*interval_key)
        .agg(
            F.array_sort(F.collect_list(F.struct("position", "result")))[
                "result"
            ].alias("latest")
        )
    )

    team_window = Window.partitionBy("team").orderBy("opening_date")
    running_totals = {
        name: F.sum(name).over(team_window)
        for name in ("matches", "wins", "goal_difference")
    }
    form = F.slice(
        F.flatten(F.reverse(F.collect_list("latest").over(team_window))), 1, window_size
    )
    recent_wins = F.size(F.filter("form", lambda result: result == "W"))
    return (
        opening_dates.select("team", F.explode("openings").alias("opening_date"))
        .join(interval_totals, interval_key, "left")
        .join(latest_results, interval_key, "left")
        .withColumns(
            {
                **running_totals,
                "form": form,
                "appearance": F.count("*").over(team_window),
            }
        )
        .select(
            "team",
            F.year("opening_date").alias("wc_year"),
            "opening_date",
            F.zeroifnull("matches").alias("matches_before"),
            F.zeroifnull("goal_difference").alias("goal_difference_before"),
            (F.col("appearance") - 1).alias("wc_appearances_before"),
            safe_ratio("wins", "matches").alias("win_pct_before"),
            safe_ratio(recent_wins, F.size("form")).alias("recent_win_pct_before"),
        )
    )
