"""Goal analytics: top scorers, goal timing and comeback wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.domain import FIXTURE_KEY
from matchmart.functions.dates import decade
from matchmart.functions.measures import min_max_dates, distinct_rows, safe_ratio
from matchmart.operators.lookups import left_join_with_flag
from matchmart.operators.ranking import top_n_per_group
from matchmart.operators.sieve import BloomFilter
from matchmart.sources.scratch import materialize

_BAND_MINUTES, _FULL_TIME = 15, 90


def rank_top_scorers(goals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's top scorers, excluding own goals and goals without a named scorer."""
    is_credited = (F.col("scorer") != "") & ~F.col("own_goal").eqNullSafe(True)
    scorer_stats = (
        goals.where(F.col("team").isNotNull() & is_credited)
        .groupBy("team", "scorer")
        .agg(
            F.count("*").alias("goals"),
            F.count_if("penalty").alias("penalties"),
            distinct_rows(*FIXTURE_KEY).alias("matches_scored_in"),
            *min_max_dates("first_goal", "last_goal"),
        )
    )
    top_scorers = top_n_per_group(
        scorer_stats, ["team"], [F.desc("goals"), "scorer"], top_n
    )
    return top_scorers.select("team", "position", *scorer_stats.columns[1:])


def minute_band(minute: Column) -> Column:
    """Bucket a minute into a 15-minute band, ``91+`` for extra time, or ``unknown`` if null or < 1."""
    band = F.when(minute.isNull() | (minute < 1), "unknown")
    for end in range(_BAND_MINUTES, _FULL_TIME + 1, _BAND_MINUTES):
        band = band.when(minute <= end, f"{end - _BAND_MINUTES + 1}-{end}")
    return band.otherwise(f"{_FULL_TIME + 1}+")


def compute_goal_timing(goals: DataFrame, cup_matches: DataFrame) -> DataFrame:
    """Compute the goal distribution by minute band per decade, for World Cup and other matches.

    Goals are pre-aggregated before the join. The fixture key is retained only for rows that the
    Bloom filter flags as possible World Cup fixtures.
    """
    cup_fixtures = materialize(cup_matches.select(*FIXTURE_KEY).distinct())
    count_exprs = {
        "goals": F.count("*"),
        "penalties": F.count_if("penalty"),
        "own_goals": F.count_if("own_goal"),
    }
    partial_counts = (
        goals.withColumn(
            "may_be_cup",
            BloomFilter.of(cup_fixtures, FIXTURE_KEY).may_hold(*FIXTURE_KEY),
        )
        .groupBy(
            decade("date").alias("decade"),
            minute_band(F.col("minute")).alias("minute_band"),
            *[
                F.when(F.col("may_be_cup"), F.col(name)).alias(name)
                for name in FIXTURE_KEY
            ],
        )
        .agg(*[count.alias(name) for name, count in count_exprs.items()])
    )
    band_counts = (
        left_join_with_flag(partial_counts, cup_fixtures, FIXTURE_KEY, "in_world_cup")
        .groupBy("decade", "in_world_cup", "minute_band")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )
    total_goals = F.sum("goals").over(Window.partitionBy("decade", "in_world_cup"))
    return band_counts.withColumn("goal_share", safe_ratio("goals", total_goals))


def find_comeback_wins(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Find wins in which the winner trailed at some point, among matches with complete goal records.

    Goals are pre-aggregated by minute, so the running lead has one row per minute with a goal.
    """
    team = F.col("team")
    has_minute = F.col("minute").isNotNull()
    goals_by_minute = goals.groupBy(*FIXTURE_KEY, "minute").agg(
        F.count("*").alias("goals"),
        F.count_if(has_minute & (team == F.col("home_team"))).alias("home_goals"),
        F.count_if(has_minute & (team == F.col("away_team"))).alias("away_goals"),
    )
    home_goals = F.col("home_goals")
    away_goals = F.col("away_goals")
    lead = F.col("lead")
    home_won = F.col("home_score") > F.col("away_score")
    lead_delta = F.when(home_won, home_goals - away_goals).otherwise(
        away_goals - home_goals
    )
    takes_lead = (lead > 0) & (lead - lead_delta <= 0)
    is_complete = (
        (F.sum(home_goals) == F.col("home_score"))
        & (F.sum(away_goals) == F.col("away_score"))
        & (F.sum(home_goals + away_goals) == F.sum("goals"))
    )
    home_team = F.col("home_team")
    away_team = F.col("away_team")
    return (
        goals_by_minute.join(_get_comeback_candidates(matches), list(FIXTURE_KEY))
        .withColumn(
            "lead",
            F.sum(lead_delta).over(Window.partitionBy(*FIXTURE_KEY).orderBy("minute")),
        )
        .groupBy(*FIXTURE_KEY, "match_id", "home_score", "away_score")
        .agg(
            is_complete.alias("is_complete"),
            (-F.min(lead)).alias("largest_deficit"),
            F.max(F.when(takes_lead, F.col("minute"))).alias("ahead_from_minute"),
        )
        .where(F.col("is_complete") & (F.col("largest_deficit") > 0))
        .select(
            "match_id",
            "date",
            F.when(home_won, home_team).otherwise(away_team).alias("winner"),
            F.when(home_won, away_team).otherwise(home_team).alias("loser"),
            F.col("largest_deficit").cast("int"),
            "ahead_from_minute",
        )
    )


def _get_comeback_candidates(matches: DataFrame) -> DataFrame:
    """Return wins in which both teams scored and the fixture key is unique, so goals join unambiguously.

    Other matches are only counted, so their long ``match_id`` values are nulled before the shuffle.
    """
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    is_candidate = (home_score != away_score) & (F.least(home_score, away_score) > 0)
    detail_aggs = [
        F.max(name).alias(name) for name in ("match_id", "home_score", "away_score")
    ]
    return (
        matches.where(F.col("home_team") != F.col("away_team"))
        .withColumn("match_id", F.when(is_candidate, F.col("match_id")))
        .groupBy(*FIXTURE_KEY)
        .agg(F.count("*").alias("matches"), *detail_aggs)
        .where((F.col("matches") == 1) & is_candidate)
    )
