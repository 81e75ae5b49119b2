"""Head-to-head records and match previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import FIXTURE_KEY
from matchmart.functions.measures import min_max_dates, is_played
from matchmart.operators.sequences import build_daily_timeline
from matchmart.operators.sides import (
    TEAM_PAIR_COLUMNS,
    add_team_pair_columns,
    filter_valid_matches,
)
from matchmart.operators.skew import SkewAwareKeyJoiner
from matchmart.sources.scratch import materialize


def compute_head_to_head_records(matches: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of teams that have met, regardless of home side."""
    a_score = F.col("a_score")
    b_score = F.col("b_score")
    return (
        add_team_pair_columns(filter_valid_matches(matches))
        .groupBy(*TEAM_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("meetings"),
            F.count_if("is_world_cup").alias("wc_meetings"),
            F.count_if(a_score > b_score).alias("a_wins"),
            F.count_if(a_score == b_score).alias("draws"),
            F.count_if(a_score < b_score).alias("b_wins"),
            F.sum(a_score).alias("a_goals"),
            F.sum(b_score).alias("b_goals"),
            *min_max_dates("first_meeting", "last_meeting"),
        )
    )


def build_match_previews(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Enrich each unplayed match with both teams' stats and their head-to-head record before its date.

    Prior meetings come from running totals per team pair and date, so the cost for a pair is
    O(matches + fixtures) rather than O(matches * fixtures). Both inputs are read twice.
    """
    paired_matches = add_team_pair_columns(matches)
    fixtures = materialize(
        paired_matches.where(~is_played()).select(
            "match_id", *FIXTURE_KEY, *TEAM_PAIR_COLUMNS
        )
    )
    indicators = {
        "meetings": is_played(),
        "a_wins": F.col("a_score") > F.col("b_score"),
        "b_wins": F.col("a_score") < F.col("b_score"),
    }
    meetings = (
        paired_matches.where(F.col("home_team") != F.col("away_team"))
        .join(fixtures, list(TEAM_PAIR_COLUMNS), "left_semi")
        .withColumns({name: flag.cast("int") for name, flag in indicators.items()})
    )
    history = build_daily_timeline(
        meetings, TEAM_PAIR_COLUMNS, "date", list(indicators)
    )
    previews = fixtures.join(history, [*TEAM_PAIR_COLUMNS, "date"], "left")

    win_rates = team_stats.select("team", "win_pct", "recent_win_pct_last20")
    for side in ("home", "away"):
        side_win_rates = win_rates.toDF(
            f"{side}_team", f"{side}_win_pct", f"{side}_form"
        )
        previews = SkewAwareKeyJoiner(fixtures, f"{side}_team").join(
            previews, side_win_rates, "left"
        )

    home_is_a = F.col("home_team") == F.col("team_a")
    a_wins = F.zeroifnull("a_wins_before")
    b_wins = F.zeroifnull("b_wins_before")
    return previews.select(
        *(
            "match_id",
            *FIXTURE_KEY,
            "home_win_pct",
            "home_form",
            "away_win_pct",
            "away_form",
        ),
        F.zeroifnull("meetings_before").alias("meetings"),
        F.when(home_is_a, a_wins).otherwise(b_wins).alias("home_team_wins"),
        F.when(home_is_a, b_wins).otherwise(a_wins).alias("away_team_wins"),
    )
