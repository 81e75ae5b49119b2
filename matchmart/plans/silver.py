"""Raw-to-Silver transformations: normalize names, deduplicate, cast types and add keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.domain import FIRST_YEAR, FIXTURE_KEY, TEAM_COLUMNS, WORLD_CUP
from matchmart.functions.dates import decade, since_year
from matchmart.functions.keys import surrogate_key
from matchmart.functions.measures import match_outcome
from matchmart.functions.parsing import parse_bool, parse_date, parse_int
from matchmart.operators.casing import (
    count_spellings,
    repair_and_deduplicate,
    select_canonical_names,
    repair_names,
)
from matchmart.operators.frames import conform_to_schema, trim_columns
from matchmart.operators.lookups import left_join_with_flag, rename_as_of
from matchmart.operators.sieve import LookupSpec, look_up, apply_name_lookup
from matchmart.operators.skew import SkewAwareNameJoiner
from matchmart.plans.tables import GOALS, MATCHES, NAME_MAP, ROSTER
from matchmart.sources.delivery import Delivery
from matchmart.sources.scratch import materialize

# Team name columns in the goals and shootouts tables.
GOAL_TEAM_COLUMNS = (*TEAM_COLUMNS, "team")
SHOOTOUT_TEAM_COLUMNS = (*TEAM_COLUMNS, "winner")

# Ordered hash inputs for the surrogate keys. Changing these changes every stored key.
MATCH_KEY_PARTS = (*FIXTURE_KEY, "tournament_clean", "home_score", "away_score")
GOAL_KEY_PARTS = (*FIXTURE_KEY, "team", "scorer", "minute", "own_goal", "penalty")
GOAL_KEY_NULL_TOKENS = {"minute": "NA"}


def team_spellings(delivery: Delivery) -> DataFrame:
    """Return every team spelling in the delivery with its canonical name and occurrence count."""
    name_sources = [
        (delivery.results, TEAM_COLUMNS),
        (delivery.goals, GOAL_TEAM_COLUMNS),
        (delivery.shootouts, SHOOTOUT_TEAM_COLUMNS),
    ]
    return select_canonical_names(count_spellings(name_sources))


def team_name_map(delivery: Delivery) -> DataFrame:
    """Build the case normalization map, shared by all tables to keep join keys consistent."""
    return team_spellings(delivery).select(*NAME_MAP.columns)


def parse_result_columns() -> dict[str, Column]:
    """Return typed column expressions for a raw result or report. Unparseable text becomes null."""
    tournament = F.trim("tournament")
    return {
        "date": parse_date("date"),
        "home_score": parse_int("home_score"),
        "away_score": parse_int("away_score"),
        "neutral": parse_bool("neutral"),
        "tournament_clean": tournament,
        "is_world_cup": tournament == WORLD_CUP,
    }


def filter_results_from_year(
    results: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return raw results with a parseable date in ``first_year`` or later."""
    return results.where(since_year(parse_date("date"), first_year))


def filter_world_cup_results(results: DataFrame) -> DataFrame:
    """Return the raw results for World Cup matches, including all of their duplicates."""
    return results.where(parse_result_columns()["is_world_cup"])


def deduplicate_results(
    results: DataFrame,
    name_map: DataFrame,
    first_year: int = FIRST_YEAR,
    joiner: SkewAwareNameJoiner | None = None,
) -> DataFrame:
    """Filter raw results by date, normalize team names and deduplicate, without casting.

    Rows are compared as strings, so a match delivered in two date formats keeps both rows and
    fails the key uniqueness check instead of silently losing one version.
    """
    return repair_and_deduplicate(
        filter_results_from_year(results, first_year), name_map, TEAM_COLUMNS, joiner
    )


def get_shootout_winners(delivery: Delivery, name_map: DataFrame) -> DataFrame:
    """Return each shootout's fixture key (historical team names) and winner (current name).

    The winner is renamed before the join to matches, after which it is null in nearly every row.
    """
    joiner = SkewAwareNameJoiner(delivery.shootouts, SHOOTOUT_TEAM_COLUMNS)
    shootouts = repair_names(
        delivery.shootouts, name_map, SHOOTOUT_TEAM_COLUMNS, joiner
    )
    renamed = rename_as_of(shootouts, delivery.former_names, ["winner"], joiner)
    return renamed.select(*FIXTURE_KEY, F.col("winner").alias("shootout_winner"))


def build_former_name_lookup(
    lookup_df: DataFrame, columns: Sequence[str]
) -> LookupSpec:
    """Build a lookup spec that matches each of ``columns`` against ``lookup_df.former``."""
    return LookupSpec(lookup_df, ["former"], [[name] for name in columns])


def finalize_matches(
    results: DataFrame,
    winners: DataFrame,
    former_names: DataFrame,
    joiner: SkewAwareNameJoiner,
) -> DataFrame:
    """Convert deduplicated, case-normalized results to Silver rows. Outcomes ignore shootouts."""
    typed = trim_columns(
        results.withColumns(parse_result_columns()), ["city", "country"]
    )
    with_shootouts = left_join_with_flag(typed, winners, FIXTURE_KEY, "had_shootout")
    matches = rename_as_of(with_shootouts, former_names, TEAM_COLUMNS, joiner)
    derived_columns = {
        "match_id": surrogate_key(MATCH_KEY_PARTS),
        "result_home": match_outcome("home_score", "away_score"),
        "result_away": match_outcome("away_score", "home_score"),
        "year": F.year("date"),
        "decade": decade("date"),
    }
    return matches.withColumns(derived_columns).select(*MATCHES.columns)


def clean_matches(
    delivery: Delivery, name_map: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return one typed row per played or scheduled match, with current team names and a key."""

    def finalize(
        results: DataFrame, winners: DataFrame, former_names: DataFrame
    ) -> DataFrame:
        return finalize_matches(
            results, winners, former_names, SkewAwareNameJoiner(results, TEAM_COLUMNS)
        )

    shootouts = materialize(get_shootout_winners(delivery, name_map))
    return look_up(
        deduplicate_results(delivery.results, name_map, first_year),
        finalize,
        LookupSpec(shootouts, FIXTURE_KEY, [[parse_date("date"), *TEAM_COLUMNS]]),
        build_former_name_lookup(delivery.former_names, TEAM_COLUMNS),
    )


def clean_goals(
    delivery: Delivery, name_map: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return one typed row per goal, with current team names and a key. Orphan goals are kept."""
    goals_in_range = delivery.goals.where(since_year("date", first_year))
    goals = repair_and_deduplicate(goals_in_range, name_map, GOAL_TEAM_COLUMNS)
    renamed = apply_name_lookup(
        goals, rename_as_of, delivery.former_names, "former", GOAL_TEAM_COLUMNS
    )
    typed = renamed.withColumns(
        {
            "scorer": F.trim("scorer"),
            "minute": parse_int("minute"),
            "year": F.year("date"),
        }
    )
    goal_id = surrogate_key(GOAL_KEY_PARTS, GOAL_KEY_NULL_TOKENS)
    return typed.withColumn("goal_id", goal_id).select(*GOALS.columns)


def clean_roster(roster: DataFrame) -> DataFrame:
    """Trim and cast the roster, leaving duplicates and misspellings for the quality checks."""
    renamed = roster.withColumnRenamed("group_letter", "group_name")
    return conform_to_schema(
        trim_columns(renamed, ["team", "group_name", "confederation"]), ROSTER.schema
    )
