"""Definitions of the nine Silver and Gold tables written by a refresh."""

from __future__ import annotations

from dataclasses import replace

from matchmart.sources.table import Field, Table

SILVER, GOLD = "silver", "gold"

NAME_MAP = Table(
    SILVER,
    "silver_team_name_map",
    "Every spelling of a team name in the raw tables, with the spelling to use in its place.",
    key=("raw_name",),
    fields=(
        Field(
            "raw_name",
            "string",
            "A name as the source writes it, without outer spaces.",
        ),
        Field(
            "canonical_name",
            "string",
            "The spelling chosen among those differing in case.",
        ),
    ),
)

# Schema for name maps that also store each spelling's occurrence count.
SPELLING_COUNT_FIELDS = (
    *NAME_MAP.fields,
    Field("occurrences", "bigint", "How often the source uses this spelling."),
)

MATCHES = Table(
    SILVER,
    "silver_match_results",
    "Played and scheduled matches since 1930: typed, without repeats, under current team names.",
    key=("match_id",),
    fields=(
        Field("match_id", "string", "Hash of date, teams, tournament and scores."),
        Field("date", "date", "The day of the match."),
        Field(
            "home_team",
            "string",
            "The side listed first, after casing repair and renames.",
        ),
        Field(
            "away_team",
            "string",
            "The side listed second, after casing repair and renames.",
        ),
        Field(
            "home_score",
            "int",
            "Goals of the home side; null while unplayed or unknown.",
        ),
        Field(
            "away_score",
            "int",
            "Goals of the away side; null while unplayed or unknown.",
        ),
        Field("tournament_clean", "string", "The competition, without outer spaces."),
        Field("city", "string", "The city of the venue."),
        Field("country", "string", "The country of the venue."),
        Field(
            "neutral",
            "boolean",
            "Whether neither side was at home; null if not stated.",
        ),
        Field(
            "result_home", "string", "W, D or L for the home side, by the scores alone."
        ),
        Field(
            "result_away", "string", "W, D or L for the away side, by the scores alone."
        ),
        Field(
            "is_world_cup",
            "boolean",
            "Whether the match belongs to the World Cup finals.",
        ),
        Field(
            "had_shootout",
            "boolean",
            "Whether a penalty shootout is on record; never null.",
        ),
        Field("shootout_winner", "string", "Who won the shootout, if there was one."),
        Field("year", "int", "The year of the date."),
        Field("decade", "int", "The first year of the date's decade."),
    ),
    partition_by="decade",
)

GOALS = Table(
    SILVER,
    "silver_goalscorers",
    "Single goals since 1930: typed, without repeats, under current team names.",
    key=("goal_id",),
    fields=(
        Field(
            "goal_id",
            "string",
            "Hash of the match, team, scorer, minute and both flags.",
        ),
        *MATCHES.pick("date", "home_team", "away_team"),
        Field("team", "string", "The side credited with the goal."),
        Field("scorer", "string", "The player; an opponent if it is an own goal."),
        Field(
            "minute", "int", "When the goal fell; null if unknown or in stoppage time."
        ),
        Field(
            "own_goal", "boolean", "Whether the player scored against their own side."
        ),
        Field("penalty", "boolean", "Whether the goal came from a penalty kick."),
        *MATCHES.pick("year"),
    ),
)

ROSTER = Table(
    SILVER,
    "silver_cup_roster",
    "The teams qualified for the next World Cup, trimmed and typed.",
    key=("team",),
    fields=(
        Field(
            "team",
            "string",
            "The team as the roster writes it; neither repaired nor renamed.",
        ),
        Field("group_name", "string", "The group into which the team was drawn."),
        Field(
            "confederation", "string", "The continental body that the team belongs to."
        ),
        Field(
            "fifa_ranking", "int", "The team's place in the world ranking; 1 is best."
        ),
        Field(
            "is_host", "boolean", "Whether the team's country stages the tournament."
        ),
    ),
)

MATCH_FACTS = replace(
    MATCHES,
    layer=GOLD,
    name="fct_match_results",
    comment="All clean matches, promoted from Silver for analysts.",
)

WORLD_CUP_FACTS = replace(
    MATCHES,
    layer=GOLD,
    name="fct_wc_only",
    comment="The matches of the World Cup finals, scheduled ones included.",
    partition_by=None,
)

TEAM_STATS = Table(
    GOLD,
    "dim_team_stats",
    "Each team's lifetime record, rates, current form and World Cup record, from played matches.",
    key=("team",),
    fields=(
        Field("team", "string", "The team, under the name it has in the match tables."),
        Field("matches_played", "bigint", "Matches with both scores, at home or away."),
        Field(
            "wins", "bigint", "Matches in which the team scored more than its opponent."
        ),
        Field(
            "draws", "bigint", "Matches with level scores, whatever a shootout decided."
        ),
        Field(
            "losses",
            "bigint",
            "Matches in which the team scored less than its opponent.",
        ),
        Field("win_pct", "double", "The share of matches won, from 0 to 1."),
        Field("goals_for", "bigint", "Goals that the team scored."),
        Field("goals_against", "bigint", "Goals that its opponents scored."),
        Field("goal_difference", "bigint", "Goals scored less goals conceded."),
        Field("avg_goals_for", "double", "Goals scored per match."),
        Field("avg_goals_against", "double", "Goals conceded per match."),
        Field("clean_sheets", "bigint", "Matches in which the opponent didn't score."),
        Field(
            "clean_sheet_pct",
            "double",
            "The share of matches without conceding, from 0 to 1.",
        ),
        Field(
            "recent_win_pct_last20", "double", "The share won of the 20 latest matches."
        ),
        Field("first_match", "date", "The day on which the team first played."),
        Field("last_match", "date", "The day on which the team last played."),
        Field(
            "wc_appearances", "bigint", "Years in which the team played at a World Cup."
        ),
        Field("wc_matches_played", "bigint", "Matches played at World Cups."),
        Field("wc_wins", "bigint", "Wins at World Cups."),
        Field(
            "wc_win_pct",
            "double",
            "The share of World Cup matches won; null without any.",
        ),
        Field("wc_goals_for", "bigint", "Goals scored at World Cups."),
        Field("wc_goals_against", "bigint", "Goals conceded at World Cups."),
        Field(
            "wc_goal_difference",
            "bigint",
            "Goals scored less goals conceded at World Cups.",
        ),
    ),
)

# Team statistics columns joined to each qualified team.
PARTICIPANT_METRICS = (
    "matches_played",
    "win_pct",
    "goals_for",
    "goals_against",
    "goal_difference",
    "avg_goals_for",
    "avg_goals_against",
    "clean_sheet_pct",
    "recent_win_pct_last20",
    "wc_appearances",
    "wc_matches_played",
    "wc_wins",
    "wc_win_pct",
    "wc_goal_difference",
)

PARTICIPANTS = Table(
    GOLD,
    "fct_cup_participants",
    "The qualified teams with their historical statistics, which are null without a history.",
    key=("team",),
    fields=(
        *ROSTER.fields,
        Field(
            "has_history",
            "boolean",
            "Whether a team of exactly this name has ever played.",
        ),
        *TEAM_STATS.pick(*PARTICIPANT_METRICS),
    ),
)

EDITIONS = Table(
    GOLD,
    "dim_wc_team_edition",
    "Each team's record at each World Cup in which it played. No stage or finish is implied.",
    key=("team", "wc_year"),
    fields=(
        *TEAM_STATS.pick("team"),
        Field("wc_year", "int", "The calendar year of the edition's matches."),
        *TEAM_STATS.pick("matches_played", "wins", "draws", "losses"),
        *TEAM_STATS.pick("goals_for", "goals_against", "goal_difference"),
    ),
)

SILVER_TABLES = (NAME_MAP, MATCHES, GOALS, ROSTER)
GOLD_TABLES = (MATCH_FACTS, WORLD_CUP_FACTS, TEAM_STATS, PARTICIPANTS, EDITIONS)
ALL_TABLES = SILVER_TABLES + GOLD_TABLES
