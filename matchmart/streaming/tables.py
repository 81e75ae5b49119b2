"""Definitions of the tables maintained by the streaming jobs."""

from __future__ import annotations

from dataclasses import replace

from matchmart.plans.feed import REPORT_FIXTURE_KEY, ACCEPTED_REPORTS
from matchmart.plans.tables import SPELLING_COUNT_FIELDS, GOALS, MATCHES, TEAM_STATS
from matchmart.sources.table import Field, Table

LIVE = "live"

LIVE_MATCHES = replace(
    MATCHES,
    layer=LIVE,
    name="matches",
    comment="Clean matches, added as their results arrive.",
    partition_by=None,
)

LIVE_NAME_MAP = Table(
    LIVE,
    "team_name_map",
    "The canonical spelling of each team name, revised as results arrive.",
    key=("raw_name",),
    fields=SPELLING_COUNT_FIELDS,
)

LATEST_REPORTS = Table(
    LIVE,
    "latest_reports",
    "The most recently issued report on each fixture.",
    key=REPORT_FIXTURE_KEY,
    fields=(
        *ACCEPTED_REPORTS.pick(*REPORT_FIXTURE_KEY, "report_id", "reported_at"),
        *ACCEPTED_REPORTS.pick(
            "home_score", "away_score", "result_home", "tournament_clean"
        ),
    ),
)

COUNTED_SCORES = Table(
    LIVE,
    "team_totals_scores",
    "The score with which each fixture stands in the team totals, so that it can be taken back.",
    key=REPORT_FIXTURE_KEY,
    fields=ACCEPTED_REPORTS.pick(*REPORT_FIXTURE_KEY, "home_score", "away_score"),
)

TEAM_TOTALS = Table(
    LIVE,
    "team_totals",
    "Each team's record according to the latest report on each of its fixtures.",
    key=("team_key",),
    fields=(
        Field("team_key", "string", "The team's name, trimmed and in lower case."),
        *TEAM_STATS.pick("matches_played", "wins", "draws", "losses", "clean_sheets"),
        *TEAM_STATS.pick("goals_for", "goals_against", "win_pct"),
    ),
)

FEED_QUALITY = Table(
    LIVE,
    "feed_quality",
    "How many of the reports issued on each day have each of the known defects.",
    key=("report_day",),
    fields=(
        Field("report_day", "date", "The day on which the reports were issued."),
        Field("reports", "bigint", "All reports of the day, once each."),
        Field(
            "day_first_dates",
            "bigint",
            "Reports that write the date with the day first.",
        ),
        Field("unparsed_dates", "bigint", "Reports without a readable date."),
        Field(
            "missing_scores", "bigint", "Reports that lack a readable score for a side."
        ),
        Field("missing_teams", "bigint", "Reports that lack the name of a side."),
        Field(
            "unparsed_neutral",
            "bigint",
            "Reports without a readable neutral-ground flag.",
        ),
        Field(
            "all_caps_names", "bigint", "Reports that write a team's name in capitals."
        ),
    ),
)

TOURNAMENT_GOALS = Table(
    LIVE,
    "tournament_goals",
    "Each distinct goal with the tournament of its match, added once both have arrived.",
    key=(
        *(*REPORT_FIXTURE_KEY, "team_key", "scorer", "minute"),
        *("own_goal", "penalty", "tournament_clean"),
    ),
    fields=(
        *ACCEPTED_REPORTS.pick(*REPORT_FIXTURE_KEY),
        *TEAM_TOTALS.pick("team_key"),
        *GOALS.pick("scorer", "minute", "own_goal", "penalty"),
        *MATCHES.pick("tournament_clean"),
    ),
)

GOAL_JOIN_BUFFER = Table(
    LIVE,
    "tournament_goals_arrivals",
    "Each distinct goal and result that has arrived, so that its late partners can find it.",
    key=(*TOURNAMENT_GOALS.key, "is_goal"),
    fields=(
        *TOURNAMENT_GOALS.fields,
        Field(
            "is_goal",
            "boolean",
            "Whether this is a goal or else a result with its tournament.",
        ),
    ),
)
