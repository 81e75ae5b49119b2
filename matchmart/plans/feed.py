"""Parse the match report feed into typed columns, for both batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import SCORE_COLUMNS
from matchmart.functions.measures import match_outcome
from matchmart.functions.text import name_key
from matchmart.plans.silver import parse_result_columns
from matchmart.plans.tables import MATCHES
from matchmart.sources.delivery import RESULT_COLUMNS
from matchmart.sources.table import Field, Table

FEED = "feed"

# A report's normalized team columns, and the composite key that identifies its fixture.
REPORT_TEAM_KEYS = ("home_key", "away_key")
REPORT_FIXTURE_KEY = ("date", *REPORT_TEAM_KEYS)

ACCEPTED_REPORTS = Table(
    FEED,
    "accepted_reports",
    "The match reports that break no row rule, typed and once each.",
    key=("report_id",),
    fields=(
        Field("report_id", "bigint", "The number that the source gave the report."),
        Field("reported_at", "timestamp_ntz", "When the report was issued, in UTC."),
        *MATCHES.pick("date"),
        Field(
            "home_key", "string", "The side listed first, trimmed and in lower case."
        ),
        Field(
            "away_key", "string", "The side listed second, trimmed and in lower case."
        ),
        *MATCHES.pick("home_score", "away_score", "tournament_clean", "neutral"),
        *MATCHES.pick("result_home", "is_world_cup"),
    ),
)


def with_team_keys(df: DataFrame) -> DataFrame:
    """Add ``home_key`` and ``away_key``, the join keys used when no name mapping is available."""
    return df.withColumns(
        {"home_key": name_key("home_team"), "away_key": name_key("away_team")}
    )


def with_typed_columns(feed_df: DataFrame) -> DataFrame:
    """Parse each feed row into typed columns, keeping the original strings in a ``raw`` struct."""
    typed_df = with_team_keys(feed_df).withColumns(
        {"raw": F.struct(*RESULT_COLUMNS), **parse_result_columns()}
    )
    with_outcome_df = typed_df.withColumn(
        "result_home", match_outcome("home_score", "away_score")
    )
    return with_outcome_df.select(*ACCEPTED_REPORTS.columns, "raw")


def parse_distinct_reports(feed_df: DataFrame) -> DataFrame:
    """Parse all reports, including invalid ones, and drop duplicate deliveries."""
    return with_typed_columns(feed_df).drop("raw").distinct()


def latest_reports(feed_df: DataFrame) -> DataFrame:
    """Return the most recently issued report for each fixture.

    Using ``max`` makes the result independent of arrival order and duplicate deliveries.
    """
    report = F.struct(
        "reported_at", "report_id", *SCORE_COLUMNS, "result_home", "tournament_clean"
    )
    return (
        with_typed_columns(feed_df)
        .dropna(subset=list(REPORT_FIXTURE_KEY))
        .groupBy(*REPORT_FIXTURE_KEY)
        .agg(F.max(report).alias("report"))
        .select(*REPORT_FIXTURE_KEY, "report.*")
    )
