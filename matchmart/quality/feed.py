"""Data quality rules for the report feed, and quarantining of reports that violate them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import FIRST_YEAR, FIXTURE_KEY
from matchmart.functions.measures import OUTCOMES
from matchmart.plans.feed import (
    FEED,
    REPORT_FIXTURE_KEY,
    REPORT_TEAM_KEYS,
    ACCEPTED_REPORTS,
    parse_distinct_reports,
    with_typed_columns,
)
from matchmart.quality import checks
from matchmart.quality.outcomes import run_rules
from matchmart.quality.rules import WARN, Rule, broken_rules
from matchmart.session import run_concurrently
from matchmart.sources.table import Field, Table
from matchmart.sources.warehouse import Warehouse

# Dataset names that feed rules use to reference the typed reports and the raw feed.
TYPED_REPORTS = "feed_typed_reports"
RAW_FEED = "result_feed"

_QUARANTINE_RAW_COLUMNS = (*FIXTURE_KEY, "home_score", "away_score")

QUARANTINE = Table(
    FEED,
    "quarantined_reports",
    "The match reports that break a row rule, in their original wording.",
    key=("report_id",),
    fields=(
        *ACCEPTED_REPORTS.pick("report_id"),
        Field(
            "broken_rules",
            "string",
            "Every rule that the report breaks, joined by commas.",
        ),
        *[
            Field(name, "string", f"The report's {name}, as delivered.")
            for name in _QUARANTINE_RAW_COLUMNS
        ],
    ),
)


def acceptance_rules() -> list[Rule]:
    """Return the row-level rules a report must pass. Null scores are valid (scheduled matches)."""
    checks_by_name = {
        "date_not_null": checks.not_null("date"),
        f"no_pre_{FIRST_YEAR}_rows": checks.in_range(F.year("date"), low=FIRST_YEAR),
        "scores_not_negative": checks.in_range("home_score", "away_score", low=0),
        "teams_differ": checks.never(F.col("home_key") == F.col("away_key")),
        "teams_not_null": checks.not_null(*REPORT_TEAM_KEYS),
    }
    return [Rule(TYPED_REPORTS, name, check) for name, check in checks_by_name.items()]


def feed_rules() -> list[Rule]:
    """Return the acceptance rules plus the feed-level rules."""
    return [
        *acceptance_rules(),
        Rule(
            TYPED_REPORTS,
            "result_in_domain_W_D_L",
            checks.in_domain("result_home", OUTCOMES),
        ),
        Rule(TYPED_REPORTS, "neutral_not_null", checks.not_null("neutral"), WARN),
        Rule(TYPED_REPORTS, "row_count_positive", checks.non_empty()),
        Rule(
            TYPED_REPORTS,
            "row_count_equals_source",
            checks.count_matches(RAW_FEED),
            WARN,
        ),
        Rule(
            TYPED_REPORTS,
            "fixture_unique",
            checks.unique_key(*REPORT_FIXTURE_KEY),
            WARN,
        ),
    ]


def check_feed(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule] | None = None,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Run quality rules on the feed, then persist and return the results."""
    datasets = {TYPED_REPORTS: parse_distinct_reports(feed), RAW_FEED: feed}
    rules = feed_rules() if rules is None else rules
    return run_rules(warehouse, FEED, rules, datasets, checked_at)


def quarantine_reports(
    feed: DataFrame, warehouse: Warehouse, rules: Sequence[Rule] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write each report to either the accepted or the quarantine table, and return both tables."""
    rules = acceptance_rules() if rules is None else rules
    checked_df = with_typed_columns(feed).withColumn(
        "broken_rules", broken_rules(rules)
    )
    is_valid = F.col("broken_rules") == ""
    valid_df = checked_df.where(is_valid).select(*ACCEPTED_REPORTS.columns)
    invalid_df = checked_df.where(~is_valid).select(
        "report_id",
        "broken_rules",
        *[f"raw.{name}" for name in _QUARANTINE_RAW_COLUMNS],
    )
    accepted, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.sync(ACCEPTED_REPORTS, valid_df.distinct()),
        lambda: warehouse.sync(QUARANTINE, invalid_df.distinct()),
    )
    return accepted, quarantined
