"""Reconcile a delivery's results against the previous delivery, the report feed and the goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.domain import FIRST_YEAR, FIXTURE_KEY, SCORE_COLUMNS
from matchmart.functions.dates import since_year
from matchmart.functions.keys import unordered_checksum
from matchmart.functions.measures import is_played, sum_where, total
from matchmart.functions.parsing import DAY_FIRST_DATE, parse_date
from matchmart.operators.merge import count_rows_by_side, split_unchanged
from matchmart.plans.feed import (
    REPORT_FIXTURE_KEY,
    REPORT_TEAM_KEYS,
    latest_reports,
    with_team_keys,
)
from matchmart.plans.silver import parse_result_columns

# Date format that a month-first source would use.
MONTH_FIRST_DATE = "MM/dd/yyyy"

_DETAIL_COLUMNS = (*SCORE_COLUMNS, "tournament_clean", "city", "country", "neutral")


def find_fixture_corrections(
    old_matches: DataFrame, new_matches: DataFrame
) -> DataFrame:
    """Diff two snapshots of the match table and classify the change to each affected fixture.

    Scores are part of the match key, so a merge treats a corrected result as a delete plus an
    insert. This function pairs them by date and teams, treating nulls as equal. Matches present
    in both snapshots are excluded, including from the row counts and score sums. A column differs
    if the fixture's old and new matches have different multisets of values for it.
    """
    row_delta = F.col("source_rows") - F.col("target_rows")
    unmatched_counts = {
        "old": F.greatest(-row_delta, F.lit(0)),
        "new": F.greatest(row_delta, F.lit(0)),
    }
    row_counts = {
        snapshot: F.sum(count) for snapshot, count in unmatched_counts.items()
    }
    played_counts = {
        snapshot: sum_where(is_played(), count)
        for snapshot, count in unmatched_counts.items()
    }

    def sum_scores(snapshot: str, score_col: str) -> Column:
        return F.sum(
            F.when(
                unmatched_counts[snapshot] > 0,
                unmatched_counts[snapshot] * F.col(score_col),
            )
        )

    def has_changed(*columns: str) -> Column:
        return unordered_checksum(columns, row_delta) != 0

    change_type = (
        F.when(row_counts["old"] == 0, "added")
        .when(row_counts["new"] == 0, "withdrawn")
        .when((played_counts["old"] == 0) & (played_counts["new"] > 0), "played")
        .when((played_counts["old"] > 0) & (played_counts["new"] == 0), "struck_out")
        .when(has_changed(*SCORE_COLUMNS), "score_corrected")
        .otherwise("details_corrected")
    )
    changed_columns = F.concat_ws(
        ",", *[F.when(has_changed(name), name) for name in _DETAIL_COLUMNS]
    )
    compared_columns = (*FIXTURE_KEY, *_DETAIL_COLUMNS)
    old_df, new_df, _ = split_unchanged(
        old_matches.select(*compared_columns),
        new_matches.select(*compared_columns),
        FIXTURE_KEY,
    )
    return (
        count_rows_by_side(old_df, new_df)
        .where(row_delta != 0)
        .groupBy(*FIXTURE_KEY)
        .agg(
            change_type.alias("change"),
            *[
                count.alias(f"{snapshot}_rows")
                for snapshot, count in row_counts.items()
            ],
            *[
                sum_scores(snapshot, score_col).alias(f"{snapshot}_{score_col}")
                for snapshot in row_counts
                for score_col in SCORE_COLUMNS
            ],
            F.when(F.least(*row_counts.values()) > 0, changed_columns).alias(
                "differing_columns"
            ),
        )
    )


def compare_with_feed(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile the feed with the delivery for each reported fixture that has a score in either.

    Any status other than ``agrees`` means the next refresh will contradict the live tables. This
    includes scores present in the delivery but missing from the latest report
    (``reported_unplayed``) and matches before ``FIRST_YEAR``, which a refresh drops (``too_early``).
    """
    delivered_scores = (
        with_team_keys(results.withColumns(parse_result_columns()))
        .groupBy(
            *REPORT_FIXTURE_KEY,
            F.when(is_played(), F.struct(*SCORE_COLUMNS)).alias("delivered"),
        )
        .agg(F.count("*").alias("copies"))
    )
    in_date_range = since_year("date", FIRST_YEAR)
    has_score = is_played() | (in_date_range & (F.count("delivered") > 0))
    status = (
        F.when(~is_played(), "reported_unplayed")
        .when(~in_date_range, "too_early")
        .when(F.count("copies") == 0, "not_delivered")
        .when(F.count("delivered") == 0, "delivered_unplayed")
        .when(F.bool_or(F.col("delivered") == F.struct(*SCORE_COLUMNS)), "agrees")
        .otherwise("score_differs")
    )
    return (
        latest_reports(feed)
        .join(delivered_scores, list(REPORT_FIXTURE_KEY), "left")
        .groupBy(*REPORT_FIXTURE_KEY, "report_id", *SCORE_COLUMNS)
        .agg(
            total("copies").alias("result_rows"),
            F.when(has_score, status).alias("status"),
        )
        .dropna(subset="status")
    )


def audit_date_order(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Find fixtures whose date is ambiguous between day-first and month-first, with goal evidence.

    Ingestion parses these dates day-first and cannot detect a month-first source. Goal records
    have typed dates, so goals for the same teams on either candidate date indicate the intended one.
    """
    parsed_dates = {
        "day_first": parse_date("date_text", [DAY_FIRST_DATE]),
        "month_first": parse_date("date_text", [MONTH_FIRST_DATE]),
    }
    ambiguous_fixtures = (
        with_team_keys(results.withColumnRenamed("date", "date_text"))
        .withColumns(parsed_dates)
        .where(F.col("day_first") != F.col("month_first"))
        .groupBy("date_text", *REPORT_TEAM_KEYS, *parsed_dates)
        .agg(F.count("*").alias("result_rows"))
    )
    goal_counts = (
        with_team_keys(goals.where(F.day("date") <= 12))
        .groupBy(*REPORT_FIXTURE_KEY)
        .count()
    )
    matched_goals = {
        name: sum_where(F.col("date") == F.col(name), "count") for name in parsed_dates
    }
    verdict = (
        F.when(F.least(*matched_goals.values()) > 0, "both")
        .when(matched_goals["day_first"] > 0, "day_first")
        .when(matched_goals["month_first"] > 0, "month_first")
        .otherwise("no_evidence")
    )
    return (
        ambiguous_fixtures.withColumn("date", F.explode(F.array(*parsed_dates)))
        .join(goal_counts, list(REPORT_FIXTURE_KEY), "left")
        .groupBy(*ambiguous_fixtures.columns)
        .agg(
            *[count.alias(f"{name}_goals") for name, count in matched_goals.items()],
            verdict.alias("verdict"),
        )
    )
