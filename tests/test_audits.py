"""Test that each audit detects injected data quality issues. The teams and issues are synthetic."""

from __future__ import annotations

from matchmart.audits import queries
from tests.support import to_multiset, day, parse_timestamp, result, write_tables

DATE = "2000-01-01"


def test_distinguishes_corrections_from_additions_and_withdrawals(spark, tmp_path):
    prior_results = [
        result(DATE, "Kept", "B"),
        result(DATE, "Withdrawn", "B"),
        result(DATE, "Played", "B", "NA", "NA"),
        result(DATE, "Struck", "B"),
        result(DATE, "Rescored", "B"),
        result(DATE, "Moved", "B"),
        result(DATE, "Twice", "B"),
        result(DATE, "Twice", "B", "2", "2"),
    ]
    current_results = [
        result("01/01/2000", "Kept", "B"),
        result(DATE, "Added", "B"),
        result(DATE, "Played", "B"),
        result(DATE, "Struck", "B", "NA", "NA"),
        result(DATE, "Rescored", "B", "4"),
        result(DATE, "Moved", "B", city="Elsewhere"),
        result(DATE, "Twice", "B", city="Elsewhere"),
        result(DATE, "Twice", "B", "2", "2", city="Elsewhere"),
    ]
    raw_dir = write_tables(
        tmp_path, raw_results_prior=prior_results, raw_results=current_results
    )
    columns = [
        "home_team",
        "change",
        "old_home_score",
        "new_home_score",
        "differing_columns",
    ]
    assert to_multiset(
        queries.fixture_corrections(spark, raw_dir).select(*columns)
    ) == to_multiset(
        [
            ("Added", "added", None, 1, None),
            ("Withdrawn", "withdrawn", 1, None, None),
            ("Played", "played", None, 1, "home_score,away_score"),
            ("Struck", "struck_out", 1, None, "home_score,away_score"),
            ("Rescored", "score_corrected", 1, 4, "home_score"),
            ("Moved", "details_corrected", 1, 1, "city"),
            ("Twice", "details_corrected", 3, 3, "city"),
        ]
    )


def test_reconciliation_uses_only_latest_feed_report(spark, tmp_path):
    feed_scores = [
        ("Same", "9"),
        ("Same", "1"),
        ("Other", "1"),
        ("Open", "1"),
        ("Lost", "1"),
    ]
    feed_scores += [("Struck", "1"), ("Struck", "NA"), ("Gone", "1"), ("Gone", "NA")]
    feed = [
        (seq, parse_timestamp("2025-01-01"), *result(DATE, home, "B", score))
        for seq, (home, score) in enumerate(feed_scores)
    ]
    batch_scores = [
        (" SAME", "1"),
        ("Same", "01"),
        ("Other", "2"),
        ("Open", "NA"),
        ("Struck", "1"),
    ]
    results = [result(DATE, home, "B", score) for home, score in batch_scores]
    results.append(result("1920-01-01", "Early", "B"))
    feed.append((99, parse_timestamp("2025-01-01"), *results[-1]))
    raw_dir = write_tables(tmp_path, result_feed=feed, raw_results=results)
    reconciliation_df = queries.feed_result_reconciliation(spark, raw_dir)
    assert to_multiset(
        reconciliation_df.select("home_key", "result_rows", "status")
    ) == to_multiset(
        [
            ("same", 2, "agrees"),
            ("other", 1, "score_differs"),
            ("open", 1, "delivered_unplayed"),
            ("lost", 0, "not_delivered"),
            ("struck", 1, "reported_unplayed"),
            ("early", 1, "too_early"),
        ]
    )


def test_infers_day_month_order_from_goal_dates(spark, tmp_path):
    results = [
        result("05/06/1950", home, "B") for home in ("Day", "Month", "Both", "Silent")
    ]
    results += [
        result(unambiguous_date, "Day", "B")
        for unambiguous_date in ("13/06/1950", "06/06/1950", "1950-06-05")
    ]
    goal_dates = [
        ("Day", "06-05"),
        ("MONTH", "05-06"),
        ("Both", "06-05"),
        ("Both", "05-06"),
    ]
    goals = [
        (day(f"1950-{month_day}"), home, "B", "B", "P", "1", False, False)
        for home, month_day in goal_dates
    ]
    raw_dir = write_tables(tmp_path, raw_results=results, goalscorers=goals)
    audit_df = queries.date_order_audit(spark, raw_dir)
    assert dict(audit_df.select("home_key", "verdict").collect()) == {
        "day": "day_first",
        "month": "month_first",
        "both": "both",
        "silent": "no_evidence",
    }


def test_suggests_closest_team_for_unmatched_roster_names(spark, tmp_path):
    results = [
        result(DATE, home, "Avalon") for home in ("Borduria", "Carpania", "Avalom")
    ]
    roster_names = ["Avalon", "BORDURIA", "Old Carpania", "Avalot", "Newland", None]
    raw_dir = write_tables(
        tmp_path,
        raw_results=results,
        former_names=[("Carpania", "OLD CARPANIA", None, None)],
        cup_roster=[(team, "A", "North", 1, False) for team in roster_names],
    )
    assert to_multiset(queries.roster_name_suggestions(spark, raw_dir)) == to_multiset(
        [
            ("BORDURIA", "Borduria", "casing", 1),
            ("Old Carpania", "Carpania", "renamed", 1),
            ("Avalot", "Avalon", "one_keystroke", 3),
            ("Newland", None, None, None),
        ]
    )
