"""Check every report against hand-computed results on a small dataset with ties, nulls and duplicates.

The teams and players are synthetic.
"""

from __future__ import annotations

import pytest

from matchmart.plans.mart import Mart
from matchmart.plans.tables import ALL_TABLES
from matchmart.registry import discover_queries
from tests.support import to_multiset, day, parse_timestamp, result, write_tables
from tests.worked_example import CUP

REPORTS = discover_queries("analytics")
DAYS = (
    "1950-06-01",
    "1950-06-05",
    "1954-06-01",
    "1960-01-01",
    "1961-01-01",
    "1962-06-01",
)
D1, D2, D3, D4, D5, D6 = map(day, DAYS)

TABLES = {
    "raw_results": [
        result("1950-06-01", "A", "B", "2", "1", CUP),
        result("1950-06-05", "B", "C", "1", "1", CUP, neutral="TRUE"),
        result("1954-06-01", "C", "A", "0", "1", CUP),
        result("1960-01-01", "A", "B", "0", "0"),
        result("01/01/1960", "A", "B", "0", "0"),
        result("1961-01-01", "A", None, "3", "0", None, neutral=None),
        result("1962-06-01", "B", "A", "NA", "NA", CUP),
    ],
    "shootouts": [(D2, "B", "C", "C", None), (D4, "A", "B", None, None)],
    "goalscorers": [
        (D1, "A", "B", "B", "Bo", "10", False, False),
        (D1, "A", "B", "A", "Al", "20", None, True),
        (D1, "A", "B", "A", "Al", "80", False, None),
        (D2, "B", "C", "B", "Cy", "15", True, False),
        (D2, "B", "C", "C", "Cy", "90+3", False, False),
        (D5, "A", None, "A", "Ab", "45", False, False),
        (D5, "A", None, "A", "", "46", False, False),
        (D5, "A", None, "A", "Ab", "91", False, False),
    ],
    "cup_roster": [
        *[("A", "G1", "North", 1, True)] * 2,
        ("B", "G1", "South", 4, False),
        ("C", None, "South", None, None),
        ("N", "G2", "South", 9, False),
    ],
}

EXPECTED = {
    "team_match_log": [
        ("A", 1, D5, True, None, 3, 0, "W", None),
        ("A", 2, D4, True, "B", 0, 0, "D", False),
        ("A", 3, D4, True, "B", 0, 0, "D", False),
        ("A", 4, D3, False, "C", 1, 0, "W", True),
        ("A", 5, D1, True, "B", 2, 1, "W", True),
        ("B", 1, D4, False, "A", 0, 0, "D", False),
        ("B", 2, D4, False, "A", 0, 0, "D", False),
        ("B", 3, D2, True, "C", 1, 1, "D", True),
        ("B", 4, D1, False, "A", 1, 2, "L", True),
        ("C", 1, D3, True, "A", 0, 1, "L", True),
        ("C", 2, D2, False, "B", 1, 1, "D", True),
    ],
    "rolling_form": [
        ("A", 1, D5, 5, 3, 6, 1, 0.6),
        ("A", 2, D4, 4, 2, 3, 1, 0.5),
        ("A", 3, D4, 3, 2, 3, 1, 0.6667),
        ("A", 4, D3, 2, 2, 3, 1, 1),
        ("A", 5, D1, 1, 1, 2, 1, 1),
        ("B", 1, D4, 4, 0, 2, 3, 0),
        ("B", 2, D4, 3, 0, 2, 3, 0),
        ("B", 3, D2, 2, 0, 2, 3, 0),
        ("B", 4, D1, 1, 0, 1, 2, 0),
        ("C", 1, D3, 2, 0, 1, 2, 0),
        ("C", 2, D2, 1, 0, 1, 1, 0),
    ],
    "team_streaks": [
        ("A", 2, 5, 0, D1, D3, "W", 1),
        ("B", 0, 3, 1, None, None, "D", 3),
        ("C", 0, 1, 1, None, None, "L", 1),
    ],
    "team_decade_record": [
        ("A", 1950, 2, 2, 0, 0, 3, 1, 1, 2, 1, 1),
        ("B", 1950, 2, 0, 1, 1, 2, 3, 0, 2, 0, 2),
        ("C", 1950, 2, 0, 1, 1, 1, 2, 0, 2, 0, 2),
        ("A", 1960, 3, 1, 2, 0, 3, 0, 0.3333, 0, None, 1),
        ("B", 1960, 2, 0, 2, 0, 0, 0, 0, 0, None, 2),
    ],
    "tournament_trends": [
        ("tournament_decade", CUP, 1950, 3, 1, 6, 2, 2, 0.5),
        ("tournament_decade", "Friendly", 1960, 2, 2, 0, 0, 2, 0),
        ("tournament_decade", None, 1960, 1, 0, 3, 3, 0, None),
        ("tournament", CUP, None, 3, 1, 6, 2, 2, 0.5),
        ("tournament", "Friendly", None, 2, 2, 0, 0, 2, 0),
        ("tournament", None, None, 1, 0, 3, 3, 0, None),
        ("decade", None, 1950, 3, 1, 6, 2, 2, 0.5),
        ("decade", None, 1960, 3, 2, 3, 1, 2, 0),
        ("total", None, None, 6, 3, 9, 1.5, 4, 0.25),
    ],
    "team_shootout_record": [
        ("A", 2, 0, 0, 2, None, 0, 0, D4),
        ("B", 3, 0, 1, 2, 0, 1, 0, D4),
        ("C", 1, 1, 0, 0, 1, 1, 1, D2),
    ],
    "head_to_head": [
        ("A", "B", 3, 1, 1, 2, 0, 2, 1, D1, D4),
        ("A", "C", 1, 1, 1, 0, 0, 1, 0, D3, D3),
        ("B", "C", 1, 1, 0, 1, 0, 1, 1, D2, D2),
    ],
    "fixture_preview": [(D6, "B", "A", 0, 0, 0.6, 0.6, 3, 0, 1)],
    "edition_coverage": [
        (1950, 2, 2, 1, 3, 5, D1, D2, 2),
        (1954, 1, 1, 0, 2, 1, D3, D3, 0),
        (1962, 1, 0, 0, 2, 0, D6, D6, 0),
    ],
    "edition_progression": [
        ("A", 1950, 1, 1, 1, None, None, 1, 1),
        ("A", 1954, 2, 1, 1, 1950, 0, 2, 2),
        ("B", 1950, 1, 0, -1, None, None, 2, 0),
        ("C", 1950, 1, 0, 0, None, None, 1, 0),
        ("C", 1954, 2, 0, -1, 1950, -1, 2, 0),
    ],
    "edition_consistency": [
        ("A", 2, 2, 1, 0, 1954, 1954),
        ("B", 1, 0, 0, 0, 1950, 1950),
        ("C", 2, 0, 0, 0, 1950, 1954),
    ],
    "pre_edition_record": [
        ("A", 1950, D1, 0, 0, 0, None, None),
        ("B", 1950, D1, 0, 0, 0, None, None),
        ("C", 1950, D2, 0, 0, 0, None, None),
        ("A", 1954, D3, 1, 1, 1, 1, 1),
        ("C", 1954, D3, 1, 0, 1, 0, 0),
    ],
    "participant_ranking": [
        *[("A", "G1", 1, 1, 1, 1, 1, 1)] * 2,
        ("B", "G1", 4, 3, 3, 3, 3, 3),
        ("C", None, None, 3, 3, 4, 3, 1),
        ("N", "G2", 9, None, None, None, None, None),
    ],
    "roster_group_strength": [
        ("group", "G1", 3, 3, 2, 1, 2, 14, 9, 4, 1, 0.3571),
        ("group", "G2", 1, 0, 0, 9, 9, 0, 0, 0, None, None),
        ("group", None, 1, 1, 0, None, None, 2, -1, 0, 0.5, 1),
        ("confederation", "North", 2, 2, 2, 1, 1, 10, 10, 4, 1.2, 0.2),
        ("confederation", "South", 3, 2, 0, 4, 6.5, 6, -2, 0, 0.5, 0.8333),
    ],
    "leading_scorers": [
        ("A", 1, "Ab", 2, 0, 1, D5, D5),
        ("A", 2, "Al", 2, 1, 1, D1, D1),
        ("B", 1, "Bo", 1, 0, 1, D1, D1),
        ("C", 1, "Cy", 1, 0, 1, D2, D2),
    ],
    "goal_timing": [
        (1950, True, "1-15", 2, 0, 1, 0.4),
        (1950, True, "16-30", 1, 1, 0, 0.2),
        (1950, True, "76-90", 1, 0, 0, 0.2),
        (1950, True, "unknown", 1, 0, 0, 0.2),
        *[
            (1960, False, minute_bucket, 1, 0, 0, 0.3333)
            for minute_bucket in ("31-45", "46-60", "91+")
        ],
    ],
    "comeback_wins": [(D1, "A", "B", 1, 80)],
}


@pytest.fixture(scope="module")
def warehouse_dir(spark, tmp_path_factory):
    mart = Mart.open(spark, write_tables(tmp_path_factory.mktemp("raw"), **TABLES))
    mart.load(*ALL_TABLES)
    mart.warehouse.promote(ALL_TABLES)
    return mart.warehouse.root.uri


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, warehouse_dir, name):
    assert to_multiset(
        REPORTS[name](spark, warehouse_dir).drop("match_id")
    ) == to_multiset(EXPECTED[name])


def test_reverting_to_earlier_score_creates_new_version(spark, tmp_path):
    ts1, ts2, ts3 = (
        parse_timestamp(f"2025-01-0{day_of_month}") for day_of_month in (1, 2, 3)
    )
    score_reports = [
        (4, ts3, "1"),
        (1, ts1, "1"),
        (1, ts1, "1"),
        (2, ts1, "NA"),
        (3, ts2, None),
    ]
    feed_rows = [
        (report_id, ts, *result(DAYS[0], "A", "B", score))
        for report_id, ts, score in score_reports
    ]
    history_df = REPORTS["fixture_score_history"](
        spark, write_tables(tmp_path, result_feed=feed_rows)
    )
    assert to_multiset(history_df.drop("date", "home_key", "away_key")) == to_multiset(
        [(1, 1, 0, 1, ts1, ts1), (2, None, 0, 2, ts1, ts3), (3, 1, 0, 1, ts3, None)]
    )
