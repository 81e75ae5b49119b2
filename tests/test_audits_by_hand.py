"""Test the audits against hand-computed results on a small dataset with ties, nulls and duplicates.

The teams and data quality issues are synthetic.
"""

from __future__ import annotations

import hashlib

import pytest

from matchmart.audits.duplicates import reconcile_row_counts
from matchmart.plans.mart import Mart
from matchmart.plans.tables import MATCHES, NAME_MAP
from matchmart.registry import discover_queries
from tests.support import to_multiset, day, result, write_tables
from tests.worked_example import CUP

QUERIES = discover_queries()
Y0, Y1, Y3 = (day(f"200{year}-01-01") for year in (0, 1, 3))

TABLES = {
    "raw_results": [
        *[
            result("2000-01-01", home, "Birch", "1", "1")
            for home in ("Ash", "Ash", "ASH")
        ],
        result("01/01/2000", "Birch", "ash", "1", "1", neutral=None),
        result("2001-01-01", "Old", "Birch", "2", "0", city=" "),
        *[result("2002-01-01", None, "Birch", "NA", "0", CUP)] * 2,
        result("1920-01-01", "Old", "Ash"),
        result(None, "Ash", "Birch"),
    ],
    "shootouts": [
        *[(date, "Ash", "Birch", "Ash", None) for date in (Y0, Y0, None)],
        *[(Y1, "Old", "Birch", winner, None) for winner in ("Old", None)],
        (Y1, "Birch", "Old", "Old", None),
    ],
    "former_names": [
        ("New", "Old", Y1, Y3),
        (None, "Old", Y0, Y1),
        ("Backwards", "Birch", Y3, Y0),
        *[("Twice", "Fir", Y0, Y1)] * 2,
    ],
    "goalscorers": [
        (Y0, "Ash", "Birch", None, "P", "45+2", False, False),
        (Y3, "Ash", "Birch", "Birch", "P", None, False, False),
    ],
}

# Maps each query name to a filter predicate and the rows expected after filtering.
EXPECTED = {
    "raw_results_profile": ("true", [(9, 2, 1, 1, 1, 2, 1, 2, 2, 5, 3)]),
    "raw_column_profile": (
        "column_name IN ('city', 'neutral', 'winner', 'start_date', 'group_letter')",
        [
            ("raw_results", "city", 9, 0, 1, 2, 1),
            ("raw_results", "neutral", 9, 1, 0, 1, 5),
            ("shootouts", "winner", 6, 1, 0, 2, 3),
            ("former_names", "start_date", 5, 0, 0, 3, None),
            ("cup_roster", "group_letter", 0, 0, 0, 0, None),
        ],
    ),
    "raw_value_shapes": (
        "column_name IN ('date', 'minute')",
        [
            ("date", "9999-99-99", 7, 4, "1920-01-01"),
            ("date", "99/99/9999", 1, 1, "01/01/2000"),
            ("date", None, 1, 0, None),
            ("minute", "99+9", 1, 1, "45+2"),
            ("minute", None, 1, 0, None),
        ],
    ),
    "duplicate_result_groups": (
        "true",
        [(*TABLES["raw_results"][0], 3, 2), (*TABLES["raw_results"][5], 2, 1)],
    ),
    "row_count_reconciliation": (
        "true",
        [
            (None, 1, 0, 0, 1, 0, 0),
            (1920, 1, 0, 0, 1, 0, 0),
            (2000, 4, 1, 1, 0, 1, 3),
            (2001, 1, 0, 0, 0, 5, 6),
            (2002, 2, 1, 0, 0, 0, 1),
        ],
    ),
    "conflicting_fixtures": (
        "true",
        [
            (Y0, "Ash", "Birch", 3, 2, True, 1),
            (Y1, "Birch", "New", 3, 1, False, 1),
            (Y1, "Birch", "Old", 3, 1, False, 1),
        ],
    ),
    "split_team_identities": ("true", [("Ash", 3, 14, 2, "ASH")]),
    "former_names_audit": (
        "true",
        [
            ("New", "Old", Y1, Y3, 1, "ok", 1, 1),
            (None, "Old", Y0, Y1, 1, "incomplete", 1, 1),
            ("Backwards", "Birch", Y3, Y0, 1, "inverted", 0, 7),
            ("Twice", "Fir", Y0, Y1, 2, "overlapping", 0, 0),
        ],
    ),
    "shootout_link_audit": (
        "true",
        [
            (Y0, "Ash", "Birch", "Ash", 2, 1, "ok"),
            (None, "Ash", "Birch", "Ash", 1, 0, "orphan"),
            (Y1, "Old", "Birch", "Old", 1, 1, "not_drawn"),
            (Y1, "Old", "Birch", None, 1, 1, "bad_winner"),
            (Y1, "Birch", "Old", "Old", 1, 0, "swapped"),
        ],
    ),
    "goal_score_reconciliation": (
        "true",
        [
            (Y0, "Ash", "Birch", 2, 2, 2, 0, 0, 1, "mismatch"),
            (Y0, "Birch", "Ash", 1, 1, 1, 0, 0, 0, "no_goal_rows"),
            (Y1, "New", "Birch", 3, 6, 0, 0, 0, 0, "no_goal_rows"),
            (Y1, "Old", "Birch", 3, 6, 0, 0, 0, 0, "no_goal_rows"),
            (Y3, "Ash", "Birch", 0, None, None, 0, 1, 0, "no_match"),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("raw"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_returns_expected_rows(spark, folder, name):
    predicate, expected = EXPECTED[name]
    assert to_multiset(QUERIES[name](spark, folder).where(predicate)) == to_multiset(
        expected
    )


def test_rename_to_null_keeps_original_name_and_counts_as_join_match(spark, folder):
    matches_df = QUERIES["silver_match_results"](spark, folder).where("year = 2001")
    expected = [
        (home, winner) for home in ("New", "Old") for winner in ("New", "Old", None)
    ]
    assert to_multiset(
        matches_df.select("home_team", "shootout_winner")
    ) == to_multiset(expected)


def test_row_count_reconciliation_detects_missing_rows(spark, folder):
    mart = Mart.open(spark, folder)
    incomplete_df = mart.rows(MATCHES).where("home_team != 'Old'")
    counts_df = reconcile_row_counts(
        mart.delivery, mart.stored(NAME_MAP), incomplete_df
    ).where("year = 2001")
    assert to_multiset(
        counts_df.select("raw_rows", "multiplied_rows", "silver_rows")
    ) == to_multiset([(1, 5, 3)])


def test_key_collisions_report_differing_columns(spark, folder):
    assert to_multiset(
        QUERIES["match_key_collisions"](spark, folder).drop("match_id")
    ) == to_multiset([(Y0, 2, 1, ""), *[(Y1, 3, 3, "shootout_winner")] * 2])


def test_sample_selects_lowest_20_keys_per_stratum_including_duplicates(
    spark, tmp_path
):
    teams = [f"Team {number}" for number in range(25)]
    results = [
        result(date, team, "B")
        for team in teams
        for date in ("2000-01-01", "01/01/2000")
    ]
    results.append(result("2000-01-01", "Own Stratum", "B", tournament=None))
    teams.sort(
        key=lambda team: hashlib.sha256(
            f"2000-01-01|{team}|B|Friendly|1|0".encode()
        ).digest()
    )
    sample_df = QUERIES["spot_check_sample"](
        spark, write_tables(tmp_path, raw_results=results)
    )
    assert to_multiset(sample_df.select("home_team")) == to_multiset(
        zip([*teams[:20] * 2, "Own Stratum"])
    )
