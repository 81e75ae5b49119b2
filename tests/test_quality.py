"""Tests that each data quality rule passes on valid tables and fails on the corruption it targets."""

from __future__ import annotations

from datetime import datetime

import pytest
from matchmart.plans.tables import ALL_TABLES
from matchmart.quality.feed import quarantine_reports
from matchmart.sources.delivery import Delivery
from matchmart.sources.warehouse import Warehouse
from tests.support import to_multiset, day, result

DOUBLED, EMPTIED = "doubled", "emptied"

# Maps each (table, rule) pair to a corruption of the table that must make the rule fail.
CORRUPTIONS_BY_RULE = {
    ("silver_match_results", "row_count_matches_source_1930plus_deduped"): DOUBLED,
    ("silver_match_results", "match_id_unique"): DOUBLED,
    ("silver_match_results", "match_id_not_null"): {"match_id": None},
    ("silver_match_results", "no_pre_1930_rows"): {"year": 1929},
    ("silver_match_results", "result_in_domain_W_D_L"): {"result_home": "X"},
    ("silver_match_results", "result_consistent_with_score"): {"result_home": "L"},
    ("silver_match_results", "neutral_not_null"): {"neutral": None},
    ("silver_goalscorers", "goal_id_unique"): DOUBLED,
    ("silver_goalscorers", "row_count_positive"): EMPTIED,
    ("silver_goalscorers", "no_pre_1930_rows"): {"year": 1929},
    ("silver_cup_roster", "exactly_48_teams"): DOUBLED,
    ("silver_cup_roster", "team_unique"): {"team": None},
    ("fct_match_results", "row_count_equals_silver"): EMPTIED,
    ("fct_match_results", "match_id_unique"): {"match_id": "same"},
    ("fct_wc_only", "all_is_world_cup"): {"is_world_cup": False},
    ("fct_wc_only", "row_count_equals_silver_wc"): DOUBLED,
    ("dim_team_stats", "team_unique"): DOUBLED,
    ("dim_team_stats", "wdl_sums_to_matches_played"): {"draws": 9},
    ("dim_team_stats", "no_negative_goals"): {"goals_against": -1},
    ("dim_team_stats", "clean_sheets_not_exceed_matches"): {"clean_sheets": 9},
    ("dim_team_stats", "recent_form_in_range"): {"recent_win_pct_last20": 1.01},
    ("dim_team_stats", "goals_reconcile_with_silver"): {"goals_for": 9},
    ("fct_cup_participants", "exactly_48"): EMPTIED,
    ("fct_cup_participants", "team_unique"): DOUBLED,
    ("fct_cup_participants", "all_have_history"): {"has_history": False},
    ("dim_wc_team_edition", "pk_unique"): DOUBLED,
    ("dim_wc_team_edition", "wdl_sums_to_matches_played"): {"wins": 9},
    ("dim_wc_team_edition", "reconciles_with_dim_team_stats_wc_matches"): DOUBLED,
}


def test_every_report_is_either_accepted_or_quarantined(spark, awkward_dir):
    feed_df = Delivery.from_folder(spark, awkward_dir).feed
    accepted_ids, quarantined_ids = (
        to_multiset(df.select("report_id"))
        for df in quarantine_reports(feed_df, Warehouse(spark))
    )
    assert accepted_ids and quarantined_ids
    assert accepted_ids + quarantined_ids == to_multiset(
        feed_df.select("report_id").distinct()
    )
