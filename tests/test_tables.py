"""Tests for the Silver and Gold tables built from the worked example and variants of it."""

from __future__ import annotations

import hashlib

import pytest

from matchmart.plans import gold, silver, tables
from matchmart.plans.dictionary import build_data_dictionary
from matchmart.plans.mart import Mart
from matchmart.plans.queries import stored_table_catalog
from matchmart import crosscheck
from tests.support import to_multiset, day, result, run_sql, write_tables
from tests.worked_example import CUP, RESULTS, TABLES


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    mart = Mart.open(spark, write_tables(tmp_path_factory.mktemp("example"), **TABLES))
    mart.load(*tables.ALL_TABLES)
    return mart


@pytest.fixture
def varied(spark, tmp_path):
    return lambda **overrides: Mart.open(
        spark, write_tables(tmp_path, **TABLES | overrides)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_name_map(example):
    unchanged = {
        name: name for name in ("Avalon", "Borduria", "Carpania", "Old Carpania")
    }
    repaired = {
        "AVALON": "Avalon",
        "OLD CARPANIA": "Old Carpania",
        "LONE ISLE": "Lone Isle",
    }
    assert dict(example.stored(tables.NAME_MAP).collect()) == unchanged | repaired


def test_matches(example):
    matches_df = example.stored(tables.MATCHES)
    columns = [
        "home_team",
        "away_team",
        "result_home",
        "result_away",
        "neutral",
        "is_world_cup",
    ]
    assert [
        tuple(row)
        for row in matches_df.orderBy("date").select(*columns, "decade").collect()
    ] == [
        ("Lone Isle", "Avalon", "D", "D", False, False, 1930),
        ("Avalon", "Borduria", "W", "L", False, True, 1950),
        ("Carpania", "Avalon", "D", "D", True, True, 1950),
        ("Borduria", "Carpania", "L", "W", False, False, 1950),
        ("Old Carpania", "Borduria", "L", "W", None, False, 1960),
        ("Avalon", "Carpania", None, None, True, True, 2020),
    ]
    shootouts_df = matches_df.where("had_shootout").select("date", "shootout_winner")
    assert to_multiset(shootouts_df) == to_multiset([(day("1950-06-05"), "Carpania")])


def test_surrogate_keys_are_hashes_of_cleaned_values(example):
    match_ids = {row.match_id for row in example.stored(tables.MATCHES).collect()}
    assert sha256(f"1950-06-01|Avalon|Borduria|{CUP}|2|0") in match_ids
    assert sha256(f"2026-06-11|Avalon|Carpania|{CUP}") in match_ids
    assert {row.goal_id for row in example.stored(tables.GOALS).collect()} == {
        sha256("1950-06-01|Avalon|Borduria|Avalon|P One|NA|false|true"),
        sha256("1950-06-01|Avalon|Borduria|Avalon|P Two|55|true|false"),
        sha256("1950-06-05|Carpania|Avalon|Carpania|P 3|10|false|false"),
    }


def test_fact_tables_keep_unplayed_matches(example):
    assert to_multiset(example.stored(tables.MATCH_FACTS)) == to_multiset(
        example.stored(tables.MATCHES)
    )
    cup_years_df = example.stored(tables.WORLD_CUP_FACTS).select("year")
    assert to_multiset(cup_years_df) == to_multiset(zip([1950, 1950, 2026]))


def test_team_stats(example):
    stats_df = example.stored(tables.TEAM_STATS).select(
        *("team", "wins", "draws", "losses", "win_pct", "goals_for", "goals_against"),
        *("clean_sheets", "wc_appearances", "wc_matches_played", "wc_win_pct"),
    )
    assert to_multiset(stats_df) == to_multiset(
        [
            ("Avalon", 1, 2, 0, 0.3333, 3, 1, 2, 1, 2, 0.5),
            ("Borduria", 1, 0, 2, 0.3333, 1, 5, 1, 1, 1, 0.0),
            ("Carpania", 1, 1, 0, 0.5, 4, 1, 1, 1, 1, 0.0),
            ("Lone Isle", 0, 1, 0, 0.0, 0, 0, 1, 0, 0, None),
            ("Old Carpania", 0, 0, 1, 0.0, 0, 1, 0, 0, 0, None),
        ]
    )


def test_participants_without_history_have_null_metrics(example):
    participants_df = example.stored(tables.PARTICIPANTS).select(
        "team", "has_history", "matches_played"
    )
    assert to_multiset(participants_df) == to_multiset(
        [("Avalon", True, 3), ("Carpania", True, 2), ("Newland", False, None)]
    )


def test_editions(example):
    assert to_multiset(example.stored(tables.EDITIONS)) == to_multiset(
        [
            ("Avalon", 1950, 2, 1, 1, 0, 3, 1, 2),
            ("Borduria", 1950, 1, 0, 0, 1, 0, 2, -2),
            ("Carpania", 1950, 1, 0, 1, 0, 1, 1, 0),
        ]
    )


def test_earlier_first_year_includes_older_rows(example):
    inputs = (example.delivery, example.stored(tables.NAME_MAP))
    assert silver.clean_matches(*inputs, first_year=1900).count() == 7
    assert silver.clean_goals(*inputs, first_year=1900).count() == 4


def test_data_dictionary_describes_every_column(example):
    entries = build_data_dictionary(example.warehouse, tables.ALL_TABLES).collect()
    assert len(entries) == 120
    assert all(entry.table_comment and entry.column_comment for entry in entries)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_data_dictionary_counts_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for table in tables.ALL_TABLES:
        sql_result = run_sql(folder, crosscheck.get_sql(table.name))
        for position, name in enumerate(sql_result.column_names, start=1):
            expected.append(
                (
                    table.name,
                    name,
                    position,
                    len(sql_result),
                    sql_result[name].null_count,
                )
            )
    catalog_df = stored_table_catalog(spark, folder)
    counts_df = catalog_df.drop("data_type", "table_comment", "column_comment")
    assert to_multiset(counts_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "change",
    [
        {
            "raw_results": [
                *RESULTS,
                result("01/06/1950", "Avalon", "Borduria", "2", "0", CUP),
            ]
        },
        {"shootouts": TABLES["shootouts"] * 2},
    ],
    ids=["second date format", "repeated shootout"],
)
def test_ambiguous_input_surfaces_as_duplicate_key(varied, change):
    matches_df = varied(**change).stored(tables.MATCHES)
    assert (matches_df.count(), matches_df.select("match_id").distinct().count()) == (
        7,
        6,
    )


def test_former_name_without_end_date_is_ignored(varied):
    mart = varied(former_names=[("Carpania", "Old Carpania", day("1940-01-01"), None)])
    assert (
        mart.rows(tables.MATCHES)
        .where("'Old Carpania' IN (home_team, away_team)")
        .count()
        == 3
    )


def test_canonical_name_selection(varied):
    names = [
        "avalon",
        "avalon",
        "Avalon",
        "AB-CD EF",
        "Tie",
        "tie",
        *["LOUD"] * 3,
        "loud",
    ]
    results = [result("2000-01-01", name, None) for name in names]
    name_map_df = varied(raw_results=results, goalscorers=[], shootouts=[]).rows(
        tables.NAME_MAP
    )
    canonical_names = {row.canonical_name for row in name_map_df.collect()}
    assert canonical_names == {"avalon", "Ab-cd Ef", "Tie", "loud"}


def test_recent_form_breaks_tie_at_window_boundary_by_match_id(varied):
    draws = [
        result(f"2001-01-{day_of_month:02d}", "A", "B", "0", "0")
        for day_of_month in range(1, 20)
    ]
    same_day_results = [
        result("2000-01-01", "A", "B", "1", "0"),
        result("2000-01-01", "A", "B", "0", "1"),
    ]
    matches_df = varied(raw_results=draws + same_day_results).stored(tables.MATCHES)
    a_wins = sha256("2000-01-01|A|B|Friendly|1|0") < sha256(
        "2000-01-01|A|B|Friendly|0|1"
    )
    for num_partitions in (1, 5):
        stats_df = gold.build_team_stats(matches_df.repartition(num_partitions))
        form_df = stats_df.select("team", "recent_win_pct_last20")
        assert dict(form_df.collect()) == {"A": 0.05 * a_wins, "B": 0.05 * (not a_wins)}
