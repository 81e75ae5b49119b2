"""Tests that jobs shuffle only hashes and affected rows when tables are too large to broadcast."""

from __future__ import annotations

import contextlib
import datetime
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchmart import crosscheck
from matchmart.analytics import goals as goal_reports
from matchmart.analytics.editions import compute_edition_coverage
from matchmart.audits.deliveries import find_fixture_corrections
from matchmart.audits.duplicates import reconcile_row_counts
from matchmart.models.expected_goals import fit_goal_model
from matchmart.operators import sieve
from matchmart.operators.casing import repair_names_with_prefilter, repair_names
from matchmart.operators.merge import diff_by_key
from matchmart.operators.network import open_network
from matchmart.operators.sides import played_sides
from matchmart.plans import tables
from matchmart.plans.gold import compute_recent_form
from matchmart.plans.mart import Mart
from matchmart.plans.silver import GOAL_TEAM_COLUMNS, clean_goals
from matchmart.plans.upgrade import describe_upgrade
from matchmart.registry import discover_queries
from matchmart.sources.delivery import Delivery
from matchmart.sources.files import Location
from matchmart.sources.scratch import Workspace, materialize, new_scratch_path
from matchmart.sources.table import Field, Table, TableFolder
from matchmart.sources.warehouse import Warehouse
from tests.support import assert_same_table, to_multiset, result, run_sql, write_tables

ROWS = 20_000
KEY_BYTES = 64
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins and shuffle file cleanup disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    return session


@pytest.fixture(scope="module")
def mart(spark, large, tmp_path_factory):
    """Return a mart loaded from one-goal matches, a few of which are miscased or duplicated."""
    # Team and city names are synthetic: random characters, so that they don't compress.
    rng = random.Random(1)
    names = [f"Team {rng.randbytes(12).hex()}" for _ in range(500)]
    results, goals = [], []
    for i in range(ROWS):
        date = datetime.date(1950, 1, 1) + datetime.timedelta(i)
        home, away, city = rng.sample(names, 3)
        raw_home = home.upper() if i % 100 == 1 else home
        tournament = "FIFA World Cup" if i % 100 == 2 else "Friendly"
        row = result(str(date), raw_home, away, "1", "0", tournament, city=city)
        results += [row, row] if i % 100 == 3 else [row]
        goals.append((date, raw_home, away, home, "Scorer", "10", False, False))
    folder = write_tables(
        tmp_path_factory.mktemp("volumes"),
        raw_results=results,
        goalscorers=goals,
        shootouts=[(*goal[:4], None) for goal in goals[::200]],
        former_names=[("Renamed", names[0], goals[0][0], goals[-1][0])],
    )
    loaded_mart = Mart.open(spark, folder)
    loaded_mart.load(*tables.SILVER_TABLES, tables.WORLD_CUP_FACTS)
    return Mart.open(large, folder, loaded_mart.warehouse.root.uri)


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    sizes = {}
    for folder in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(folder).glob("*/shuffle_*.data"):
            with contextlib.suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@contextlib.contextmanager
def shuffling_under(spark, bytes_per_row: float):
    existing_files = get_shuffle_file_sizes(spark)
    yield
    shuffle_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
    assert shuffle_bytes / ROWS < bytes_per_row


def get_process_scratch_dir(spark) -> Location:
    """Return this process's subdirectory of the checkpoint directory, which may be shared."""
    return Location(spark, new_scratch_path(spark, "unused").rpartition("/")[0])


def assert_agrees_with_sql(spark, folder: str, query_name: str) -> None:
    actual_df = discover_queries()[query_name](spark, folder)
    assert_same_table(
        actual_df.toArrow(), run_sql(folder, crosscheck.get_sql(query_name))
    )


@pytest.mark.parametrize(
    "table", [tables.MATCHES, tables.GOALS], ids=lambda table: table.name
)
def test_cleaning_does_not_shuffle_valid_rows(large, mart, table):
    with shuffling_under(large, 32):
        assert to_multiset(mart.derive(table)) == to_multiset(mart.stored(table))


def test_edge_case_match_cleaning_agrees_with_sql_without_broadcast(large, awkward_dir):
    assert_agrees_with_sql(large, awkward_dir, "silver_match_results")


def test_load_writes_compact_output_and_cleans_up_shuffle_files(spark, mart):
    goals_df = Warehouse(spark, mart.warehouse.root.uri).read(tables.GOALS)
    warehouse = Warehouse(spark)
    existing_files = get_shuffle_file_sizes(spark).keys()
    warehouse.sync(tables.GOALS, goals_df.repartition(2))
    assert warehouse.root.size() < ROWS * KEY_BYTES
    deadline = time.monotonic() + 5
    while get_shuffle_file_sizes(spark).keys() - existing_files:
        assert time.monotonic() < deadline


def test_diff_does_not_shuffle_keys_of_unchanged_rows(large, mart):
    matches_df = mart.stored(tables.MATCHES)
    with shuffling_under(large, KEY_BYTES):
        changes_df = diff_by_key(
            matches_df.where("year > 1950"), matches_df, ["match_id"]
        )
        assert to_multiset(changes_df.drop("match_id")) == {
            ("insert", 0, 1, True): 365,
            ("update", 1, 1, False): ROWS - 365,
        }


def test_large_diff_handles_duplicates_nulls_and_swapped_values(large):
    unchanged_rows = [(1, "a", None), (None, "a", None), (2, "a", None), (2, "a", None)]
    old_df, new_df = (
        large.createDataFrame(
            unchanged_rows + rows, "key int, left string, right string"
        )
        for rows in ([(3, "a", None), (4, "a", None), (4, "a", None)], [(3, None, "a")])
    )
    assert to_multiset(diff_by_key(old_df, new_df, ["key"])) == {
        (1, "update", 1, 1, False): 1,
        (None, "update", 1, 1, False): 1,
        (2, "update", 2, 2, False): 1,
        (3, "update", 1, 1, True): 1,
        (4, "delete", 2, 0, True): 1,
    }


def test_partitioned_load_keeps_all_rows_beyond_concurrent_writer_limit(
    spark, monkeypatch
):
    writer_limits = []

    def spy_write(*args, write=TableFolder.write):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        write(*args)

    monkeypatch.setattr(TableFolder, "write", spy_write)
    fields = (
        Field("id", "bigint", "A number."),
        Field("part", "bigint", "Its folder."),
    )
    table = Table("silver", "numbers", "Numbers.", ("id",), fields, "part")
    df = spark.range(0, 200, 1, 1).selectExpr("id", "nullif(id % 20, 0) AS part")
    assert to_multiset(Warehouse(spark).sync(table, df)) == to_multiset(df)
    assert 10 < writer_limits[0] < 20


def test_recent_form_does_not_shuffle_match_ids_without_ties(large, mart):
    with shuffling_under(large, KEY_BYTES):
        assert (
            len(
                compute_recent_form(played_sides(mart.stored(tables.MATCHES))).collect()
            )
            == 500
        )


def test_recent_form_breaks_ties_by_match_id_on_large_input(large):
    sides_df = large.range(0, 90, 1, 1).selectExpr(
        "array('tied', 'undated', 'spread')[int(id / 30)] AS team",
        "array(date'2000', NULL, date'2000' + int(id))[int(id / 30)] AS date",
        "string(999 - id) AS match_id",
        "true AS is_home",
        "if(id % 30 >= 15, 'W', 'L') AS result",
    )
    assert dict(compute_recent_form(sides_df).collect()) == {
        "tied": 0.75,
        "undated": 0.75,
        "spread": 0.75,
    }


def test_row_count_reconciliation_does_not_shuffle_valid_rows(large, mart):
    stored_dfs = mart.stored(tables.NAME_MAP), mart.stored(tables.MATCHES)
    with shuffling_under(large, 64):
        yearly_counts = reconcile_row_counts(mart.delivery, *stored_dfs).collect()
        assert sum(row.exact_duplicates for row in yearly_counts) == ROWS / 100


@pytest.mark.parametrize("name", ["row_count_reconciliation", "raw_results_profile"])
def test_edge_case_result_counts_agree_with_sql_without_broadcast(
    large, awkward_dir, name
):
    assert_agrees_with_sql(large, awkward_dir, name)


def test_goal_timing_does_not_shuffle_non_world_cup_goals(large, mart):
    stored_dfs = mart.stored(tables.GOALS), mart.stored(tables.WORLD_CUP_FACTS)
    with shuffling_under(large, 8):
        bands = goal_reports.compute_goal_timing(*stored_dfs).collect()
        assert sum(band.goals for band in bands) == ROWS
        assert sum(band.goals for band in bands if band.in_world_cup) == ROWS / 100


def test_goal_model_iterations_do_not_broadcast_factors(spark, mart, monkeypatch):
    plans = []

    def spy_store_and_measure(
        workspace, df, *measures, store=Workspace.store_and_measure
    ):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(workspace, df, *measures)

    monkeypatch.setattr(Workspace, "store_and_measure", spy_store_and_measure)
    fit_goal_model(Warehouse(spark, mart.warehouse.root.uri).read(tables.MATCHES))
    assert plans and all(plan.count("SortMergeJoin") >= 2 for plan in plans)


def test_describe_upgrade_counts_keys_without_shuffling_them(large, mart):
    table = tables.GOALS.without("date", "home_team", "away_team", "team")
    warehouse = Warehouse(large)
    warehouse.sync(table, mart.stored(tables.GOALS))
    with shuffling_under(large, KEY_BYTES / 2):
        column_stats = describe_upgrade(warehouse, {table: []}).collect()
    counts = {
        row.column_name: (row.filled_rows, row.distinct_values) for row in column_stats
    }
    assert (counts["goal_id"], counts["minute"]) == ((ROWS, ROWS), (ROWS, 1))


def test_deriving_editions_does_not_shuffle_other_matches(large, mart):
    fresh_mart = Mart(mart.delivery, Warehouse(large))
    fresh_mart.load(tables.NAME_MAP)
    with shuffling_under(large, 32):
        assert (
            sum(row.wins for row in fresh_mart.derive(tables.EDITIONS).collect())
            == ROWS / 100
        )


def test_deriving_world_cup_facts_does_not_hash_other_matches(large, mart):
    fresh_mart = Mart(mart.delivery, Warehouse(large))
    fresh_mart.load(tables.NAME_MAP)
    with shuffling_under(large, 12):
        assert to_multiset(fresh_mart.derive(tables.WORLD_CUP_FACTS)) == to_multiset(
            mart.stored(tables.WORLD_CUP_FACTS)
        )


def test_comeback_wins_do_not_shuffle_keys_of_clean_sheet_matches(large, mart):
    goals_df = mart.stored(tables.GOALS).where("year = 1950")
    with shuffling_under(large, KEY_BYTES):
        assert not goal_reports.find_comeback_wins(
            mart.stored(tables.MATCHES), goals_df
        ).collect()


def test_edition_coverage_shuffles_only_world_cup_goals(large, mart):
    with shuffling_under(large, 8):
        yearly_coverage = compute_edition_coverage(
            mart.stored(tables.WORLD_CUP_FACTS), mart.stored(tables.GOALS)
        ).collect()
        assert sum(row.with_goal_rows for row in yearly_coverage) == ROWS / 100


def test_fixture_corrections_do_not_shuffle_unchanged_matches(large, mart):
    matches_df = mart.stored(tables.MATCHES)
    with shuffling_under(large, KEY_BYTES):
        changes = find_fixture_corrections(
            matches_df, matches_df.where("date != '1960-01-01'")
        ).collect()
        assert [row.change for row in changes] == ["withdrawn"]


def test_network_preaggregates_edges_before_shuffle(spark):
    session = spark.newSession()
    num_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 4 * num_cores)
    nodes_df = session.range(100).toDF("name")
    edges_df = session.range(10_000).selectExpr(
        "id % 100 source", "id DIV 100 target", "1D weight"
    )
    with open_network(nodes_df, "name", edges_df, links_per_shard=20) as network:
        assert (
            network.links.select(F.spark_partition_id()).distinct().count() <= num_cores
        )
        assert to_multiset(
            network.inflow(network.nodes, F.lit(1.0)).select("inflow")
        ) == {(100.0,): 100}


def test_duplicate_detection_shuffles_short_hashes(large):
    keys_df = large.range(0, ROWS + 10, 1, 1).selectExpr(
        f"sha2(string(id % {ROWS}), 256) AS key"
    )
    with shuffling_under(large, 10):
        assert keys_df.agg(sieve.distinct_count(keys_df, "key")).first()[0] == ROWS


def test_short_hash_collisions_do_not_merge_distinct_keys(large, monkeypatch):
    monkeypatch.setattr(sieve, "_SHORT_HASH_MASK", 63)
    keys_df = large.range(60).selectExpr("nullif(id % 50, 0) AS key")
    assert keys_df.agg(sieve.distinct_count(keys_df, "key")).first()[0] == 49
    assert to_multiset(sieve.drop_duplicate_rows(keys_df)) == to_multiset(
        keys_df.distinct()
    )


def test_repair_with_small_name_map_writes_rows_once_and_compactly(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    df = session.range(0, ROWS, 1, 1).selectExpr(
        "'AVALON' team", "sha2(string(id), 256) key"
    )
    name_map_df = materialize(
        session.sql("SELECT 'AVALON' raw_name, 'Avalon' canonical_name")
    )
    scratch_dir = get_process_scratch_dir(session)
    size_before = scratch_dir.size()
    repaired_df = repair_names_with_prefilter(df, name_map_df, ["team"])
    assert scratch_dir.size() - size_before < ROWS * KEY_BYTES * 0.75
    assert to_multiset(repaired_df) == to_multiset(
        repair_names(df, name_map_df, ["team"])
    )


def make_goals_with_team_name(spark, team_name: str):
    """Build goals with the name in one team column per row (round-robin), and a few in all three."""
    # Scorer names are synthetic: hashes, so that they don't compress in a shuffle.
    return spark.range(0, ROWS, 1, 1).selectExpr(
        "date'1950' AS date",
        *[
            f"if(id % 3 = {index} OR id < 9, '{team_name}', 'Borduria') AS {column}"
            for index, column in enumerate(GOAL_TEAM_COLUMNS)
        ],
        "sha2(string(id), 256) AS scorer",
        "'10' AS minute",
        "false AS own_goal",
        "false AS penalty",
    )


def test_row_with_one_miscased_name_is_shuffled_once(large):
    name_map_df = large.sql("SELECT 'AVALON' AS raw_name, 'Avalon' AS canonical_name")
    with shuffling_under(large, 2 * KEY_BYTES):
        repaired_df = repair_names_with_prefilter(
            make_goals_with_team_name(large, " AVALON"), name_map_df, GOAL_TEAM_COLUMNS
        )
        assert to_multiset(repaired_df) == to_multiset(
            make_goals_with_team_name(large, "Avalon")
        )


def test_goal_with_one_former_name_is_shuffled_once(large):
    raw_tables = {
        "goalscorers": make_goals_with_team_name(large, "Old Avalon"),
        "former_names": large.sql(
            "SELECT 'Avalon' current, 'Old Avalon' former, date'1940' start_date, "
            "date'1960' end_date"
        ),
    }
    name_map_df = large.sql("SELECT 'AVALON' AS raw_name, 'Avalon' AS canonical_name")
    with shuffling_under(large, 2 * KEY_BYTES):
        goals_df = clean_goals(Delivery(raw_tables.get), name_map_df).select(
            *GOAL_TEAM_COLUMNS, "scorer"
        )
        assert to_multiset(goals_df) == to_multiset(
            make_goals_with_team_name(large, "Avalon").select(goals_df.columns)
        )


def test_edge_case_goal_reconciliation_agrees_with_sql_without_broadcast(
    large, awkward_dir
):
    assert_agrees_with_sql(large, awkward_dir, "goal_score_reconciliation")
