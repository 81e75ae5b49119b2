"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import matchmart
from matchmart.functions.dates import is_on_or_after_day
from matchmart.operators import graph
from matchmart.operators.casing import repair_names
from matchmart.operators.lookups import rename_as_of
from matchmart.operators.merge import diff_by_key
from matchmart.operators.skew import sharded_join
from matchmart.plans import tables
from matchmart.plans.mart import Mart
from matchmart.registry import discover_queries
from matchmart.sources.scratch import materialize
from tests.support import day

REPORTS = sorted(set(discover_queries("analytics")) - {"fixture_score_history"})
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.fixture(scope="module")
def mart(spark, small_dir):
    loaded_mart = Mart.open(spark, small_dir)
    loaded_mart.load(*tables.ALL_TABLES)
    loaded_mart.warehouse.promote(tables.ALL_TABLES)
    return loaded_mart


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with auto-broadcast disabled and 64 KB AQE partition and skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with auto-broadcast and AQE disabled, as in large stateful streams."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", tables.ALL_TABLES, ids=lambda table: table.name)
def test_table_loads_use_only_scalable_operators(mart, table):
    plan = get_physical_plan(mart.derive(table))
    assert not [operator for operator in UNSCALABLE_PLAN_NODES if operator in plan]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_only_scalable_operators_without_broadcasts(cramped, mart, name):
    plan = get_physical_plan(discover_queries()[name](cramped, mart.warehouse.root.uri))
    assert not [
        operator
        for operator in (*UNSCALABLE_PLAN_NODES, "Broadcast")
        if operator in plan
    ]


def test_year_filter_is_pushed_down_to_goals_scan(mart, capsys):
    mart.derive(tables.GOALS).explain("formatted")
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(date,1930-01-01", capsys.readouterr().out
    )


def test_goals_are_shuffled_once_with_small_lookup_tables(mart):
    assert (
        get_physical_plan(mart.derive(tables.GOALS)).count("Exchange hashpartitioning")
        == 1
    )


def test_recent_form_is_limited_to_twenty_matches_before_shuffle(mart):
    plan = get_physical_plan(mart.derive(tables.TEAM_STATS))
    assert re.search(
        r"Exchange hashpartitioning\(team.*\n.*WindowGroupLimit.*20, Partial", plan
    )
    assert "city" not in plan


@pytest.mark.parametrize("city", ["md5(string(id))", "'always the same'"])
def test_lookup_joins_spread_hot_key_across_partitions(unaided, city):
    team_expr = "if(id % 3 = 0, 'HOT', concat('team ', id)) AS team"
    skewed_df = unaided.range(0, 90_000, 1, 32).selectExpr(
        team_expr, f"{city} AS city", "date'2020' AS date"
    )
    names_df = unaided.range(1).selectExpr(
        "'HOT' AS raw_name", "'Hot' AS canonical_name"
    )
    renames_df = unaided.range(1).selectExpr(
        "'Warm'", "'Hot'", "date'2000'", "date'9000'"
    )
    renames_df = renames_df.toDF("current", "former", "start_date", "end_date")
    repaired_df = repair_names(skewed_df, materialize(names_df), ["team"])
    renamed_df = rename_as_of(repaired_df, materialize(renames_df), ["team"])
    assert sum(row.team == "Warm" for row in renamed_df.collect()) == 30_000
    assert get_physical_plan(renamed_df).count("SortMergeJoin") == 2
    for joined_df in (repaired_df, renamed_df):
        rows_per_partition = Counter(joined_df.select(F.spark_partition_id()).collect())
        assert max(rows_per_partition.values()) < 9_000


def test_date_cutoff_prunes_decade_partitions(mart, capsys):
    filtered_df = mart.stored(tables.MATCH_FACTS).where(
        is_on_or_after_day(day("2018-01-01"))
    )
    filtered_df.explain("formatted")
    assert re.search(r"PartitionFilters.*decade#\d+ > 2008", capsys.readouterr().out)
    assert (
        filtered_df.count()
        == mart.stored(tables.MATCHES).where("year >= 2018").count()
        > 0
    )


def test_diff_by_key_shuffles_on_keys_and_row_hashes_only(mart):
    matches_df = mart.stored(tables.MATCHES)
    plan = get_physical_plan(
        diff_by_key(matches_df, mart.stored(tables.MATCH_FACTS), tables.MATCHES.key)
    )
    shuffle_keys = " ".join(re.findall(r"Exchange hashpartitioning\((.*?)\)", plan))
    assert set(re.findall(r"(\w+)#", shuffle_keys)) == {"match_id", "_digest"}


@pytest.mark.parametrize("job", [graph.follow_chains, graph.component_roots])
def test_star_graph_hub_is_spread_across_partitions(unaided, monkeypatch, job):
    rows_per_partition = []

    def instrumented_join(*args):
        joined_df = sharded_join(*args)
        partition_ids = joined_df.select(
            F.spark_partition_id().alias("task"), "*"
        ).toArrow()["task"]
        rows_per_partition.extend(Counter(partition_ids.to_pylist()).values())
        return joined_df

    monkeypatch.setattr(graph, "sharded_join", instrumented_join)
    star_edges_df = unaided.range(1, 30_001, 1, 4).selectExpr(
        "id AS node", "if(id = 1, 0L, 1L) AS target"
    )
    assert Counter(job(star_edges_df).toArrow()[1].to_pylist()) == {0: 30_000}
    assert max(rows_per_partition) < 3_000


def test_source_code_avoids_forbidden_spark_apis():
    forbidden_pattern = re.compile(
        r"broadcast\(|crossJoin|localCheckpoint|toPandas|\.rdd\b"
    )
    source_files = Path(matchmart.__file__).parent.rglob("*.py")
    assert not [
        path.name
        for path in source_files
        if forbidden_pattern.search(path.read_text(encoding="utf-8"))
    ]
