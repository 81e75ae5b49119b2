"""Test the CLI end to end, from raw input files to query results."""

from __future__ import annotations

import pytest

from matchmart.cli import EXIT_QUALITY_GATE_FAILED, main
from matchmart.plans.tables import (
    ALL_TABLES,
    GOALS,
    GOLD_TABLES,
    MATCHES,
    NAME_MAP,
    SILVER_TABLES,
)
from matchmart.registry import discover_queries
from matchmart.sources.warehouse import Warehouse
from tests.support import to_multiset, make_valid_roster, write_rows, write_tables
from tests.worked_example import RESULTS, TABLES


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("raw"), **TABLES | {"cup_roster": make_valid_roster()}
    )


@pytest.fixture(scope="module")
def warehouse_dir(spark, raw_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["refresh", "--input", raw_dir, "--warehouse", path]) == 0
    return path


def test_list_prints_all_queries(capsys):
    main(["list"])
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= set(discover_queries())


def test_failed_quality_gate_sets_exit_code(spark, empty_dir, tmp_path):
    assert (
        main(["refresh", "--input", empty_dir, "--warehouse", str(tmp_path)])
        == EXIT_QUALITY_GATE_FAILED
    )
    assert (
        main(["promote", "--input", empty_dir, "--warehouse", str(tmp_path)])
        == EXIT_QUALITY_GATE_FAILED
    )
    assert not Warehouse(spark, str(tmp_path)).promoted()


def test_stepwise_load_matches_full_refresh(spark, raw_dir, warehouse_dir, tmp_path):
    path_args = ["--input", raw_dir, "--warehouse", str(tmp_path)]
    for layer, layer_tables in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        assert main(["load", *[table.name for table in layer_tables], *path_args]) == 0
        assert main(["check", layer, *path_args]) == 0
    assert main(["promote", *path_args]) == 0
    stepwise = Warehouse(spark, str(tmp_path))
    refreshed = Warehouse(spark, warehouse_dir)
    for table in ALL_TABLES:
        assert to_multiset(stepwise.read(table)) == to_multiset(refreshed.read(table))
        assert stepwise.is_promoted(table)
    assert (
        main(["check", "silver", "--count-casing-twins", *path_args])
        == EXIT_QUALITY_GATE_FAILED
    )


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["sql", "SELECT max_by(team, win_pct) FROM gold.dim_team_stats"], "Carpania"),
        (["review"], "neutral_not_null"),
        (["describe"], "Goals scored per match."),
    ],
)
def test_warehouse_read_commands_print_expected_output(
    warehouse_dir, capsys, command, expected
):
    main([*command, "--warehouse", warehouse_dir])
    assert expected in capsys.readouterr().out


def test_run_writes_full_report_to_output_path(spark, warehouse_dir, tmp_path):
    main(
        [
            "run",
            "head_to_head",
            "--input",
            warehouse_dir,
            "--output",
            str(tmp_path / "pairs"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == 5


def test_run_persists_job_table_for_sql_queries(spark, raw_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    main(["run", "rejected_results", "--input", raw_dir, *warehouse_args])
    main(
        [
            "sql",
            "SELECT upper(max(reason)) FROM silver.rejected_results",
            *warehouse_args,
        ]
    )
    assert "UNPARSED_DATE" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["run", "head_to_head", "--input", raw_dir, *warehouse_args])


def test_tables_loaded_together_share_one_name_map(spark, raw_dir, tmp_path):
    main(
        [
            "load",
            MATCHES.name,
            GOALS.name,
            "--input",
            raw_dir,
            "--warehouse",
            str(tmp_path),
        ]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert set(warehouse.loaded_tables()) == {NAME_MAP, MATCHES, GOALS}
    assert not warehouse.superseded(NAME_MAP)


def test_stream_processes_available_landing_files(
    raw_dir, warehouse_dir, tmp_path, capsys
):
    write_rows(tmp_path / "raw_results" / "first.parquet", "raw_results", RESULTS)
    path_args = [
        "--landing",
        str(tmp_path),
        "--lookups",
        raw_dir,
        "--warehouse",
        warehouse_dir,
    ]
    main(["stream", "matches", *path_args])
    assert "Lone Isle" in capsys.readouterr().out
