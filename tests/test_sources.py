"""Tests for reading deliveries, writing warehouse tables and managing scratch storage."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException

from matchmart.operators.frames import create_literal_df
from matchmart.sources import scratch
from matchmart.sources.delivery import RAW_SCHEMAS, Delivery
from matchmart.sources.files import ManagedFolder
from matchmart.sources.table import Field, SchemaMismatchError, Table
from matchmart.sources.warehouse import Warehouse
from tests.support import to_multiset

SCORES = Table(
    "silver",
    "scores",
    "A team's points.",
    key=("team",),
    fields=(Field("team", "string", "Who."), Field("points", "int", "How many.")),
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture
def scores(spark):
    return lambda *rows: create_literal_df(spark, rows, "team string, points bigint")


def test_create_makes_empty_table_and_is_idempotent(warehouse, scores):
    warehouse.create(SCORES)
    assert warehouse.read(SCORES).isEmpty() and not warehouse.is_loaded(SCORES)
    warehouse.sync(SCORES, scores(("a", 1)))
    warehouse.create(replace(SCORES, comment="Another."))
    assert to_multiset(warehouse.read(SCORES)) == to_multiset([("a", 1)])
    assert warehouse.describe(SCORES) == SCORES


def test_create_rejects_schema_mismatch(warehouse):
    warehouse.create(SCORES)
    with pytest.raises(SchemaMismatchError, match="points"):
        warehouse.create(replace(SCORES, fields=SCORES.pick("team")))


def test_sync_updates_inserts_and_deletes(warehouse, scores):
    initial_df = warehouse.sync(SCORES, scores(("kept", 1), ("gone", 2), (None, 3)))
    source_rows = [("kept", 5), ("new", 6), ("new", 6), (None, 3)]
    for _ in range(2):
        assert to_multiset(warehouse.sync(SCORES, scores(*source_rows))) == to_multiset(
            source_rows
        )
    assert initial_df.count() == 3
    assert len(warehouse.superseded(SCORES)) == 2


def test_upsert_never_deletes_and_patch_only_changes_affected_keys(warehouse, scores):
    warehouse.upsert(SCORES, scores(("a", 1), ("b", 2)))
    stored_df = warehouse.upsert(SCORES, scores(("b", 3), ("c", 4)))
    assert to_multiset(stored_df) == to_multiset([("a", 1), ("b", 3), ("c", 4)])
    stored_df = warehouse.patch(
        SCORES, scores(("a", 0), ("b", 0)), scores(("b", 7), ("c", 8))
    )
    assert to_multiset(stored_df) == to_multiset([("b", 7), ("c", 4)])


def test_failed_load_leaves_table_unchanged(warehouse, scores):
    warehouse.sync(SCORES, scores(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        warehouse.sync(SCORES, scores(("b", 2), ("c", 2**40)).repartition(2))
    assert to_multiset(warehouse.read(SCORES)) == to_multiset([("a", 1)])
    assert to_multiset(warehouse.sync(SCORES, scores(("b", 2)))) == to_multiset(
        [("b", 2)]
    )


def test_read_ignores_version_without_success_marker(warehouse, scores):
    warehouse.sync(SCORES, scores(("a", 1)))
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer = scores(("b", 2)).write.option(success_marker_option, False)
    writer.parquet(f"{warehouse.root.uri}/silver/scores/v0000000002")
    assert to_multiset(warehouse.read(SCORES)) == to_multiset([("a", 1)])


def test_comments_are_persisted_in_parquet_and_catalog(spark, warehouse, scores):
    stored_df = warehouse.sync(SCORES, scores(("a", 1)))
    assert (
        spark.read.parquet(*map(unquote, stored_df.inputFiles())).schema
        == SCORES.schema
    )
    table_name = warehouse.register(SCORES, "league")
    assert spark.catalog.getTable(table_name).description == SCORES.comment
    comments = [column.description for column in spark.catalog.listColumns(table_name)]
    assert comments == ["Who.", "How many."]
    assert to_multiset(spark.table(table_name)) == to_multiset([("a", 1)])
    warehouse.sync(SCORES, scores(("b", 2)))
    assert to_multiset(
        spark.table(warehouse.register(SCORES, "league"))
    ) == to_multiset([("b", 2)])


def test_published_layer_reflects_loads_from_any_warehouse_instance(
    spark, warehouse, scores
):
    warehouse.publish("silver", "followed")
    assert spark.catalog.getDatabase("followed").description
    for points in (1, 2):
        Warehouse(spark, warehouse.root.uri).sync(SCORES, scores(("a", points)))
        assert to_multiset(spark.table("followed.scores")) == to_multiset(
            [("a", points)]
        )
    evolved_table = replace(
        SCORES, fields=(*SCORES.fields, Field("twice", "int", "Doubled."))
    )
    warehouse.migrate(
        evolved_table, scores(("a", 2)).selectExpr("*", "2 * points AS twice")
    )
    assert to_multiset(spark.table("followed.scores")) == to_multiset([("a", 2, 4)])
    assert spark.catalog.listColumns("followed.scores")[-1].description == "Doubled."


def test_promoted_version_is_not_eligible_for_expiry(warehouse, scores):
    warehouse.sync(SCORES, scores(("a", 1)))
    warehouse.promote([SCORES])
    warehouse.sync(SCORES, scores(("a", 2)))
    assert not warehouse.superseded(SCORES)
    warehouse.promote([SCORES])
    assert len(warehouse.superseded(SCORES)) == 1


def test_workspace_deletes_files_on_release_and_on_exit(spark):
    def files_exist(df):
        return [
            Path(unquote(file.removeprefix("file:"))).exists()
            for file in df.inputFiles()
        ]

    original_conf = spark.conf.getAll
    with scratch.workspace(spark) as workspace:
        released_df, retained_df = (
            workspace.store(spark.range(0, 3, 1, 1)) for _ in range(2)
        )
        workspace.release(released_df)
        assert (files_exist(released_df), files_exist(retained_df)) == ([False], [True])
    assert files_exist(retained_df) == [False] and spark.conf.getAll == original_conf


def test_run_id_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        Warehouse(spark, str(tmp_path), run_id="x/../../y")


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_delivery_reads_same_rows_from_other_file_formats(
    spark, awkward_dir, tmp_path, file_format
):
    original = Delivery.from_folder(spark, awkward_dir)
    converted = Delivery.from_folder(spark, str(tmp_path), file_format)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    for name in ("raw_results", "goalscorers", "cup_roster"):
        df = original.read(name)
        path = str(tmp_path / f"{name}.{file_format}")
        df.write.save(path, file_format, header=True, **whitespace_options)
        assert to_multiset(converted.read(name)) == to_multiset(
            df.replace("", None) if file_format == "csv" else df
        )


def test_delivery_reads_from_catalog(spark, small_dir):
    original = Delivery.from_folder(spark, small_dir)
    for name in RAW_SCHEMAS:
        original.read(name).createOrReplaceGlobalTempView(name)
    assert to_multiset(
        Delivery.from_catalog(spark, "global_temp").roster
    ) == to_multiset(original.roster)


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "hdfs://shared/checkpoints"}
    )
    assert scratch.get_checkpoint_dir(stub_session) == "hdfs://shared/checkpoints"
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_mode_requires_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_removing_managed_folder_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    folder = ManagedFolder(spark, str(tmp_path), "ours")
    (folder / "note").write_text("drop")
    assert Path(folder.uri, "note").read_text() == "drop"
    folder.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
