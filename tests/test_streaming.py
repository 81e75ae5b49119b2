"""Micro-batch tests for the streaming jobs. Each step rebuilds its job to simulate a restart."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException

from matchmart.operators import skew
from matchmart.operators.frames import create_literal_df
from matchmart.plans.mart import Mart
from matchmart.plans.tables import MATCHES, NAME_MAP
from matchmart.sources.delivery import Delivery
from matchmart.sources.warehouse import Warehouse
from matchmart.streaming import reports, results
from matchmart.streaming.replay import StreamReplay
from matchmart.streaming.sinks import UpsertTable
from matchmart.streaming.tables import TEAM_TOTALS
from tests.support import (
    to_multiset,
    day,
    parse_timestamp,
    result,
    write_rows,
    write_tables,
)
from tests.worked_example import RESULTS, TABLES


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def step(spark, tmp_path):
    """Return a helper that lands rows, runs a job on all available input and reads its output."""
    file_counter = itertools.count()

    def land_and_run(build_job, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_rows(
                tmp_path / "landing" / table / f"{next(file_counter)}.parquet",
                table,
                rows,
            )
        job = build_job(Delivery.from_landing(spark, str(tmp_path / "landing")))
        job.catch_up()
        return job.read()

    return land_and_run


def report(report_id, issued_at, *fields):
    return (report_id, parse_timestamp(issued_at), *result(*fields))


def test_matches_are_deduplicated_across_batches(spark, step, warehouse, tmp_path):
    mart = Mart.open(spark, write_tables(tmp_path / "raw", **TABLES))

    def build_job(streams):
        return results.matches_job(
            streams.results, mart.delivery, mart.stored(NAME_MAP), warehouse
        )

    assert step(build_job, raw_results=RESULTS[:1] * 50).count() == 1
    assert to_multiset(step(build_job, raw_results=RESULTS[::-1])) == to_multiset(
        mart.rows(MATCHES)
    )


def test_new_canonical_name_applies_to_all_spellings(step, warehouse):
    def build_job(streams):
        return results.name_map_job(streams.results, warehouse)

    initial_df = step(build_job, raw_results=[result(None, "ISLE", "Other")])
    assert to_multiset(initial_df) == to_multiset(
        [("ISLE", "Isle", 1), ("Other", "Other", 1)]
    )
    updated_df = step(build_job, raw_results=[result(None, "isle", " isle")])
    assert to_multiset(updated_df) == to_multiset(
        [("ISLE", "isle", 1), ("isle", "isle", 2), ("Other", "Other", 1)]
    )


def test_goals_join_results_in_either_arrival_order(step, warehouse, monkeypatch):
    def build_job(streams):
        return results.tournament_goals_job(streams.goals, streams.results, warehouse)

    def make_goals(home_team):
        return [
            (day("2000-01-01"), home_team, "B", "B", "P", str(m), False, None)
            for m in range(9)
        ]

    early_result = result("2000-01-01", "Early", "B")
    late_result = result("01/01/2000", " LATE", "B")
    assert step(
        build_job, goalscorers=make_goals("Late"), raw_results=[early_result]
    ).isEmpty()
    joined_df = step(
        build_job,
        goalscorers=make_goals("Early") + make_goals("late"),
        raw_results=[late_result, early_result],
    )
    expected = itertools.product(["early", "late"], range(9))
    assert to_multiset(joined_df.select("home_key", "minute")) == to_multiset(expected)

    bucket_counts = []

    def spy_crowded_keys(df, key, crowded_keys=skew.crowded_keys):
        bucket_counts.extend(row.shards for row in crowded_keys(df, key).collect())
        return crowded_keys(df, key)

    monkeypatch.setattr(skew, "is_broadcastable", lambda lookup: False)
    monkeypatch.setattr(skew, "crowded_keys", spy_crowded_keys)
    skewed_goals = [
        (day("2000-01-01"), "Early", "B", "B", "Q", str(m), False, None)
        for m in range(640)
    ]
    assert step(build_job, goalscorers=skewed_goals).count() == 18 + 640
    assert max(bucket_counts) == 32


def test_file_with_old_modification_time_is_processed(step, warehouse, tmp_path):
    def build_job(streams):
        return results.name_map_job(streams.results, warehouse)

    step(build_job, raw_results=[result(None, "New", None)])
    old_file = tmp_path / "landing" / "raw_results" / "old.parquet"
    write_rows(old_file, "raw_results", [result(None, "Old", None)])
    os.utime(old_file, (0, parse_timestamp("2001-01-01").timestamp()))
    assert to_multiset(step(build_job).select("raw_name")) == to_multiset(
        [("New",), ("Old",)]
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_splits_input_into_multiple_batches(spark, warehouse, tmp_path, files):
    rows = [result(None, f"Team {i}", None) for i in range(6)]
    for part in range(files):
        path = tmp_path / "raw" / "raw_results.parquet" / f"{part}.parquet"
        write_rows(path, "raw_results", rows[part::files])
    replay = StreamReplay(spark, str(tmp_path / "raw"))
    job = results.name_map_job(replay.streams.results, warehouse)
    job.run_one_batch()
    assert job.read().count() == 2
    assert to_multiset(replay.run(job).select("occurrences")) == to_multiset([(1,)] * 6)


def test_job_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, warehouse, tmp_path
):
    replay = StreamReplay(spark, write_tables(tmp_path / "raw", **TABLES))
    job = results.name_map_job(replay.streams.results, warehouse)
    original_conf = spark.conf.getAll
    job.run_one_batch(state_partitions=3)
    job.catch_up()
    state_dir = (
        tmp_path / "warehouse" / "live" / "team_name_map" / "_checkpoint" / "state"
    )
    assert {file.parent.name for file in state_dir.rglob("3.changelog")} == {
        "0",
        "1",
        "2",
    }
    assert spark.conf.getAll == original_conf


def test_out_of_order_report_does_not_overwrite_latest(step, warehouse):
    def build_job(streams):
        return reports.latest_reports_job(streams.feed, warehouse)

    step(
        build_job,
        result_feed=[report(1, "2025-01-02", "2000-01-01", "A", "B", "NA", "NA")],
    )
    latest_df = step(
        build_job,
        result_feed=[report(2, "2025-01-01", "01/01/2000", "a ", "b", "3", "0")],
    )
    assert to_multiset(latest_df.select("report_id", "home_score")) == to_multiset(
        [(1, None)]
    )


def test_scores_are_retracted_exactly_once_on_batch_retry(step, warehouse, monkeypatch):
    def build_job(streams):
        return reports.team_totals_job(streams.feed, warehouse)

    def upsert_then_crash(sink, df, batch_id, upsert=UpsertTable.upsert):
        upsert(sink, df, batch_id)
        if sink.table == TEAM_TOTALS:
            raise OSError("lost after writing, before committing")

    initial_reports = [
        report(n, "2025-01-01", "2000-01-01", "A", away) for n, away in enumerate("BC")
    ]
    assert (
        step(build_job, result_feed=initial_reports)
        .where("team_key = 'a'")
        .first()
        .wins
        == 2
    )
    correction = report(3, "2025-01-02", "2000-01-01", "A", "B", "0", "2")
    retraction = report(4, "2025-01-02", "2000-01-01", "A", "C", "NA", "NA")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_crash)
        step(build_job, result_feed=[correction, retraction])
    expected = [("a", 1, 0, 0, 1, 0, 0, 2, 0.0), ("b", 1, 1, 0, 0, 1, 2, 0, 1.0)]
    assert to_multiset(step(build_job, result_feed=initial_reports)) == to_multiset(
        expected
    )


def test_redelivered_report_is_counted_once_on_its_issue_date(step, warehouse):
    def build_job(streams):
        return reports.feed_quality_job(streams.feed, warehouse)

    old_report = report(1, "2024-01-01", "?", "AB", None)
    new_report = report(2, "2026-01-01", "?", "A", "B")
    step(build_job, result_feed=[old_report, new_report])
    counts_df = step(
        build_job,
        result_feed=[old_report, report(3, "2024-01-01 23:59", "01/01/2000", "A", "B")],
    )
    assert to_multiset(counts_df) == to_multiset(
        [
            (day("2024-01-01"), 2, 1, 1, 0, 1, 0, 1),
            (day("2026-01-01"), 1, 0, 1, 0, 0, 0, 0),
        ]
    )


def test_compaction_preserves_rows_and_limits_directories_read(spark, warehouse):
    table = UpsertTable(warehouse, NAME_MAP, compact_every=3)
    expected = {}
    for batch_id in range(7):
        expected_before = dict(expected)
        updates = {
            "always": None if batch_id % 2 else str(batch_id),
            f"once {batch_id}": "x",
        }
        table.upsert(
            create_literal_df(spark, updates.items(), NAME_MAP.schema), batch_id
        )
        expected |= updates
        assert dict(table.read().collect()) == expected
        assert dict(table.read(before_batch=batch_id).collect()) == expected_before
        assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 3
    active_dirs = {
        file.split("/")[-2]
        for file in table.read().inputFiles() + table.read(6).inputFiles()
    }
    expired_dirs = {folder.split("/")[-1] for folder in table.superseded()}
    assert (
        expired_dirs
        and not expired_dirs & active_dirs
        and len(expired_dirs | active_dirs) == 7
    )


def test_small_batch_avoids_full_scan_and_rewrite_of_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = UpsertTable(Warehouse(session, str(tmp_path)), NAME_MAP, compact_every=2)
    name_exprs = ["string(id) AS raw_name", "'old' AS canonical_name"]
    table.upsert(session.range(0, 400_000, 1, 1).selectExpr(name_exprs), 0)
    base_files = set(table.read().inputFiles())
    update_df = create_literal_df(session, [("7", "new")], NAME_MAP.schema)
    for batch_id in (1, 2, 3):
        table.upsert(update_df, batch_id)

    pruned_df = table.read(near=update_df)
    assert dict(pruned_df.collect())["7"] == "new" and base_files < set(
        pruned_df.inputFiles()
    )
    scans = pruned_df._jdf.queryExecution().executedPlan().collectLeaves()
    rows_scanned = [
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    ]
    assert sum(rows_scanned) < 50_000
