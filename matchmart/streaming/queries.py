"""Entry points that replay a folder of raw tables through a streaming job and return its output.

They write to scratch space. ``python -m matchmart stream`` runs the same jobs on a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans.mart import Mart
from matchmart.plans.tables import NAME_MAP
from matchmart.sources.warehouse import Warehouse
from matchmart.streaming import reports, results
from matchmart.streaming.replay import StreamReplay


def stream_silver_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean results incrementally, producing the same rows as a full load."""
    mart = Mart.open(spark, data_dir)
    replay = StreamReplay(spark, data_dir)
    name_map_df = mart.stored(NAME_MAP)
    job = results.matches_job(
        replay.streams.results, mart.delivery, name_map_df, mart.warehouse
    )
    return replay.run(job)


def stream_team_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the team name map, updating canonical spellings as their counts change."""
    replay = StreamReplay(spark, data_dir)
    return replay.run(results.name_map_job(replay.streams.results, Warehouse(spark)))


def stream_goals_with_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the goals and results streams to enrich each goal with its match's tournament."""
    replay = StreamReplay(spark, data_dir)
    goals_df = replay.streams.goals
    results_df = replay.streams.results
    return replay.run(
        results.tournament_goals_job(goals_df, results_df, Warehouse(spark))
    )


def stream_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest result for each fixture from notices, scores and corrections."""
    replay = StreamReplay(spark, data_dir)
    return replay.run(reports.latest_reports_job(replay.streams.feed, Warehouse(spark)))


def stream_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running team totals, retracting scores that are corrected or voided."""
    replay = StreamReplay(spark, data_dir)
    return replay.run(reports.team_totals_job(replay.streams.feed, Warehouse(spark)))


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's data quality issues per day to detect a bad source between refreshes."""
    replay = StreamReplay(spark, data_dir)
    return replay.run(reports.feed_quality_job(replay.streams.feed, Warehouse(spark)))
