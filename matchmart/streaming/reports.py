"""Streaming jobs over match reports, which can be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.measures import is_played, safe_ratio
from matchmart.functions.parsing import is_day_first
from matchmart.functions.text import is_all_caps
from matchmart.operators.frames import union_all
from matchmart.operators.merge import semi_join_keys
from matchmart.operators.sides import is_win, played_sides
from matchmart.plans.feed import (
    REPORT_FIXTURE_KEY,
    REPORT_TEAM_KEYS,
    latest_reports,
    with_typed_columns,
)
from matchmart.sources.warehouse import Warehouse
from matchmart.streaming.dedupe import deduplicate_stream
from matchmart.streaming.sinks import StreamJob, UpsertTable
from matchmart.streaming.tables import (
    COUNTED_SCORES,
    FEED_QUALITY,
    LATEST_REPORTS,
    TEAM_TOTALS,
)


def latest_reports_job(feed_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts the latest result for each fixture."""
    latest_table = UpsertTable(warehouse, LATEST_REPORTS)
    return StreamJob(
        warehouse.spark, latest_table.writer(latest_reports(feed_df)), latest_table.read
    )


def team_totals_job(feed_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains team totals, retracting corrected or voided scores.

    Each micro-batch adds its fixtures' new scores to the team totals and subtracts the previously
    counted scores. It reads both tables as of the start of the batch, so retries are idempotent.
    """
    totals_table = UpsertTable(warehouse, TEAM_TOTALS)
    scores_table = UpsertTable(warehouse, COUNTED_SCORES)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        teams_df = batch_df.select(
            F.explode(F.array(*REPORT_TEAM_KEYS)).alias("team_key")
        )
        old_totals_df = semi_join_keys(
            totals_table.read(batch_id, near=teams_df), teams_df, TEAM_TOTALS.key
        )
        old_scores_df = semi_join_keys(
            scores_table.read(batch_id, near=batch_df), batch_df, REPORT_FIXTURE_KEY
        )
        additions_df = _compute_team_deltas(batch_df, 1)
        retractions_df = _compute_team_deltas(old_scores_df, -1)
        new_totals_df = (
            union_all([old_totals_df, additions_df, retractions_df])
            .groupBy("team_key")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in additions_df.columns
                    if name != "team_key"
                ]
            )
        )
        scores_table.upsert(batch_df, batch_id)
        totals_table.upsert(
            new_totals_df.withColumn("win_pct", safe_ratio("wins", "matches_played")),
            batch_id,
        )

    writer = totals_table.writer(
        latest_reports(feed_df).select(*COUNTED_SCORES.columns), update_totals
    )
    return StreamJob(
        warehouse.spark, writer, lambda: totals_table.read().where("matches_played > 0")
    )


def feed_quality_job(feed_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that counts known data quality issues per report date.

    Deduplication state is based on each report's quality flags rather than its raw text.
    """
    quality_flags = {
        "day_first_dates": is_day_first("raw.date"),
        "unparsed_dates": F.isnull("date"),
        "missing_scores": ~is_played(),
        "missing_teams": F.isnull("home_key") | F.isnull("away_key"),
        "unparsed_neutral": F.isnull("neutral"),
        "all_caps_names": is_all_caps("raw.home_team") | is_all_caps("raw.away_team"),
    }
    flagged_df = with_typed_columns(feed_df).select(
        "report_id",
        F.col("reported_at").cast("date").alias("report_day"),
        *[flag.alias(name) for name, flag in quality_flags.items()],
    )
    daily_counts_df = (
        deduplicate_stream(flagged_df)
        .groupBy("report_day")
        .agg(
            F.count("*").alias("reports"),
            *[F.count_if(name).alias(name) for name in quality_flags],
        )
    )
    quality_table = UpsertTable(warehouse, FEED_QUALITY)
    return StreamJob(
        warehouse.spark, quality_table.writer(daily_counts_df), quality_table.read
    )


def _compute_team_deltas(fixtures_df: DataFrame, sign: int) -> DataFrame:
    """Return one row of metric deltas per team and played fixture, multiplied by ``sign``."""
    metric_exprs = {
        "matches_played": F.lit(1),
        "wins": is_win(),
        "draws": F.col("result") == "D",
        "losses": F.col("result") == "L",
        "clean_sheets": F.col("goals_against") == 0,
        "goals_for": F.col("goals_for"),
        "goals_against": F.col("goals_against"),
    }
    return played_sides(fixtures_df, REPORT_TEAM_KEYS).select(
        F.col("team").alias("team_key"),
        *[
            (expr.cast("bigint") * sign).alias(name)
            for name, expr in metric_exprs.items()
        ],
    )
