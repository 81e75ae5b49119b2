"""Streaming jobs over raw results and goals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import FIRST_YEAR, TEAM_COLUMNS
from matchmart.functions.dates import since_year
from matchmart.functions.parsing import parse_date, parse_int
from matchmart.functions.text import name_key
from matchmart.operators.casing import (
    count_spellings,
    select_canonical_names,
    repair_names,
)
from matchmart.operators.frames import union_all
from matchmart.operators.merge import upsert, semi_join_keys
from matchmart.operators.skew import SkewAwareNameJoiner, sharded_join
from matchmart.plans.feed import REPORT_FIXTURE_KEY, REPORT_TEAM_KEYS, with_team_keys
from matchmart.plans.silver import (
    filter_results_from_year,
    finalize_matches,
    get_shootout_winners,
)
from matchmart.sources.delivery import Delivery
from matchmart.sources.scratch import materialize, staged
from matchmart.sources.warehouse import Warehouse
from matchmart.streaming.dedupe import (
    deduplicate_by_digest,
    deduplicate_within_arrow_batches,
)
from matchmart.streaming.sinks import StreamJob, UpsertTable, append_job
from matchmart.streaming.tables import (
    GOAL_JOIN_BUFFER,
    LIVE_MATCHES,
    LIVE_NAME_MAP,
    TOURNAMENT_GOALS,
)


def matches_job(
    results_df: DataFrame,
    lookups: Delivery,
    name_map_df: DataFrame,
    warehouse: Warehouse,
) -> StreamJob:
    """Build a job that cleans incoming results with the batch transforms and appends new matches.

    The name map and the shootouts and former names in ``lookups`` are static while the job runs.
    ``lookups.results`` is only used to detect skewed team keys, in case a join needs salting.
    """
    winners_df = materialize(get_shootout_winners(lookups, name_map_df))
    joiner = SkewAwareNameJoiner(lookups.results, TEAM_COLUMNS)
    incoming_df = deduplicate_within_arrow_batches(filter_results_from_year(results_df))
    deduplicated_df = deduplicate_by_digest(
        repair_names(incoming_df, name_map_df, TEAM_COLUMNS, joiner)
    )
    matches_df = finalize_matches(
        deduplicated_df, winners_df, lookups.former_names, joiner
    )
    return append_job(matches_df, warehouse, LIVE_MATCHES)


def name_map_job(results_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that counts incoming spellings and recomputes the affected canonical names."""
    name_map_table = UpsertTable(warehouse, LIVE_NAME_MAP, locality=F.lower("raw_name"))

    def update_name_map(counts_df: DataFrame, batch_id: int) -> None:
        batch_names_df = counts_df.select(F.lower("raw_name").alias("mentioned"))
        is_same_name = F.lower("raw_name") == F.col("mentioned")
        variants_df = name_map_table.read(batch_id, near=counts_df).join(
            batch_names_df, is_same_name, "left_semi"
        )
        candidates_df = upsert(
            variants_df.drop("canonical_name"), counts_df, LIVE_NAME_MAP.key
        )
        name_map_table.upsert(select_canonical_names(candidates_df), batch_id)

    writer = name_map_table.writer(
        count_spellings([(results_df, TEAM_COLUMNS)]), update_name_map
    )
    return StreamJob(warehouse.spark, writer, name_map_table.read)


def tournament_goals_job(
    goals_df: DataFrame, results_df: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that enriches each goal with its match's tournament, in either arrival order.

    A buffer table stores each distinct goal and result, so duplicates never fan out in the join.
    Each micro-batch joins its new goals to all results for their fixtures, and its new results to
    previously buffered goals. These are batch joins, which salt any fixture key that becomes
    skewed. The buffer is read as of the start of the batch, so retries are idempotent.
    """
    fixture_key = F.struct(*REPORT_FIXTURE_KEY)
    buffer_table = UpsertTable(warehouse, GOAL_JOIN_BUFFER, locality=fixture_key)
    output_table = UpsertTable(warehouse, TOURNAMENT_GOALS)

    def join_goals(goal_source_df: DataFrame, result_source_df: DataFrame) -> DataFrame:
        left_df = (
            goal_source_df.where("is_goal")
            .drop("tournament_clean")
            .withColumn("fixture", fixture_key)
        )
        right_df = result_source_df.where("NOT is_goal").select(
            fixture_key.alias("fixture"), "tournament_clean"
        )
        return sharded_join(left_df, right_df, "fixture")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffered_df = semi_join_keys(
            buffer_table.read(batch_id, near=batch_df), batch_df, REPORT_FIXTURE_KEY
        )
        flagged_df = union_all(
            [
                batch_df.withColumn("is_new", F.lit(True)),
                buffered_df.withColumn("is_new", F.lit(False)),
            ]
        )
        deduplicated_df = flagged_df.groupBy(*GOAL_JOIN_BUFFER.key).agg(
            F.min("is_new").alias("is_new")
        )
        with staged(warehouse.spark, deduplicated_df) as staged_df:
            new_df = staged_df.where("is_new")
            old_df = staged_df.where("NOT is_new")
            output_table.upsert(
                join_goals(new_df, staged_df).unionByName(join_goals(old_df, new_df)),
                batch_id,
            )
            buffer_table.upsert(new_df, batch_id)

    goal_events_df = _key_by_fixture(goals_df).select(
        *REPORT_FIXTURE_KEY,
        name_key("team").alias("team_key"),
        F.trim("scorer").alias("scorer"),
        parse_int("minute").alias("minute"),
        "own_goal",
        "penalty",
    )
    result_events_df = _key_by_fixture(
        results_df.withColumn("date", parse_date("date"))
    ).select(*REPORT_FIXTURE_KEY, F.trim("tournament").alias("tournament_clean"))
    events_df = union_all(
        [
            goal_events_df.withColumn("is_goal", F.lit(True)),
            result_events_df.withColumn("is_goal", F.lit(False)),
        ]
    )
    return StreamJob(
        warehouse.spark,
        output_table.writer(events_df, process_batch),
        output_table.read,
    )


def _key_by_fixture(df: DataFrame) -> DataFrame:
    """Add the fixture join keys, dropping rows with null keys or dates before ``FIRST_YEAR``."""
    filtered_df = df.where(since_year("date", FIRST_YEAR))
    return with_team_keys(filtered_df).dropna(subset=list(REPORT_TEAM_KEYS))
