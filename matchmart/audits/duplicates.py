"""Audit the rows that the Silver load drops, deduplicates or cannot uniquely identify."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.domain import FIRST_YEAR, FIXTURE_KEY, TEAM_COLUMNS
from matchmart.functions.dates import since_year
from matchmart.functions.measures import (
    distinct_rows,
    sum_where,
    total,
    has_multiple_values,
)
from matchmart.functions.parsing import parse_date
from matchmart.functions.text import is_blank
from matchmart.operators.casing import repair_names_with_prefilter
from matchmart.operators.frames import union_all
from matchmart.operators.merge import semi_join_keys
from matchmart.operators.sides import TEAM_PAIR_COLUMNS, add_team_pair_columns
from matchmart.operators.sieve import LookupSpec, look_up, split_duplicate_candidates
from matchmart.operators.skew import SkewAwareNameJoiner, is_broadcastable
from matchmart.plans.mart import Mart
from matchmart.plans.silver import (
    build_former_name_lookup,
    deduplicate_results,
    get_shootout_winners,
)
from matchmart.plans.tables import MATCHES, SILVER
from matchmart.sources.delivery import RESULT_COLUMNS, Delivery
from matchmart.sources.scratch import materialize
from matchmart.sources.table import Field, Table
from matchmart.sources.warehouse import Warehouse

REJECTED_RESULTS = Table(
    SILVER,
    "rejected_results",
    "The raw results that lack a date in the covered years and so never reach the match table.",
    key=RESULT_COLUMNS,
    fields=(
        *[
            Field(name, "string", f"The result's {name}, as delivered.")
            for name in RESULT_COLUMNS
        ],
        Field("reason", "string", "What is wrong with the date."),
        Field("copies", "bigint", "How often the delivery holds this very row."),
    ),
)


def find_results_rejected_by_date(results: DataFrame) -> DataFrame:
    """Return each distinct raw result rejected for its date, with the reason and row count."""
    date = parse_date("date")
    reason = (
        F.when(is_blank("date"), "missing_date")
        .when(date.isNull(), "unparsed_date")
        .otherwise(f"before_{FIRST_YEAR}")
    )
    return (
        results.where(~since_year(date, FIRST_YEAR).eqNullSafe(True))
        .groupBy(*RESULT_COLUMNS)
        .agg(reason.alias("reason"), F.count("*").alias("copies"))
    )


def group_results_by_dedup_key(results: DataFrame, name_map: DataFrame) -> DataFrame:
    """Group raw results by the load's deduplication key, which applies after name repair.

    ``copies`` counts the rows in a group, ``raw_variants`` the distinct rows before repair, and
    ``miscased`` the rows with a team name that the repair changes beyond trimming.
    """
    trimmed_teams = F.struct(
        *[F.trim(f"delivered.{name}").alias(name) for name in TEAM_COLUMNS]
    )
    is_miscased = trimmed_teams != F.struct(*TEAM_COLUMNS)

    def aggregate_groups(df: DataFrame) -> DataFrame:
        variants = df.groupBy(*RESULT_COLUMNS, "delivered").agg(
            F.count("*").alias("copies")
        )
        return variants.groupBy(*RESULT_COLUMNS).agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("raw_variants"),
            sum_where(is_miscased, "copies").alias("miscased"),
        )

    repaired = repair_names_with_prefilter(
        results.withColumn("delivered", F.struct(*TEAM_COLUMNS)), name_map, TEAM_COLUMNS
    )
    if is_broadcastable(results):
        return aggregate_groups(repaired)
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        repaired, RESULT_COLUMNS
    )
    unique_row_counts = {
        "copies": F.lit(1),
        "raw_variants": F.lit(1),
        "miscased": is_miscased.cast("int"),
    }
    return aggregate_groups(duplicate_candidates).unionByName(
        unique_rows.withColumns(unique_row_counts).select(
            *RESULT_COLUMNS, *unique_row_counts
        )
    )


def duplicate_count_aggregates() -> list[Column]:
    """Return exact and casing duplicate counts to apply to :func:`group_results_by_dedup_key`."""
    return [
        total(F.col("copies") - F.col("raw_variants")).alias("exact_duplicates"),
        total(F.col("raw_variants") - 1).alias("casing_duplicates"),
    ]


def find_duplicate_groups(results: DataFrame, name_map: DataFrame) -> DataFrame:
    """Return the groups of two or more raw results that the load deduplicates to one row."""
    return (
        group_results_by_dedup_key(results, name_map)
        .where(F.col("copies") > 1)
        .drop("miscased")
    )


def reconcile_row_counts(
    delivery: Delivery, name_map: DataFrame, matches: DataFrame
) -> DataFrame:
    """Reconcile the raw result count with the Silver match count for each year.

    Every adjustment is computed from the raw tables alone, so the counts add up to
    ``silver_rows`` only if the load has not dropped or added rows unexpectedly.
    """
    groups = group_results_by_dedup_key(delivery.results, name_map).select(
        F.year(parse_date("date")).alias("year"), "copies", "raw_variants"
    )
    loaded_matches = matches.select("year", F.lit(True).alias("loaded"))
    retained_count = F.count(F.when(F.col("year") >= FIRST_YEAR, F.col("copies")))
    return (
        union_all([groups, loaded_matches, _compute_join_fanout(delivery, name_map)])
        .groupBy("year")
        .agg(
            total("copies").alias("raw_rows"),
            *duplicate_count_aggregates(),
            (F.count("copies") - retained_count).alias("dropped_rows"),
            total("extra").alias("multiplied_rows"),
            F.count("loaded").alias("silver_rows"),
        )
    )


def _compute_join_fanout(delivery: Delivery, name_map: DataFrame) -> DataFrame:
    """Return each retained result's ``year`` and the ``extra`` rows added by join fan-out."""
    results = deduplicate_results(delivery.results, name_map).withColumn(
        "date", parse_date("date")
    )
    shootouts = materialize(
        get_shootout_winners(delivery, name_map).select(*FIXTURE_KEY)
    )
    return look_up(
        results.select(*FIXTURE_KEY),
        _count_fanout_rows,
        LookupSpec(shootouts, FIXTURE_KEY, [FIXTURE_KEY]),
        build_former_name_lookup(delivery.former_names, TEAM_COLUMNS),
    )


def _count_fanout_rows(
    fixtures: DataFrame, shootouts: DataFrame, former_names: DataFrame
) -> DataFrame:
    joined = fixtures.join(
        shootouts.groupBy(*FIXTURE_KEY).count(), list(FIXTURE_KEY), "left"
    )
    fanout = F.coalesce("count", F.lit(1))
    periods = F.collect_list(F.struct("start_date", "end_date"))
    joiner = SkewAwareNameJoiner(fixtures, TEAM_COLUMNS)
    for side in TEAM_COLUMNS:
        rules = (
            former_names.groupBy("former").agg(periods).toDF("former", f"{side}_rules")
        )
        joined = joiner.left_join(joined, side, rules).drop("former")
        matching_periods = F.filter(
            f"{side}_rules", lambda p: F.col("date").between(p.start_date, p.end_date)
        )
        fanout *= F.greatest(F.array_size(matching_periods), F.lit(1))
    return joined.select(F.year("date").alias("year"), (fanout - 1).alias("extra"))


def find_key_collisions(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key and the columns whose values differ. ``df`` needs a ``date``."""
    differing_columns = [
        F.when(has_multiple_values(name), name) for name in df.columns if name != key
    ]
    return (
        _filter_duplicate_keys(df, [key])
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(
            F.min("date").alias("date"),
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
    )


def find_match_key_collisions(delivery: Delivery) -> DataFrame:
    """Clean a delivery in scratch space and report duplicate keys that fail the quality gate."""
    scratch_mart = Mart(delivery, Warehouse(delivery.results.sparkSession))
    return find_key_collisions(scratch_mart.stored(MATCHES), "match_id")


def find_same_day_matches(matches: DataFrame) -> DataFrame:
    """Return team pairs with multiple matches on one day, which the match key does not prevent."""
    group_key = ["date", *TEAM_PAIR_COLUMNS]
    return (
        _filter_duplicate_keys(
            add_team_pair_columns(matches.dropna(subset=list(TEAM_COLUMNS))), group_key
        )
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("match_id").alias("match_ids"),
            has_multiple_values("home_team").alias("sides_swapped"),
            distinct_rows("a_score", "b_score").alias("scorelines"),
        )
    )


def _filter_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the (typically few) rows with duplicate keys. Shuffles only keys; reads ``df`` twice."""
    duplicate_keys = df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    return semi_join_keys(df, materialize(duplicate_keys), key)
