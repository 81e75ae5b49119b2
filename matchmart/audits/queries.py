"""Audit entry points. Each takes a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.audits import (
    deliveries,
    duplicates,
    estimates,
    links,
    names,
    profiles,
    renames,
)
from matchmart.audits.identity import resolve_identities
from matchmart.audits.roster_names import suggest_teams
from matchmart.domain import TEAM_COLUMNS
from matchmart.operators.ranking import filter_lowest_n_values
from matchmart.plans.feed import parse_distinct_reports
from matchmart.plans.mart import Mart, open_mart
from matchmart.plans.silver import team_spellings
from matchmart.plans.tables import GOALS, MATCHES, NAME_MAP, PARTICIPANTS, TEAM_STATS
from matchmart.sources.delivery import Delivery


def raw_results_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known data quality issues in the raw results."""
    mart = Mart.open(spark, data_dir)
    return profiles.profile_results(mart.delivery.results, mart.stored(NAME_MAP))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and cardinality of each column in the five source tables."""
    delivery = Delivery.from_folder(spark, data_dir)
    table_names = (
        "raw_results",
        "goalscorers",
        "shootouts",
        "former_names",
        "cup_roster",
    )
    return profiles.profile_columns({name: delivery.read(name) for name in table_names})


def raw_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the character patterns in the string columns that the load parses."""
    delivery = Delivery.from_folder(spark, data_dir)
    parsed_columns = ["date", "home_score", "away_score", "neutral"]
    return profiles.profile_shapes(
        [(delivery.results, parsed_columns), (delivery.goals, ["minute"])]
    )


def rejected_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the raw results rejected for their date, each with its rejection reason."""
    mart = Mart.open(spark, data_dir, warehouse_dir)
    rejected = duplicates.find_results_rejected_by_date(mart.delivery.results)
    return mart.warehouse.sync(duplicates.REJECTED_RESULTS, rejected)


def duplicate_result_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of duplicate raw results, distinguishing exact copies from casing variants."""
    mart = Mart.open(spark, data_dir)
    return duplicates.find_duplicate_groups(
        mart.delivery.results, mart.stored(NAME_MAP)
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and Silver row counts for each year."""
    mart = Mart.open(spark, data_dir)
    return duplicates.reconcile_row_counts(
        mart.delivery, mart.stored(NAME_MAP), mart.rows(MATCHES)
    )


def match_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate match keys and their differing columns before a delivery is loaded."""
    return duplicates.find_match_key_collisions(Delivery.from_folder(spark, data_dir))


def fixture_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fixtures that were added, withdrawn, played or corrected since the last delivery."""
    current_mart = Mart.open(spark, data_dir)
    return deliveries.find_fixture_corrections(
        current_mart.earlier().rows(MATCHES), current_mart.rows(MATCHES)
    )


def feed_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fixture's latest report with the full delivery."""
    delivery = Delivery.from_folder(spark, data_dir)
    return deliveries.compare_with_feed(delivery.results, delivery.feed)


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the goal records to verify that ambiguous dates such as 05/06/1950 are day-first."""
    delivery = Delivery.from_folder(spark, data_dir)
    return deliveries.audit_date_order(delivery.results, delivery.goals)


def conflicting_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team pairs with multiple matches on one day, likely conflicting records of one match."""
    return duplicates.find_same_day_matches(open_mart(spark, data_dir).stored(MATCHES))


def split_team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams with casing variants and the number of mentions the repair changes."""
    return names.find_casing_variants(
        team_spellings(Delivery.from_folder(spark, data_dir))
    )


def scorer_name_map(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store the mapping from each goalscorer spelling to its canonical name."""
    mart = Mart.open(spark, data_dir, warehouse_dir)
    return mart.warehouse.sync(
        names.SCORER_MAP, names.build_scorer_name_map(mart.delivery.goals)
    )


def similar_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that are one edit apart and are therefore treated as different teams."""
    return names.find_similar_team_names(Delivery.from_folder(spark, data_dir).results)


def team_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose one identity per team across spelling variants, typos and renames."""
    return resolve_identities(Delivery.from_folder(spark, data_dir))


def roster_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching known team for each qualified team that appears to have no history."""
    mart = Mart.open(spark, data_dir)
    team_stats = mart.stored(TEAM_STATS)
    return suggest_teams(
        mart.stored(PARTICIPANTS), team_stats, mart.delivery.former_names
    )


def former_names_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rename rule's period and count former name uses inside and outside it."""
    mart = Mart.open(spark, data_dir)
    return renames.audit_renames(
        mart.delivery.former_names, mart.delivery.results, mart.stored(NAME_MAP)
    )


def rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former name to its final name, which the load's single-hop lookup may miss."""
    return renames.resolve_final_names(
        Delivery.from_folder(spark, data_dir).former_names
    )


def shootout_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every shootout follows a drawn match and was won by one of its teams."""
    mart = Mart.open(spark, data_dir)
    return links.audit_shootouts(
        mart.delivery.shootouts, mart.delivery.results, mart.stored(NAME_MAP)
    )


def goal_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each match's score with its goal records to find missing and orphaned goals."""
    mart = open_mart(spark, data_dir)
    return links.reconcile_goals(mart.rows(MATCHES), mart.rows(GOALS))


def spot_check_sample(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Sample matches for manual review, stratified by decade and World Cup flag.

    Selects the lowest match keys. The keys are hashes, so the sample is unbiased and reproducible
    without a seed.
    """
    matches = open_mart(spark, data_dir).rows(MATCHES)
    return filter_lowest_n_values(matches, ["decade", "is_world_cup"], "match_id", size)


def approx_decade_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct teams, scorers and matches in the raw goals, per decade and overall."""
    return estimates.estimate_cardinalities_by_decade(
        Delivery.from_folder(spark, data_dir).goals
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams, tournaments and venues that occur in 1% or more of the raw results."""
    results = Delivery.from_folder(spark, data_dir).results
    return estimates.find_frequent_values(
        results, [*TEAM_COLUMNS, "tournament", "city", "country"]
    )


def approx_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score reporting delays per month, to size the lookback window for reloads."""
    return estimates.estimate_report_delays(
        parse_distinct_reports(Delivery.from_folder(spark, data_dir).feed)
    )
