"""Entry points for the table load jobs.

Each job takes a directory of raw tables. Only :func:`full_refresh` can target a persistent
warehouse, so Gold writes cannot bypass the quality gate. The other jobs run in scratch space,
either to build one table for inspection or to dry-run a new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans import tables, upgrade
from matchmart.plans.dictionary import build_data_dictionary
from matchmart.plans.feed import parse_distinct_reports
from matchmart.plans.mart import Mart
from matchmart.session import run_concurrently
from matchmart.sources.delivery import Delivery
from matchmart.sources.table import Table
from matchmart.sources.warehouse import Warehouse


def silver_team_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the mapping from each raw team spelling to its canonical name."""
    return _load_sequentially(spark, data_dir, tables.NAME_MAP)


def silver_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, deduplicated matches with current team names and surrogate keys."""
    return _load_sequentially(spark, data_dir, tables.NAME_MAP, tables.MATCHES)


def silver_goalscorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, deduplicated goals with current team names and surrogate keys."""
    return _load_sequentially(spark, data_dir, tables.NAME_MAP, tables.GOALS)


def silver_cup_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trimmed and typed roster of qualified teams."""
    return _load_sequentially(spark, data_dir, tables.ROSTER)


def fct_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the Silver matches, unchanged, to the Gold fact table."""
    return _load_sequentially(spark, data_dir, tables.MATCHES, tables.MATCH_FACTS)


def fct_wc_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load World Cup matches, including scheduled ones, into a Gold fact table."""
    return _load_sequentially(spark, data_dir, tables.MATCHES, tables.WORLD_CUP_FACTS)


def dim_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each team's lifetime record, rates, recent form and World Cup record."""
    return _load_sequentially(spark, data_dir, tables.MATCHES, tables.TEAM_STATS)


def fct_cup_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the qualified teams with their statistics, flagging those with no match history."""
    return _load_sequentially(
        spark, data_dir, tables.ROSTER, tables.TEAM_STATS, tables.PARTICIPANTS
    )


def dim_wc_team_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each team's record at each World Cup."""
    return _load_sequentially(spark, data_dir, tables.WORLD_CUP_FACTS, tables.EDITIONS)


def feed_typed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report feed permissively into one typed row per report, keeping malformed ones."""
    return parse_distinct_reports(Delivery.from_folder(spark, data_dir).feed)


def stored_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nine tables and build a data dictionary of types, comments and completeness."""
    mart = Mart.open(spark, data_dir)
    mart.load(*tables.ALL_TABLES)
    return build_data_dictionary(mart.warehouse, tables.ALL_TABLES)


def gold_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a migration: load Gold with its legacy schema, upgrade it and list every column."""
    mart = Mart.open(spark, data_dir)
    mart.load(*tables.SILVER_TABLES)
    for table, legacy_table in upgrade.LEGACY_GOLD_TABLES.items():
        mart.warehouse.sync(legacy_table, mart.derive(table))
    return upgrade.describe_upgrade(mart.warehouse, upgrade.upgrade_gold(mart))


def _load_sequentially(
    spark: SparkSession, data_dir: str, *target_tables: Table
) -> DataFrame:
    """Load the tables in dependency order and read back the last one listed."""
    mart = Mart.open(spark, data_dir)
    mart.load(*target_tables)
    return mart.warehouse.read(target_tables[-1])


def _create_prior_and_current_marts(
    spark: SparkSession, data_dir: str
) -> tuple[Mart, Mart]:
    """Create separate marts for the prior and current deliveries."""
    current = Mart.open(spark, data_dir)
    return current.earlier(), current
