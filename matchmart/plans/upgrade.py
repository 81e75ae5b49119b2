"""Migrate Gold tables from a legacy schema to their current definitions.

A load creates a table only if it does not exist and fails on a schema mismatch, so newly added
metrics require this one-time migration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.frames import create_literal_df, union_all
from matchmart.operators.sieve import distinct_count
from matchmart.plans.mart import Mart
from matchmart.plans.tables import (
    GOLD_TABLES,
    MATCH_FACTS,
    MATCHES,
    PARTICIPANTS,
    ROSTER,
    TEAM_STATS,
    WORLD_CUP_FACTS,
)
from matchmart.quality.suites import check_gold
from matchmart.sources.table import SchemaMismatchError, Table
from matchmart.sources.warehouse import Warehouse

_ADDED_METRICS = (
    "clean_sheets",
    "clean_sheet_pct",
    "recent_win_pct_last20",
    "wc_goal_difference",
)

# The original Gold schemas, which predate the added metrics and the editions table.
LEGACY_GOLD_TABLES = {
    table: table.without(*_ADDED_METRICS)
    for table in (MATCH_FACTS, WORLD_CUP_FACTS, TEAM_STATS, PARTICIPANTS)
}


def upgrade_gold(mart: Mart) -> dict[Table, list[str]]:
    """Backfill missing tables and columns, validate Gold and return each table's added columns.

    Existing values are preserved and up-to-date tables are skipped. New values are derived from
    the stored Silver tables, so the upgrade fails if those hold a rejected delivery.
    """
    warehouse = mart.warehouse
    missing_columns = {
        table: _find_missing_columns(warehouse, table) for table in GOLD_TABLES
    }
    outdated_tables = [table for table, columns in missing_columns.items() if columns]
    has_promoted_tables = bool(warehouse.promoted())
    if (
        outdated_tables
        and has_promoted_tables
        and not all(map(warehouse.is_promoted, (MATCHES, ROSTER)))
    ):
        raise RuntimeError(
            "Silver is ahead of Gold; reload and promote the last sound delivery"
        )
    for table in outdated_tables:
        if warehouse.is_loaded(table):
            warehouse.migrate(
                table, _backfill_columns(mart, table, missing_columns[table])
            )
        else:
            mart.load(table)
    if outdated_tables and has_promoted_tables:
        warehouse.promote(outdated_tables)
    check_gold(mart)
    return missing_columns


def describe_upgrade(
    warehouse: Warehouse, added_columns: Mapping[Table, list[str]]
) -> DataFrame:
    """Return one row per stored column with its change type and non-null and distinct counts."""

    def get_change_type(table: Table, column: str) -> str:
        if column not in added_columns[table]:
            return "kept"
        return "new_table" if added_columns[table] == table.columns else "new_column"

    column_metadata = create_literal_df(
        warehouse.spark,
        [
            (
                table.name,
                field.name,
                position,
                field.data_type,
                get_change_type(table, field.name),
            )
            for table in added_columns
            for position, field in enumerate(warehouse.describe(table).fields, 1)
        ],
        "table_name string, column_name string, position int, data_type string, change string",
    )
    counts = union_all(
        _profile_columns(warehouse.read(table), table.key).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in added_columns
    )
    return column_metadata.join(counts, ["table_name", "column_name"], "left").fillna(0)


def _profile_columns(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Count the non-null and distinct values in each column.

    A single-column key has high cardinality, so it is counted separately.
    """
    unpivot_columns = [name for name in df.columns if (name,) != key_columns]
    count_dfs = [
        df.agg(F.lit(name), F.count(name), distinct_count(df, name))
        for name in key_columns
        if name not in unpivot_columns
    ]
    if unpivot_columns:
        string_df = df.select(*[F.col(name).cast("string") for name in unpivot_columns])
        values_by_column = string_df.unpivot(
            [], unpivot_columns, "column_name", "value"
        ).groupBy("column_name")
        count_dfs.append(
            values_by_column.agg(F.count("value"), F.count_distinct("value"))
        )
    return union_all(
        count_df.toDF("column_name", "filled_rows", "distinct_values")
        for count_df in count_dfs
    )


def _find_missing_columns(warehouse: Warehouse, table: Table) -> list[str]:
    if not warehouse.is_loaded(table):
        return table.columns
    stored_table = warehouse.describe(table)
    unexpected_fields = {field[:2] for field in stored_table.fields} - {
        field[:2] for field in table.fields
    }
    if unexpected_fields:
        raise SchemaMismatchError(
            f"An upgrade only adds, but {table.name} holds {sorted(unexpected_fields)}"
        )
    return [name for name in table.columns if name not in stored_table.columns]


def _backfill_columns(mart: Mart, table: Table, columns: list[str]) -> DataFrame:
    """Left-join the derived ``columns`` to the stored rows, tolerating null and duplicate keys."""
    join_key = F.struct(*table.key).alias("_key")
    derived_df = mart.derive(table).select(join_key, *columns).dropDuplicates(["_key"])
    stored_df = mart.warehouse.read(mart.warehouse.describe(table))
    return stored_df.select("*", join_key).join(derived_df, "_key", "left")
