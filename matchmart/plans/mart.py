"""Build, load and read the warehouse tables derived from a raw delivery."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans import gold, silver
from matchmart.plans.tables import (
    EDITIONS,
    GOALS,
    MATCH_FACTS,
    MATCHES,
    NAME_MAP,
    PARTICIPANTS,
    ROSTER,
    TEAM_STATS,
    WORLD_CUP_FACTS,
)
from matchmart.session import run_concurrently
from matchmart.sources.delivery import Delivery
from matchmart.sources.table import Table
from matchmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Load order. Tables in each stage depend only on tables in earlier stages.
LOAD_STAGES = (
    (NAME_MAP,),
    (MATCHES, GOALS, ROSTER),
    (MATCH_FACTS, WORLD_CUP_FACTS, TEAM_STATS),
    (PARTICIPANTS, EDITIONS),
)


def _build_world_cup_facts(mart: Mart) -> DataFrame:
    """Build the World Cup fact table from the Silver matches if loaded, else from raw results.

    Raw results are filtered before cleaning, which materializes intermediate results and so blocks
    predicate pushdown.
    """
    if mart.warehouse.is_loaded(MATCHES):
        return gold.filter_world_cup_matches(mart.rows(MATCHES))
    world_cup_delivery = mart.delivery.with_results(
        silver.filter_world_cup_results(mart.delivery.results)
    )
    return gold.filter_world_cup_matches(
        silver.clean_matches(world_cup_delivery, mart.stored(NAME_MAP))
    )


# The builder for each table. The name map feeds many joins, so it is always read from storage.
_TABLE_BUILDERS: dict[Table, Callable[[Mart], DataFrame]] = {
    NAME_MAP: lambda mart: silver.team_name_map(mart.delivery),
    MATCHES: lambda mart: silver.clean_matches(mart.delivery, mart.stored(NAME_MAP)),
    GOALS: lambda mart: silver.clean_goals(mart.delivery, mart.stored(NAME_MAP)),
    ROSTER: lambda mart: silver.clean_roster(mart.delivery.roster),
    MATCH_FACTS: lambda mart: mart.rows(MATCHES),
    WORLD_CUP_FACTS: _build_world_cup_facts,
    TEAM_STATS: lambda mart: gold.build_team_stats(mart.rows(MATCHES)),
    PARTICIPANTS: lambda mart: gold.build_participants(
        mart.rows(ROSTER), mart.rows(TEAM_STATS)
    ),
    EDITIONS: lambda mart: gold.build_team_editions(mart.rows(WORLD_CUP_FACTS)),
}


@dataclass(frozen=True)
class Mart:
    """Provides Silver and Gold tables, read from the warehouse if loaded and derived otherwise."""

    delivery: Delivery
    warehouse: Warehouse
    _first_load: threading.RLock = field(
        default_factory=threading.RLock, init=False, repr=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> Mart:
        """Open a mart over the raw tables in ``data_dir``, writing to scratch space by default."""
        return cls(
            Delivery.from_folder(spark, data_dir), Warehouse(spark, warehouse_dir)
        )

    def earlier(self) -> Mart:
        """Return a scratch mart over the delivery with the previous set of match results."""
        return Mart(self.delivery.earlier(), Warehouse(self.warehouse.spark))

    def derive(self, table: Table) -> DataFrame:
        """Build the table's DataFrame from its inputs, ignoring any stored version of it."""
        return _TABLE_BUILDERS[table](self)

    def rows(self, table: Table) -> DataFrame:
        """Read the table if loaded, else derive it lazily. Intended for single-pass use."""
        return (
            self.warehouse.read(table)
            if self.warehouse.is_loaded(table)
            else self.derive(table)
        )

    def stored(self, table: Table) -> DataFrame:
        """Read the table, loading it first if it was never loaded. Intended for repeated scans."""
        with self._first_load:
            if not self.warehouse.is_loaded(table):
                self._load_one(table)
        return self.warehouse.read(table)

    def load(self, *tables: Table) -> None:
        """Refresh the given tables in dependency order, without applying the quality gate."""
        for stage in LOAD_STAGES:
            load_jobs = [
                partial(self._load_one, table) for table in stage if table in tables
            ]
            run_concurrently(self.warehouse.spark, *load_jobs)

    def _load_one(self, table: Table) -> None:
        source_fingerprint = self._origin()
        if self.warehouse.is_loaded_by_this_run(table, source_fingerprint):
            logger.info(
                "Keeping %s, which this run has loaded from the same rows", table.name
            )
            self.warehouse.update_names(table)
            return
        self.warehouse.sync(table, self.derive(table), source_fingerprint)
        logger.info("Loaded %s", table.name)

    def _origin(self) -> str | None:
        """Return the delivery fingerprint, or None if the run has no ID and so cannot resume."""
        if self.warehouse.run_id is None:
            return None
        with self._first_load:
            return self.delivery.fingerprint


class RefreshedMart:
    """Read-only view of the last promoted table versions, unaffected by a failed quality gate."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._versions = warehouse.promoted()

    def stored(self, table: Table) -> DataFrame:
        """Read the table as of the last delivery that passed the quality gate."""
        if table.name not in self._versions:
            raise LookupError(
                f"{table.name} has not been promoted in {self.warehouse.root.uri}"
            )
        return self.warehouse.read(table, self._versions[table.name])

    rows = stored


def open_mart(spark: SparkSession, data_dir: str) -> Mart | RefreshedMart:
    """Open the Silver and Gold tables for reporting.

    ``data_dir`` is either a refreshed warehouse (the cheaper option in production) or a directory
    of raw tables, in which case only the tables that the report needs are derived.
    """
    warehouse = Warehouse(spark, data_dir)
    return (
        RefreshedMart(warehouse)
        if warehouse.is_loaded(MATCHES)
        else Mart.open(spark, data_dir)
    )


def get_latest_table_reader(
    spark: SparkSession, data_dir: str
) -> Callable[[Table], DataFrame]:
    """Return a table reader for diagnostics.

    Like :func:`open_mart`, but reads the latest versions even if they failed the quality gate.
    """
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read
        if warehouse.is_loaded(MATCHES)
        else Mart.open(spark, data_dir).rows
    )
