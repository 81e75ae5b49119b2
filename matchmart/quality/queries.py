"""Entry points for the data quality jobs.

Each job takes a directory of raw tables. The Silver and Gold checks here are dry runs in scratch
space: they load Gold even if rules fail, so that every result is reported. For a persistent
warehouse, a refresh runs the same checks and enforces the quality gate.
"""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchmart.plans.feed import FEED
from matchmart.plans.mart import Mart, get_latest_table_reader
from matchmart.plans.tables import (
    ALL_TABLES,
    GOLD,
    GOLD_TABLES,
    MATCHES,
    NAME_MAP,
    ROSTER,
    SILVER,
    SILVER_TABLES,
)
from matchmart.quality.feed import check_feed, quarantine_reports
from matchmart.session import run_concurrently
from matchmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def feed_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined reports, and return the latter with their rule violations."""
    mart = Mart.open(spark, data_dir, warehouse_dir)
    _, quarantined = quarantine_reports(mart.delivery.feed, mart.warehouse)
    return quarantined
