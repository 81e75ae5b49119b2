"""Versioned (SCD Type 2) history of each fixture's score, built from the report feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from matchmart.domain import SCORE_COLUMNS
from matchmart.operators.sequences import (
    add_lookahead_columns,
    add_row_numbers,
    add_running_totals,
)
from matchmart.plans.feed import REPORT_FIXTURE_KEY
from matchmart.sources.scratch import materialize


def build_score_history(reports: DataFrame) -> DataFrame:
    """Collapse consecutive reports with the same score into one version with a validity interval."""
    ordered_reports = add_row_numbers(
        reports.dropna(subset=list(REPORT_FIXTURE_KEY)),
        REPORT_FIXTURE_KEY,
        ["reported_at", "report_id"],
        "place",
        ["reported_at", *SCORE_COLUMNS],
    )

    def detect_score_change(window: WindowSpec) -> dict[str, Column]:
        score = F.struct(*SCORE_COLUMNS)
        is_replaced = F.lead(score).over(window) != score
        return {"replaced_at": F.when(is_replaced, F.lead("reported_at").over(window))}

    flagged_reports = materialize(
        add_lookahead_columns(
            ordered_reports, REPORT_FIXTURE_KEY, "place", 1, detect_score_change
        )
    )
    version_end_flag = F.col("replaced_at").isNotNull().cast("int")
    version = (F.col("versions_ended") - version_end_flag + 1).cast("int")
    return (
        add_running_totals(
            flagged_reports,
            REPORT_FIXTURE_KEY,
            "place",
            {"versions_ended": version_end_flag},
        )
        .groupBy(*REPORT_FIXTURE_KEY, version.alias("version"), *SCORE_COLUMNS)
        .agg(
            F.count("*").alias("reports"),
            F.min("reported_at").alias("valid_from"),
            F.max("replaced_at").alias("valid_to"),
        )
    )
