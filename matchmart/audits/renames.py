"""Audit the former names table, whose rules the load applies without validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.domain import TEAM_COLUMNS
from matchmart.functions.parsing import parse_date
from matchmart.operators.casing import repair_names
from matchmart.operators.frames import union_all
from matchmart.operators.graph import follow_chains
from matchmart.operators.ranking import top_n_per_group
from matchmart.operators.sequences import build_daily_timeline
from matchmart.operators.skew import SkewAwareNameJoiner
from matchmart.sources.scratch import materialize

_RULE_COLUMNS = ("current", "former", "start_date", "end_date")


def audit_renames(
    former_names: DataFrame, results: DataFrame, name_map: DataFrame
) -> DataFrame:
    """Validate each distinct rename rule and count former name uses inside and outside its period.

    To avoid range joins between rules, or between rules and individual uses, each former name gets
    a timeline of running totals. A rule only looks up the totals on its start and end dates.
    """
    is_ordered = F.col("start_date") <= F.col("end_date")
    timeline = materialize(_build_name_timelines(former_names, results, name_map))
    start_totals = timeline.select(
        "former", F.col("day").alias("start_date"), "uses_before", "closed_before"
    )
    end_totals = timeline.select(
        "former",
        F.col("day").alias("end_date"),
        (F.col("uses_before") + F.col("uses")).alias("uses_by_end"),
        (F.col("opened_before") + F.col("opened")).alias("opened_by_end"),
    )
    total_uses = timeline.groupBy("former").agg(F.sum("uses").alias("uses"))

    n_overlapping_periods = F.col("opened_by_end") - F.col("closed_before")
    status = (
        F.when(
            F.isnull("current") | F.isnull("former") | is_ordered.isNull(), "incomplete"
        )
        .when(~is_ordered, "inverted")
        .when(n_overlapping_periods > 1, "overlapping")
        .otherwise("ok")
    )
    uses_inside = F.zeroifnull(
        F.when(is_ordered, F.col("uses_by_end") - F.col("uses_before"))
    )
    return (
        former_names.groupBy(*_RULE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .join(start_totals, ["former", "start_date"], "left")
        .join(end_totals, ["former", "end_date"], "left")
        .join(total_uses, "former", "left")
        .select(
            *_RULE_COLUMNS,
            "copies",
            status.alias("status"),
            uses_inside.alias("uses_inside"),
            (F.zeroifnull("uses") - uses_inside).alias("uses_outside"),
        )
    )


def get_next_names(former_names: DataFrame) -> DataFrame:
    """Map each ``former`` name to its ``next_name`` by the open-ended or latest-ending rule."""
    renames = former_names.where(F.col("former") != F.col("current"))
    latest_rules = top_n_per_group(
        renames, ["former"], [F.desc_nulls_first("end_date"), "current"], 1
    )
    return latest_rules.select("former", F.col("current").alias("next_name"))


def resolve_final_names(former_names: DataFrame) -> DataFrame:
    """Follow each former name's rename chain to its final name, flagging cycles."""
    edges = get_next_names(former_names)
    chains = follow_chains(edges.toDF("node", "target"))
    is_resolved = F.col("ended")
    return edges.join(chains, F.col("former") == F.col("node")).select(
        "former",
        "next_name",
        F.when(is_resolved, F.col("target")).alias("final_name"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
        (~is_resolved).alias("loops"),
    )


def _build_name_timelines(
    former_names: DataFrame, results: DataFrame, name_map: DataFrame
) -> DataFrame:
    """Count ``uses`` and valid periods ``opened`` and ``closed`` per former name and day."""
    mentions = (
        results.select(
            parse_date("date").alias("day"),
            F.explode(F.array(*TEAM_COLUMNS)).alias("former"),
        )
        .dropna()
        .groupBy("former", "day")
        .agg(F.count("*").alias("uses"))
    )
    joiner = SkewAwareNameJoiner(results, TEAM_COLUMNS)
    repaired = repair_names(mentions, name_map, ["former"], joiner)
    listed_names = former_names.select(F.col("former").alias("listed")).distinct()
    uses = (
        joiner.left_join(repaired, "former", listed_names)
        .dropna(subset="listed")
        .drop("listed")
    )
    periods = former_names.where(F.col("start_date") <= F.col("end_date"))
    is_valid = F.col("current").isNotNull().cast("int")
    starts = periods.select(
        "former", F.col("start_date").alias("day"), is_valid.alias("opened")
    )
    ends = periods.select(
        "former", F.col("end_date").alias("day"), is_valid.alias("closed")
    )
    events = union_all([uses, starts, ends])
    return build_daily_timeline(events, ["former"], "day", ["uses", "opened", "closed"])
