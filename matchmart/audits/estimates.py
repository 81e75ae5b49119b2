"""Approximate profiling with sketches: single pass, fixed memory per group, small known error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.dates import decade, seconds_since
from matchmart.functions.measures import is_played, approx_percentiles, total
from matchmart.functions.text import name_key

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14

# Each input partition produces a sketch. Sketches are first merged within this many salt buckets,
# so that even with a million partitions no task reads more than about a thousand of them.
_NUM_SALT_BUCKETS = 1_024


def estimate_cardinalities_by_decade(goals: DataFrame) -> DataFrame:
    """Estimate the distinct teams, scorers and matches in the raw goals for each decade.

    The row with a null decade is the overall total. It merges the per-decade sketches, so it
    needs no second pass.
    """
    home = name_key("home_team")
    away = name_key("away_team")
    sketch_inputs = {
        "teams": name_key("team"),
        "scorers": name_key("scorer"),
        "matches": F.when(
            home.isNotNull() & away.isNotNull(), F.xxhash64("date", home, away)
        ),
    }
    merge_aggregates = [
        total("goal_rows").alias("goal_rows"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_inputs],
    ]
    decade_sketches = (
        goals.dropna(subset="date")
        .withColumns({"decade": decade("date"), "lane": _lane(), **sketch_inputs})
        .groupBy("decade", "lane")
        .agg(
            F.count("*").alias("goal_rows"),
            *[
                F.hll_sketch_agg(name, _REGISTER_BITS).alias(name)
                for name in sketch_inputs
            ],
        )
        .groupBy("decade")
        .agg(*merge_aggregates)
    )
    return decade_sketches.unionByName(
        decade_sketches.agg(*merge_aggregates), allowMissingColumns=True
    ).withColumns({name: F.hll_sketch_estimate(name) for name in sketch_inputs})


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values in each column that occur in at least ``min_share`` of the rows.

    Less frequent values may be included, but none below half of ``min_share``. The threshold is
    midway between these bounds, and the sketch tracks enough values to keep its error well within
    that margin. Case and leading or trailing spaces are ignored.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = F.lit(20 * top_k)
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", name_key(name), max_items_tracked
        ).alias(name)
        for name in columns
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_values = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    return (
        df.withColumn("_lane", _lane())
        .groupBy("_lane")
        .agg(F.count("*").alias("all_rows"), *sketches)
        .unpivot("all_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("all_rows").alias("all_rows"), top_values.alias("leaders"))
        .select("all_rows", "column_name", F.inline("leaders"))
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= 0.75 * min_share * F.col("all_rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def estimate_report_delays(
    reports: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate delay percentiles per report month, in seconds since the start of the match day."""
    monthly_delays = (
        reports.where(F.col("date").isNotNull() & is_played())
        .withColumn("delay", seconds_since("date", "reported_at"))
        .groupBy(
            F.trunc(F.col("reported_at").cast("date"), "month").alias("report_month")
        )
        .agg(
            F.count("*").alias("reports"),
            approx_percentiles("delay", percentiles).alias("marks"),
            F.max("delay").alias("max_delay"),
        )
    )
    percentile_columns = [
        F.col("marks")[index].alias(f"p{p}_delay")
        for index, p in enumerate(percentiles)
    ]
    return monthly_delays.select(
        "report_month", "reports", *percentile_columns, "max_delay"
    )


def _lane() -> Column:
    return F.spark_partition_id() % _NUM_SALT_BUCKETS
