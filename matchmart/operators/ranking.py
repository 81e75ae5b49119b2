"""Top-N and ranking operators that avoid shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Filtering directly on the row number lets Spark limit each group to ``n`` rows per input
    partition before the shuffle, so only a few rows of a skewed group are shuffled. This applies
    for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(position_col, row_number).where(F.col(position_col) <= n)


def filter_lowest_n_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the rows that have one of their group's ``n`` lowest distinct values.

    The limit is applied before the shuffle, as in :func:`top_n_per_group`.
    """
    dense_rank = F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(value_col))
    return (
        df.withColumn("_place", dense_rank).where(F.col("_place") <= n).drop("_place")
    )


class RankSpec(NamedTuple):
    """A ranking by ``value`` in descending order, partitioned by the ``within`` columns."""

    value: str
    within: tuple[str, ...] = ()


def add_ranks(df: DataFrame, rank_specs: Mapping[str, RankSpec]) -> DataFrame:
    """Add a rank column per spec: 1 plus the number of rows with a higher value.

    Null values get a null rank. Ranks are computed from a histogram, so only one row per distinct
    value is sorted rather than the whole group. This suits low-cardinality values such as counts
    and rounded rates. Each spec adds one scan of ``df``.
    """
    ranked_df = df
    for rank_col, (value_col, partition_cols) in rank_specs.items():
        group_key = F.struct(F.isnull(value_col).alias("unranked"), *partition_cols)
        histogram_df = df.groupBy(
            group_key.alias("_group"), F.col(value_col).alias("_value")
        ).count()
        cumulative_count = F.sum("count").over(
            Window.partitionBy("_group").orderBy(F.desc("_value"))
        )
        ranks_df = histogram_df.select(
            "_group", "_value", (cumulative_count - F.col("count") + 1).alias(rank_col)
        )
        join_condition = (group_key == F.col("_group")) & (
            F.col(value_col) == F.col("_value")
        )
        ranked_df = ranked_df.join(ranks_df, join_condition, "left").drop(
            "_group", "_value"
        )
    return ranked_df
