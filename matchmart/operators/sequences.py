"""Skew-resistant window calculations over the ordered rows of each key.

A plain window sorts all rows of a key in one task, which stalls the job when one team or fixture
holds a large share of the table. :func:`add_row_numbers` distributes a key across as many tasks as
it needs, and the other operators work on blocks of consecutive row numbers. All results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName
from matchmart.functions.measures import total
from matchmart.sources.scratch import materialize

# Maximum number of rows per block, which bounds the size of a window partition.
BLOCK_ROWS = 20_000


def add_row_numbers(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    row_number_col: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Number the rows of each non-null key from 1, returning the key, number and ``keep_cols``.

    The table is range-partitioned evenly, regardless of key boundaries. A row's number is its
    position among its key's rows in the partition plus the key's row count in earlier partitions.
    The sorted rows are materialized first, because Spark resamples the range bounds each time it
    executes a plan.
    """
    sorted_df = materialize(
        df.repartitionByRange(*key_cols, *order_by)
        .sortWithinPartitions(*key_cols, *order_by)
        .select(*key_cols, *keep_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = sorted_df.groupBy(*key_cols, "_range").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    last_row_number = F.sum("_rows").over(
        Window.partitionBy(*key_cols).orderBy("_range")
    )
    offsets_df = partition_stats_df.select(
        *key_cols, "_range", (last_row_number - F.col("_last_place")).alias("_shift")
    )
    return sorted_df.join(offsets_df, [*key_cols, "_range"], "left").select(
        *key_cols, (F.col("_place") + F.col("_shift")).alias(row_number_col), *keep_cols
    )


def add_lookahead_columns(
    numbered_df: DataFrame,
    key_cols: Sequence[str],
    row_number_col: str,
    max_lookahead: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns over the current row and at most ``max_lookahead`` following rows.

    The first rows of each block are copied into the previous block, so window frames can cross
    block boundaries.
    """
    if max_lookahead > block_rows:
        raise ValueError(
            f"Blocks of {block_rows} rows are too short to look {max_lookahead} rows ahead"
        )
    block_id = _block(row_number_col, block_rows)
    is_overlap = (block_id > 0) & (
        F.col(row_number_col) - block_id * block_rows <= max_lookahead
    )
    block_ids = F.when(is_overlap, F.array(block_id, block_id - 1)).otherwise(
        F.array(block_id)
    )
    return (
        numbered_df.withColumn("_block", F.explode(block_ids))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*key_cols, "_block").orderBy(row_number_col)
                )
            )
        )
        .where(F.col("_block") == block_id)
        .drop("_block")
    )


def add_running_totals(
    numbered_df: DataFrame,
    key_cols: Sequence[str],
    row_number_col: str,
    amounts: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a running total per key for each non-null amount, including the current row.

    Each block is summed independently and then offset by the total of the preceding blocks. Only
    keys that span multiple blocks have such an offset. ``numbered_df`` is scanned twice.
    """
    with_block_df = numbered_df.withColumn("_block", _block(row_number_col, block_rows))
    block_sums_df = with_block_df.groupBy(*key_cols, "_block").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets_df = block_sums_df.select(
        *key_cols,
        "_block",
        *[
            F.sum(name)
            .over(_preceding_rows_window(key_cols, "_block"))
            .alias(f"_carry_{name}")
            for name in amounts
        ],
    ).where(F.col("_block") > 0)
    running_window = Window.partitionBy(*key_cols, "_block").orderBy(row_number_col)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return with_block_df.join(offsets_df, [*key_cols, "_block"], "left").select(
        *numbered_df.columns,
        *[
            (F.sum(amount).over(running_window) + F.zeroifnull(f"_carry_{name}")).alias(
                name
            )
            for name, amount in amounts.items()
        ],
    )


def build_daily_timeline(
    events_df: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Sum each amount per key and day, and add its total over earlier days as ``<amount>_before``.

    Events are aggregated by day before sorting, so a key's window has at most one row per day.
    """
    daily_df = events_df.groupBy(*key_cols, date_col).agg(
        *[total(name).alias(name) for name in amount_cols]
    )
    prior_days_window = _preceding_rows_window(key_cols, date_col)
    return daily_df.withColumns(
        {
            f"{name}_before": F.coalesce(F.sum(name).over(prior_days_window), F.lit(0))
            for name in amount_cols
        }
    )


def _block(row_number_col: str, block_rows: int) -> Column:
    return F.floor((F.col(row_number_col) - 1) / block_rows)


def _preceding_rows_window(key_cols: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
