"""Lookup joins that enrich rows without dropping any."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.skew import SkewAwareNameJoiner


def left_join_with_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Left join ``lookup`` and add a non-null ``flag_col`` indicating whether the row matched.

    Null join keys never match, and a row with multiple matches is returned once per match.
    """
    joined = rows.join(lookup.withColumn(flag_col, F.lit(True)), list(keys), "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def rename_as_of(
    rows: DataFrame,
    former_names: DataFrame,
    columns: Sequence[str],
    joiner: SkewAwareNameJoiner | None = None,
    date: str = "date",
) -> DataFrame:
    """Replace a ``former`` name with its ``current`` one if the row's date is in its validity period.

    Renames are not applied transitively, and both period bounds are inclusive. A null bound never
    matches, and a null ``current`` leaves the name unchanged. Overlapping periods duplicate the row,
    which the key checks then report. The join key is the name; the period filters the matches.
    """
    joiner = joiner or SkewAwareNameJoiner(rows, columns)
    periods = former_names.where(F.col("start_date") <= F.col("end_date"))
    periods = periods.select("former", "current", "start_date", "end_date")
    periods = periods.toDF("_former", "_current", "_start", "_end")
    in_period = F.col(date).between(F.col("_start"), F.col("_end"))
    for col_name in columns:
        rows = (
            joiner.left_join(rows, col_name, periods, in_period)
            .withColumn(col_name, F.coalesce("_current", col_name))
            .drop(*periods.columns)
        )
    return rows
