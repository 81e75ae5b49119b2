"""Match outcome expressions and reusable aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName, as_column

OUTCOMES = ("W", "D", "L")


def match_outcome(score: ColumnOrName, opp_score: ColumnOrName) -> Column:
    """Return ``W``, ``D`` or ``L`` for the team with ``score``, or null if either score is null."""
    score = as_column(score)
    opp_score = as_column(opp_score)
    return (
        F.when(score > opp_score, "W")
        .when(score == opp_score, "D")
        .when(score < opp_score, "L")
    )


def is_played() -> Column:
    """Check whether a match has both scores. Scheduled matches are excluded from all statistics."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def total_goals() -> Column:
    """Add the home and away scores as bigint to avoid overflow."""
    return F.col("home_score").cast("bigint") + F.col("away_score")


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 4
) -> Column:
    """Divide and round half up, returning null instead of failing on division by zero."""
    return F.round(F.try_divide(numerator, denominator), scale)


def total(col: ColumnOrName) -> Column:
    """Sum the column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def sum_where(condition: ColumnOrName, col: ColumnOrName) -> Column:
    """Sum the column over rows matching the condition, returning 0 if none match."""
    return total(F.when(as_column(condition), as_column(col)))


def count_distinct_where(condition: ColumnOrName, col: ColumnOrName) -> Column:
    """Return the exact distinct count over rows matching the condition."""
    return F.count_distinct(F.when(as_column(condition), as_column(col)))


def distinct_rows(*columns: ColumnOrName) -> Column:
    """Return the exact count of distinct combinations, including those containing nulls."""
    return F.count_distinct(F.struct(*columns))


def has_multiple_values(col: ColumnOrName) -> Column:
    """Check whether a group has more than one value, including null, without a distinct count."""
    is_partially_null = F.count(col).between(1, F.count("*") - 1)
    return is_partially_null | ~F.min(col).eqNullSafe(F.max(col))


def approx_percentiles(col: ColumnOrName, percentiles: Sequence[int]) -> Column:
    """Return an array of observed values at the given percentiles, within 0.05% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return F.percentile_approx(col, quantiles, accuracy=2_000)


def min_max_dates(
    min_alias: str, max_alias: str, date_col: ColumnOrName = "date"
) -> list[Column]:
    """Return aggregates for a group's earliest and latest dates, with the given aliases."""
    return [F.min(date_col).alias(min_alias), F.max(date_col).alias(max_alias)]
