"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName, as_column


def decade(date: ColumnOrName) -> Column:
    """Return the first year of the date's decade, e.g. 1990 for any date in 1994."""
    year = F.year(date)
    return year - F.pmod(year, F.lit(10))


def since_year(date: ColumnOrName, year: int) -> Column:
    """Check whether the date is in ``year`` or later. Supports Parquet predicate pushdown."""
    return as_column(date) >= F.lit(datetime.date(year, 1, 1))


def is_before_day(cutoff: datetime.date) -> Column:
    """Check whether ``date`` is before the cutoff, with partition pruning on ``decade``."""
    return (F.col("date") < cutoff) & (F.col("decade") <= cutoff.year)


def is_on_or_after_day(cutoff: datetime.date) -> Column:
    """Check whether ``date`` is on or after the cutoff, with partition pruning on ``decade``."""
    return (F.col("date") >= cutoff) & (F.col("decade") > cutoff.year - 10)


def seconds_since(start_date: ColumnOrName, ts: ColumnOrName) -> Column:
    """Return the seconds from midnight on ``start_date`` to a TIMESTAMP_NTZ, rounded down."""
    days = F.datediff(as_column(ts).cast("date"), start_date).cast("bigint")
    return ((days * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60 + F.second(ts)
