"""Exact data profiles of the raw tables, for review before a delivery is loaded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.audits.duplicates import (
    duplicate_count_aggregates,
    group_results_by_dedup_key,
)
from matchmart.domain import TEAM_COLUMNS
from matchmart.functions.measures import is_played, sum_where, total
from matchmart.functions.parsing import is_day_first
from matchmart.functions.text import value_shape
from matchmart.operators.casing import count_spellings, repair_names
from matchmart.operators.frames import create_literal_df, combine_aggregates, union_all
from matchmart.plans.silver import parse_result_columns


def profile_results(results: DataFrame, name_map: DataFrame) -> DataFrame:
    """Return a single row with a count of each known data quality issue in the raw results."""
    groups = group_results_by_dedup_key(results, name_map).withColumns(
        {"day_first": is_day_first("date"), **parse_result_columns()}
    )
    issue_counts = groups.agg(
        total("copies").alias("total_rows"),
        *duplicate_count_aggregates(),
        sum_where("day_first", "copies").alias("day_first_dates"),
        sum_where(F.isnull("date"), "copies").alias("unparsed_dates"),
        sum_where(~is_played(), "copies").alias("non_numeric_scores"),
        sum_where(F.isnull("neutral"), "copies").alias("unparsed_neutral"),
        total("miscased").alias("miscased_rows"),
        sum_where(F.col("is_world_cup") & ~is_played(), "copies").alias(
            "unplayed_wc_rows"
        ),
    )
    spellings = repair_names(
        count_spellings([(results, TEAM_COLUMNS)]), name_map, ["raw_name"]
    )
    name_counts = spellings.agg(
        F.count("*").alias("names_before"),
        F.count_distinct("raw_name").alias("names_after"),
    )
    return combine_aggregates([issue_counts, name_counts])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value`` (cast to string) in a single scan."""
    string_values = df.select(*[F.col(name).cast("string") for name in columns])
    unpivoted = string_values.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the completeness and cardinality of every column, including those of empty tables."""
    spark = next(iter(tables.values())).sparkSession

    def count_table_values(name: str, df: DataFrame) -> DataFrame:
        text_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        text = F.when(F.col("column_name").isin(text_columns), F.col("value"))
        counts = value_counts(df, df.columns)
        return counts.withColumns({"table_name": F.lit(name), "text": text})

    all_columns = create_literal_df(
        spark,
        [(name, column) for name, df in tables.items() for column in df.columns],
        "table_name string, column_name string",
    )
    return (
        union_all(
            [
                all_columns,
                *[count_table_values(name, df) for name, df in tables.items()],
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            total("rows").alias("row_count"),
            sum_where(F.isnull("value"), "rows").alias("null_count"),
            sum_where(F.trim("text") == "", "rows").alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def profile_shapes(sources: Iterable[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Count the character patterns in the given string columns to reveal unexpected formats."""
    return (
        union_all(value_counts(df, columns) for df, columns in sources)
        .groupBy("column_name", value_shape("value").alias("shape"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )
