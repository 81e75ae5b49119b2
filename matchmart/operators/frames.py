"""Helpers for creating, reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from matchmart.functions.parsing import strict_cast


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, applying its types and metadata. Invalid casts fail."""
    source_schema = df.schema

    def conform_column(field: StructField) -> Column | str:
        source_field = source_schema[field.name]
        if source_field.dataType != field.dataType:
            value = strict_cast(field.name, field.dataType)
        elif source_field.metadata != field.metadata:
            value = F.col(field.name)
        else:
            return field.name
        return value.alias(field.name, metadata=field.metadata)

    return df.select(*map(conform_column, schema))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns."""
    return df.withColumns({name: F.trim(name) for name in columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_values(
    sources: Iterable[tuple[DataFrame, Sequence[str]]], output_col: str
) -> DataFrame:
    """Unpivot the given columns into ``output_col``, keeping duplicates, in one scan per table."""
    return union_all(
        df.select(F.explode(F.array(*columns)).alias(output_col))
        for df, columns in sources
    )


def combine_aggregates(aggregates: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row aggregates with distinct column names into one row, without a join."""
    unioned = union_all(aggregates)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local metadata rows, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
