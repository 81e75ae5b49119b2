"""Generate a data dictionary from the tables stored in the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.frames import create_literal_df, union_all
from matchmart.sources.table import Table
from matchmart.sources.warehouse import Warehouse


def build_data_dictionary(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return one row per stored column with its data type, comments and null count."""
    stored_tables = [warehouse.describe(table) for table in tables]
    columns_df = create_literal_df(
        warehouse.spark,
        [
            (table.name, table.comment, index, *field)
            for table in stored_tables
            for index, field in enumerate(table.fields)
        ],
        "table_name string, table_comment string, index int, "
        "column_name string, data_type string, column_comment string",
    )
    counts_df = union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.array(*map(F.count, table.columns)).alias("filled"),
        )
        for table in stored_tables
    )
    return columns_df.join(counts_df, "table_name").select(
        "table_name",
        "column_name",
        (F.col("index") + 1).alias("position"),
        "data_type",
        "row_count",
        (F.col("row_count") - F.get("filled", "index")).alias("null_count"),
        "table_comment",
        "column_comment",
    )
