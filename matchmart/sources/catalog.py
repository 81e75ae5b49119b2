"""Register stored tables and their comments in the Spark catalog for SQL access."""

from __future__ import annotations

from matchmart.sources.files import Location
from matchmart.sources.table import TableFolder

_LAYER_COMMENTS = {
    "silver": "Typed, deduplicated and keyed records of the latest delivery, before the gate.",
    "gold": "Facts and team statistics for analysts, from the last delivery that passed the gate.",
}


def create_layer_database(root: Location, layer: str, database: str) -> None:
    """Create the layer's database and comment if absent. Dropping it deletes no table data."""
    comment = _LAYER_COMMENTS.get(layer, f"The tables of the {layer} layer.")
    database_uri = (root / f"_databases/{database}").qualified_uri()
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) COMMENT ? LOCATION ?"
    root.spark.sql(statement, [database, comment, database_uri])


def register_table(folder: TableFolder, version: str, database: str) -> None:
    """Create or update the table's catalog entry to point to the given version."""
    spark = folder.location.spark
    stored_table = folder.declaration()
    qualified_name = f"{database}.{stored_table.name}"
    path = (folder.location / version).qualified_uri()
    if not spark.catalog.tableExists(qualified_name):
        spark.catalog.createTable(
            qualified_name, path, "parquet", stored_table.schema, stored_table.comment
        )
    elif spark.table(qualified_name).columns == stored_table.columns:
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [qualified_name, path])
    elif spark.catalog.getTable(qualified_name).tableType == "EXTERNAL":
        # Dropping an external table removes only its catalog entry, not its data files.
        spark.sql("DROP TABLE IDENTIFIER(?)", [qualified_name])
        register_table(folder, version, database)
    else:
        raise ValueError(f"The name {qualified_name} belongs to another table")
