"""Idempotent loads into versioned Parquet tables.

Parquet has no ``MERGE``, and overwriting a folder in place loses the table if the job fails
midway. Each load therefore writes a new table version alongside the current one::

    <root>/<layer>/<table>/_table.json
    <root>/<layer>/<table>/v0000000001/
    <root>/<layer>/<table>/v0000000002-<run id>/
    <root>/_promoted/0000000001.json

Loads and checks read the latest complete version, while reports read the versions last promoted
together. Nothing is ever deleted; :meth:`Warehouse.superseded` lists the versions that a retention
policy may expire. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators.frames import conform_to_schema
from matchmart.operators.merge import replace_rows_by_key, upsert
from matchmart.session import default_setting
from matchmart.sources.catalog import create_layer_database, register_table
from matchmart.sources.files import Location
from matchmart.sources.scratch import (
    COMPRESSION_OPTIONS,
    shuffle_file_cleanup,
    new_scratch_path,
)
from matchmart.sources.table import DECLARATION_FILE, Table, TableFolder

_RUN_ID_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_PATTERN = re.compile(
    rf"v(?P<number>[0-9]{{10}})(-(?P<run_id>{_RUN_ID_PATTERN}))?"
)
_PROMOTED = "_promoted"
_PUBLISHED = "_published"
_ORIGIN = "_origin"

# Keep one file open per partition, with small row groups, so tasks avoid sorting all their rows.
_CONCURRENT_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "16")
_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 * 2**20}


class Warehouse:
    """Versioned tables under one root folder, which defaults to a new scratch folder.

    Versions are tagged with ``run_id``, if given, so that a restarted run can detect which tables
    it has already loaded.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ) -> None:
        if run_id is not None and not re.fullmatch(_RUN_ID_PATTERN, run_id):
            raise ValueError(
                f"A run id takes only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "warehouse"))
        self.run_id = run_id

    def create(self, table: Table) -> None:
        """Create an empty table, including its comments, if it doesn't exist."""
        TableFolder(self.root, table).create()

    def describe(self, table: Table) -> Table:
        """Return the stored table definition, including columns and comments."""
        return TableFolder(self.root, table).declaration()

    def declared_tables(self) -> list[Table]:
        """Return the stored definition of every table under the root."""
        layers = [
            self.root / layer
            for layer in self.root.names()
            if not layer.startswith("_")
        ]
        files = [
            layer / name / DECLARATION_FILE
            for layer in layers
            for name in layer.names()
        ]
        tables = [Table.from_json(file.read_text()) for file in files if file.exists()]
        return list(map(self.describe, tables))

    def loaded_tables(self) -> list[Table]:
        """Return the declared tables that a batch job has loaded."""
        return list(filter(self.is_loaded, self.declared_tables()))

    def is_loaded(self, table: Table) -> bool:
        """Return whether the table has at least one complete version."""
        return _current_version(TableFolder(self.root, table)) is not None

    def is_loaded_by_this_run(self, table: Table, fingerprint: str | None) -> bool:
        """Return whether the current version has this run id and the given input fingerprint."""
        folder = TableFolder(self.root, table)
        version = _current_version(folder) if self.run_id else None
        if (
            version is None
            or _VERSION_PATTERN.fullmatch(version)["run_id"] != self.run_id
        ):
            return False
        fingerprint_file = folder.location / f"{version}/{_ORIGIN}"
        return fingerprint_file.exists() and fingerprint_file.read_text() == fingerprint

    def read(self, table: Table, version: str | None = None) -> DataFrame:
        """Read an immutable version of the table: by default the current, or empty if unloaded."""
        folder = TableFolder(self.root, table)
        version = version or _current_version(folder)
        return folder.read([version] if version else [])

    def sync(
        self, table: Table, source_df: DataFrame, fingerprint: str | None = None
    ) -> DataFrame:
        """Load a full snapshot into the table, creating it if needed; return the stored rows.

        This is equivalent to a merge that updates matched keys, inserts new keys and deletes keys
        missing from the source. The result equals the source, so no join to the target is needed.
        Use :func:`matchmart.operators.merge.diff_by_key` to get the change for each key.
        ``fingerprint`` identifies the input and is stored with the version.
        """
        folder = TableFolder(self.root, table)
        folder.create()
        version = self._write_version(folder, source_df)
        if fingerprint is not None:
            (folder.location / f"{version}/{_ORIGIN}").write_text(fingerprint)
        self.update_names(table)
        return folder.read([version])

    def migrate(self, table: Table, source_df: DataFrame) -> None:
        """Reload a table with a new schema, which takes effect once the write completes."""
        folder = TableFolder(self.root, table)
        folder.redeclare(self._write_version(folder, source_df))
        self.update_names(table)

    def upsert(self, table: Table, source_df: DataFrame) -> DataFrame:
        """Update matched keys and insert new ones, without deletes; return the stored rows."""
        return self.sync(
            table,
            upsert(
                self.read(table), conform_to_schema(source_df, table.schema), table.key
            ),
        )

    def patch(
        self, table: Table, changed_keys_df: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        """Replace the changed keys' rows with their source rows, if any; return the stored rows."""
        source_df = conform_to_schema(source_df, table.schema)
        return self.sync(
            table,
            replace_rows_by_key(
                self.read(table), source_df, changed_keys_df, table.key
            ),
        )

    def promote(self, tables: Iterable[Table]) -> None:
        """Atomically make the current versions of the tables visible to reports."""
        versions = {table.name: self._loaded_version(table) for table in tables}
        manifest = self.root / f"{_PROMOTED}/{len(self._releases()) + 1:010d}.json"
        manifest.write_text(json.dumps(self.promoted() | versions, indent=2))

    def promoted(self) -> dict[str, str]:
        """Return the latest promoted version of each table, keyed by table name."""
        manifests = self._releases()
        return json.loads(manifests[-1].read_text()) if manifests else {}

    def is_promoted(self, table: Table) -> bool:
        """Return whether the table's current version has been promoted."""
        current = _current_version(TableFolder(self.root, table))
        return current is not None and self.promoted().get(table.name) == current

    def superseded(self, table: Table) -> list[str]:
        """Return the paths of outdated and failed versions that no new reader will open."""
        folder = TableFolder(self.root, table)
        current = _current_version(folder) or ""
        promoted = self.promoted().get(table.name)
        stale_versions = [
            name for name in _versions(folder) if name < current and name != promoted
        ]
        return [f"{folder.location.uri}/{name}" for name in stale_versions]

    def register(self, table: Table, database: str | None = None) -> str:
        """Register the current version in the Spark catalog and return its qualified name.

        This is a one-time registration. ``database`` defaults to the table's layer.
        """
        database = database or table.layer
        create_layer_database(self.root, table.layer, database)
        register_table(
            TableFolder(self.root, table), self._loaded_version(table), database
        )
        return f"{database}.{table.name}"

    def publish(self, layer: str, database: str | None = None) -> None:
        """Keep all existing and future tables of a layer up to date in a catalog database.

        The setting is persisted in the warehouse, so every later load by any job updates the
        catalog entries.
        """
        database = database or layer
        if not re.fullmatch(r"\w+", database):
            raise ValueError(
                f"A database name takes only letters, digits and '_': {database!r}"
            )
        create_layer_database(self.root, layer, database)
        (self.root / f"{_PUBLISHED}/{layer}/{database}").make_folder()
        for table in self.loaded_tables():
            if table.layer == layer:
                self.register(table, database)

    def update_names(self, table: Table) -> None:
        """Point the table's published catalog entries, if any, at its current version."""
        for database in (self.root / f"{_PUBLISHED}/{table.layer}").names():
            self.register(table, database)

    def _write_version(self, folder: TableFolder, source_df: DataFrame) -> str:
        version_numbers = [
            int(_VERSION_PATTERN.fullmatch(name)["number"])
            for name in _versions(folder)
        ]
        version = f"v{max(version_numbers, default=0) + 1:010d}" + (
            f"-{self.run_id}" if self.run_id else ""
        )
        with shuffle_file_cleanup(self.spark), default_setting(
            self.spark, *_CONCURRENT_WRITERS_SETTING
        ):
            folder.write(version, source_df, COMPRESSION_OPTIONS | _ROW_GROUP_OPTIONS)
        return version

    def _loaded_version(self, table: Table) -> str:
        version = _current_version(TableFolder(self.root, table))
        if version is None:
            raise LookupError(f"{table.name} has not been loaded into {self.root.uri}")
        return version

    def _releases(self) -> list[Location]:
        folder = self.root / _PROMOTED
        return [folder / name for name in folder.names() if name.endswith(".json")]


def _versions(folder: TableFolder) -> list[str]:
    return [
        name for name in folder.location.names() if _VERSION_PATTERN.fullmatch(name)
    ]


def _current_version(folder: TableFolder) -> str | None:
    return next(filter(folder.is_complete, reversed(_versions(folder))), None)
