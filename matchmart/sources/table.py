"""Table definitions and their storage layout."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from matchmart.operators.frames import conform_to_schema, create_literal_df
from matchmart.sources.files import Location

_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (
        StringType(),
        IntegerType(),
        LongType(),
        DoubleType(),
        BooleanType(),
        DateType(),
        TimestampType(),
        TimestampNTZType(),
    )
}

DECLARATION_FILE = "_table.json"
_SCHEMA_UPGRADES_DIR = "_upgrades"


class SchemaMismatchError(ValueError):
    """Raised when a stored table's schema differs from the declared schema."""


class Field(NamedTuple):
    """A column definition."""

    name: str
    data_type: str
    comment: str


@dataclass(frozen=True)
class Table:
    """A table definition: its layer, name, description, merge key and columns.

    Key uniqueness is not enforced: duplicate keys are stored and reported by the data quality
    rules. A table may be partitioned by its last column, which ``partition_by`` then names.
    """

    layer: str
    name: str
    comment: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema, including column comments."""
        return StructType(
            [
                StructField(name, _TYPES[data_type], metadata={"comment": comment})
                for name, data_type, comment in self.fields
            ]
        )

    @classmethod
    def from_json(cls, text: str) -> Table:
        """Deserialize a table definition produced by :meth:`to_json`."""
        definition = json.loads(text)
        fields = tuple(Field(*field) for field in definition["fields"])
        return cls(**{**definition, "key": tuple(definition["key"]), "fields": fields})

    def to_json(self) -> str:
        """Serialize the definition to the JSON stored alongside the table's data."""
        return json.dumps(asdict(self), indent=2)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table definition."""
        return tuple(self.fields[self.columns.index(name)] for name in names)

    def without(self, *names: str) -> Table:
        """Return a copy of this definition without the named columns."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in names),
        )


class TableFolder:
    """A table's storage: its definition in ``_table.json`` and write-once Parquet subfolders.

    A subfolder is valid only after Spark writes its ``_SUCCESS`` marker. Partial output from a
    failed write is therefore never read, and a retry needs no overwrite or cleanup.
    """

    def __init__(self, root: Location, table: Table) -> None:
        self.table = table
        self.location = root / f"{table.layer}/{table.name}"
        self._declaration = self.location / DECLARATION_FILE

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._declaration.exists()

    def declaration(self) -> Table:
        """Return the latest stored table definition, including any schema upgrades."""
        upgrades = (self.location / _SCHEMA_UPGRADES_DIR).names()
        upgrades = [
            f"{_SCHEMA_UPGRADES_DIR}/{name}"
            for name in upgrades
            if name.endswith(".json")
        ]
        return Table.from_json(
            (self.location / max(upgrades, default=DECLARATION_FILE)).read_text()
        )

    def redeclare(self, subfolder: str) -> None:
        """Record this definition as a schema upgrade, effective from a subfolder that uses it."""
        (self.location / f"{_SCHEMA_UPGRADES_DIR}/{subfolder}.json").write_text(
            self.table.to_json()
        )

    def create(self) -> None:
        """Create an empty table, or validate the schema if the table already exists."""
        if not self.exists():
            self._declaration.write_text(self.table.to_json())
            return
        stored_schema = self.declaration().schema.simpleString()
        declared_schema = self.table.schema.simpleString()
        if stored_schema != declared_schema:
            raise SchemaMismatchError(
                f"{self.location.uri} holds {stored_schema}, not {declared_schema}"
            )

    def is_complete(self, subfolder: str) -> bool:
        """Return whether the Parquet subfolder has a ``_SUCCESS`` marker."""
        return (self.location / f"{subfolder}/_SUCCESS").exists()

    def write(
        self,
        subfolder: str,
        df: DataFrame,
        options: Mapping[str, int | str] | None = None,
    ) -> None:
        """Write a new Parquet subfolder with the declared columns, types and comments.

        The data is not repartitioned, so no single task has to write an entire table partition.
        """
        writer = conform_to_schema(df, self.table.schema).write.options(**options or {})
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(
            f"{self.location.uri}/{subfolder}", partitionBy=self.table.partition_by
        )

    def read(self, subfolders: list[str]) -> DataFrame:
        """Read the given Parquet subfolders, or return an empty DataFrame if there are none."""
        spark = self.location.spark
        if not subfolders:
            return create_literal_df(spark, [], self.table.schema)
        paths = [f"{self.location.uri}/{subfolder}" for subfolder in subfolders]
        return spark.read.schema(self.table.schema).parquet(*paths)
