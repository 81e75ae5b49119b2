"""Readers for the raw (Bronze) tables, which always apply the declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.functions.keys import unordered_checksum
from matchmart.operators.frames import conform_to_schema, union_all

RESULT_COLUMNS = (
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
)
_RESULT_SCHEMA = ", ".join(f"{name} string" for name in RESULT_COLUMNS)

RAW_SCHEMAS = {
    "raw_results": _RESULT_SCHEMA,
    "raw_results_prior": _RESULT_SCHEMA,
    "result_feed": f"report_id bigint, reported_at timestamp_ntz, {_RESULT_SCHEMA}",
    "goalscorers": (
        "date date, home_team string, away_team string, team string, scorer string, "
        "minute string, own_goal boolean, penalty boolean"
    ),
    "shootouts": (
        "date date, home_team string, away_team string, winner string, first_shooter string"
    ),
    "former_names": "current string, former string, start_date date, end_date date",
    "cup_roster": (
        "team string, group_letter string, confederation string, fifa_ranking bigint, "
        "is_host boolean"
    ),
}

# Source tables read by a refresh.
_REFRESH_SOURCE_TABLES = (
    "raw_results",
    "goalscorers",
    "shootouts",
    "former_names",
    "cup_roster",
)

FILES_PER_BATCH = 1_000


def stream_files(
    spark: SparkSession, name: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a stream of the Parquet files in a folder and its subfolders.

    ``maxFileAge`` is raised because by default Spark skips files that are more than a week older
    than the newest file it has read.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS[name])
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        .parquet(folder)
    )


@dataclass(frozen=True)
class Delivery:
    """A full set of raw input tables. Each table's files are listed once, on first access."""

    read: Callable[[str], DataFrame]

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Delivery:
        """Read tables from ``<folder>/<table>.<format>``: Parquet, ORC, JSON or CSV with header."""

        def read_table(name: str) -> DataFrame:
            reader = spark.read.format(file_format).schema(RAW_SCHEMAS[name])
            # Fail on text files that don't match the schema instead of silently producing nulls.
            reader = reader.options(
                mode="FAILFAST", header=True, enforceSchema=False, escape='"'
            )
            return reader.load(f"{folder}/{name}.{file_format}")

        return cls(cache(read_table))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Delivery:
        """Read tables from a database in the Spark catalog."""
        return cls(
            lambda name: conform_to_schema(
                spark.table(f"{database}.{name}"), StructType.fromDDL(RAW_SCHEMAS[name])
            )
        )

    @classmethod
    def from_landing(
        cls, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ) -> Delivery:
        """Stream the Parquet files arriving in ``<folder>/<table>`` in bounded micro-batches."""
        return cls(
            lambda name: stream_files(spark, name, f"{folder}/{name}", files_per_batch)
        )

    @classmethod
    def landed_so_far(cls, spark: SparkSession, folder: str) -> Delivery:
        """Read the current contents of a landing folder as batch DataFrames."""

        def read_table(name: str) -> DataFrame:
            reader = spark.read.schema(RAW_SCHEMAS[name]).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(f"{folder}/{name}")

        return cls(cache(read_table))

    def with_results(self, results_df: DataFrame) -> Delivery:
        """Return a copy of this delivery with the match results replaced."""
        return Delivery(
            lambda name: results_df if name == "raw_results" else self.read(name)
        )

    def earlier(self) -> Delivery:
        """Return a copy of this delivery that uses the previous snapshot of match results."""
        return self.with_results(self.read("raw_results_prior"))

    @cached_property
    def fingerprint(self) -> str:
        """A checksum of all rows that a refresh reads, independent of row order.

        Computing it takes one scan of each table and no shuffle.
        """
        tables = {name: self.read(name) for name in _REFRESH_SOURCE_TABLES}
        checksums_df = union_all(
            df.agg(
                F.concat_ws(" ", F.lit(name), unordered_checksum(df.columns)).alias(
                    "line"
                )
            )
            for name, df in tables.items()
        )
        return "\n".join(sorted(row.line for row in checksums_df.collect()))

    @property
    def results(self) -> DataFrame:
        """Raw match results: all string columns, with duplicates and no primary key."""
        return self.read("raw_results")

    @property
    def goals(self) -> DataFrame:
        """Individual goals, with their scorer and minute."""
        return self.read("goalscorers")

    @property
    def shootouts(self) -> DataFrame:
        """Penalty shootouts and their winners."""
        return self.read("shootouts")

    @property
    def former_names(self) -> DataFrame:
        """Former team names, with their effective date ranges."""
        return self.read("former_names")

    @property
    def roster(self) -> DataFrame:
        """The teams qualified for the next World Cup."""
        return self.read("cup_roster")

    @property
    def feed(self) -> DataFrame:
        """Individual match reports. Rows with the same ``report_id`` are exact duplicates."""
        return self.read("result_feed")
