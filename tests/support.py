"""Test helpers for building small raw tables and comparing results as multisets of rows."""

from __future__ import annotations

import datetime
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from matchmart.sources.delivery import RAW_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

day = datetime.date.fromisoformat
parse_timestamp = datetime.datetime.fromisoformat


def result(
    date, home, away, home_score="1", away_score="0", tournament="Friendly", **venue
):
    """Build a raw result row. ``venue`` can override the city, country and neutral flag."""
    venue = {"city": "C", "country": "X", "neutral": "FALSE"} | venue
    return (date, home, away, home_score, away_score, tournament, *venue.values())


def make_valid_roster() -> list[tuple]:
    """Build roster rows that pass the roster's data quality rules."""
    return [(f"Team {number}", "A", "North", number + 1, False) for number in range(48)]


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named raw table's schema."""
    columns = [column.split() for column in RAW_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(raw_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every raw table to ``raw_dir`` and return its path. Omitted tables are empty."""
    for name in RAW_SCHEMAS:
        write_rows(raw_dir / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(raw_dir)


def run_sql(raw_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in ``raw_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.read_parquet(f"{raw_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Count each distinct row. Floats are compared to nine decimal places, timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, missing {list(missing)[:3]}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value
