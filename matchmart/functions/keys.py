"""Surrogate keys, row hashes and checksums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(
    columns: Sequence[str], null_tokens: Mapping[str, str] | None = None
) -> Column:
    """Build a deterministic key as the hex SHA-256 of the column values joined by ``|``.

    Nulls are skipped unless ``null_tokens`` provides a placeholder for that column.
    """
    parts = {name: F.col(name).cast("string") for name in columns}
    for name, token in (null_tokens or {}).items():
        parts[name] = F.coalesce(parts[name], F.lit(token))
    return F.sha2(F.concat_ws("|", *parts.values()), 256)


def row_digest(columns: Sequence[str]) -> Column:
    """Compute a 32-byte digest of the columns for cheap comparison of rows of any width.

    Unlike :func:`surrogate_key`, it encodes null positions and field boundaries unambiguously.
    """
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a fast 64-bit hash of the columns that is sensitive to null positions."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def unordered_checksum(columns: Sequence[str], weight: Column | int = 1) -> Column:
    """Aggregate rows into an order-independent checksum, counting each row ``weight`` times."""
    return F.sum(row_hash(columns).cast("decimal(19, 0)") * weight)
