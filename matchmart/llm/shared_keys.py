"""Find the (id, key) entries in a large dataset whose key occurs more than once.

Nearly all n-grams and band keys in a corpus are unique and cannot produce a match. Filtering them
out is the only corpus-sized shuffle in a similarity search, so many entries are packed per row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    ArrowColumn,
    Batches,
    RaggedArray,
    map_chunks,
    mix_hash64,
    numbers,
    run_offsets,
    stable_argsort,
)
from matchmart.session import SHUFFLE_PARTITIONS

_ENTRIES_PER_BUCKET = 1 << 19

# Capacity of the per-task cache of keys already reported as shared.
_KEY_CACHE_SIZE = 1 << 18


def find_shared_keys(
    df: DataFrame,
    column: str,
    extract_keys: Callable[[ArrowColumn], RaggedArray],
    n_entries: int,
) -> DataFrame:
    """Return, per ``id``, the ``keys`` that also occur in another entry, omitting ids with none.

    ``extract_keys`` returns the 64-bit keys of each value in the column. ``n_entries`` is an
    estimate used only to choose the number of buckets.
    """
    entries = find_shared_entries(df, column, extract_keys, n_entries)
    return (
        entries.repartition("id").groupBy("id").agg(F.collect_list("key").alias("keys"))
    )


def find_shared_entries(
    df: DataFrame,
    column: str,
    extract_keys: Callable[[ArrowColumn], RaggedArray],
    n_entries: int,
) -> DataFrame:
    """Like :func:`find_shared_keys`, but return one row per ``id`` and ``key``.

    A task that sees a key twice flags it as shared. It sends one flagged entry to the key's bucket,
    so entries from other tasks still match, and distributes the rest by id to avoid skew from hot
    keys. This depends on row order, so pass a materialized DataFrame to keep retries deterministic.
    """
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    n_buckets = np.uint64(max(n_entries // _ENTRIES_PER_BUCKET, 4 * n_partitions))

    def assign_buckets(batches: Batches) -> Batches:
        # Initialize each slot with a key that maps to a different slot, to prevent false cache hits.
        key_cache = np.arange(1, _KEY_CACHE_SIZE + 1, dtype=np.uint64)
        for batch in batches:
            entries = extract_keys(batch[column])
            order = np.argsort(entries.values)
            keys = entries.values[order]
            ids = numbers(batch["id"])[entries.owners[order]]
            slots = keys % np.uint64(_KEY_CACHE_SIZE)
            is_reported = key_cache[slots] == keys
            is_known_shared = is_reported | _has_equal_neighbour(keys)
            is_reported[1:] |= keys[1:] == keys[:-1]
            key_cache[slots[is_known_shared]] = keys[is_known_shared]
            buckets = (
                mix_hash64(np.where(is_reported, ids.view(np.uint64), keys)) % n_buckets
            )
            yield _pack_by_bucket(
                buckets.view(np.int64), keys=keys, ids=ids, known=is_known_shared
            )

    schema = "bucket long, keys binary, ids binary, known binary"
    packed = map_chunks(df.select("id", column), column, assign_buckets, schema)
    return packed.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "id long, key long"
    )


def _has_equal_neighbour(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[:-1] | equals_previous[1:]


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, packing each column's values into a single binary value."""
    order = stable_argsort(buckets)
    offsets = run_offsets(buckets[order])
    packed = {
        name: RaggedArray(values[order], offsets).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[offsets[:-1]]], **packed})


def _find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
    keys, ids = (
        RaggedArray.from_binary(bucket[name], np.int64).values
        for name in ("keys", "ids")
    )
    order = np.argsort(keys)
    is_shared = RaggedArray.from_binary(bucket["known"], bool).values.copy()
    is_shared[order[_has_equal_neighbour(keys[order])]] = True
    return pa.table({"id": ids[is_shared], "key": keys[is_shared]})
