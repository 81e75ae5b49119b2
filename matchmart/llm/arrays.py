"""Convert variable-length columns between Arrow and NumPy in size-bounded batches."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchmart.llm.memory import returning_memory

ArrowColumn = pa.Array | pa.ChunkedArray
Batches = Iterator[pa.RecordBatch]

# Bytes of text per chunk, sized to keep a task's temporary arrays small and in the CPU cache.
CHUNK_BYTES = 1 << 21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_COUNTS_PER_STRIPE = 1 << 12

# Multipliers for the SplitMix64 finalizer.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split flat values into consecutive rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_binary(
        cls, column: ArrowColumn, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """Build from a binary column or a string column's UTF-8 bytes. Nulls become empty rows."""
        if len(column) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list(cls, column: ArrowColumn) -> RaggedArray:
        """Build from a numeric list column. Nulls become empty rows."""
        lengths = pc.list_value_length(column).fill_null(0)
        return cls.of_lengths(numbers(pc.list_flatten(column)), numbers(lengths))

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as views."""
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        return gather_slices(self.values, starts, self.offsets[indices + 1] - starts)

    def heads(self, max_lengths: np.ndarray | int) -> RaggedArray:
        """Truncate each row to at most ``max_lengths`` values."""
        return gather_slices(
            self.values, self.offsets[:-1], np.minimum(max_lengths, self.lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of integer ``weights``, which are aligned with ``values``."""
        return np.diff(
            np.concatenate(([0], np.cumsum(weights, dtype=np.int64)))[self.offsets]
        )

    def sets(self) -> RaggedArray:
        """Return the distinct values of each row in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def to_binary(self) -> pa.Array:
        """Pack each row into one binary value, which Spark treats as opaque bytes."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def numbers(column: ArrowColumn) -> np.ndarray:
    """Convert an Arrow column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> RaggedArray:
    """Gather slices of ``values`` into a ragged array with one row per slice."""
    return RaggedArray.of_lengths(values[concat_ranges(starts, lengths)], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that split the columns into runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, optimized for keys in the range [0, 2^31)."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def pieces(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices costing about ``limit`` each. No item is split or dropped."""
    offsets = run_offsets((np.cumsum(costs, dtype=np.int64) - costs) // limit)
    return itertools.starmap(slice, itertools.pairwise(offsets.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks with about ``limit`` bytes in ``column``."""
    for batch in batches:
        sizes = numbers(pc.binary_length(batch[column]).fill_null(0))
        yield from (batch[row_slice] for row_slice in pieces(sizes, limit))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at two chunks, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing worker memory at the end of each task."""

    def wrapper(batches: Batches) -> Batches:
        with returning_memory():
            yield from func(batches)

    return df.mapInArrow(wrapper, schema)


def map_chunks(
    df: DataFrame,
    column: str,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Run :func:`map_batches` with :func:`split_batches` so large values don't inflate batches."""
    limit_batch_bytes(df.sparkSession)
    return map_batches(df, lambda batches: func(split_batches(batches, column)), schema)


def compute_bucket_counts(
    df: DataFrame,
    column: str,
    bucket_fn: Callable[[ArrowColumn], np.ndarray],
    n_buckets: int,
) -> np.ndarray:
    """Count the occurrences of each bucket index returned by ``bucket_fn`` across all rows.

    Each task computes partial counts, which are merged in parallel by stripe (a contiguous range
    of buckets). Only the ``n_buckets`` totals are collected to the driver, as float32.
    """
    stripe_bounds = np.append(np.arange(0, n_buckets, _COUNTS_PER_STRIPE), n_buckets)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            np.add.at(counts, bucket_fn(batch[column]), 1)
        nonzero = np.flatnonzero(counts)
        stripe_offsets = np.searchsorted(nonzero, stripe_bounds)
        indices = RaggedArray(
            (nonzero % _COUNTS_PER_STRIPE).astype(np.uint16), stripe_offsets
        )
        stripe_counts = RaggedArray(counts[nonzero].astype(np.uint32), stripe_offsets)
        columns = {
            "first": stripe_bounds[:-1],
            "places": indices.to_binary(),
            "n": stripe_counts.to_binary(),
        }
        yield pa.record_batch(columns).filter(indices.lengths > 0)

    def merge_counts(stripe: pa.Table) -> pa.Table:
        indices = RaggedArray.from_binary(stripe["places"], np.uint16).values
        totals = np.bincount(
            indices, RaggedArray.from_binary(stripe["n"], np.uint32).values
        )
        compressed = zlib.compress(totals.astype(np.float32), level=1)
        return pa.table({"first": stripe["first"][:1], "n": [compressed]})

    partial_counts = map_chunks(
        df.select(column),
        column,
        count_partition,
        "first long, places binary, n binary",
    )
    merged_counts = partial_counts.groupBy("first").applyInArrow(
        merge_counts, "first long, n binary"
    )
    totals = np.zeros(n_buckets, np.float32)
    for start, compressed in merged_counts.collect():
        stripe = np.frombuffer(zlib.decompress(compressed), np.float32)
        totals[start : start + len(stripe)] = stripe
    return totals
