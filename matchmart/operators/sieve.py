"""Use Bloom filters to avoid shuffling rows that a join or aggregation can't affect.

Few rows have a misspelt name, a shootout or a duplicate. A bounded-size Bloom filter identifies
rows that definitely have none, and these skip the shuffle. All other rows go through the exact
operation, so a saturated filter costs time but never changes a result. The input is scanned several
times and must be deterministic, so streaming DataFrames are not supported.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName
from matchmart.operators.frames import create_literal_df, union_all
from matchmart.operators.skew import SkewAwareNameJoiner, is_broadcastable
from matchmart.sources.scratch import materialize, workspace

# A filter uses at most 8 MB. Up to four million keys, its false positive rate is about 1 in 200.
_MAX_WORDS = 2**20
_KEYS_PER_WORD = 4

# Duplicate detection uses five bytes of the hash. Among a billion keys, 1 in 1,100 then collides
# and goes through the exact operation unnecessarily.
_SHORT_HASH_MASK = 2**40 - 1


class BloomFilter:
    """A Bloom filter built from a single column of key hashes computed with ``hash_fn``."""

    def __init__(
        self, hashes_df: DataFrame, hash_fn: Callable[..., Column] = F.xxhash64
    ) -> None:
        spark = hashes_df.sparkSession
        key_hash = F.col("key_hash")
        self._hash_of = hash_fn
        with workspace(spark) as scratch:
            stored_df, (num_keys,) = scratch.store_and_measure(
                hashes_df.toDF("key_hash"), F.count(key_hash)
            )
            self.is_empty = num_keys == 0
            if self.is_empty:
                return
            self._size = min(math.ceil(num_keys / _KEYS_PER_WORD), _MAX_WORDS)
            nonzero_words = (
                stored_df.groupBy(self._place(key_hash))
                .agg(F.bit_or(_bloom_bit_mask(key_hash)))
                .toArrow()
            )
        words = np.zeros(self._size, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        # Use a scalar subquery, since a literal would be printed in full in every plan description.
        self._words = create_literal_df(
            spark, [(words,)], "words array<bigint>"
        ).scalar()

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a Bloom filter of the keys in ``rows``."""
        return cls(rows.select(F.xxhash64(*key)))

    @classmethod
    def of_repeated(cls, rows: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a Bloom filter of the duplicate keys. Only truncated hashes are shuffled."""
        counts_df = rows.groupBy(_short_hash(*key).alias("short_hash")).count()
        duplicate_hashes_df = counts_df.where(F.col("count") > 1).select(
            F.xxhash64("short_hash")
        )
        return cls(duplicate_hashes_df, lambda *cols: F.xxhash64(_short_hash(*cols)))

    def may_hold(self, *key: ColumnOrName) -> Column:
        """Return true for every key in the filter and for a few false positives.

        The key columns must have the same types as those used to build the filter.
        """
        if self.is_empty:
            return F.lit(False)
        key_hash = self._hash_of(*key)
        unset_bits = F.bitwise_not(F.get(self._words, self._place(key_hash)))
        return _bloom_bit_mask(key_hash).bitwiseAND(unset_bits) == 0

    def _place(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(self._size)).cast("int")


def split(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into the rows that satisfy ``condition``, which must never be null, and the rest."""
    flagged_df = _add_marker_column(rows, "_meets", condition)
    return flagged_df.where("_meets").drop("_meets"), flagged_df.where(
        "NOT _meets"
    ).drop("_meets")


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key may be duplicated (null-safe) and rows whose key is unique."""
    bloom_filter = BloomFilter.of_repeated(rows, key)
    return (
        (rows.limit(0), rows)
        if bloom_filter.is_empty
        else split(rows, bloom_filter.may_hold(*key))
    )


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``rows.distinct()``, shuffling only possible duplicates of a large table."""
    if is_broadcastable(rows):
        return rows.distinct()
    candidates_df, unique_df = split_duplicate_candidates(rows, rows.columns)
    return unique_df.unionByName(materialize(candidates_df.distinct(), compact=True))


def distinct_count(rows: DataFrame, column: str) -> Column:
    """Return a ``count_distinct`` aggregate over all of ``rows``, for mostly unique values."""
    if is_broadcastable(rows):
        return F.count_distinct(column)
    candidates_df, _ = split_duplicate_candidates(rows.select(column), [column])
    num_duplicates = candidates_df.agg(
        F.count(column) - F.count_distinct(column)
    ).first()[0]
    return F.count(column) - num_duplicates


@dataclass(frozen=True, eq=False)
class LookupSpec:
    """A lookup ``table``, its join ``key``, and the input columns (``probes``) matched to it."""

    table: DataFrame
    key: Sequence[str]
    probes: Sequence[Sequence[ColumnOrName]]

    @cached_property
    def hits(self) -> list[Column]:
        """One predicate per probe, true if the table may contain a matching key."""
        bloom_filter = BloomFilter.of(self.table, self.key)
        return [bloom_filter.may_hold(*probe) for probe in self.probes]


def look_up(
    rows: DataFrame,
    join_fn: Callable[..., DataFrame],
    *lookups: LookupSpec,
    reused: bool = False,
) -> DataFrame:
    """Compute ``join_fn(rows, *tables)``, where ``join_fn`` left-joins the tables to each row.

    Rows with no match in any non-broadcastable table are joined to empty versions of those tables,
    which avoids shuffling them. If a large result is ``reused``, all tables are prefiltered this
    way and the joined rows are materialized, so that no join is recomputed.
    """
    prefilter_all = reused and not is_broadcastable(rows)
    tables = [lookup.table for lookup in lookups]
    small_tables = []
    match_conditions = []
    for table, lookup in zip(tables, lookups, strict=True):
        if is_broadcastable(table) and not prefilter_all:
            small_tables.append(table)
        else:
            match_conditions.extend(lookup.hits)
            small_tables.append(table.limit(0))
    if not match_conditions:
        return join_fn(rows, *tables)
    candidates_df, unmatched_df = split(rows, reduce(operator.or_, match_conditions))
    # Only a join to a large table scans its input twice, since it counts the join keys first.
    if not all(map(is_broadcastable, tables)):
        candidates_df = materialize(candidates_df, compact=True)
    joined_df = join_fn(candidates_df, *tables)
    if reused:
        joined_df = materialize(joined_df, compact=True)
    return join_fn(unmatched_df, *small_tables).unionByName(joined_df)


def apply_name_lookup(
    rows: DataFrame,
    join_fn: Callable[
        [DataFrame, DataFrame, Sequence[str], SkewAwareNameJoiner], DataFrame
    ],
    lookup_df: DataFrame,
    key: str,
    name_cols: Sequence[str],
    joiner: SkewAwareNameJoiner | None = None,
    reused: bool = False,
) -> DataFrame:
    """Run :func:`look_up` with a ``join_fn`` that joins the lookup ``key`` to each name column.

    ``join_fn`` must leave unmatched names unchanged. A row with a possible match in only one of the
    ``name_cols`` then needs only that join, and is shuffled once instead of once per column.
    """
    lookup = LookupSpec(lookup_df, [key], [[name] for name in name_cols])

    def join_by_column(subset_df: DataFrame, entries_df: DataFrame) -> DataFrame:
        name_joiner = joiner or SkewAwareNameJoiner(subset_df, name_cols)
        if len(name_cols) == 1 or is_broadcastable(entries_df):
            return join_fn(subset_df, entries_df, name_cols, name_joiner)
        candidate_cols = F.concat_ws(",", *map(F.when, lookup.hits, name_cols))
        tagged_df = _add_marker_column(subset_df, "_found", candidate_cols)
        tag = F.col("_found")
        branches = [
            *((tag == name, [name]) for name in name_cols),
            (~tag.isin(*name_cols), name_cols),
        ]
        return union_all(
            join_fn(
                tagged_df.where(condition).drop("_found"),
                entries_df,
                join_cols,
                name_joiner,
            )
            for condition, join_cols in branches
        )

    return look_up(rows, join_by_column, lookup, reused=reused)


def _add_marker_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    # The explode stops Spark from inlining the value into later filters, which would recompute
    # each hash.
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def _short_hash(*key: ColumnOrName) -> Column:
    return F.xxhash64(*key).bitwiseAND(_SHORT_HASH_MASK)


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Return the mask of the four bits that a key sets in its 64-bit word."""
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (40, 46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
