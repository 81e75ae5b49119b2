"""Salt skewed join keys to distribute their rows across many tasks.

Adaptive query execution splits skewed join partitions by their size in bytes. That misses large
numbers of identical rows, which compress to almost nothing; it is skipped if the next step groups
by the same key; and it is unavailable in stateful streams. In these cases, joins add a salt (a
shard number) to the join key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.text import name_key
from matchmart.operators.frames import stack_values
from matchmart.session import SHUFFLE_PARTITIONS

# Maximum shard size, as a fraction of the rows per task in an evenly distributed shuffle.
_TASK_SHARE_THRESHOLD = 0.25


def crowded_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return the ``key_hash`` and number of ``shards`` (a power of two) for each skewed key.

    A key is skewed if its rows exceed one shard. There are fewer than four such keys per shuffle
    partition, regardless of the size of ``rows``.
    """
    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    counts_df = rows.groupBy(F.xxhash64(key).alias("key_hash")).count()
    rows_per_shard = F.ceil(
        counts_df.agg(F.sum("count")).scalar() / num_partitions * _TASK_SHARE_THRESHOLD
    )
    skewed_keys_df = counts_df.withColumn(
        "needed", F.col("count") / rows_per_shard
    ).where("needed > 1")
    return skewed_keys_df.select(
        "key_hash", F.pow(2, F.ceil(F.log2("needed"))).cast("int").alias("shards")
    )


class SaltBuckets:
    """Shard counts for the few :func:`crowded_keys`, inlined in plans. Other keys get one shard."""

    def __init__(self, skewed_keys_df: DataFrame) -> None:
        hashes_by_shard_count = defaultdict(list)
        for key_hash, num_shards in sorted(skewed_keys_df.collect()):
            hashes_by_shard_count[num_shards].append(key_hash)
        shard_count_cases = [
            F.when(F.col("_hash").isin(hashes), n)
            for n, hashes in hashes_by_shard_count.items()
        ]
        self._count = F.coalesce(*shard_count_cases, F.lit(1))

    def scatter(self, rows: DataFrame, key: Column, shard: str) -> DataFrame:
        """Salt each row by assigning it to one ``shard`` of its key.

        The salt depends on the row's values and partition ID, not on row order, so it is
        deterministic across task retries.
        """
        salt_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
        hashed_df = rows.withColumn("_hash", F.xxhash64(key))
        return hashed_df.withColumn(
            shard, F.pmod(salt_hash, self._count).cast("int")
        ).drop("_hash")

    def replicate(self, rows: DataFrame, key: Column, shard: str) -> DataFrame:
        """Copy each row to every ``shard`` of its key, so it joins each salted row exactly once."""
        shard_ids = F.explode(F.sequence(F.lit(0), self._count - 1))
        hashed_df = rows.withColumn("_hash", F.xxhash64(key))
        return hashed_df.withColumn(shard, shard_ids).drop("_hash")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins, based on file sizes for stored tables."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the table is within the session's broadcast threshold or known to be empty."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(lookup) <= max(threshold, 0)


class SkewAwareKeyJoiner:
    """Joins lookup tables on ``key`` to ``rows``, or to data with a similar key distribution.

    Spark broadcasts a small lookup table, which avoids a shuffle. For a large one, the keys are
    counted once and the skewed ones are salted. Counting scans ``rows``, so it is best to
    materialize them first.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows, self._key = rows, key

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as ``rows.join(lookup, key, how)`` for an inner or any left join."""
        if is_broadcastable(lookup):
            return rows.join(lookup, self._key, how)
        salted_df = self._shards.scatter(rows, F.col(self._key), "_shard")
        replicated_df = self._shards.replicate(lookup, F.col(self._key), "_shard")
        return salted_df.join(replicated_df, [self._key, "_shard"], how).drop("_shard")

    @cached_property
    def _shards(self) -> SaltBuckets:
        return SaltBuckets(crowded_keys(self._rows, F.col(self._key)))


def sharded_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join one lookup table on a possibly skewed ``key``; see :class:`SkewAwareKeyJoiner`."""
    return SkewAwareKeyJoiner(rows, key).join(rows, lookup, how)


class SkewAwareNameJoiner:
    """Joins lookup tables on names distributed like those in the ``name_cols`` of ``source_df``.

    Spark broadcasts a small lookup table, which avoids a shuffle. For a large one, the names are
    counted once and the skewed ones are salted. Counting is case-insensitive, so the counts also
    apply to cleaned names.
    """

    def __init__(self, source_df: DataFrame, name_cols: Sequence[str]) -> None:
        self._mentions = [(source_df, name_cols)]

    def left_join(
        self,
        rows: DataFrame,
        name: str,
        lookup: DataFrame,
        extra_condition: Column | None = None,
    ) -> DataFrame:
        """Left-join ``lookup``, matching its first column to the ``name`` column of ``rows``."""
        lookup_key = lookup.columns[0]
        conditions = [
            F.col(name) == F.col(lookup_key),
            *([] if extra_condition is None else [extra_condition]),
        ]
        if is_broadcastable(lookup):
            return rows.join(lookup, conditions, "left")
        salted_df = self._shards.scatter(rows, name_key(name), "_row_shard")
        replicated_df = self._shards.replicate(
            lookup, name_key(lookup_key), "_entry_shard"
        )
        conditions.append(F.col("_row_shard") == F.col("_entry_shard"))
        return salted_df.join(replicated_df, conditions, "left").drop(
            "_row_shard", "_entry_shard"
        )

    @cached_property
    def _shards(self) -> SaltBuckets:
        return SaltBuckets(
            crowded_keys(stack_values(self._mentions, "name"), name_key("name"))
        )
