"""Write streams to Parquet tables with exactly-once semantics across restarts and failures.

Each job's checkpoint is stored in its table's directory, so data and progress always move together.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchmart.operators.frames import conform_to_schema, union_all
from matchmart.session import SHUFFLE_PARTITIONS, temporary_settings
from matchmart.sources.scratch import staged
from matchmart.sources.table import Field, Table, TableFolder
from matchmart.sources.warehouse import Warehouse

_PART_NAME_PATTERN = re.compile(
    r"b(?P<batch>[0-9]{10})-from(?P<first>[0-9]+)-[0-9a-f]+"
)

# Number of hash buckets that rows are sorted by, and the target Parquet row group size.
_BUCKETS, _ROW_GROUP_BYTES = 4_096, 8 << 20

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query and a function that reads its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data in the background until the returned query is stopped."""
        return self._start(self.writer.trigger(processingTime=interval))

    def run_one_batch(self, state_partitions: int | None = None) -> None:
        """Process the next micro-batch, then stop.

        ``state_partitions`` is fixed by the job's first batch and cannot be changed later. It
        defaults to the session's number of shuffle partitions.
        """
        query = self._start(
            self.writer.trigger(processingTime="1 day"), state_partitions
        )
        try:
            while query.lastProgress is None and not query.awaitTermination(
                timeout=0.05
            ):
                continue
        finally:
            query.stop()

    def _start(
        self, writer: DataStreamWriter, num_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, which copies the config on startup, then restore the session config."""
        overrides = {SHUFFLE_PARTITIONS: str(num_partitions)} if num_partitions else {}
        with temporary_settings(
            self.spark, overrides, defaults=_ROCKSDB_STATE_SETTINGS
        ):
            return writer.start()


def append_job(stream_df: DataFrame, warehouse: Warehouse, table: Table) -> StreamJob:
    """Create a job that appends a stream to a table using Spark's file sink and its commit log."""
    folder = TableFolder(warehouse.root, table)
    folder.create()
    data_dir = folder.location / "rows"
    writer = (
        _create_stream_writer(conform_to_schema(stream_df, table.schema), folder)
        .format("parquet")
        .option("path", data_dir.uri)
    )
    return StreamJob(
        warehouse.spark,
        writer,
        lambda: folder.read(["rows"] if data_dir.exists() else []),
    )


class UpsertTable:
    """A merge-on-read table in which each micro-batch reads and writes only the data it affects.

    Reads return the latest version of each key. Files are sorted by a hash bucket of ``locality``
    (the key by default), so lookups can use Parquet statistics to skip all other buckets.
    Once ``compact_every`` part directories have accumulated, the next batch compacts the newer,
    smaller ones. A large part is rewritten only when the newer parts add up to about its size.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        compact_every: int = 32,
        locality: Column | None = None,
    ) -> None:
        self.table = table
        self.compact_every = compact_every
        self._bucket = F.pmod(
            F.hash(*(table.key if locality is None else [locality])), _BUCKETS
        )
        TableFolder(warehouse.root, table).create()
        bucket_field = Field(
            "_bucket", "int", "The hash bucket by which the row is found."
        )
        self._folder = TableFolder(
            warehouse.root, replace(table, fields=(*table.fields, bucket_field))
        )

    def read(
        self, before_batch: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot as of the start of batch ``before_batch``.

        If ``near`` is given, buckets that contain none of its rows may be pruned.
        """
        part_dfs = [
            self._folder.read([part.string]) for part in self._parts(before_batch)
        ]
        if part_dfs and near is not None:
            bucket_ids = [
                str(row[0]) for row in near.select(self._bucket).distinct().collect()
            ]
            if len(bucket_ids) < _BUCKETS / 2:
                bucket_filter = f"_bucket IN ({', '.join(bucket_ids or ['NULL'])})"
                part_dfs = [df.where(bucket_filter) for df in part_dfs]
        return self._latest(part_dfs or [self._folder.read([])])

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Retrying a batch replaces the previous attempt."""
        first_batch_id = batch_id
        prior_parts = self._parts(batch_id)
        if len(prior_parts) >= self.compact_every:
            sizes = [
                (self._folder.location / part.string).size() for part in prior_parts
            ]
            small_part_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            parts_to_compact = prior_parts[next(small_part_indices, -1) :]
            part_dfs = [self._folder.read([part.string]) for part in parts_to_compact]
            first_batch_id = parts_to_compact[0]["first"]
            batch_df = self._latest(
                [*part_dfs, conform_to_schema(batch_df, self.table.schema)]
            )
        self._folder.write(
            f"b{batch_id:010d}-from{first_batch_id}-{uuid.uuid4().hex}",
            batch_df.withColumn("_bucket", self._bucket).sortWithinPartitions(
                "_bucket"
            ),
            {"parquet.block.size": _ROW_GROUP_BYTES},
        )

    def superseded(self) -> list[str]:
        """Return the URIs of parts no longer needed by readers or by a retry of the last batch."""
        current_parts = self._parts(None)
        last_batch_id = int(current_parts[-1]["batch"]) if current_parts else 0
        required_names = {
            part.string for part in (*current_parts, *self._parts(last_batch_id))
        }
        unused_parts = [
            part for part in self._all_parts() if part.string not in required_names
        ]
        return [
            f"{self._folder.location.uri}/{p.string}"
            for p in unused_parts
            if int(p["batch"]) < last_batch_id
        ]

    def writer(
        self,
        updates_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None] | None = None,
    ) -> DataStreamWriter:
        """Create a writer that upserts the rows updated by a streaming aggregation.

        If ``batch_handler`` is given, it receives each batch instead. The batch is materialized
        first, so the handler can read it repeatedly without accessing the state store.
        """

        def handle_staged_batch(batch_df: DataFrame, batch_id: int) -> None:
            with staged(self._folder.location.spark, batch_df) as staged_df:
                batch_handler(staged_df, batch_id)

        writer = _create_stream_writer(updates_df, self._folder).outputMode("update")
        return writer.foreachBatch(
            handle_staged_batch if batch_handler else self.upsert
        )

    def _all_parts(self) -> list[re.Match]:
        return list(
            filter(
                None, map(_PART_NAME_PATTERN.fullmatch, self._folder.location.names())
            )
        )

    def _parts(self, before_batch: int | None) -> list[re.Match]:
        """Return the committed parts that cover each earlier batch exactly once, oldest first."""
        parts = []
        for part in reversed(self._all_parts()):
            is_in_range = before_batch is None or int(part["batch"]) < before_batch
            if is_in_range and self._folder.is_complete(part.string):
                parts.append(part)
                before_batch = int(part["first"])
        return parts[::-1]

    def _latest(self, part_dfs: list[DataFrame]) -> DataFrame:
        key_cols = self.table.key
        value_cols = [name for name in self.table.columns if name not in key_cols]
        combined_df = union_all(
            df.withColumn("_age", F.lit(-i)) for i, df in enumerate(part_dfs)
        )
        if not value_cols:
            return combined_df.select(*self.table.columns).distinct()
        latest_df = combined_df.groupBy(*key_cols).agg(
            *[F.min_by(name, "_age").alias(name) for name in value_cols]
        )
        return latest_df.select(*self.table.columns)


def _create_stream_writer(df: DataFrame, folder: TableFolder) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{folder.location.uri}/_checkpoint"
    )
