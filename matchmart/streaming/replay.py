"""Replay archived tables through a streaming job for backfills or testing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators.skew import estimate_size_bytes
from matchmart.session import choose_partition_count
from matchmart.sources.delivery import FILES_PER_BATCH, Delivery, stream_files
from matchmart.sources.scratch import new_scratch_path
from matchmart.streaming.sinks import StreamJob

# Minimum input per state partition, since each one writes several files per micro-batch.
_BYTES_PER_STATE_PARTITION = 4 * 2**20


class StreamReplay:
    """Exposes a folder's raw Parquet tables as ``streams`` of ``batches`` or more micro-batches."""

    def __init__(self, spark: SparkSession, data_dir: str, batches: int = 3) -> None:
        self.archive = Delivery.from_folder(spark, data_dir)
        self.streams = Delivery(self._stream)
        self._spark = spark
        self._data_dir = data_dir
        self._batches = batches
        self._streamed_bytes = 0

    def run(self, job: StreamJob) -> DataFrame:
        """Run a job until it has consumed :attr:`streams`, and return its output table.

        The job is restarted after the first micro-batch, so checkpoint recovery problems surface
        at the start of a long backfill rather than after a crash near the end.
        """
        estimated_partitions = self._streamed_bytes // _BYTES_PER_STATE_PARTITION
        job.run_one_batch(choose_partition_count(self._spark, estimated_partitions))
        job.catch_up()
        return job.read()

    def _stream(self, name: str) -> DataFrame:
        """Stream a table in place, or from a split copy if it has too few files for the batches."""
        df = self.archive.read(name)
        folder = f"{self._data_dir}/{name}.parquet"
        self._streamed_bytes += estimate_size_bytes(df)
        num_files = len(df.inputFiles())
        if num_files < max(self._batches, 2):
            folder = new_scratch_path(self._spark, "replay")
            rows_per_file = math.ceil(df.count() / self._batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
            num_files = len(
                self._spark.read.schema(df.schema).parquet(folder).inputFiles()
            )
        files_per_batch = min(max(num_files // self._batches, 1), FILES_PER_BATCH)
        return stream_files(self._spark, name, folder, files_per_batch)
