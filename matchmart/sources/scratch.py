"""Scratch storage for intermediate results, in the shared ``spark.checkpoint.dir`` folder.

Every executor can read that folder, so losing an executor only causes a task retry.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchmart.session import default_setting
from matchmart.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows are mostly hex keys and names, which Zstandard compresses far better than Snappy.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

_run_folders: dict[str, ManagedFolder] = {}
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch folder, which is deleted at exit."""
    parent = get_checkpoint_dir(spark)
    with _lock:
        if parent not in _run_folders:
            _run_folders[parent] = ManagedFolder(spark, parent, "matchmart")
        return f"{_run_folders[parent].uri}/{prefix}-{uuid.uuid4().hex}"


def shuffle_file_cleanup(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Delete shuffle files after each job in the block, unless the session disables cleanup."""
    return default_setting(spark, _SHUFFLE_CLEANUP, "true")


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back.

    This truncates lineage like ``checkpoint()``. Parquet also enables column pruning in later
    steps and gives Spark accurate size statistics for choosing a join strategy.
    If ``compact`` is set, the data uses the same compression as warehouse tables.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    with shuffle_file_cleanup(spark):
        rows.write.options(**(COMPRESSION_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    return _store_with_metrics(materialize, rows, aggregates)


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    aggregates: Sequence[Column],
) -> tuple[DataFrame, tuple]:
    observation = Observation()
    metric_exprs = {
        f"measure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
    )
    stored_df = store_fn(observed_df)
    metrics = observation.get
    return stored_df, tuple(metrics[name] for name in metric_exprs)


class Workspace:
    """Storage for the intermediate tables of a multi-step job; see :func:`workspace`."""

    def __init__(self, folder: ManagedFolder) -> None:
        self._folder = folder
        self._tables: dict[DataFrame, ManagedFolder] = {}

    def path(self, prefix: str) -> str:
        """Return a unique path that is valid for the lifetime of the workspace."""
        return f"{self._folder.uri}/{prefix}-{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Compute a DataFrame once, write it to the workspace and read it back."""
        table_folder = ManagedFolder(self._folder.spark, self._folder.uri, "table")
        rows.write.parquet(f"{table_folder.uri}/rows")
        stored_df = self._folder.spark.read.schema(rows.schema).parquet(
            f"{table_folder.uri}/rows"
        )
        self._tables[stored_df] = table_folder
        return stored_df

    def store_and_measure(
        self, rows: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, tuple]:
        """Store a DataFrame and compute aggregate metrics in the same pass."""
        return _store_with_metrics(self.store, rows, aggregates)

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete stored tables that are no longer needed, such as a previous iteration's state."""
        for df in stored_dfs:
            self._tables.pop(df).remove()


@contextlib.contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Provide scratch space for a block. Use :func:`materialize` for data that must outlive it.

    Once a table is stored, its upstream shuffle files are no longer needed, so Spark deletes them
    immediately unless the session disables cleanup. A job then only needs enough disk space for
    its largest step.
    """
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "matchmart-work")
    try:
        with shuffle_file_cleanup(spark):
            yield Workspace(folder)
    finally:
        folder.remove()


@contextlib.contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for one block only, so long-running jobs don't accumulate files."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "matchmart-staged")
    try:
        yield Workspace(folder).store(rows)
    finally:
        folder.remove()


@atexit.register
def release_scratch() -> None:
    """Delete this process's scratch data, invalidating any DataFrames that read from it.

    This runs at exit. A long-running application may also call it between jobs.
    """
    with _lock:
        while _run_folders:
            _, folder = _run_folders.popitem()
            # The JVM may already have stopped at exit; cleanup then falls to cluster retention.
            with contextlib.suppress(Py4JError, ConnectionError):
                folder.remove()
