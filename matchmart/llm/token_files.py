"""Write a corpus as token id shards ordered by doc_id, and read them back.

Each task writes one uniquely named file in the :mod:`shard_format` format. A Parquet manifest,
committed last by Spark, lists the files from successful task attempts and each file's offset in
the global token stream. Orphaned files from lost executors are therefore never read.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    Batches,
    RaggedArray,
    map_batches,
    map_chunks,
    numbers,
    pieces,
)
from matchmart.llm.shard_format import (
    DOCUMENT_DTYPE,
    ShardLayout,
    ShardReader,
    write_shard,
)
from matchmart.llm.tokenizing import TextEncoder
from matchmart.operators.skew import estimate_size_bytes
from matchmart.session import choose_partition_count
from matchmart.sources.files import Location

_MANIFEST = "manifest"
_SHARD_SCHEMA = "shard long, file string, n_documents long, n_tokens long"
_INPUT_BYTES_PER_SHARD = 48 << 20
_IDS_PER_BATCH = 1 << 20


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    level: int = 3,
    shards: int | None = None,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write shards to a new or empty folder.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. ``shards`` defaults to a count based on
    the input size. The tokenizer file is read on the driver and sent to the tasks.

    A null or empty text produces only ``end_id``. Every row is written: null ids sort first, and
    rows with the same id (e.g. multiple epochs in a data mix) are written consecutively, ordered by
    text. Other columns are ignored, and empty input produces an empty manifest.
    """
    if plane_bits not in (1, 8):
        raise ValueError("Planes are 1 or 8 bits wide")
    spark = documents.sparkSession
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()
    uri = location.qualified_uri()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
        encoder = TextEncoder(tokenizer_json)
        layout = ShardLayout(
            chunk_ids, 2 if max(encoder.highest_id, end_id) < 2**16 else 4, plane_bits
        )
        encoded_batches = _encode_batches(
            itertools.chain([first_batch], batches), encoder, end_id
        )
        fs, path = _resolve_filesystem(f"{uri}/{file_name}")
        with fs.open_output_stream(path) as sink:
            records = write_shard(sink, encoded_batches, layout, level)
        stats = {"n_documents": [len(records)], "n_tokens": [records["n_tokens"].sum()]}
        yield pa.record_batch({"shard": [shard_id], "file": [file_name], **stats})

    shards = shards or choose_partition_count(
        spark, estimate_size_bytes(documents) // _INPUT_BYTES_PER_SHARD + 1
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange(shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    # An unpartitioned window is safe here because there is only one row per task.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = map_chunks(ordered, "text", write_partition, _SHARD_SCHEMA)
    manifest = manifest.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    )
    manifest.write.parquet(f"{uri}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token shards into one row per document: doc_id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the global token stream. ``ids`` holds the token ids,
    including the end id, packed as little-endian uint32 values.
    """
    uri = Location(spark, folder).qualified_uri()

    def read_partition(batches: Batches) -> Batches:
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            fs, path = _resolve_filesystem(f"{uri}/{shard['file']}")
            with fs.open_input_file(path) as source:
                yield from _decode_shard(ShardReader(source), shard["start"])

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{uri}/{_MANIFEST}"
    )
    one_shard_per_task = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        one_shard_per_task,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _encode_batches(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        token_ids = encoder.encode(batch["text"])
        doc_ids = batch["doc_id"]
        fields = [
            numbers(doc_ids.fill_null(0)),
            token_ids.lengths + 1,
            numbers(doc_ids.is_valid()),
        ]
        yield np.rec.fromarrays(fields, DOCUMENT_DTYPE), np.insert(
            token_ids.values, token_ids.offsets[1:], end_id
        )


def _decode_shard(reader: ShardReader, shard_offset: int) -> Batches:
    for doc_slice in pieces(reader.documents["n_tokens"], _IDS_PER_BATCH):
        documents = reader.documents[doc_slice]
        offsets = reader.offsets[doc_slice.start : doc_slice.stop + 1]
        token_ids = RaggedArray(
            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
        )
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        columns = [
            doc_ids,
            shard_offset + offsets[:-1],
            token_ids.lengths,
            token_ids.to_binary(),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
