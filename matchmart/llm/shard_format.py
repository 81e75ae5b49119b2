"""Shard file format for token ids, giving training jobs random access without Spark.

Token ids are split into fixed-size chunks. Each chunk is transposed into byte or bit planes (the
first byte or bit of every id, then the second, and so on), and each plane is stored as one
Zstandard frame. High-order planes vary far less than low-order ones, so they compress better
separately. All numbers are little-endian. A file contains, in order:

- the frames, chunk by chunk;
- the chunk index: the end offset of every frame, as int64;
- the document index: a :data:`DOCUMENT_DTYPE` record for each document;
- the footer: frame count, document count, ids per chunk, bytes per id, bits per plane, magic bytes.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])

_FOOTER, _MAGIC = "<QQIBB8s", b"TOKPLN01"


class ShardLayout(NamedTuple):
    """Shard encoding: ``plane_bits`` is 8 (byte planes) or 1 (bit planes); ``id_bytes`` is 2 or 4."""

    chunk_ids: int
    id_bytes: int
    plane_bits: int

    @property
    def n_planes(self) -> int:
        """The number of frames per chunk."""
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose token ids into one row of bytes per plane, least significant first."""
        planes = (
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: np.ndarray, n_ids: int) -> np.ndarray:
        """Reconstruct token ids from the output of :meth:`to_planes`."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_ids), 0, bitorder="little"
            )
        return sum(
            plane.astype("<u4") << 8 * byte_index
            for byte_index, plane in enumerate(planes)
        )


def write_shard(
    sink: pa.NativeFile,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    layout: ShardLayout,
    level: int,
) -> np.ndarray:
    """Write (:data:`DOCUMENT_DTYPE` records, token ids) batches to one file and return all records."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    frame_ends = [0]
    records = [np.empty(0, DOCUMENT_DTYPE)]
    buffered_ids = np.empty(0, np.uint32)

    def write_chunks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), layout.chunk_ids):
            for plane in layout.to_planes(ids[start : start + layout.chunk_ids]):
                frame_ends.append(
                    frame_ends[-1] + sink.write(compressor.compress(plane))
                )

    for documents, ids in batches:
        records.append(documents)
        buffered_ids = np.concatenate([buffered_ids, ids])
        full_chunks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) - len(buffered_ids) % layout.chunk_ids]
        )
        write_chunks(full_chunks)
    write_chunks(buffered_ids)
    documents = np.concatenate(records)
    sink.write(np.array(frame_ends[1:], "<i8").tobytes() + documents.tobytes())
    sink.write(
        struct.pack(_FOOTER, len(frame_ends) - 1, len(documents), *layout, _MAGIC)
    )
    return documents


class ShardReader:
    """Random-access shard reader. Document ``i`` spans tokens [``offsets[i]``, ``offsets[i + 1]``)."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_start = max(source.size() - struct.calcsize(_FOOTER), 0)
        footer = source.read_at(struct.calcsize(_FOOTER), footer_start)
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        n_frames, n_documents, *layout, _ = struct.unpack(_FOOTER, footer)
        index_bytes = 8 * n_frames + DOCUMENT_DTYPE.itemsize * n_documents
        index = source.read_at(index_bytes, footer_start - index_bytes)
        self.layout = ShardLayout(*layout)
        self.documents = np.frombuffer(index, DOCUMENT_DTYPE, offset=8 * n_frames)
        self.offsets = np.concatenate(([0], np.cumsum(self.documents["n_tokens"])))
        self._frames = np.concatenate(([0], np.frombuffer(index, "<i8", n_frames)))
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in [``start``, ``end``), fetching only the chunks that contain them."""
        chunk_size = self.layout.chunk_ids
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        n_planes = self.layout.n_planes
        chunk_size = self.layout.chunk_ids
        bounds = self._frames[chunk_index * n_planes : (chunk_index + 1) * n_planes + 1]
        data = self._source.read_at(bounds[-1] - bounds[0], bounds[0])
        frames = (
            data[start:end] for start, end in itertools.pairwise(bounds - bounds[0])
        )
        planes = np.frombuffer(
            b"".join(map(self._decompressor.decompress, frames)), np.uint8
        )
        n_ids = min(chunk_size, self.offsets[-1] - chunk_index * chunk_size)
        return self.layout.from_planes(planes.reshape(n_planes, -1), n_ids)
