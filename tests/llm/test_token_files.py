"""Test that token files round-trip the exact IDs the tokenizer produces for full texts."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchmart.llm import queries
from matchmart.llm.shard_format import (
    DOCUMENT_DTYPE,
    ShardLayout,
    ShardReader,
    write_shard,
)
from matchmart.llm.token_files import (
    default_tokenizer_file,
    read_token_files,
    write_token_files,
)
from matchmart.llm.tokenizing import TextEncoder
from tests.llm.support import random_text, table

FRAGMENTS = [
    *"  \n\t\x00\x1c\x85\xa0\u2003\u3000'.,as1Zé中𝔡\u0301²",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300)
    @given(TEXTS)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array(texts, pa.string())).to_list().to_pylist()
            == expected
        )

    assert_encodings_match()


def serialize_shard(ids: np.ndarray, layout: ShardLayout) -> bytes:
    sink = pa.BufferOutputStream()
    parts = [
        (np.array([(7, len(part), True)], DOCUMENT_DTYPE), part)
        for part in np.split(ids, [3, 3, 500])
    ]
    write_shard(sink, parts, layout, level=3)
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize("id_bytes", [2, 4])
@pytest.mark.parametrize("plane_bits", [1, 8])
def test_shard_range_reads_round_trip(id_bytes, plane_bits):
    ids = np.random.default_rng(6).integers(0, 256**id_bytes, 1_003, np.uint32)
    reader = ShardReader(
        pa.BufferReader(serialize_shard(ids, ShardLayout(100, id_bytes, plane_bits)))
    )
    assert list(reader.offsets) == [0, 3, 3, 500, 1_003]
    for start, end in [(0, 1_003), (0, 0), (99, 101), (200, 300), (1_001, 1_003)]:
        assert list(reader.read(start, end)) == list(ids[start:end])


def test_truncated_or_corrupt_shard_raises():
    # The shard is corrupted on purpose.
    shard = serialize_shard(np.arange(600, dtype=np.uint32), ShardLayout(100, 2, 8))
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard[:-1]))
    with pytest.raises(zstandard.ZstdError):
        ShardReader(pa.BufferReader(shard[:30] + b"\xff" + shard[31:])).read(0, 1)


def test_edge_case_rows_are_written_in_sorted_order(spark, tmp_path, encode):
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "again"),
        (2, "again"),
        (2, "later"),
    ]
    rows += [
        (3, random_text(0, 40_000)),
        *[(n, random_text(n, 5)) for n in range(4, 40)],
    ]
    output_dir = str(tmp_path / "token files")
    options = {"end_id": 70_000, "plane_bits": 1, "chunk_ids": 1_000, "shards": 3}
    write_token_files(
        table(spark, rows[::-1]), output_dir, default_tokenizer_file(), **options
    )
    Path(output_dir, "shard-000000-of-a-lost-attempt.bin").write_bytes(b"half written")

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(stored_rows, rows, strict=True):
        ids = [*encode(text), 70_000]
        assert (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) == (
            doc_id,
            start,
            len(ids),
            ids,
        )
        start += len(ids)
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, rows), output_dir, default_tokenizer_file(), end_id=0
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.encode_and_verify(table(spark, [])).isEmpty()


def test_query_returns_digest_for_every_document(spark, small_dir, encode):
    documents = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id")
    ids = [np.array([*encode(text), 0], "<u4") for text in documents.text]
    offsets = np.cumsum([0, *map(len, ids)])[:-1]
    expected = zip(
        documents.doc_id, offsets, map(len, ids), map(zlib.crc32, ids), strict=True
    )
    assert sorted(
        map(tuple, queries.token_digests(spark, small_dir).collect())
    ) == list(expected)
