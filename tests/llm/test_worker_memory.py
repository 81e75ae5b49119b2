"""Test that Python workers keep peak memory low and release memory between tasks."""

from __future__ import annotations

import os
import subprocess
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchmart.llm import tokenizing
from matchmart.llm.arrays import map_chunks
from matchmart.llm.memory import returning_memory
from matchmart.llm.token_files import default_tokenizer_file
from matchmart.llm.training import with_scores
from tests.llm.support import random_text, table


def new_encoder() -> tokenizing.TextEncoder:
    return tokenizing.TextEncoder(
        Path(default_tokenizer_file()).read_text(encoding="utf-8")
    )


@pytest.fixture
def resident_mb():
    return (
        lambda pid: int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)]))
        >> 10
    )


def test_completed_task_releases_memory(spark, resident_mb):
    def allocate_256_mb(batches):
        pid = os.getpid()
        for _ in batches:
            baseline_mb = resident_mb(pid)
            arrays = [pa.repeat(7, 1 << 17) for _ in range(256)]
            allocated_mb = sum(array.nbytes for array in arrays) >> 20
            yield pa.record_batch(
                {"pid": [pid], "before": [baseline_mb], "used": [allocated_mb]}
            )

    texts_df = table(spark, [(1, "text")]).select("text")
    (task_stats,) = map_chunks(
        texts_df, "text", allocate_256_mb, "pid long, before long, used long"
    ).collect()
    assert resident_mb(task_stats.pid) - task_stats.before < task_stats.used / 8


def test_with_scores_can_be_chained_in_one_job(spark):
    def score_by_length(texts):
        return np.array([len(text) for text in texts.to_pylist()], float)

    scored_df = with_scores(
        table(spark, [(1, "a"), (2, "abc")]), "text", score_by_length
    )
    rescored_df = with_scores(
        scored_df.withColumnRenamed("score", "first"),
        "text",
        lambda t: -score_by_length(t),
    )
    assert sorted(rescored_df.select("first", "score").collect()) == [(1, -1), (3, -3)]


def test_word_cache_lookup_has_low_memory_overhead():
    words = "".join(f" {n}" for n in range(100_000, 300_000))
    encoder = new_encoder()
    default_pool = pa.default_memory_pool()
    encoder.encode(pa.array([words]))
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        encoder.encode(pa.array(["one more text"]))
    finally:
        # Free the encoder's buffers before the pool that allocated them is destroyed.
        del encoder
        pa.set_memory_pool(default_pool)
    assert tracking_pool.max_memory() / len(words) < 3


def test_encoders_do_not_leak_memory(resident_mb):
    texts = pa.array([random_text(0, 50_000, vocabulary=10**9)])
    rss_samples = []
    for _ in range(10):
        with returning_memory():
            new_encoder().encode(texts)
        rss_samples.append(resident_mb(os.getpid()))
    assert rss_samples[-1] - rss_samples[1] < 12


def test_token_ids_remain_correct_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 3_000)
    encoder = new_encoder()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for text in (random_text(n // 2, 200, vocabulary=600) for n in range(30)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.array_equal(encoder.encode(pa.array([text])).values, expected)
