"""Test the output of each corpus pipeline stage. The corpus and its toxic terms are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from matchmart.llm.token_files import read_token_files
from matchmart.sources.scratch import materialize
from tests.llm.support import replace_words_at, random_text, table

SCHEMA = "doc_id long, text string, source string"
CLEAN = range(100)
TOXIC = range(100, 125)
COPIES = (200, 201)
LEAKED = (300,)
WORDLESS = (400, 401)
BENCHMARK_ITEM = random_text("item", 12)


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    table(spark, rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts = {n: random_text(n, 20_000 if n == 50 else 100) for n in CLEAN}
    texts |= {n: f"{random_text(n, 60)} grumblix grumblix" for n in TOXIC}
    texts |= {
        200: texts[0],
        201: replace_words_at(texts[1], 50),
        300: f"{random_text(300, 50)} {BENCHMARK_ITEM}",
    }
    rows = [
        (n, text, ["a", None][n % 2])
        for n, text in (texts | {400: None, 401: ""}).items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[2], (None, "x", "a")]
    )
    df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = {"documents": df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = df = materialize(stage(spark, df, corpus_dir))
    return stage_outputs


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_filter_drops_only_expected_documents(outputs):
    assert ids(outputs["toxicity"]) == Counter(
        [*CLEAN, *COPIES, *LEAKED, *WORDLESS, 2, None]
    )
    assert ids(outputs["near_duplicates"]) == Counter([*CLEAN, *LEAKED, *WORDLESS])
    assert ids(outputs["decontamination"]) == Counter([*CLEAN, *WORDLESS])


def test_source_mix_is_upsampled_by_50_percent_and_fully_tokenized(outputs):
    n_words = sum(len(row.text.split()) for row in outputs["source_mix"].collect())
    assert n_words == 1.5 * (99 * 100 + 20_000)
    assert ids(outputs["token_files"]) == ids(outputs["source_mix"])


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        df.dtypes == outputs["documents"].dtypes for df in list(outputs.values())[:-1]
    )


def test_empty_corpus_produces_empty_token_files(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, []), output_dir
    ).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()
