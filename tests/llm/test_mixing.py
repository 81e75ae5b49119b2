"""Tests that each source contributes exactly its word budget to the training mix."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchmart.llm import mixing, queries
from tests.llm.support import random_text, table
from tests.support import to_multiset

SCHEMA = "doc_id long, text string, source string, n_chars long"


def make_document(doc_id, text, source):
    return doc_id, text, source, text and len(text) or 0


@pytest.fixture(scope="module")
def documents(at_scale):
    """Documents from four sources of 100, 1,000, 20,000 and 900 words."""
    rows = [make_document(n, random_text(n, 10), "B") for n in range(10)]
    rows += [
        make_document(100 + n, f" {random_text(n, 9)}\n\tlast ", "a")
        for n in range(100)
    ]
    rows += [
        make_document(300, random_text(0, 20_000), "é"),
        make_document(301, None, "é"),
        make_document(302, "", "a"),
    ]
    rows += [make_document(400 + n, random_text(n, 90), None) for n in range(10)]
    return table(at_scale, [*rows, rows[0], make_document(None, "no id", "B")], SCHEMA)


@pytest.fixture(scope="module")
def plan(documents):
    return queries.training_mix(documents)


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(plan):
    # 33,000 words are split by weights 5, 2, 1 and 5; all but the largest source hit the 2-epoch cap.
    source_totals_df = plan.groupBy("source", "source_size", F.round("target", 6)).agg(
        F.sum("taken")
    )
    assert to_multiset(source_totals_df) == to_multiset(
        [
            ("B", 100, 200, 200),
            ("a", 1_000, 2_000, 2_000),
            ("é", 20_000, 29_000, 29_000),
        ]
        + [(None, 900, 1_800, 1_800)]
    )
    assert plan.count() == 123
    assert plan.where("taken > 2 * size OR taken < 0").isEmpty()


def test_mix_word_counts_match_plan(documents, plan):
    mixed_df = mixing.apply_mix(documents, plan)
    texts_by_id = dict(documents.select("doc_id", "text").collect())
    word_counts = Counter()
    for row in mixed_df.collect():
        assert texts_by_id[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        word_counts[row.doc_id] += len(row.text.split())
    assert mixed_df.columns == documents.columns
    assert word_counts == dict(
        plan.where("taken > 0").select("doc_id", "taken").collect()
    )


def test_partial_epoch_takes_shuffled_prefix_and_truncates_one_document(documents):
    weights = mixing.named_weights({"a": 3, None: 1, "B": -1})
    plan_df = mixing.plan_mix(documents, weights, share=0.025, seed=7)
    rows = plan_df.orderBy(F.xxhash64("doc_id", F.lit(7))).collect()
    sampled_word_counts = [row.taken for row in rows if row.source == "a" and row.size]
    assert sampled_word_counts == [10] * 41 + [3] + [0] * 58
    assert [row.taken for row in rows if row.source is None] == [90, 48] + [0] * 8
    assert sum(row.taken for row in rows) == 413 + 138


@pytest.mark.parametrize("rows", [[], [make_document(1, None, None)]])
def test_empty_corpus_produces_empty_mix(spark, rows):
    documents_df = table(spark, rows, SCHEMA)
    plan_df = queries.training_mix(documents_df)
    assert to_multiset(plan_df) == to_multiset([(1, None, 0, 0, 0.0, 0)] * len(rows))
    assert mixing.apply_mix(documents_df, plan_df).isEmpty()
