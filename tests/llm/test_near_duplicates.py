"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart import crosscheck
from matchmart.llm import queries
from matchmart.llm.arrays import RaggedArray
from matchmart.llm.near_duplicates import jaccard_join
from matchmart.llm.shared_keys import find_shared_entries
from tests.llm.support import (
    replace_words_at,
    random_text,
    run_corpus_sql,
    shingle_set,
    table,
    split_into_words,
)
from tests.support import assert_same_table, to_multiset


def brute_force_near_duplicates(
    texts: dict[int, str | None], n: int, percent: int
) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(split_into_words(text), n) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(shingles.items(), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= percent * len(
            shingles_a | shingles_b
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [(a, len(shingles[a]), min(components[a]), degrees[a]) for a in shingles]


def generate_edge_case_texts() -> dict[int, str | None]:
    rng = random.Random(8)
    base_text = random_text("base", 100)
    long_text = random_text("long", 30_000)
    chain_words = random_text("chain", 200).split()
    tie_words = random_text("tie", 12).split()
    texts = [
        replace_words_at(base_text, *rng.sample(range(100), n % 4)) for n in range(90)
    ]
    texts += [
        " ".join(chain_words[offset : offset + 80]) for offset in range(0, 120, 3)
    ]
    texts += [
        f"{random_text('boilerplate', 60)} {random_text(n, n)}" for n in range(30)
    ]
    texts += [random_text(n, n % 14, vocabulary=2) for n in range(100)]
    texts += [" ".join(tie_words[:n]) for n in (12, 11, 10, 9, 8)]
    texts += [
        long_text,
        replace_words_at(long_text, 29_999),
        None,
        None,
        " \n",
        "Éa B",
        "Éa\tb",
        "éa b",
    ]
    return dict(zip(rng.sample(range(-50, 1_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("session", "n", "percent"), [("at_scale", 3, 90), ("spark", 5, 80)]
)
def test_jaccard_join_matches_brute_force(request, session, n, percent):
    texts = generate_edge_case_texts()
    rows = [*texts.items(), next(iter(texts.items())), (None, "Éa B")]
    documents_df = table(request.getfixturevalue(session), rows)
    joined_df = jaccard_join(
        documents_df, n, percent / 100, block_rows=8, frequency_bits=12
    )
    assert to_multiset(joined_df) == to_multiset(
        brute_force_near_duplicates(texts, n, percent)
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).isEmpty()


def test_skewed_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = (
        "unhex(lpad(hex(if(id % 3 = 0, 0, if(id = 8999, 1, id))), 16, '0')) AS keys"
    )
    df = session.range(0, 9_000, 1, 4).selectExpr("id", key_expr)
    shared_df = find_shared_entries(
        df, "keys", lambda column: RaggedArray.from_binary(column, np.uint64), 9_000
    )
    rows = shared_df.select("id", F.spark_partition_id()).collect()
    assert sorted(doc_id for doc_id, _ in rows) == sorted(
        [1, 8_999, *range(0, 9_000, 3)]
    )
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1_000


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(small_dir, crosscheck.get_sql("near_duplicate_groups"))
    assert_same_table(
        queries.near_duplicate_groups(spark, small_dir).toArrow(), expected
    )
