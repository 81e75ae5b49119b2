"""Tests for benchmark leak detection, and for phrase and proximity search against brute force."""

from __future__ import annotations

import pytest

from matchmart import crosscheck
from matchmart.llm import phrase_index, queries
from matchmart.llm.decontamination import scan_for_leaks
from matchmart.llm.phrase_index import PhraseIndex, with_terms
from tests.llm.support import random_text, run_corpus_sql, table
from tests.support import assert_same_table, to_multiset

ITEM_SCHEMA = "item_id long, text string"
TEXTS = {n: random_text(n, n % 40, vocabulary=5) for n in range(80)}


@pytest.fixture(scope="module")
def index(at_scale, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(table(at_scale, TEXTS.items()), path, segment_words=100)
    return PhraseIndex(at_scale, path)


def find_minimal_spans(words, phrase, slop):
    def contains_phrase(start, end):
        remaining_words = iter(words[start:end])
        return all(term in remaining_words for term in phrase)

    spans = [
        (a, a + len(phrase) + gap) for a in range(len(words)) for gap in range(slop + 1)
    ]
    return [
        (a, b)
        for a, b in spans
        if contains_phrase(a, b)
        and not contains_phrase(a + 1, b)
        and not contains_phrase(a, b - 1)
    ]


@pytest.mark.parametrize("slop", [0, 3])
def test_index_search_matches_brute_force(at_scale, index, slop, monkeypatch):
    monkeypatch.setattr(phrase_index, "_PHRASES_PER_LANE", 10)
    phrases = {n: random_text(-n, 1 + n % 6, vocabulary=6) for n in range(40)}
    phrases_df = table(
        at_scale,
        [*phrases.items(), (98, None), (None, "w1")],
        "phrase_id long, text string",
    )
    expected = [
        (doc_id, phrase_id, *span)
        for doc_id, text in TEXTS.items()
        for phrase_id, phrase in phrases.items()
        for span in find_minimal_spans(text.split(), phrase.split(), slop)
    ]
    assert to_multiset(
        index.search(with_terms(phrases_df.select("phrase_id", "text")), slop)
    ) == to_multiset(expected)


def test_leak_scan_handles_edge_case_rows(spark):
    item_text = "one two three four five é"
    documents = [
        (1, "Zero, ONE-two (three) four; then three four five é"),
        (2, "one two three"),
        (3, "four five É"),
        (4, f"{random_text(0, 50_000)} short"),
        (5, None),
        (6, ""),
        (6, ""),
        (None, item_text),
    ]
    items = [
        (10, item_text),
        (10, item_text),
        (9, "one two three four"),
        (None, "short"),
        (8, None),
        (7, "?"),
    ]
    leaks_df = scan_for_leaks(
        table(spark, documents), table(spark, items, ITEM_SCHEMA), window=4
    )
    assert {
        row[0]: (row[1], list(map(tuple, row[2])), *row[3:])
        for row in leaks_df.collect()
    } == {
        1: (10, [(1, 5), (6, 10)], 8, [9, 10]),
        2: (3, [], 0, []),
        3: (3, [], 0, []),
        4: (50_001, [(50_000, 50_001)], 1, []),
        5: (0, [], 0, []),
        6: (0, [], 0, []),
    }
    assert leaks_df.count() == 6


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_leak_scan_handles_empty_tables(spark, documents, items):
    leaks_df = scan_for_leaks(table(spark, documents), table(spark, items, ITEM_SCHEMA))
    assert to_multiset(leaks_df.select("doc_id", "n_hit")) == to_multiset(
        [(1, 0)] * len(documents)
    )


def test_benchmark_leaks_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(small_dir, crosscheck.get_sql("benchmark_leaks"))
    assert_same_table(queries.benchmark_leaks(spark, small_dir).toArrow(), expected)
