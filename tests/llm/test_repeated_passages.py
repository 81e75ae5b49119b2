"""Test that passage deduplication keeps first occurrences and removes only the repeats."""

from __future__ import annotations

import pytest

from matchmart.llm.repeated_passages import find_repeats, remove_repeats
from tests.llm.support import (
    replace_words_at,
    random_text,
    shingle_set,
    table,
    split_into_words,
)

PASSAGE = random_text("passage", 50)
LINE = random_text("line", 100)
CROWDED_LINE = random_text("crowded", 100)
TEXTS = {
    **{
        n: f"{random_text(n, 30 + n)} {PASSAGE} {random_text(-n, 40)}"
        for n in range(1, 31)
    },
    40: LINE,
    41: f"  Before it.\n{replace_words_at(LINE, 50)}\nAfter it.",
    **{50 + n: replace_words_at(CROWDED_LINE, 20 + 3 * n) for n in range(20)},
    49: CROWDED_LINE,
    **{
        100
        + n: f"{random_text(n, 9, 3)} {random_text('short', 12)} {random_text((n, n), 80)}"
        for n in range(20)
    },
    200: f"{random_text('long', 40_000)} {PASSAGE.upper()}",
    201: "echo " * 500,
    202: None,
    203: "",
}


@pytest.fixture(scope="module")
def documents(at_scale):
    return table(at_scale, [*TEXTS.items(), (100, TEXTS[100]), (None, PASSAGE)])


@pytest.fixture(scope="module")
def repeats(documents):
    return find_repeats(documents)


@pytest.fixture(scope="module")
def cleaned(documents, repeats):
    cleaned_df = remove_repeats(documents, repeats)
    assert cleaned_df.columns == [*documents.columns, "removed_spans"]
    rows = cleaned_df.select("doc_id", "text").collect()
    assert len(rows) == len(TEXTS)
    return dict(rows)


def test_first_occurrences_and_clean_documents_are_unchanged(cleaned):
    unchanged_ids = {
        doc_id for doc_id, text in cleaned.items() if text == TEXTS[doc_id]
    }
    assert unchanged_ids == {1, 40, 49, *range(100, 120), 202, 203}


def test_removes_inline_passage_and_preserves_surrounding_text(cleaned):
    for doc_id in (*range(2, 31), 200):
        before = split_into_words(TEXTS[doc_id])
        after = split_into_words(cleaned[doc_id])
        assert 50 <= len(before) - len(after) <= 54
        assert after[:28] == before[:28] and (
            doc_id == 200 or after[-38:] == before[-38:]
        )


def test_removed_span_covers_entire_repeated_passage(documents, repeats):
    spans = dict(
        remove_repeats(documents, repeats).select("doc_id", "removed_spans").collect()
    )
    for doc_id in range(2, 31):
        ((start, end),) = spans[doc_id]
        assert start <= 30 + doc_id and end >= 80 + doc_id
    assert spans[200] == [(40_000, 40_050)]


def test_near_duplicate_lines_are_removed_entirely(cleaned):
    assert cleaned[41] == "  Before it.\nAfter it."
    assert {cleaned[doc_id] for doc_id in range(50, 70)} == {""}


def test_self_repeating_text_keeps_its_prefix(cleaned):
    assert 26 <= len(cleaned[201].split()) <= 75


def test_removed_spans_are_similar_to_retained_spans(repeats):
    words = {doc_id: split_into_words(text) for doc_id, text in TEXTS.items()}
    for doc_id, start, end, kept_doc_id, kept_start in repeats.collect():
        removed_shingles = shingle_set(words[doc_id][start:end], 5)
        kept_shingles = shingle_set(
            words[kept_doc_id][kept_start : kept_start + end - start], 5
        )
        assert (kept_doc_id, kept_start) < (doc_id, start)
        assert len(removed_shingles & kept_shingles) >= len(removed_shingles) / 2


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert remove_repeats(empty_df, find_repeats(empty_df)).isEmpty()
