"""The numpy code that runs inside tasks, against plain Python."""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import tiles
from matchmart.llm.arrays import RaggedArray, split_batches, pieces
from matchmart.llm.paragraphs import LshBanding, ParagraphSplitter
from matchmart.llm.words import ALPHANUMERIC, NON_SPACE, shingles, split_words
from tests.llm.support import random_text, shingle_set, split_into_words

FRAGMENTS = [*"aAbZ é É\t\n\x0b\x00\x1c.1𝔡\xa0", "x" * 8, "y" * 23, "z" * 49]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)
SETS = st.lists(st.sets(st.integers(0, 40), max_size=25), min_size=1, max_size=30)


def make_ragged(rows) -> RaggedArray:
    values = np.array([value for row in rows for value in row], np.uint64)
    return RaggedArray.of_lengths(values, np.array([len(row) for row in rows]))


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [
        (NON_SPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non-space", "alphanumeric"],
)
@settings(max_examples=200)
@given(TEXTS)
def test_words_have_equal_hashes_exactly_if_they_are_equal(alphabet, pattern, texts):
    expected = [split_into_words(text, pattern) for text in texts]
    hashes = split_words(pa.array(["cut off", *texts])[1:], alphabet).hashes
    assert list(hashes.lengths) == list(map(len, expected))
    pairs = set(zip(itertools.chain(*expected), hashes.values, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_shingles_overlap_as_their_words_do(texts, n):
    expected = [shingle_set(split_into_words(text), n) for text in texts]
    hashed = shingles(split_words(pa.array(texts, pa.string())).hashes, n).sets()
    assert list(hashed.lengths) == list(map(len, expected))
    overlaps = [
        len(np.intersect1d(a, b)) for a, b in itertools.combinations(hashed.rows(), 2)
    ]
    assert overlaps == [len(a & b) for a, b in itertools.combinations(expected, 2)]


def test_chunks_hold_every_row_once_however_long():
    texts = ["a" * 30, None, "", "b" * 500, "c" * 30, "d" * 30]
    cut = list(split_batches([pa.record_batch({"text": texts})], "text", limit=40))
    assert len(cut) > 1
    assert [text for chunk in cut for text in chunk["text"].to_pylist()] == texts
    assert not list(pieces(np.empty(0, np.int64), 10))


@settings(max_examples=100)
@given(SETS, SETS)
def test_a_tile_counts_every_overlap(left, right):
    counts = tiles.count_overlaps(make_ragged(left), make_ragged(right))
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]


def test_a_large_tile_mixes_rare_and_common_columns():
    sets = [{0, 1, 2, 100 + n, 101 + n} for n in range(80)]
    linked = tiles.similar_pair_mask(
        make_ragged(sets), make_ragged(sets), Fraction(2, 3)
    )
    assert linked.tolist() == [[abs(a - b) <= 1 for b in range(80)] for a in range(80)]


def test_a_tile_joins_chains_to_their_lowest_node():
    path = np.random.default_rng(1).permutation(50) + 2
    assert tiles.label_connected_components(53, path[:-1], path[1:]).tolist() == [
        0,
        1,
        *[2] * 50,
        52,
    ]


def test_bands_are_tuned_to_the_recall_and_reach_it():
    banding = LshBanding.tuned(0.8, 0.99)
    assert banding.chance(0.8) >= 0.99 and banding.chance(0.2) < 0.1
    values = np.random.default_rng(2).integers(0, 2**64, (5_000, 50), np.uint64)
    keys = [banding.keys(make_ragged(part)) for part in (values[:, :45], values[:, 5:])]
    assert (keys[0] == keys[1]).any(axis=1).mean() == pytest.approx(
        banding.chance(0.8), abs=0.005
    )
    with pytest.raises(ValueError, match="recall"):
        LshBanding.tuned(0.01, 0.99)


@pytest.mark.parametrize("vocabulary", [1, 2, 50_000])
def test_copies_of_a_passage_share_a_paragraph_wherever_they_stand(vocabulary):
    for seed in range(150):
        passage = random_text(seed, 50, vocabulary)
        texts = [
            passage,
            None,
            f"{random_text(-1, seed % 40)} {passage}\n{random_text(-2, seed % 7)}",
        ]
        cut = ParagraphSplitter(passage_words=50, shingle_words=5).cut(pa.array(texts))
        found = [
            (owner, row.tobytes())
            for owner, row in zip(cut.owners, cut.shingles.sets().rows())
        ]
        assert {row for owner, row in found if owner == 0} & {
            row for owner, row in found if owner
        }
