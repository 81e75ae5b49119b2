"""Score text quality with boosted trees trained on byte-, word- and line-level features."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import DataFrame

from matchmart.llm.arrays import (
    ArrowColumn,
    Batches,
    RaggedArray,
    map_chunks,
    mix_hash64,
    numbers,
    run_start_mask,
)
from matchmart.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from matchmart.llm.corpus import deduplicate_by_id, unpack_row, pack_row
from matchmart.llm.training import (
    clean_binary_labels,
    bounded_sample,
    join_sample_texts,
    with_scores,
)
from matchmart.llm.words import Words, shingles, split_words

# Each byte class's share of a text is a feature. Where classes overlap, later ones take precedence.
_BYTE_CLASSES = {
    "control": bytes(range(0x80)),
    "non_ascii": bytes(range(0x80, 0x100)),
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "symbol": string.punctuation.encode(),
    "bracket": b"()[]{}<>",
    "pause": b",;:",
    "full_stop": b".",
    "exclamation": b"!?",
}
_BYTE_CLASS_LOOKUP = bytes(
    max(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values())
        if byte in members
    )
    for byte in range(256)
)

FEATURE_NAMES = (
    *(f"{class_name}_share" for class_name in _BYTE_CLASSES),
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "stutter_share",
    "log_words_per_line",
    "short_line_share",
    "distinct_line_share",
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit boosted trees to the features of up to about ``max_rows`` labelled documents.

    Only features and labels are collected to the driver. Labels that are null, not 0 or 1, or have
    no matching document are ignored. Duplicate ids count once, and conflicting labels resolve to 1.
    With no labels, the model scores every document 0.5.
    """

    def featurize_batches(batches: Batches) -> Batches:
        for batch in batches:
            features = extract_text_features(batch["text"])
            rows = RaggedArray.of_lengths(
                features.ravel(), np.full(len(features), len(FEATURE_NAMES))
            )
            yield batch.drop_columns("text").append_column(
                "statistics", rows.to_binary()
            )

    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    valid_labels = clean_binary_labels(labels, label_col).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = join_sample_texts(
        documents, bounded_sample(valid_labels, valid_labels.count(), max_rows)
    )
    training_data = map_chunks(
        sample.drop("doc_id"), "text", featurize_batches, "label int, statistics binary"
    )
    training_data = training_data.toArrow().sort_by(
        [("statistics", "ascending"), ("label", "ascending")]
    )
    features = RaggedArray.from_binary(training_data["statistics"], np.float64).values
    return fit_boosted_trees(
        features.reshape(-1, len(FEATURE_NAMES)),
        numbers(training_data["label"]),
        params,
    )


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1 for each full ``text``.

    Null text is scored as empty, and identical texts get identical scores. All rows are kept,
    including those with null or duplicate ids, and empty input gives empty output. An existing
    ``score`` column is replaced; other columns pass through.
    """
    rows = documents.select(pack_row(documents))
    scored = with_scores(
        rows, "row.text", lambda texts: model.predict(extract_text_features(texts))
    )
    return unpack_row(scored, "score")


def extract_text_features(column: ArrowColumn) -> np.ndarray:
    """Return one row of :data:`FEATURE_NAMES` per text. Ratios with a zero denominator are 0."""
    texts = RaggedArray.from_binary(column)
    words = split_words(column)
    class_ids = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    n_classes = len(_BYTE_CLASSES)
    bin_indices = np.repeat(np.arange(texts.n_rows) * n_classes, texts.lengths)
    bin_indices += class_ids
    class_counts = np.bincount(bin_indices, minlength=texts.n_rows * n_classes).reshape(
        -1, n_classes
    )
    byte_shares = _share(class_counts, texts.lengths[:, None])
    return np.column_stack(
        [
            byte_shares,
            *_extract_word_features(words),
            *_extract_line_features(texts, words),
        ]
    )


def _extract_word_features(words: Words) -> list[np.ndarray]:
    hashes = words.hashes
    trigrams = shingles(words.hashes, 3)
    n_words = hashes.lengths
    return [
        np.log1p(n_words),
        _share(hashes.sums(words.n_bytes), n_words),
        _share(hashes.sums(words.n_bytes <= 3), n_words),
        _share(hashes.sums(words.n_bytes >= 15), n_words),
        _share(hashes.sets().lengths, n_words),
        _share(trigrams.sets().lengths, trigrams.lengths),
        _share(hashes.sums(~run_start_mask(hashes.values, hashes.owners)), n_words),
    ]


def _extract_line_features(texts: RaggedArray, words: Words) -> list[np.ndarray]:
    """Compute features of non-blank lines. Lines with the same words in any order are equal."""
    line_starts = words.line_starts(texts)
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(words.hashes.values))
    )
    line_bounds = np.append(line_starts.values, len(words.starts))
    line_hashes = RaggedArray(
        mix_hash64(np.diff(prefix_sums[line_bounds])), line_starts.offsets
    )
    return [
        np.log1p(_share(words.hashes.lengths, line_hashes.lengths)),
        _share(line_hashes.sums(np.diff(line_bounds) <= 3), line_hashes.lengths),
        _share(line_hashes.sets().lengths, line_hashes.lengths),
    ]


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
