"""Tests for the classifiers on held-out labels and edge-case rows. All insults are made up."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from matchmart.llm import quality, queries, toxicity
from matchmart.llm.boosting import BoostingParams, fit_boosted_trees
from matchmart.llm.corpus import read_table
from matchmart.llm.training import bounded_sample, sigmoid
from tests.llm.support import random_text, table
from tests.support import to_multiset

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (None, "no id"),
    (902, random_text(0, 60_000)),
    (902, "same id"),
]
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [(None, 1, 1), (900, None, None), (901, 7, 7), (12_345, 1, 1)]


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(3).normal(size=(3_000, 4))
    labels = (
        (features[:, 0] > 0.5) & (features[:, 2] < 0) | (features[:, 1] < -1)
    ).astype(int)
    model = fit_boosted_trees(features[:2_000], labels[:2_000], BoostingParams())
    assert ((model.predict(features[2_000:]) > 0.5) == labels[2_000:]).mean() > 0.98

    def traverse_tree(tree, row, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse_tree(tree, row, 2 * node + 1 + goes_right)

    margins = [
        sum(traverse_tree(tree, row) for tree in range(len(model.leaves)))
        for row in features[:20]
    ]
    assert model.predict(features[:20]) == pytest.approx(
        sigmoid(model.base + np.array(margins))
    )


def test_text_features_match_hand_computed_values():
    features = quality.extract_text_features(
        pa.array([None, "Go go GO!\nGo go GO!\n", ""])
    )
    by_name = dict(zip(quality.FEATURE_NAMES, features[1], strict=True))
    assert not features[[0, 2]].any()
    assert (
        by_name["upper_case_share"] == 6 / 20 and by_name["exclamation_share"] == 2 / 20
    )
    assert by_name["distinct_word_share"] == by_name["stutter_share"] == 2 / 6
    assert (
        by_name["distinct_trigram_share"] == 3 / 4
        and by_name["distinct_line_share"] == 1 / 2
    )


def test_class_prior_corrects_for_unlabelled_toxic_rows():
    rng = np.random.default_rng(4)

    def make_examples(n_rows, toxic_fraction):
        signal = (np.arange(n_rows) < n_rows * toxic_fraction) + rng.random(n_rows) / 4
        return toxicity.TrainingExamples(
            np.column_stack([signal, rng.random((n_rows, 5))]), np.ones(n_rows)
        )

    fitted_params = toxicity.minimise_pu_risk(
        make_examples(300, 1),
        make_examples(3_000, 0.4),
        0.4,
        toxicity.PuTrainingParams(),
    )
    scores = sigmoid(
        make_examples(1_000, 0.4).rates @ fitted_params[0] + fitted_params[1]
    )
    assert scores[:400].min() > 0.7 and scores[400:].max() < 0.3


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_accuracy"),
    [
        (queries.quality_scores, "quality", (5, 0), 0.95),
        (queries.toxicity_scores, "toxic", (4, 2), 0.9),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label, fold, least_accuracy
):
    scores = query(spark, medium_dir).toPandas().set_index("doc_id").sort_index()
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet").set_index("doc_id")
    assert len(scores) == read_table(spark, medium_dir, "documents").count()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1] for doc_id in scores.index
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = labels.join(scores).query("held_out")
    assert (holdout.predicted == holdout[label]).mean() >= least_accuracy

    labels.loc[holdout.index, label] = 1 - holdout[label]
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert to_multiset(
        query(spark, str(tmp_path)).select("doc_id", "score")
    ) == to_multiset(scores.score.items())


def assert_edge_case_rows_scored(documents_df, scored_df):
    scores_by_text = dict(scored_df.select("text", "score").collect())
    assert scored_df.columns == [*documents_df.columns, "score"]
    assert to_multiset(scored_df.select("doc_id", "text")) == to_multiset(
        documents_df.select("doc_id", "text")
    )
    assert scores_by_text[None] == scores_by_text[""] and all(
        0 <= score <= 1 for score in scores_by_text.values()
    )
    return scores_by_text


def test_quality_model_handles_edge_case_rows(spark):
    rows = [
        (n, random_text(n, 40) if n % 2 else "BUY!! " * (20 + n)) for n in range(60)
    ]
    documents_df = table(spark, [*rows, rows[0], *EDGE_CASE_ROWS])
    labels_df = table(
        spark, [(n, n % 2, 0) for n in [0, *range(50)]] + EDGE_CASE_LABELS, LABEL_SCHEMA
    )
    model = quality.train_quality_model(documents_df, labels_df, max_rows=40)
    scores = assert_edge_case_rows_scored(
        documents_df, quality.score_quality(documents_df, model)
    )
    assert [scores[text] > 0.5 for _, text in rows[50:]] == [False, True] * 5


def test_toxicity_model_handles_edge_case_rows_and_unseen_word_forms(spark):
    rows = [
        (n, random_text(n, 40) + ("" if n % 5 else f" Grumblix{n}, grumblix{n}!"))
        for n in range(300)
    ]
    documents_df = table(spark, [*rows, rows[0], *EDGE_CASE_ROWS])
    labels_df = table(
        spark,
        [(n, 1, int(n % 5 == 0)) for n in [0, *range(150)]] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    model = toxicity.train_from_labels(documents_df, labels_df)
    scores = assert_edge_case_rows_scored(
        documents_df, toxicity.score_toxicity(documents_df, model)
    )
    assert [scores[text] >= 0.3 for _, text in rows[150:]] == [True, *[False] * 4] * 30
    non_toxic_df = toxicity.drop_toxic(documents_df, model, 0.3)
    assert (
        non_toxic_df.columns == documents_df.columns
        and non_toxic_df.count() == 240 + len(EDGE_CASE_ROWS)
    )


def test_duplicated_toxic_text_does_not_mask_other_toxic_texts(spark):
    rows = [
        (n, random_text(n, 40) + ("" if n % 5 else " grumblix grumblix"))
        for n in range(400)
    ]
    rows += [(n, random_text("copied", 400) + " snarfle" * 8) for n in range(400, 600)]
    toxic_ids = [n for n, _ in rows if n % 5 == 0 or n >= 400]
    positives_df = table(spark, zip(toxic_ids[::2]), "doc_id long")
    model = toxicity.train_toxicity_model(
        table(spark, rows), positives_df, len(toxic_ids) / len(rows)
    )
    non_duplicate_scores = model.score(pa.array([text for _, text in rows[:400]]))
    assert list(np.flatnonzero(non_duplicate_scores >= 0.3)) == list(range(0, 400, 5))


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    insults = [f"{n:03}grumblix" for n in range(300)]
    rows = [(n, f"{random_text(n, 30, 50)} {insults[n % 300]}") for n in range(3_000)]
    rows += [(n, random_text(n, 30, 50)) for n in range(3_000, 18_000)]
    positives_df = spark.range(3_000).toDF("doc_id")
    model = toxicity.train_toxicity_model(table(spark, rows), positives_df, 1 / 6)
    scores = model.score(
        pa.array([f"{random_text(word, 30, 50)} {word}" for word in [*insults, "calm"]])
    )
    assert (scores[:-1] >= 0.3).sum() == len(insults) and scores[-1] < 0.3


def test_feature_selection_uses_full_corpus_regardless_of_sample_size(spark):
    rows = [
        (n, random_text(n, 30, 50) + (" grumblix" if n % 20 else " snarfle"))
        for n in range(200)
    ]
    rows += [(n, random_text(n, 30, 50)) for n in range(200, 2_000)]
    positives_df = spark.range(200).toDF("doc_id")
    params = toxicity.PuTrainingParams(5_000, 20, l1=0)
    model = toxicity.train_toxicity_model(table(spark, rows), positives_df, 0.1, params)
    rare_insult_score, clean_score = model.score(pa.array(["snarfle", "calm"]))
    assert rare_insult_score > clean_score


def test_detects_toxic_word_in_heavily_duplicated_text(spark):
    insults = ("grumblix", "snarfle", "vexnard", "plonkus")
    rows = [
        (n, random_text(n, 40) + ("" if n % 5 else f" {insults[n % 4]}" * 2))
        for n in range(400)
    ]
    rows += [(n, random_text("copied", 40) + " snarfle") for n in range(400, 600)]
    toxic_ids = [n for n, _ in rows if n % 5 == 0 or n >= 400]
    positives_df = table(spark, zip(toxic_ids), "doc_id long")
    model = toxicity.train_toxicity_model(
        table(spark, rows), positives_df, len(toxic_ids) / len(rows)
    )
    assert (
        list(np.flatnonzero(model.score(pa.array([text for _, text in rows])) >= 0.3))
        == toxic_ids
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_are_constant_without_labels(spark, rows):
    documents_df = table(spark, rows)
    labels_df = table(spark, [], LABEL_SCHEMA)
    quality_df = quality.score_quality(
        documents_df, quality.train_quality_model(documents_df, labels_df)
    )
    toxicity_df = toxicity.score_toxicity(
        documents_df, toxicity.train_from_labels(documents_df, labels_df)
    )
    assert to_multiset(quality_df.union(toxicity_df).select("score")) == to_multiset(
        [(0.5,), (0.0,)] * len(rows)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(10_000).toDF("doc_id")
    sample = to_multiset(bounded_sample(ids_df, 10_000, 500))
    assert 400 < len(sample) < 600 and sample == to_multiset(
        bounded_sample(ids_df.repartition(3), 10_000, 500)
    )
    assert bounded_sample(ids_df, 10_000, 10_000).count() == 10_000
