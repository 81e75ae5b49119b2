"""Queries that run each operator on a full table of a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    token_files,
    toxicity,
    url_filters,
)
from matchmart.llm.corpus import read_table
from matchmart.llm.nearest_neighbours import VectorIndex
from matchmart.llm.spans import count_span_words
from matchmart.llm.training import is_held_out
from matchmart.operators.frames import stack_values
from matchmart.operators.lookups import left_join_with_flag
from matchmart.sources.scratch import new_scratch_path

# Scores at or above this threshold predict label 1.
SCORE_THRESHOLD = 0.3

# (number of folds, held-out fold) for each classifier.
_QUALITY_FOLD, _TOXICITY_FOLD = (5, 0), (4, 2)

# Verdict, host and path prefix of each URL rule.
URL_RULES = (
    (url_filters.ALLOW, "org", "/"),
    (url_filters.BLOCK, "example.org", "/es/"),
    (url_filters.BLOCK, "example.org", "/en/1"),
    (url_filters.ALLOW, "com", "/fr/"),
    (url_filters.BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.apply_url_rules(
        pages, url_filters.create_rule_table(spark, URL_RULES)
    ).drop("url")


def training_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mixing.plan_mix(
        documents, mixing.cyclic_weights((5, 2, 1)), share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    plan = training_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a fifth of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(*_QUALITY_FOLD)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality.train_quality_model(documents, labels)
    return _select_predictions(
        quality.score_quality(documents.select("doc_id", "text"), model), held_out
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on a corpus, with a quarter of the labels held out."""
    return toxicity.train_from_labels(
        documents, labels.where(~is_held_out(*_TOXICITY_FOLD))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a quarter of the labels held out."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(texts, read_table(spark, data_dir, "labels"))
    return _select_predictions(
        toxicity.score_toxicity(texts, model), is_held_out(*_TOXICITY_FOLD)
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: words and items matched by 10-word n-grams."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.scan_for_leaks(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def encode_and_verify(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files (to scratch space by default), read them back and summarize each document."""
    spark = documents.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents, output_dir, token_files.default_tokenizer_file(), end_id=0
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and report their offset, count and checksum."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier text from each document and report the removed spans.

    ``has_repeats`` is also true for documents that keep the first copy of a passage.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    repeats = repeated_passages.find_repeats(texts)
    ids_with_repeats = stack_values(
        [(repeats, ["doc_id", "kept_doc_id"])], "doc_id"
    ).distinct()
    flagged = left_join_with_flag(texts, ids_with_repeats, ["doc_id"], "has_repeats")
    cleaned = repeated_passages.remove_repeats(flagged, repeats)
    removed_words = count_span_words(F.col("removed_spans")).alias("removed_words")
    return cleaned.select(
        "doc_id", "has_repeats", removed_words, "removed_spans", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicates.jaccard_join(
        read_table(spark, data_dir, "documents"), n=3, threshold=0.9
    )
