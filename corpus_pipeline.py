"""Five-stage pipeline that converts raw documents into training token files.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
``sf_dir`` is the corpus directory, which also contains the ``labels`` and ``benchmark`` tables. All
stages but the last return documents with their input columns preserved. Empty input is supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchmart.llm import decontamination, mixing, near_duplicates, queries, toxicity
from matchmart.llm.corpus import deduplicate_by_id, read_table
from matchmart.sources.scratch import materialize, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, and drop flagged documents.

    Each row is scored on its full text only, regardless of id; null text is treated as empty. If
    no document is labelled toxic, all rows are kept.
    """
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Documents with no words never match and are kept. Null ids are dropped and repeated ids are
    deduplicated.
    """
    clusters = near_duplicates.jaccard_join(docs, n=5, threshold=0.8)
    return _exclude_rejected_docs(docs, clusters.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-word n-gram, or an entire shorter item, from the benchmark.

    Documents with no words are kept. Null ids are dropped and repeated ids are deduplicated.
    """
    overlaps = decontamination.scan_for_leaks(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return _exclude_rejected_docs(docs, overlaps.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so that each source meets its word budget exactly.

    Upsampled copies keep the original id. Documents with no words or a null id are dropped,
    repeated input ids are deduplicated, and a null source is treated as its own source.
    """
    return mixing.apply_mix(docs, queries.training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to scratch files and return a read-back verification report.

    Duplicate rows and rows with null ids are also written. Null text is treated as empty.
    """
    return queries.encode_and_verify(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet.

    Token files are written to the new directory ``output`` if given, otherwise to scratch space.
    """
    *cleaning_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        report = (
            queries.encode_and_verify(docs, output)
            if output
            else encode(spark, docs, sf_dir)
        )
        return materialize(report)


def _exclude_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate documents by id and remove the rejected ones with an anti join.

    Materializing the ids gives Spark their size, so it can broadcast a small set instead of
    shuffling the document text.
    """
    docs = deduplicate_by_id(docs)
    rejected_ids = materialize(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
