"""Helpers for building small, synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "size",
    "count",
    "key",
    "start",
    "spans",
    "terms",
    "label",
    "odd.`name",
)


def random_text(seed: object, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words_at(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_into_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower())


def shingle_set(words: Sequence[bytes], n: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``n``-word shingles. A shorter, non-empty input yields a single shingle."""
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame, adding any missing :data:`CONFLICTING_COLUMN_NAMES`."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
