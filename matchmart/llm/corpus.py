"""Shared helpers for operator input tables: id handling, word counts and case normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum Bloom filter size in 64-bit words (8 MB), and the number of bits set per id.
_FILTER_WORDS, _BITS_PER_ID = 1 << 20, 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse :func:`pack_row` and append ``extra_columns``, replacing fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_columns
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per non-null id.

    Among rows that share an id, the one with the greatest ``content_column`` is kept, so the result
    is deterministic across runs and operators. The duplicate check reads only the id column; full
    rows are shuffled only if duplicates exist.
    """
    non_null_df = df.where(F.col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().where("count > 1").isEmpty():
        return non_null_df
    row = F.col("row")
    dedup_window = Window.partitionBy(row[id_column]).orderBy(
        row[content_column].desc(), F.to_json(row)
    )
    ranked_df = non_null_df.select(pack_row(non_null_df)).withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    return unpack_row(ranked_df.where("copy = 1"))


def bloom_might_contain(ids_df: DataFrame, n_ids: int, id_column: str) -> Column:
    """Build a Bloom filter predicate that is true for all ids in ``ids_df`` and for few others.

    Apply it before a join to keep unmatched documents out of the shuffle. The filter size is
    capped, so the false positive rate rises beyond roughly ten million ids.
    """
    n_words = min(n_ids // 2 + 1, _FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(id_column), F.lit(n_words))
    bit_exprs = [f"shiftleft(1L, hash({id_column}, {i}))" for i in range(_BITS_PER_ID)]
    mask = F.expr(" | ".join(bit_exprs))
    empty_filter = ids_df.sparkSession.range(0, n_words, 1, 1).selectExpr(
        "id AS word", "0L AS mask"
    )
    filter_words = (
        empty_filter.union(ids_df.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    bitset = filter_words.agg(
        F.sort_array(F.collect_list(F.struct("word", "mask"))).mask
    ).scalar()
    return F.get(bitset, word_index.cast("int")).bitwiseAND(mask) == mask
