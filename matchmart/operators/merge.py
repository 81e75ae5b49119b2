"""Diff and merge two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.keys import row_digest, row_hash
from matchmart.operators.sieve import BloomFilter, split
from matchmart.operators.skew import is_broadcastable

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def merge_action(in_target: Column, in_source: Column) -> Column:
    """Return the merge action for a key, based on whether it is in the target and the source."""
    return F.when(~in_target, INSERT).when(~in_source, DELETE).otherwise(UPDATE)


def count_rows_by_side(target: DataFrame, source: DataFrame) -> DataFrame:
    """Count each distinct row (null-safe) as ``target_rows`` and ``source_rows``."""
    combined_df = _union_target_and_source(target, source)
    return combined_df.groupBy(*target.columns).agg(
        F.count_if(~F.col("_new")).alias("target_rows"),
        F.count_if("_new").alias("source_rows"),
    )


def split_unchanged(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the target and source rows of possibly changed keys, and one row per unchanged key.

    A key is unchanged if it occurs once on each side and both rows have the same 64-bit hash, so
    only two hashes per row are shuffled. Both inputs are scanned again. If both are broadcastable,
    the check is skipped and every key is treated as possibly changed.
    """
    if is_broadcastable(target) and is_broadcastable(source):
        return target, source, source.limit(0)
    combined_df = _union_target_and_source(target, source)
    is_source = F.col("_new")
    is_one_to_one = (F.count("*") == 2) & (F.count_if(is_source) == 1)
    is_unchanged = is_one_to_one & (F.bit_xor(row_hash(target.columns)) == 0)
    key_status_df = combined_df.groupBy(F.xxhash64(*key_cols)).agg(
        is_unchanged.alias("settled")
    )
    candidates_df, unchanged_df = split(
        combined_df,
        BloomFilter(key_status_df.where("NOT settled").drop("settled")).may_hold(
            *key_cols
        ),
    )
    return (
        candidates_df.where(~is_source).drop("_new"),
        candidates_df.where(is_source).drop("_new"),
        unchanged_df.where(is_source).drop("_new"),
    )


def diff_by_key(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the merge ``action``, row counts and ``changed`` flag for each key in either table.

    A key is unchanged if both sides have the same multiset of rows for it; null is treated as a
    regular key. Using two aggregations instead of a join avoids fan-out on duplicate keys. They
    shuffle only the key and a digest of each row that :func:`split_unchanged` reports as possibly
    changed.
    """
    target, source, unchanged_df = split_unchanged(target, source, key_cols)
    compare_cols = [*key_cols, row_digest(target.columns).alias("_digest")]
    diff_df = (
        count_rows_by_side(target.select(compare_cols), source.select(compare_cols))
        .groupBy(*key_cols)
        .agg(
            F.sum("target_rows").alias("target_rows"),
            F.sum("source_rows").alias("source_rows"),
            F.bool_or(F.col("target_rows") != F.col("source_rows")).alias("changed"),
        )
    )
    unchanged_keys_df = unchanged_df.select(
        *key_cols, F.lit(1), F.lit(1), F.lit(False)
    ).toDF(*diff_df.columns)
    diff_df = diff_df.unionByName(unchanged_keys_df)
    action = merge_action(F.col("target_rows") > 0, F.col("source_rows") > 0)
    return diff_df.select(
        *key_cols, action.alias("action"), "target_rows", "source_rows", "changed"
    )


def diff_paired_rows(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Match the rows of two tables with unique keys, using SQL ``MERGE`` semantics.

    Returns the key, the ``action``, the non-key columns as the structs ``old`` and ``new``, and a
    ``changed`` flag. Keys that contain a null never match.
    """
    values = F.struct(*[name for name in target.columns if name not in key_cols])
    old, new = F.col("old"), F.col("new")
    joined_df = target.select(*key_cols, values.alias("old")).join(
        source.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    return joined_df.withColumns(
        {
            "action": merge_action(old.isNotNull(), new.isNotNull()),
            "changed": ~old.eqNullSafe(new),
        }
    )


def semi_join_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, using null-safe equality."""
    return _filter_by_keys(df, keys_df, key_cols, "left_semi")


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``, using null-safe equality."""
    return _filter_by_keys(df, keys_df, key_cols, "left_anti")


def upsert(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all source rows plus the target rows whose key is not in the source."""
    return anti_join_keys(target, source, key_cols).unionByName(source)


def replace_rows_by_key(
    target: DataFrame,
    source: DataFrame,
    affected_keys_df: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Replace the target rows of the affected keys with the corresponding source rows.

    An affected key that is missing from the source is deleted.
    """
    return anti_join_keys(target, affected_keys_df, key_cols).unionByName(
        semi_join_keys(source, affected_keys_df, key_cols)
    )


def _union_target_and_source(target: DataFrame, source: DataFrame) -> DataFrame:
    tagged_target = target.withColumn("_new", F.lit(False))
    tagged_source = source.withColumn("_new", F.lit(True))
    return tagged_target.unionByName(tagged_source)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    aliased_keys_df = keys_df.select(
        *[F.col(name).alias(f"_key_{name}") for name in key_cols]
    )
    return df.join(
        aliased_keys_df,
        [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in key_cols],
        how,
    )
