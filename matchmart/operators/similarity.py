"""Find all pairs of strings at edit distance 1 without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.sources.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, text_col: str, probe: Column | None = None
) -> DataFrame:
    """Return the row pairs whose strings differ by one insertion, deletion or substitution.

    ``text_col`` must be unique and non-empty. Each pair is returned once, as the structs ``a`` and
    ``b``, where ``a`` sorts first. If ``probe`` is given, only pairs in which at least one row
    satisfies it are returned.

    Each string is hashed once per character, with that character deleted. Two strings differ by a
    substitution if they share a deletion hash at the same position, and by an insertion if a
    deletion hash of one equals the full hash of the other. The join therefore matches only true
    pairs, apart from hash collisions, which a final filter removes. Candidate joins shuffle only
    numbers, not strings, and the cost is linear in string length.
    """
    helper_cols = {
        "_id": F.monotonically_increasing_id(),
        "_probe": F.lit(True) if probe is None else probe,
    }
    indexed_df = materialize(df.withColumns(helper_cols))
    hashes_df = materialize(_compute_deletion_hashes(indexed_df, text_col))
    other_hashes_df = hashes_df.toDF("_other", "_other_probe", "_other_gap", "hash")

    # Match each deletion variant against deletions at the same position and against full strings.
    deletions_df = hashes_df.where("gap > 0").withColumn(
        "_other_gap", F.explode(F.array("gap", F.lit(0)))
    )
    pairs_df = deletions_df.where("_probe").join(
        other_hashes_df, ["hash", "_other_gap"]
    )
    if probe is not None:
        reverse_pairs_df = deletions_df.where("NOT _probe").join(
            other_hashes_df.where("_other_probe"), ["hash", "_other_gap"]
        )
        pairs_df = pairs_df.union(reverse_pairs_df)
    # Deduplicate: a substitution matches in both directions, and every deletion within a run of
    # the same character produces the same string.
    pairs_df = pairs_df.where("_id < _other OR _other_gap = 0").dropDuplicates(
        ["_id", "_other"]
    )

    records_df = indexed_df.select("_id", F.struct(*df.columns))
    left, right = F.col("one"), F.col("other")
    left_sorts_first = left[text_col] < right[text_col]
    return (
        pairs_df.join(records_df.toDF("_id", "one"), "_id")
        .join(records_df.toDF("_other", "other"), "_other")
        .where(
            _delete_char_at(left[text_col], F.col("gap"))
            == _delete_char_at(right[text_col], F.col("_other_gap"))
        )
        .select(
            F.when(left_sorts_first, left).otherwise(right).alias("a"),
            F.when(left_sorts_first, right).otherwise(left).alias("b"),
        )
    )


def _compute_deletion_hashes(indexed_df: DataFrame, text_col: str) -> DataFrame:
    """Hash each string with the character at ``gap`` deleted; a gap of 0 hashes the full string.

    The ``hash`` is the XOR of the hashes of all (character, position) pairs. Characters before the
    gap keep their positions and later ones shift left by one, so two running XORs produce the
    hashes for all gaps in one pass.
    """
    characters = F.array_prepend(F.regexp_extract_all(text_col, F.lit("(?s)."), 0), "")
    chars_df = indexed_df.repartition("_id").select(
        "_id", "_probe", F.posexplode(characters)
    )
    is_char = F.col("pos") > 0
    char_hash = F.when(is_char, F.xxhash64("col", "pos")).otherwise(0)
    shifted_char_hash = F.when(is_char, F.xxhash64("col", F.col("pos") - 1)).otherwise(
        0
    )
    full_window = Window.partitionBy("_id").orderBy("pos")
    running_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = full_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        F.bit_xor(shifted_char_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_char_hash).over(running_window))
    )
    deletion_hash = F.when(is_char, prefix_hash.bitwiseXOR(suffix_hash)).otherwise(
        F.bit_xor(char_hash).over(full_window)
    )
    return chars_df.select(
        "_id", "_probe", F.col("pos").alias("gap"), deletion_hash.alias("hash")
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
