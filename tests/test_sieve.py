"""Tests that Bloom filter pre-filtering affects only which rows are shuffled, never the results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchmart.operators import sieve
from matchmart.operators.sieve import LookupSpec, BloomFilter
from matchmart.session import default_setting
from tests.support import to_multiset


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = spark.range(100_000).where(
        BloomFilter.of(spark.range(10_000), ["id"]).may_hold("id")
    )
    assert candidates_df.where("id < 10000").count() == 10_000
    assert candidates_df.count() < 11_000


@pytest.mark.parametrize("words", [1, 1_000], ids=["overfull", "roomy"])
def test_results_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", words)
    monkeypatch.setattr(sieve, "is_broadcastable", lambda df: False)
    df = spark.range(1_000).selectExpr("nullif(id % 900, 7) AS key", "id % 2 AS detail")
    lookup_df = spark.range(60).selectExpr("nullif(id % 50, 3) AS key", "id AS partner")

    def left_join(left_df, right_df):
        return left_df.join(right_df, "key", "left")

    joined_df = sieve.look_up(df, left_join, LookupSpec(lookup_df, ["key"], [["key"]]))
    assert to_multiset(joined_df) == to_multiset(left_join(df, lookup_df))
    assert to_multiset(sieve.drop_duplicate_rows(df)) == to_multiset(df.distinct())
    assert df.agg(sieve.distinct_count(df, "key")).first()[0] == 899


def test_default_setting_persists_until_last_context_exits(spark):
    config_key = "spark.sql.files.minPartitionNum"
    first_context = default_setting(spark, config_key, "3")
    second_context = default_setting(spark, config_key, "3")
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key, None) == "3"
    assert spark.conf.get(config_key, None) is None
