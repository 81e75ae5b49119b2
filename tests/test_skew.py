"""Tests that key salting redistributes rows without changing join results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from matchmart.operators.skew import SaltBuckets, crowded_keys, is_broadcastable
from tests.support import to_multiset


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_keyed_df(spark, key_expr: str):
    return spark.range(0, 9_600, 1, 4).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize(
    ("key", "shards"),
    [
        ("id", []),
        ("id % 32", []),
        ("id % 31", [2] * 31),
        ("if(id % 3 = 0, NULL, id)", [16]),
        ("0", [32]),
    ],
)
def test_only_skewed_keys_get_salt_buckets(spark, key, shards):
    skewed_keys_df = crowded_keys(make_keyed_df(spark, key), F.col("key"))
    assert [row.shards for row in skewed_keys_df.collect()] == shards


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = make_keyed_df(spark, "if(id % 3 = 0, 0, id % 100)")
    key = F.col("key")
    lookup_df = spark.range(120).selectExpr("id AS partner", "id % 60 AS key")
    buckets = SaltBuckets(crowded_keys(skewed_df, key))
    salted_df = buckets.scatter(skewed_df, key, "shard")
    joined_df = salted_df.join(
        buckets.replicate(lookup_df, key, "shard"), ["key", "shard"]
    )
    assert to_multiset(joined_df.drop("shard")) == to_multiset(
        skewed_df.join(lookup_df, "key")
    )
    assert salted_df.where(key == 0).select("shard").distinct().count() == 16


def test_is_broadcastable_uses_session_threshold(spark, without_broadcasts):
    assert is_broadcastable(spark.range(10))
    assert not is_broadcastable(spark.range(10**10))
    assert not is_broadcastable(without_broadcasts.range(10))
