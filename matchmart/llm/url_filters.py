"""Allow or block URLs by host and path-prefix rules, using only built-in Spark functions.

A rule matches its host and all subdomains when the URL's path starts with the rule's path. Testing
every rule against every URL would require a nested loop join. Instead, each URL is exploded into
the few lookup keys (host suffix plus path prefix) that a matching rule would have to equal. This
turns matching into an equi-join that scales to blocklists of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.corpus import (
    ascii_lower,
    null_to_empty,
    quoted,
    unpack_row,
    pack_row,
)
from matchmart.operators.skew import sharded_join
from matchmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the table for :func:`apply_url_rules` from a short list of (verdict, host, path)."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add ``host``, ``path``, matched ``rule`` and ``verdict`` columns to each page.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows the host, up to
    ``?`` or ``#``. ``rules`` has ``verdict``, ``host`` and ``path`` columns. The longest matching
    rule applies, with ties broken by block over allow and then by the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    Lookup keys and rules are joined on the first ``prefix_bytes`` of their SHA-256, and each match
    is verified against the full digest, so this setting affects performance but never the result.

    A URL that is null, empty or missing ``://`` has an empty host and path and matches no rule.
    URLs may be any length. All rows are kept, including duplicates, and empty input gives empty
    output. The four output columns replace any of the same name; other columns pass through. Rules
    with no host or an unknown verdict are ignored, a null rule path matches every path, and
    duplicate rules count once.
    """
    parsed_df = pages.select(
        pack_row(pages), _parse_host_and_path(quoted(url_col)).alias("location")
    )
    rules = materialize(_prepare_rules(rules, prefix_bytes))
    lookup_keys = _build_lookup_digests(
        parsed_df.select("location").distinct(), rules, prefix_bytes
    )
    matched_df = sharded_join(lookup_keys, rules, "hash_prefix").where(
        "digest = rule_digest"
    )
    best_matches = matched_df.groupBy("location").agg(
        F.max("precedence").alias("winner")
    )
    verdicts = materialize(
        best_matches.select("location", "winner.rule", "winner.verdict")
    )
    result_df = sharded_join(parsed_df, verdicts, "location", "left").select(
        "row",
        "location.*",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
    return unpack_row(result_df, "host", "path", "rule", "verdict")


def _parse_host_and_path(url: Column) -> Column:
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.struct(ascii_lower(host).alias("host"), path.alias("path"))


def _split_host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _digest(host: Column, path: Column) -> Column:
    # A URL's host never contains "#", so the delimiter is unambiguous.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return each valid rule's digest, ``shape`` (host label count, path length) and precedence."""
    host = ascii_lower("host")
    path = null_to_empty("path")
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    digest = _digest(host, path)
    shape = F.struct(
        F.size(_split_host_labels(host)).alias("labels"), F.length(path).alias("chars")
    )
    precedence = F.struct(
        F.length(rule).alias("length"),
        (verdict == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        verdict,
    )
    valid_rules = rules.where((host != "") & verdict.isin(ALLOW, BLOCK))
    return valid_rules.select(
        F.substring(digest, 1, prefix_bytes).alias("hash_prefix"),
        digest.alias("rule_digest"),
        shape.alias("shape"),
        precedence.alias("precedence"),
    ).distinct()


def _build_lookup_digests(
    locations: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Explode each location into one (host suffix, path prefix) digest per applicable rule shape.

    The number of shapes is bounded by the longest rule, regardless of the number of rules.
    """
    shapes = rules.agg(F.collect_set("shape")).scalar()
    labels = F.col("labels")
    path = F.col("location.path")
    n_labels = F.col("shape.labels")
    n_chars = F.col("shape.chars")
    host_suffix = F.array_join(F.slice(labels, -n_labels, n_labels), ".")
    return (
        locations.withColumns(
            {"labels": _split_host_labels(F.col("location.host")), "shapes": shapes}
        )
        .select("location", "labels", F.explode("shapes").alias("shape"))
        .where((F.size(labels) >= n_labels) & (F.length(path) >= n_chars))
        .select("location", _digest(host_suffix, F.left(path, n_chars)).alias("digest"))
        .withColumn("hash_prefix", F.substring("digest", 1, prefix_bytes))
    )
