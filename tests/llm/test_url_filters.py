"""Test URL rule matching against a brute-force scan of all rules. The URLs are synthetic."""

from __future__ import annotations

import itertools
import re

import pytest

from matchmart import crosscheck
from matchmart.llm import queries
from matchmart.llm.url_filters import apply_url_rules, create_rule_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    get_physical_plan,
    run_corpus_sql,
    table,
)
from tests.support import assert_same_table, to_multiset

PAGES = "page_id long, url string, verdict int"
RULES = "verdict string, host string, path string"
VERDICT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def test_handles_edge_case_urls(spark):
    long_host = "a." * 20_000 + "com"
    expected = [
        (
            "HTTP://M.Example.ORG/en/17?x#y",
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://a.com?next=http://b.com/de/", "a.com", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("://É.COM/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        (f"x://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "a.com/de/")],
    ]
    pages_df = table(spark, [(None, row[0], 0) for row in expected], PAGES)
    verdicts_df = apply_url_rules(pages_df, create_rule_table(spark, queries.URL_RULES))
    assert verdicts_df.columns == [
        "page_id",
        "url",
        *CONFLICTING_COLUMN_NAMES,
        *VERDICT_COLUMNS[1:],
    ]
    assert to_multiset(verdicts_df.select(*VERDICT_COLUMNS)) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


def test_hash_prefix_collisions_and_host_skew_do_not_affect_verdicts(at_scale):
    hosts = [
        ".".join(parts)
        for n in (1, 2, 3)
        for parts in itertools.product("abc", repeat=n)
    ]
    paths = ["", "/", "/x", "/xy", "/x/y", "/y/x"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        ("block" if n % 3 else "allow", *host_path)
        for n, host_path in enumerate(host_paths)
        if n % 5 == 1
    ]
    rules += [("allow", *rules[0][1:]), rules[0]]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
        ("maybe", "a", "/"),
    ]

    def build_expected_row(host, path):
        matching_rules = [
            (len(domain + prefix), verdict, len(domain), domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        return f"s://{host}{path}", host, path, rule, verdict

    expected = [
        build_expected_row(*host_path)
        for host_path in host_paths + [host_paths[50]] * 150
    ]
    pages_df = table(at_scale, [(1, row[0], 0) for row in expected], PAGES)
    verdicts_df = apply_url_rules(
        pages_df,
        table(at_scale, rules + invalid_rules, RULES),
        default="block",
        prefix_bytes=1,
    )
    assert to_multiset(verdicts_df.select(*VERDICT_COLUMNS)) == to_multiset(expected)


@pytest.mark.parametrize("pages", [[], [(1, "http://a.com/", 0)]])
def test_empty_rule_table_allows_all_urls(spark, pages):
    verdicts_df = apply_url_rules(table(spark, pages, PAGES), table(spark, [], RULES))
    assert to_multiset(verdicts_df.select("rule", "verdict")) == to_multiset(
        [(None, "allow")] * len(pages)
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(small_dir, crosscheck.get_sql("url_verdicts"))
    assert_same_table(queries.url_verdicts(spark, small_dir).toArrow(), expected)
