"""Compare the reusable operators with brute-force results, including for blocked or sharded groups."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchmart.operators import graph, merge, network, ranking, sequences
from matchmart.operators.frames import create_literal_df
from matchmart.operators.similarity import find_one_edit_pairs
from tests.support import to_multiset

KEYED_ROWS = st.lists(st.tuples(*[st.sampled_from([None, 1, 2, 3])] * 2), max_size=12)


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events in which key 0 has about half of the rows."""
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(40)]), event_time, rng.randrange(-5, 9))
        for event_time in range(900)
    ]
    return create_literal_df(spark, rows, "key int, at int, amount int")


@pytest.fixture(scope="module")
def numbered(events):
    return sequences.add_row_numbers(
        events, ["key"], [F.desc("at")], "n", ["at", "amount"]
    )


def test_add_row_numbers_matches_plain_window(events, numbered):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("at")))
    assert to_multiset(numbered) == to_multiset(
        events.select("key", row_number, "at", "amount")
    )


@pytest.mark.parametrize("block_rows", [4, 7, 1000])
def test_lookahead_crosses_block_boundaries(numbered, block_rows):
    def build_window_columns(window):
        return {
            "ahead": F.sum("amount").over(window.rowsBetween(0, 4)),
            "fourth": F.lead("at", 4).over(window),
        }

    actual_df = sequences.add_lookahead_columns(
        numbered, ["key"], "n", 4, build_window_columns, block_rows
    )
    expected_df = numbered.withColumns(
        build_window_columns(Window.partitionBy("key").orderBy("n"))
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_lookahead_rejects_blocks_shorter_than_lookahead_distance(numbered):
    with pytest.raises(ValueError, match="too short"):
        sequences.add_lookahead_columns(
            numbered, ["key"], "n", 5, lambda window: {}, block_rows=4
        )


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_running_totals_carry_across_block_boundaries(numbered, block_rows):
    actual_df = sequences.add_running_totals(
        numbered, ["key"], "n", {"sum": F.col("amount")}, block_rows
    )
    expected_total = F.sum("amount").over(Window.partitionBy("key").orderBy("n"))
    assert to_multiset(actual_df) == to_multiset(
        numbered.withColumn("sum", expected_total)
    )


@given(KEYED_ROWS)
def test_rank_is_one_plus_count_of_greater_values_in_partition(spark, rows):
    ranked_df = ranking.add_ranks(
        create_literal_df(spark, rows, "pool int, value int"),
        {"rank": ranking.RankSpec("value", within=("pool",))},
    )
    expected = [
        (
            pool,
            value,
            value and 1 + sum(p == pool and (v or 0) > value for p, v in rows),
        )
        for pool, value in rows
    ]
    assert to_multiset(ranked_df) == to_multiset(expected)


@given(KEYED_ROWS, KEYED_ROWS)
def test_replacing_changed_keys_syncs_target_with_source(
    spark, target_rows, source_rows
):
    target_df, source_df = (
        create_literal_df(spark, rows, "key int, value int")
        for rows in (target_rows, source_rows)
    )
    changed_keys_df = merge.diff_by_key(target_df, source_df, ["key"]).where("changed")
    symmetric_diff = (Counter(target_rows) - Counter(source_rows)) + (
        Counter(source_rows) - Counter(target_rows)
    )
    assert to_multiset(changed_keys_df.select("key")) == to_multiset(
        {(key,) for key, _ in symmetric_diff}
    )
    assert to_multiset(
        merge.replace_rows_by_key(target_df, source_df, changed_keys_df, ["key"])
    ) == to_multiset(source_rows)


@given(KEYED_ROWS, KEYED_ROWS)
def test_upsert_preserves_keys_missing_from_source(spark, target_rows, source_rows):
    target_df, source_df = (
        create_literal_df(spark, rows, "key int, value int")
        for rows in (target_rows, source_rows)
    )
    unmatched_rows = [
        row for row in target_rows if row[0] not in {key for key, _ in source_rows}
    ]
    assert to_multiset(merge.upsert(target_df, source_df, ["key"])) == to_multiset(
        unmatched_rows + source_rows
    )


def test_one_edit_pairs_match_brute_force(spark):
    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    strings = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product("aé𝔡\t", repeat=n)
    ]
    strings += ["x" * 3000, "x" * 3001, "x" * 2999 + "y", "y" + "x" * 2998 + "y"]
    pairs_df = find_one_edit_pairs(
        create_literal_df(spark, zip(strings), "text string"), "text"
    )
    candidates = itertools.combinations(sorted(strings), 2)
    expected = [
        pair for pair in candidates if is_one_edit_apart(*sorted(pair, key=len))
    ]
    assert to_multiset(
        pairs_df.select("a.text", F.col("b.text").alias("other"))
    ) == to_multiset(expected)


def test_one_edit_pairs_handle_long_strings_and_apply_probe_filter(spark):
    long_text = "".join(random.Random(3).choices("abcdé", k=100_000))
    strings = [
        long_text,
        long_text[:70_000] + "z" + long_text[70_001:],
        long_text[1:],
        long_text + "\n",
        "ab",
        "ac",
    ]
    df = create_literal_df(spark, enumerate(strings), "number int, text string")
    pairs_df = find_one_edit_pairs(df, "text", probe=F.col("number") == 0)
    pair_ids_df = pairs_df.select(
        F.least("a.number", "b.number"), F.greatest("a.number", "b.number")
    )
    assert to_multiset(pair_ids_df) == to_multiset([(0, 1), (0, 2), (0, 3)])


def test_follow_chains_resolves_long_chains_and_flags_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cycle_with_tail = [
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
        (1003, 1000),
        (1004, 1003),
    ]
    edges_df = create_literal_df(spark, chain + cycle_with_tail, "node int, target int")
    resolved_df = graph.follow_chains(edges_df)
    assert to_multiset(resolved_df.where("ended")) == to_multiset(
        (n, 300, 300 - n, True) for n, _ in chain
    )
    assert to_multiset(resolved_df.where("NOT ended").select("node")) == to_multiset(
        (n,) for n, _ in cycle_with_tail
    )


def test_connected_components_of_paths_stars_and_isolated_nodes(spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [*itertools.pairwise(path), *[(399, leaf) for leaf in range(300, 399)]]
    edges += [(500, 500), (501, None), (None, None), edges[0]]
    expected = (
        {n: 0 for n in path} | {n: 300 for n in range(300, 400)} | {500: 500, 501: 501}
    )
    components_df = graph.connected_components(
        create_literal_df(spark, zip(expected), "node int"),
        create_literal_df(spark, edges, "a int, b int"),
    )
    assert dict(components_df.collect()) == expected


@pytest.fixture(scope="module")
def weights():
    """Return a symmetric 30-node weight matrix in which node 0 is a hub and the last is isolated."""
    rng = np.random.default_rng(7)
    upper_triangle = np.triu(
        rng.integers(1, 9, (30, 30)) * (rng.random((30, 30)) < 0.1), 1
    )
    upper_triangle[0, 1:], upper_triangle[:, -1] = 3, 0
    return (upper_triangle + upper_triangle.T).astype(float)


def build_sharded_graph(spark, weights):
    nodes = create_literal_df(spark, zip(range(len(weights))), "name int")
    edges = [(int(s), int(t), float(weights[s, t])) for s, t in np.argwhere(weights)]
    edges = create_literal_df(spark, edges, "source int, target int, weight double")
    return network.open_network(nodes, "name", edges, links_per_shard=4)


def collect_node_values(solution_df):
    return [row.value for row in solution_df.orderBy("name").collect()]


def test_solve_damped_with_sharded_hubs(spark, weights):
    transition_matrix = np.triu(weights) / np.maximum(
        np.triu(weights).sum(axis=1, keepdims=True), 1
    )
    with build_sharded_graph(spark, transition_matrix) as sharded_graph:
        assert (
            sharded_graph.links.where("weight > 0").select("shard").distinct().count()
            > 3
        )
        solution_df = network.solve_damped(sharded_graph, 0.85, tolerance=1e-3)
    expected = np.linalg.solve(np.eye(30) - 0.85 * transition_matrix.T, np.ones(30))
    assert collect_node_values(solution_df) == pytest.approx(expected, rel=1e-3)


def test_solve_symmetric_with_sharded_hubs(spark, weights):
    diagonal = F.lit((weights.sum(axis=1) + 2).tolist())[F.col("name")]
    linear_system = (diagonal, F.lit(2), F.col("name") - 10.0)
    with build_sharded_graph(spark, weights) as sharded_graph:
        solution_df = network.solve_symmetric(
            sharded_graph, *linear_system, tolerance=1e-4, origin=20.0
        )
        with pytest.raises(network.ConvergenceError):
            network.solve_symmetric(
                sharded_graph, *linear_system, tolerance=1e-4, max_steps=1
            )
    expected = np.linalg.solve(
        np.diag(weights.sum(axis=1) + 2) - weights, np.arange(30) - 10.0
    )
    assert collect_node_values(solution_df) == pytest.approx(20 + expected, rel=1e-4)
