"""Test that sketch estimates stay within their stated error bounds of the exact values."""

from __future__ import annotations

import bisect

import pytest

from matchmart import crosscheck
from matchmart.analytics.queries import approx_team_metric_quantiles
from matchmart.audits import queries
from matchmart.audits.estimates import find_frequent_values
from tests.support import run_sql

EXACT_CARDINALITIES_SQL = """
SELECT
    decade(date) * 10 AS decade,
    count(*) AS goal_rows,
    count(DISTINCT nullif(lower(trim(team, ' ')), '')) AS teams,
    count(DISTINCT nullif(lower(trim(scorer, ' ')), '')) AS scorers,
    count(DISTINCT (date, lower(trim(home_team, ' ')), lower(trim(away_team, ' '))))
        FILTER (trim(home_team, ' ') <> '' AND trim(away_team, ' ') <> '') AS matches
FROM goalscorers
WHERE date IS NOT NULL
GROUP BY ROLLUP (1)
"""

EXACT_SHARES_SQL = """
SELECT name, lower(trim(cell, ' ')) AS value, count(*) AS held,
    (SELECT count(*) FROM raw_results) AS n
FROM raw_results UNPIVOT (cell FOR name IN (home_team, away_team, tournament, city, country))
WHERE trim(cell, ' ') <> ''
GROUP BY 1, 2
"""

EXACT_DELAYS_SQL = """
SELECT
    date_trunc('month', reported_at)::DATE AS month,
    list_sort(list(floor((epoch_us(reported_at) - epoch_us(date)) / 1e6))) AS delays
FROM $feed_typed_reports
WHERE date IS NOT NULL AND result_home IS NOT NULL
GROUP BY 1
"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(sorted_values: list, estimate, percentile: int) -> bool:
    """Return whether the estimate occurs within 1% plus one position of the percentile's rank."""
    positions = range(
        bisect.bisect_left(sorted_values, estimate),
        bisect.bisect_right(sorted_values, estimate),
    )
    target_rank = len(sorted_values) * percentile / 100
    tolerance = len(sorted_values) / 100 + 1
    return any(abs(position + 1 - target_rank) <= tolerance for position in positions)


def test_cardinality_estimates_are_within_tolerance(spark, folder):
    exact = {
        row["decade"]: row
        for row in run_sql(folder, EXACT_CARDINALITIES_SQL).to_pylist()
    }
    estimates = queries.approx_decade_cardinalities(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.goal_rows == exact[row.decade]["goal_rows"]
        for column in ("teams", "scorers", "matches"):
            assert row[column] == pytest.approx(
                exact[row.decade][column], rel=0.05, abs=2
            )


def test_frequent_value_estimates_are_within_tolerance(spark, folder):
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_frequent_values(spark, folder).collect()
    }
    for exact in run_sql(folder, EXACT_SHARES_SQL).to_pylist():
        estimate = estimates.pop((exact["name"], exact["value"]), None)
        share = exact["held"] / exact["n"]
        if estimate is None:
            assert share < 0.01
        else:
            assert share >= 0.005 and abs(estimate / exact["n"] - share) <= 0.005
    assert not estimates


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "if(id % 100 = 0, 'often', if(id % 250 = 1, 'seldom', string(id)))"
    (row,) = find_frequent_values(
        spark.range(400_000).selectExpr(f"{value_expr} AS v"), ["v"]
    ).collect()
    assert (row.value, row.estimated_rows) == ("often", pytest.approx(4_000, abs=1_000))


def test_report_delay_percentiles_are_within_tolerance(spark, folder):
    exact = run_sql(folder, crosscheck.expand_subqueries(EXACT_DELAYS_SQL)).to_pylist()
    exact = {row["month"]: row["delays"] for row in exact}
    estimates = queries.approx_report_delay(spark, folder).collect()
    assert len(estimates) == len(exact)
    for estimate in estimates:
        delays = exact[estimate.report_month]
        assert (estimate.reports, estimate.max_delay) == (len(delays), delays[-1])
        assert all(
            is_within_rank_tolerance(delays, estimate[f"p{p}_delay"], p)
            for p in (50, 90, 99)
        )


def test_team_metric_quantiles_are_within_tolerance(spark, folder):
    stats = run_sql(
        folder,
        crosscheck.expand_subqueries("FROM $dim_team_stats WHERE team IS NOT NULL"),
    )
    quantiles = approx_team_metric_quantiles(spark, folder).collect()
    assert len(quantiles) == (36 if len(stats) else 0)
    for row in quantiles:
        assert row.teams == len(stats)
        assert is_within_rank_tolerance(
            sorted(stats[row.metric].to_pylist()), row.estimate, row.percentile
        )
