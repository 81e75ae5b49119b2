"""Validate ratings against dense reference solutions and predictions against held-out matches."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchmart import crosscheck
from matchmart.models import queries
from matchmart.models.elo import compute_yearly_ratings
from matchmart.models.expected_goals import fit_goal_model, predict_goals
from matchmart.models.group_stage import forecast_groups
from matchmart.models.outcomes import PROBABILITY_COLUMNS, predict_outcomes
from matchmart.models.styles import STYLE_METRICS, cluster_styles
from matchmart.operators.frames import create_literal_df
from matchmart.operators.network import ConvergenceError
from matchmart.plans.mart import Mart
from matchmart.plans.tables import MATCHES
from tests.support import to_multiset, day, run_sql

SCORES = ["home_score", "away_score"]
EXPECTED = ["expected_home_goals", "expected_away_goals"]


@pytest.fixture(params=["awkward_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(input_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(input_dir, crosscheck.expand_subqueries(statement)).to_pandas()


def build_matchup_matrices(input_dir: str):
    """Return the sorted teams and the match and win count matrices, indexed by [team, opponent]."""
    sides_pdf = run_sql_to_pandas(
        input_dir, "FROM $played_sides WHERE team <> opponent"
    )
    teams = pd.Index(sorted(set(sides_pdf.team)))
    indices = teams.get_indexer(sides_pdf.team), teams.get_indexer(sides_pdf.opponent)
    match_counts, win_counts = np.zeros((2, len(teams), len(teams)))
    np.add.at(match_counts, indices, 1)
    np.add.at(win_counts, indices, (sides_pdf.result == "W").to_numpy())
    return teams, match_counts, win_counts


def index_by_team(df, teams) -> pd.DataFrame:
    pdf = df.toPandas().set_index("team")
    assert sorted(pdf.index) == list(teams)
    return pdf.loc[teams]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_win_network_rank_matches_dense_pagerank(spark, request, folder):
    folder = request.getfixturevalue(folder)
    teams, _, win_counts = build_matchup_matrices(folder)
    uniform = np.ones(len(teams)) / max(len(teams), 1)
    losses = win_counts.sum(axis=0)
    transition_matrix = np.where(
        losses > 0, win_counts / np.maximum(losses, 1), uniform
    )
    expected = np.linalg.solve(
        np.eye(len(teams)) - 0.85 * transition_matrix, 0.15 * uniform
    )
    ranks_pdf = index_by_team(queries.win_network_rank(spark, folder), teams)
    assert list(ranks_pdf.score) == pytest.approx(expected, rel=1e-3)
    assert ranks_pdf.score.sum() == pytest.approx(expected.sum())
    assert (list(ranks_pdf.wins), list(ranks_pdf.losses)) == (
        list(win_counts.sum(axis=1)),
        list(losses),
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_opponent_adjusted_rating_matches_dense_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    teams, match_counts, win_counts = build_matchup_matrices(folder)
    matches_played = match_counts.sum(axis=1)
    net_wins = win_counts.sum(axis=1) - win_counts.sum(axis=0)
    expected = np.linalg.solve(
        np.diag(2 + matches_played) - match_counts, 2 + net_wins / 2
    )
    ratings_pdf = index_by_team(queries.opponent_adjusted_rating(spark, folder), teams)
    assert list(ratings_pdf.rating) == pytest.approx(expected, rel=1e-3)
    assert list(ratings_pdf.schedule_strength) == pytest.approx(
        match_counts @ expected / matches_played, rel=1e-3
    )
    assert list(ratings_pdf.matches_played) == list(matches_played)


def test_yearly_elo_matches_reference_implementation(spark, odd_dir):
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    sides_pdf = run_sql_to_pandas(odd_dir, "FROM $played_sides WHERE team <> opponent")
    for year, year_pdf in sides_pdf.groupby("year"):
        start_ratings = ratings.copy()
        for team, team_pdf in year_pdf.groupby("team"):
            actual_score = team_pdf.result.map({"W": 1, "D": 0.5, "L": 0}).sum()
            rating_diffs = [
                start_ratings[opponent] - start_ratings[team]
                for opponent in team_pdf.opponent
            ]
            expected_score = sum(1 / (1 + 10 ** (diff / 400)) for diff in rating_diffs)
            ratings[team] += (
                20 * (actual_score - expected_score) / max(1, len(team_pdf) / 10)
            )
            expected[team, year] = pytest.approx(
                (len(team_pdf), start_ratings[team], ratings[team]), rel=1e-12
            )
    rows = queries.yearly_elo_ratings(spark, odd_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def test_outcome_model_beats_base_rates_on_holdout(spark, medium_dir):
    train_pdf = run_sql_to_pandas(
        medium_dir, "FROM $silver_match_results WHERE year < 2018"
    )
    holdout_pdf = queries.match_outcome_model(spark, medium_dir).dropna().toPandas()
    likelihoods = np.select(
        [holdout_pdf.result_home == r for r in "WDL"],
        [holdout_pdf[p] for p in PROBABILITY_COLUMNS],
    )
    base_rates = holdout_pdf.result_home.map(
        train_pdf.result_home.value_counts(normalize=True)
    )
    assert len(holdout_pdf) >= 1000
    assert np.log(likelihoods).mean() / np.log(base_rates).mean() <= 0.97


def test_goal_model_beats_mean_baseline_on_holdout(spark, medium_dir):
    train_pdf = run_sql_to_pandas(
        medium_dir, "FROM $silver_match_results WHERE year < 2018"
    )
    holdout_pdf = (
        queries.expected_goals_model(spark, medium_dir).dropna(subset=SCORES).toPandas()
    )
    model_sse = (
        (holdout_pdf[SCORES].to_numpy() - holdout_pdf[EXPECTED].to_numpy()) ** 2
    ).sum()
    baseline_sse = (
        ((holdout_pdf[SCORES] - train_pdf[SCORES].mean()) ** 2).to_numpy().sum()
    )
    assert len(holdout_pdf) >= 1000
    assert model_sse / baseline_sse <= 0.95


@pytest.fixture(scope="module")
def sample_matches(spark, medium_dir):
    return Mart.open(spark, medium_dir).stored(MATCHES)


@pytest.mark.parametrize(("raised_by", "planted"), [(11, 0), (0, 2_000_000_000)])
def test_goal_model_fits_high_scores_and_is_robust_to_an_outlier(
    sample_matches, raised_by, planted
):
    matches_df = sample_matches.withColumns(
        {name: F.col(name) + raised_by for name in SCORES}
    )
    train_df = matches_df.where("year < 2018").dropna(subset=SCORES)
    *means, outlier_match_id = train_df.agg(
        *map(F.avg, SCORES), F.min("match_id")
    ).first()
    outlier_offset = F.when(F.col("match_id") == outlier_match_id, planted).otherwise(0)
    matches_df = matches_df.withColumn(
        "home_score", F.col("home_score") + outlier_offset
    )
    holdout_pdf = (
        predict_goals(matches_df, day("2018-01-01")).dropna(subset=SCORES).toPandas()
    )
    model_sse = (
        (holdout_pdf[SCORES].to_numpy() - holdout_pdf[EXPECTED].to_numpy()) ** 2
    ).sum()
    assert model_sse / ((holdout_pdf[SCORES] - means) ** 2).to_numpy().sum() <= 0.95


def test_goal_model_raises_when_not_converged(sample_matches):
    with pytest.raises(ConvergenceError):
        fit_goal_model(sample_matches, max_passes=1)


def test_sharding_teams_does_not_change_ratings_or_predictions(spark, awkward_dir):
    def collect_model_outputs(session):
        matches_df = (
            Mart.open(session, awkward_dir).stored(MATCHES).where("year >= 2014")
        )
        ratings = compute_yearly_ratings(matches_df).select("rating_after").collect()
        goals = predict_goals(matches_df, day("2018-01-01")).select(*EXPECTED).collect()
        return sorted(value for row in ratings + goals for value in row)

    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_model_outputs(no_broadcast_session) == pytest.approx(
        collect_model_outputs(spark)
    )


def test_group_forecasts_match_exact_probabilities(spark):
    rows = [
        ("A", "Strong", 3.0, 0.5),
        ("A", "Weak", None, 1.0),
        ("B", "Alone", 1.0, 1.0),
    ]
    rows += [("C", name, 0.0, -1.0) for name in "wxyz"] + [
        rows[0],
        (None, "v", 9.0, 9.0),
    ]
    schema = (
        "group_name string, team string, avg_goals_for double, avg_goals_against double"
    )
    forecast = {
        row.team: row[2:]
        for row in forecast_groups(create_literal_df(spark, rows, schema)).collect()
    }

    def poisson_pmf(mean):
        return [
            mean**goals * math.exp(-mean) / math.factorial(goals) for goals in range(30)
        ]

    score_probs = np.outer(poisson_pmf((3 + 1) / 2), poisson_pmf((4 / 6 + 0.5) / 2))
    p_win = np.tril(score_probs, -1).sum()
    p_draw = np.trace(score_probs)
    p_loss = np.triu(score_probs, 1).sum()
    expected = {
        "Strong": (3, 0.5, 3 * p_win + p_draw, p_win + p_draw / 2, 1),
        "Weak": (4 / 6, 1, 3 * p_loss + p_draw, p_loss + p_draw / 2, 1),
        "Alone": (1, 1, 0, 1, 1),
        **dict.fromkeys("wxyz", (0, -1, 3, 0.25, 0.5)),
    }
    assert forecast == {
        team: pytest.approx(row, abs=0.01) for team, row in expected.items()
    }
    assert forecast_groups(create_literal_df(spark, [], schema)).isEmpty()


@pytest.mark.parametrize("mean", [1.0, 300.0])
def test_forecast_computes_exact_expected_points_without_python_workers(spark, mean):
    schema = (
        "group_name string, team string, avg_goals_for double, avg_goals_against double"
    )
    teams_df = create_literal_df(
        spark, [("A", name, mean, mean) for name in "xyz"], schema
    )
    forecast_df = forecast_groups(teams_df, batches=2)
    p_draw = sum(
        math.exp(2 * (n * math.log(mean) - mean - math.lgamma(n + 1)))
        for n in range(900)
    )
    rows = forecast_df.collect()
    assert [row.expected_points for row in rows] == pytest.approx(
        [3 - p_draw] * 3, abs=1e-9
    )
    assert [row.p_first for row in rows] == pytest.approx([1 / 3] * 3, abs=0.02)
    assert "Arrow" not in forecast_df._jdf.queryExecution().executedPlan().toString()


def test_every_holdout_match_gets_valid_predictions(spark, odd_dir):
    holdout = run_sql(
        odd_dir,
        crosscheck.expand_subqueries("FROM $silver_match_results WHERE year >= 2018"),
    )
    outcomes_pdf = queries.match_outcome_model(spark, odd_dir).toPandas()
    goals_pdf = queries.expected_goals_model(spark, odd_dir).toPandas()
    assert (
        to_multiset(zip(outcomes_pdf.match_id))
        == to_multiset(zip(goals_pdf.match_id))
        == to_multiset(holdout.select(["match_id"]))
    )
    probabilities = outcomes_pdf[list(PROBABILITY_COLUMNS)].to_numpy()
    assert ((0 < probabilities) & (probabilities < 1)).all()
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    assert ((goals_pdf[EXPECTED] > 0) & (goals_pdf[EXPECTED] < 20)).all(axis=None)
    matchup_cols = ["home_team", "away_team", "neutral"]
    assert len(goals_pdf.drop_duplicates(matchup_cols)) == len(
        goals_pdf.drop_duplicates(matchup_cols + EXPECTED)
    )


def test_predictions_do_not_leak_same_day_or_future_scores(spark, awkward_dir):
    matches_df = Mart.open(spark, awkward_dir).stored(MATCHES)
    cutoff = day("2018-01-01")
    overrides = {"home_score": 0, "away_score": 9, "result_home": "L"}
    modified_df = matches_df.withColumns(
        {
            c: F.when(F.col("date") >= cutoff, value).otherwise(F.col(c))
            for c, value in overrides.items()
        }
    )

    def collect_predictions(df):
        outcomes_df = predict_outcomes(df, cutoff).where(F.col("date") == cutoff)
        goals_df = predict_goals(df, cutoff).select(*EXPECTED)
        predictions = (
            outcomes_df.select(*PROBABILITY_COLUMNS).collect() + goals_df.collect()
        )
        return sorted(value for row in predictions for value in row)

    assert collect_predictions(modified_df) == pytest.approx(
        collect_predictions(matches_df), rel=1e-6
    )


def test_models_predict_without_training_data(spark, awkward_dir):
    matches_df = Mart.open(spark, awkward_dir).stored(MATCHES)
    cutoff = day("1900-01-01")
    assert predict_outcomes(matches_df, cutoff).first().p_draw == pytest.approx(1 / 3)
    assert predict_goals(matches_df, cutoff).first().expected_home_goals == 1


def test_style_clusters_are_compact_and_converged(spark, medium_dir):
    teams_pdf = queries.team_style_clusters(spark, medium_dir).toPandas()
    eligible_teams_sql = (
        "FROM $dim_team_stats WHERE matches_played >= 20 AND team IS NOT NULL"
    )
    assert sorted(teams_pdf.team) == sorted(
        run_sql_to_pandas(medium_dir, eligible_teams_sql).team
    )
    features = teams_pdf[list(STYLE_METRICS)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(teams_pdf.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == teams_pdf.cluster_id).mean() >= 0.95
    assert (
        squared_distances[teams_pdf.index, teams_pdf.cluster_id].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct_points", [0, 3, 5, 6])
def test_cluster_count_is_min_of_distinct_points_and_k(spark, distinct_points):
    rows = [
        (f"{point} {replica}", 20, point / 10, 1.0, 1.0, 0.0)
        for point in range(distinct_points)
        for replica in range(3**point)
    ]
    schema = "team string, matches_played int, " + ", ".join(
        f"{m} double" for m in STYLE_METRICS
    )
    clustered_rows = cluster_styles(create_literal_df(spark, rows, schema)).collect()
    assert len(clustered_rows) == len(rows)
    assert (
        len({(row.win_pct, row.cluster_id) for row in clustered_rows})
        == distinct_points
    )
    assert {row.cluster_id for row in clustered_rows} == set(
        range(min(distinct_points, 5))
    )
