"""Predict both teams' goals with the Poisson model of Maher (1982).

A team's expected goals are its ``attack`` factor times its opponent's ``leakiness`` (defensive
weakness) times the ``rate`` of the venue type: home, away or neutral.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.domain import TEAM_COLUMNS
from matchmart.functions.dates import is_before_day, is_on_or_after_day
from matchmart.operators.frames import union_all
from matchmart.operators.network import ShardedGraph, ConvergenceError, open_network
from matchmart.operators.sides import explode_sides
from matchmart.operators.skew import SkewAwareKeyJoiner, sharded_join
from matchmart.sources.scratch import Workspace, materialize, workspace

_VENUES = ("home", "away", "neutral")

# Pseudo-count added to both observed and expected goals, which shrinks each factor towards 1.
_PRIOR_GOALS = 8.0


@dataclass(frozen=True)
class GoalModel:
    """Fitted model parameters. Unseen and null teams default to the average factor of 1."""

    attack: DataFrame
    leakiness: DataFrame
    venue_rates: dict[str, float]

    def predict(self, matches: DataFrame) -> DataFrame:
        """Add ``expected_home_goals`` and ``expected_away_goals``."""
        for side, opponent_side in (("home", "away"), ("away", "home")):
            side_columns = {
                "team": F.col(f"{side}_team"),
                "opponent": F.col(f"{opponent_side}_team"),
            }
            rate = _lookup_venue_rate(
                self.venue_rates, _venue_type(F.lit(side == "home"))
            )
            matches = (
                _with_strength(
                    matches.withColumns(side_columns), self.attack, self.leakiness
                )
                .withColumn(f"expected_{side}_goals", F.col("strength") * rate)
                .drop("team", "opponent", "strength")
            )
        return matches


def fit_goal_model(
    matches: DataFrame, tolerance: float = 0.01, max_passes: int = 200
) -> GoalModel:
    """Fit the attack and leakiness factors by alternating updates, then fit the venue rates.

    The fit converges when no factor's relative change exceeds ``tolerance``. Matchups are stored as
    the edges of a sharded graph, so each iteration shuffles only the factors and their sums.
    """
    sides = explode_sides(
        matches.where((F.col("home_score") >= 0) & (F.col("away_score") >= 0))
    )
    with workspace(matches.sparkSession) as space:
        matchups = space.store(_aggregate_matchups(sides))
        rates = _fit_venue_rates(matchups, F.col("matches"))
        opponent_rates = rates | {"home": rates["away"], "away": rates["home"]}
        baseline_goals = F.col("weight") * _lookup_venue_rate(rates, F.col("venue"))
        baseline_conceded = F.col("defended") * _lookup_venue_rate(
            opponent_rates, F.col("venue")
        )
        edges = matchups.select(
            _null_safe_team_key("opponent").alias("source"),
            _null_safe_team_key("team").alias("target"),
            F.col("matches").alias("weight"),
            *("defended", "venue"),
        )
        with open_network(
            space.store(_aggregate_team_totals(matchups)), "node", edges
        ) as graph:
            attack = _TeamFactors(space, graph, "goals", baseline_goals)
            leakiness = _TeamFactors(space, graph, "conceded", baseline_conceded)
            for _ in range(max_passes):
                max_change = max(attack.refit(leakiness), leakiness.refit(attack))
                if max_change <= tolerance:
                    exposures = _compute_exposures(graph, attack, leakiness)
                    totals = union_all([matchups.select("venue", "goals"), exposures])
                    return GoalModel(
                        attack.by_name("team"),
                        leakiness.by_name("opponent"),
                        _fit_venue_rates(totals, F.col("exposure")),
                    )
    raise ConvergenceError(
        f"Factors still change by {max_change:.2g} after {max_passes} passes"
    )


def _build_outlier_weight_fn(sides: DataFrame) -> Callable[[str], Column]:
    """Return a function that weights typical scores near 1 and extreme outliers near 0.

    This stops one mistyped score from dominating a team's factors without clipping any values. The
    threshold comes from the data, so high scores keep full weight in datasets where they are common.
    """
    quantiles = sides.agg(F.percentile("goals_for", [0.5, 0.9])).first()[0]
    median, p90 = quantiles or (0, 0)
    half_weight_score = p90 + 5 * (p90 - median + 1)
    return lambda score_col: 1 / (1 + F.pow(F.col(score_col) / half_weight_score, 8))


def _aggregate_matchups(sides: DataFrame) -> DataFrame:
    """Aggregate outlier-weighted goals and match counts by team, opponent and venue.

    ``matches`` is the weighted match count for ``goals``, and ``defended`` is the one for
    ``conceded``. Both cover the same matches, but each is weighted by its own score.
    """
    weight_fn = _build_outlier_weight_fn(sides)
    return sides.groupBy(
        "team", "opponent", _venue_type(F.col("is_home")).alias("venue")
    ).agg(
        F.sum(weight_fn("goals_for")).alias("matches"),
        F.sum(weight_fn("goals_for") * F.col("goals_for")).alias("goals"),
        F.sum(weight_fn("goals_against")).alias("defended"),
        F.sum(weight_fn("goals_against") * F.col("goals_against")).alias("conceded"),
    )


def _aggregate_team_totals(matchups: DataFrame) -> DataFrame:
    """Return each team's ``node`` key and goal totals. A null team gets null totals and factors."""
    has_team = F.col("team").isNotNull()
    totals = [
        F.when(has_team, F.sum(name)).alias(name) for name in ("goals", "conceded")
    ]
    return (
        matchups.groupBy("team")
        .agg(*totals)
        .withColumn("node", _null_safe_team_key("team"))
    )


def _null_safe_team_key(team_col: str) -> Column:
    """Build a non-null join key in which a null team cannot collide with any real team name."""
    return F.coalesce(F.concat(team_col, F.lit(".")), F.lit(""))


def _factor_or_default() -> Column:
    return F.coalesce("factor", F.lit(1.0))


class _TeamFactors:
    """Per-team ratios of ``goals`` to baseline goals during the fit, normalised to a mean of 1."""

    def __init__(
        self, space: Workspace, graph: ShardedGraph, goals: str, baseline_goals: Column
    ) -> None:
        self._space = space
        self._network = graph
        self._usual_goals = baseline_goals
        self.table = graph.nodes.select(
            "id", "shards", F.col(goals).alias("goals"), F.lit(1.0).alias("factor")
        )
        self._stored: list[DataFrame] = []
        # Global scale divided out of the factors. Leaving it in would slow convergence.
        self._level = 1.0

    def refit(self, other: _TeamFactors) -> float:
        """Update these factors with ``other`` held fixed and return the maximum relative change."""
        inflows = self._network.inflow(
            other.table, _factor_or_default(), self._usual_goals
        ).drop("shards")
        expected = F.col("inflow") * self._level * other._level
        fitted = (
            self.table.join(inflows, "id")
            .withColumn(
                "fitted", (F.col("goals") + _PRIOR_GOALS) / (expected + _PRIOR_GOALS)
            )
            .drop("inflow")
        )
        max_change = F.max(F.abs(F.col("fitted") / F.col("factor") - 1))
        stored, (mean, max_change) = self._space.store_and_measure(
            fitted, F.avg("fitted"), max_change
        )
        self._space.release(*self._stored)
        self._stored, self._level = [stored], self._level * (mean or 1.0)
        self.table = stored.withColumn("factor", F.col("fitted") / (mean or 1.0)).drop(
            "fitted"
        )
        return max_change or 0.0

    def by_name(self, key_col: str) -> DataFrame:
        """Return each non-null team as ``key_col`` with its ``factor``, materialized to outlive the fit."""
        team_factors = self._network.nodes.dropna(subset="team").join(
            self.table.hint("merge"), "id"
        )
        return materialize(team_factors.select(F.col("team").alias(key_col), "factor"))


def _compute_exposures(
    graph: ShardedGraph, attack: _TeamFactors, leakiness: _TeamFactors
) -> DataFrame:
    """Compute ``exposure`` per team and ``venue``: its match count weighted by both teams' factors."""

    def sum_opponent_leakiness(venue: str) -> DataFrame:
        venue_weight = F.when(F.col("venue") == venue, F.col("weight")).otherwise(0.0)
        return graph.inflow(
            leakiness.table, _factor_or_default(), venue_weight
        ).withColumn("venue", F.lit(venue))

    joined = union_all(map(sum_opponent_leakiness, _VENUES)).join(
        attack.table.hint("merge"), "id"
    )
    return joined.select(
        "venue", (F.col("inflow") * _factor_or_default()).alias("exposure")
    )


def predict_goals(matches: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Fit the model on matches before ``cutoff`` and predict those on or after it."""
    model = fit_goal_model(matches.where(is_before_day(cutoff)))
    return model.predict(matches.where(is_on_or_after_day(cutoff))).select(
        *("match_id", *TEAM_COLUMNS, "neutral", "home_score", "away_score"),
        *("expected_home_goals", "expected_away_goals"),
    )


def _venue_type(is_home: Column) -> Column:
    return F.when(F.col("neutral"), "neutral").when(is_home, "home").otherwise("away")


def _lookup_venue_rate(venue_rates: dict[str, float], venue: Column) -> Column:
    return F.map_from_arrays(
        F.lit(list(venue_rates)), F.lit(list(venue_rates.values()))
    )[venue]


def _fit_venue_rates(matchups: DataFrame, exposure: Column) -> dict[str, float]:
    """Estimate goals per unit of exposure for each venue type. Smoothing keeps the rates positive."""
    rates = matchups.groupBy("venue").agg((F.sum("goals") + 1) / (F.sum(exposure) + 1))
    return dict.fromkeys(_VENUES, 1.0) | dict(rates.collect())


def _with_strength(
    sides: DataFrame, attack: DataFrame, leakiness: DataFrame
) -> DataFrame:
    """Add ``strength``: the attack of ``team`` times the leakiness of ``opponent``."""
    joined = SkewAwareKeyJoiner(sides, "opponent").join(
        sharded_join(sides, attack.toDF("team", "attack"), "team", "left"),
        leakiness.toDF("opponent", "leakiness"),
        "left",
    )
    return (
        joined.fillna(1.0, ["attack", "leakiness"])
        .withColumn("strength", F.col("attack") * F.col("leakiness"))
        .drop("attack", "leakiness")
    )
