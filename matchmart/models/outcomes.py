"""Predict home win, draw and away win probabilities from the teams' results in prior years."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.domain import TEAM_COLUMNS
from matchmart.functions.measures import OUTCOMES, total
from matchmart.operators.sides import explode_sides
from matchmart.operators.skew import SkewAwareKeyJoiner
from matchmart.sources.scratch import materialize

PROBABILITY_COLUMNS = ("p_home_win", "p_draw", "p_away_win")

# Pseudo-count of drawn matches per team, which shrinks estimates from short histories towards 0.
_PRIOR_MATCHES = 10
_FORM_YEARS = 4
# Lower bound on every predicted probability.
_MIN_PROBABILITY = 1e-4


def build_match_features(matches: DataFrame) -> DataFrame:
    """Add ``features``: the teams' differences in historical strength and form, and a venue flag.

    Results from the match's own year are excluded to avoid leakage. A team with no history is
    treated as average.
    """
    strengths = materialize(_compute_yearly_strength(matches))
    season_keys = {
        f"{side}_season": F.struct(F.col(side).alias("team"), "year")
        for side in TEAM_COLUMNS
    }
    matches = keyed_matches = matches.withColumns(season_keys)
    for side, season_key in zip(TEAM_COLUMNS, season_keys, strict=True):
        side_strengths = strengths.toDF(season_key, f"{side}_level", f"{side}_form")
        matches = (
            SkewAwareKeyJoiner(keyed_matches, season_key)
            .join(matches, side_strengths, "left")
            .drop(season_key)
        )
    level_diff, form_diff = (
        F.zeroifnull(f"home_team_{name}") - F.zeroifnull(f"away_team_{name}")
        for name in ("level", "form")
    )
    is_neutral = F.col("neutral").eqNullSafe(True).cast("double")
    return matches.withColumn(
        "features", F.array(level_diff, F.abs(level_diff), form_diff, is_neutral)
    )


def predict_outcomes(matches: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Fit a logistic regression on results before ``cutoff`` and predict matches on or after it."""
    label = F.array_position(F.lit(list(OUTCOMES)), F.col("result_home")) - 1
    examples = materialize(
        build_match_features(matches).select(
            "match_id", "date", "result_home", "features"
        )
    )
    labelled = examples.where(
        (F.col("date") < cutoff) & F.col("result_home").isNotNull()
    )
    # Add one all-zero example per outcome so that all three classes appear in the training data.
    prior = matches.sparkSession.range(0, len(OUTCOMES), 1, 1).select(
        "id", F.lit([0.0] * 4)
    )
    training = labelled.select(label.alias("label"), "features").union(prior)

    vector_columns = {"features": array_to_vector(F.col("features"))}
    estimator = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-5)
    model = estimator.fit(training.withColumns(vector_columns))
    predictions = model.transform(
        examples.where(F.col("date") >= cutoff).withColumns(vector_columns)
    )

    probabilities = vector_to_array(F.col("probability"))
    scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
    return predictions.select(
        *("match_id", "date", "result_home"),
        *[
            (_MIN_PROBABILITY + scale * probabilities[i]).alias(p)
            for i, p in enumerate(PROBABILITY_COLUMNS)
        ],
    )


def _compute_yearly_strength(matches: DataFrame) -> DataFrame:
    """Compute the smoothed mean goal margin before each year in which a team has a match.

    ``level`` covers all prior years and ``form`` only recent ones. Margins are log-scaled, so each
    additional goal has a diminishing effect.
    """
    margin = F.col("goals_for").cast("bigint") - F.col("goals_against")
    log_margin = F.signum(margin) * F.log1p(F.abs(margin))
    yearly_totals = (
        explode_sides(matches)
        .groupBy("team", "year")
        .agg(F.count("result").alias("played"), total(log_margin).alias("margin"))
    )
    team_window = Window.partitionBy("team").orderBy("year")
    windows = [
        team_window.rangeBetween(start, -1)
        for start in (Window.unboundedPreceding, -_FORM_YEARS)
    ]
    level, form = (
        F.sum("margin").over(window) / (F.sum("played").over(window) + _PRIOR_MATCHES)
        for window in windows
    )
    season_key = F.struct("team", "year").alias("season")
    return yearly_totals.select(season_key, level.alias("level"), form.alias("form"))
