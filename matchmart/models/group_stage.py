"""Forecast a round-robin group stage from each team's rates of goals scored and conceded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.sources.scratch import materialize

_RATE_COLUMNS = {"attack": "avg_goals_for", "defence": "avg_goals_against"}
_TEAM_KEY = ["group_name", "team"]
_SIMULATIONS_PER_BATCH = 4_000

# Default forecast for a team that is alone in its group and therefore has no fixtures.
_UNOPPOSED_DEFAULTS = {"expected_points": 0.0, "p_first": 1.0, "p_top_two": 1.0}


def forecast_groups(participants: DataFrame, batches: int = 32) -> DataFrame:
    """Forecast each team's expected points and probabilities of finishing first and in the top two.

    Each group is a single round robin. A team's goals are Poisson-distributed around the average of
    its attack rate and the opponent's defence rate. Missing rates are imputed with the column mean,
    or 1 if all are missing. Teams are ranked by points, goal difference, goals scored and then at
    random. Expected points are exact. The tie-breaks have no closed form, so the probabilities come
    from a hash-seeded Monte Carlo simulation, split into ``batches`` that are distributed across
    tasks. With the default, their standard error is at most 0.0014.
    """
    grouped = participants.dropna(subset=["group_name", "team"]).groupBy(
        "group_name", "team"
    )
    teams = materialize(
        grouped.agg(*[F.max(rate).alias(name) for name, rate in _RATE_COLUMNS.items()])
    )
    teams = teams.withColumns(
        {
            name: F.coalesce(name, teams.agg(F.avg(name)).scalar(), F.lit(1.0))
            for name in _RATE_COLUMNS
        }
    )
    sides = materialize(_build_team_fixtures(teams))
    poisson = materialize(_build_poisson_table(sides.select("mean").distinct()))
    return (
        teams.join(_compute_expected_points(sides, poisson), _TEAM_KEY, "left")
        .join(
            _compute_rank_probabilities(_simulate_scores(sides, poisson, batches)),
            _TEAM_KEY,
            "left",
        )
        .fillna(_UNOPPOSED_DEFAULTS)
    )


def _build_team_fixtures(teams: DataFrame) -> DataFrame:
    """Return one row per team and fixture, with expected goals ``mean`` and ``other_mean``."""

    def expected_goals(attack_col: str, defence_col: str) -> Column:
        return F.greatest((F.col(attack_col) + F.col(defence_col)) / 2, F.lit(0.0))

    opponents = teams.toDF("group_name", "other", "other_attack", "other_defence")
    pairs = teams.join(opponents, "group_name").where("team != other")
    return pairs.select(
        *_TEAM_KEY,
        "other",
        expected_goals("attack", "other_defence").alias("mean"),
        expected_goals("other_attack", "defence").alias("other_mean"),
    )


def _build_poisson_table(means: DataFrame) -> DataFrame:
    """Tabulate the Poisson PMF (``chance``) and CDF (``at_most``) by ``mean`` and ``goals``.

    The tails are truncated where their total probability is negligible in double precision.
    """
    mean = F.col("mean")
    goals = F.col("goals")
    weight = F.col("weight")
    half_width = F.when(mean > 0, 10 * F.sqrt(mean) + 15).otherwise(0)
    support = F.sequence(
        F.greatest(F.floor(mean - half_width), F.lit(0)), F.ceil(mean + half_width)
    )
    mean_window = Window.partitionBy("mean")
    cumulative_window = mean_window.orderBy("goals")
    log_ratio = F.when(goals > 0, F.log(mean / goals)).otherwise(0)
    weighted = means.withColumn("goals", F.explode(support))
    weighted = weighted.withColumn(
        "weight", F.exp(F.sum(log_ratio).over(cumulative_window))
    )
    total = F.sum(weight).over(mean_window)
    cdf = F.sum(weight).over(cumulative_window) / total
    return weighted.select(
        mean, goals, (weight / total).alias("chance"), cdf.alias("at_most")
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _compute_expected_points(sides: DataFrame, poisson: DataFrame) -> DataFrame:
    """Compute each team's expected points by summing over the goal distribution of each fixture."""
    opponent_poisson = _add_other_prefix(poisson).withColumnRenamed(
        "other_goals", "goals"
    )
    scores = sides.join(poisson, "mean").join(
        opponent_poisson, ["other_mean", "goals"], "left"
    )
    out_of_range_points = F.when(F.col("goals") > F.col("other_mean"), 3).otherwise(0)
    points = F.coalesce(
        3 * F.col("other_at_most") - 2 * F.col("other_chance"), out_of_range_points
    )
    # Sum as decimals so that the result does not depend on row order.
    total = F.sum((F.col("chance") * points).cast("decimal(28, 20)")).cast("double")
    return scores.groupBy(*_TEAM_KEY).agg(total.alias("expected_points"))


def _simulate_scores(sides: DataFrame, poisson: DataFrame, batches: int) -> DataFrame:
    """Simulate ``goals`` and ``other_goals`` for every fixture, ``batch`` and ``draw`` (trial index).

    Fixtures are repartitioned by group and batch first, so the simulated rows are never shuffled.
    """
    cdf_tables = poisson.groupBy("mean").agg(
        F.min("goals").alias("fewest"),
        F.sort_array(F.collect_list("at_most")).alias("rungs"),
    )
    exponents = F.sequence(F.floor(F.log2(F.size("rungs"))), F.lit(0))
    strides = F.transform(
        exponents, lambda exponent: F.pow(2, exponent).cast("int")
    ).alias("strides")
    cdf_tables = cdf_tables.select(
        "mean", F.struct("fewest", "rungs", strides).alias("ladder")
    )
    fixtures = (
        sides.where("team < other")
        .join(cdf_tables, "mean")
        .join(_add_other_prefix(cdf_tables), "other_mean")
        .withColumn("batch", F.explode(F.sequence(F.lit(1), F.lit(batches))))
        .repartition(batches, "group_name", "batch")
    )
    scores = F.arrays_zip(
        _sample_goals(
            F.col("ladder"), F.xxhash64("group_name", "batch", "team", "other")
        ),
        _sample_goals(
            F.col("other_ladder"), F.xxhash64("group_name", "batch", "other", "team")
        ),
    ).cast("array<struct<goals: long, other_goals: long>>")
    samples = fixtures.select(
        *_TEAM_KEY, "other", "batch", F.posexplode(scores).alias("draw", "score")
    )
    return samples.select(*_TEAM_KEY, "other", "batch", "draw", "score.*")


def _sample_goals(cdf_table: Column, seed: Column) -> Column:
    """Sample one batch of goals by inverse transform: binary search the CDF for each hashed value."""

    def inverse_cdf(uniform: Column) -> Column:
        def search_step(offset: Column, stride: Column) -> Column:
            should_advance = F.get(cdf_table.rungs, offset + stride - 1) < uniform
            return F.when(should_advance, offset + stride).otherwise(offset)

        return cdf_table.fewest + F.aggregate(cdf_table.strides, F.lit(0), search_step)

    seeds = F.array_repeat(seed, _SIMULATIONS_PER_BATCH)
    uniforms = F.transform(
        seeds, lambda batch_seed, i: F.xxhash64(batch_seed, i) / 2.0**64 + 0.5
    )
    return F.transform(uniforms, inverse_cdf)


def _compute_rank_probabilities(scores: DataFrame) -> DataFrame:
    """Compute the fraction of simulations in which each team finishes first and in the top two."""

    def build_team_result(team_col: str, scored: Column, conceded: Column) -> Column:
        points = F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)
        return F.struct(
            F.col(team_col).alias("team"),
            points.alias("points"),
            (scored - conceded).alias("difference"),
            scored.alias("scored"),
        )

    simulation_key = ["group_name", "batch", "draw"]
    ranking_columns = ["points", "difference", "scored"]
    goals = F.col("goals")
    other_goals = F.col("other_goals")
    results = F.array(
        build_team_result("team", goals, other_goals),
        build_team_result("other", other_goals, goals),
    )
    standings = scores.select(*simulation_key, F.inline(results)).groupBy(
        *simulation_key, "team"
    )
    standings = standings.agg(*[F.sum(name).alias(name) for name in ranking_columns])
    rank_window = Window.partitionBy("draw", "batch", "group_name").orderBy(
        *map(F.desc, ranking_columns), F.xxhash64(*simulation_key, "team"), "team"
    )
    ranked = standings.withColumn("place", F.row_number().over(rank_window))
    return ranked.groupBy(*_TEAM_KEY).agg(
        (F.count_if(F.col("place") == 1) / F.count("*")).alias("p_first"),
        (F.count_if(F.col("place") <= 2) / F.count("*")).alias("p_top_two"),
    )
