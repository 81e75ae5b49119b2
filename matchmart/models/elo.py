"""Elo ratings with yearly batch updates, so that each year's matches are processed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.operators.frames import union_all
from matchmart.operators.sides import filter_valid_matches, is_win, explode_sides
from matchmart.operators.skew import SaltBuckets, crowded_keys, is_broadcastable
from matchmart.session import clone_session_without_aqe
from matchmart.sources.files import Location
from matchmart.sources.scratch import materialize, workspace

INITIAL_RATING = 1500.0
# A lead of this many points makes a win ten times as likely as a loss.
RATING_SCALE = 400
# The maximum rating change per match, and the cap on a team's effective matches per year.
K_FACTOR = 20
MATCHES_PER_YEAR = 10

# Number of years chained in one query plan before the ratings are checkpointed.
_YEARS_PER_PLAN = 6
_MEETINGS_PER_TASK = 100_000
_HISTORY_SCHEMA = "team string, ratings array<double>, span int"


def compute_yearly_ratings(matches: DataFrame) -> DataFrame:
    """Return each team's rating before and after every year in which it played.

    Each year depends on the previous year's ratings, so years run sequentially, with one query plan
    per multi-year span. A span reads only its own partition of matchups, pre-aggregated by team
    pair and year. It shuffles and writes only its active teams, each with an array of ratings.
    """
    spark = matches.sparkSession
    points = F.when(is_win(), 1.0).when(F.col("result") == "D", 0.5).otherwise(0.0)
    step_col = (F.col("year") % _YEARS_PER_PLAN).alias("step")
    with workspace(spark) as scratch:
        matchups_path = scratch.path("meetings")
        history_path = scratch.path("ratings")
        aggregated = (
            explode_sides(filter_valid_matches(matches))
            .groupBy(
                (F.col("year") - step_col).alias("span"), step_col, "team", "opponent"
            )
            .agg(F.count("*").alias("matches"), F.sum(points).alias("points"))
        )
        aggregated.hint("rebalance", "span").write.partitionBy("span").parquet(
            matchups_path
        )
        matchups = spark.read.schema(aggregated.schema).parquet(matchups_path)
        salt_buckets = (
            None
            if is_broadcastable(matchups)
            else SaltBuckets(crowded_keys(matchups, F.col("team")))
        )
        spans = matchups.groupBy("span").agg(
            F.sort_array(F.collect_set("step")), F.count("*")
        )

        Location(spark, history_path).make_folder()
        for span, steps, n_rows in sorted(spans.collect()):
            session = clone_session_without_aqe(
                spark, n_rows // len(steps) // _MEETINGS_PER_TASK
            )
            span_matchups = session.read.schema(aggregated.drop("span").schema).parquet(
                f"{matchups_path}/span={span}"
            )
            previous_ratings = session.read.schema(_HISTORY_SCHEMA).parquet(
                history_path
            )
            team_ratings = _get_initial_ratings(
                span_matchups.select("team"), previous_ratings
            )
            for step in steps:
                team_ratings = _update_ratings_for_year(
                    team_ratings, span_matchups, step, salt_buckets
                )
            team_ratings.write.parquet(f"{history_path}/span={span}")

        rating_history = spark.read.schema(_HISTORY_SCHEMA).parquet(history_path)
        match_counts = matchups.groupBy("team", "span", "step")
        match_counts = match_counts.agg(F.sum("matches").alias("matches_played"))
        return materialize(
            match_counts.join(rating_history, ["team", "span"]).select(
                "team",
                (F.col("span") + F.col("step")).alias("year"),
                "matches_played",
                F.get("ratings", "step").alias("rating_before"),
                F.get("ratings", F.col("step") + 1).alias("rating_after"),
            )
        )


def _get_initial_ratings(teams: DataFrame, rating_history: DataFrame) -> DataFrame:
    """Return each team's latest rating from earlier spans, defaulting to ``INITIAL_RATING``."""
    latest_rating = F.max_by(F.element_at("ratings", -1), "span")
    team_ratings = union_all(
        [teams.withColumn("plays", F.lit(True)), rating_history]
    ).groupBy("team")
    team_ratings = team_ratings.agg(
        F.max("plays").alias("plays"), latest_rating.alias("rating")
    ).where("plays")
    return team_ratings.select(
        "team", F.array(F.coalesce("rating", F.lit(INITIAL_RATING))).alias("ratings")
    )


def _update_ratings_for_year(
    team_ratings: DataFrame,
    matchups: DataFrame,
    step: int,
    salt_buckets: SaltBuckets | None,
) -> DataFrame:
    """Extend each team's yearly ``ratings`` array through the end of year ``step`` of the span.

    The opponent's rating comes from a window over the team pair rather than a second join, so
    ``team_ratings`` is read once and the query plan grows linearly instead of doubling each year.
    """
    team = F.col("team")
    rating = F.element_at("ratings", -1)
    matchups = matchups.where(F.col("step") == step)
    if salt_buckets is None:
        sides = team_ratings.join(matchups, "team", "left")
    else:
        salted_matchups = salt_buckets.scatter(matchups, team, "shard")
        sides = salt_buckets.replicate(team_ratings, team, "shard").join(
            salted_matchups, ["team", "shard"], "left"
        )
    pair_window = Window.partitionBy(
        F.least(team, "opponent"), F.greatest(team, "opponent")
    )
    sides = sides.withColumn("deficit", F.sum(rating).over(pair_window) - 2 * rating)
    expected_points = F.col("matches") / (
        1 + F.pow(10.0, F.col("deficit") / RATING_SCALE)
    )
    damping_factor = F.greatest(F.lit(1), F.sum("matches") / MATCHES_PER_YEAR)
    rating_change = F.zeroifnull(
        K_FACTOR * F.sum(F.col("points") - expected_points) / damping_factor
    )
    changes_df = sides.groupBy("team", "ratings").agg(rating_change.alias("change"))
    forward_filled = F.array_repeat(rating, step + 1 - F.size("ratings"))
    updated_ratings = F.concat(
        "ratings", forward_filled, F.array(rating + F.col("change"))
    )
    return changes_df.select("team", updated_ratings.alias("ratings"))
