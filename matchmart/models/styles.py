"""Cluster teams with enough match history by strength, attack and defence."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.session import run_concurrently
from matchmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

STYLE_METRICS = ("win_pct", "avg_goals_for", "avg_goals_against", "clean_sheet_pct")


def cluster_styles(
    stats: DataFrame,
    num_clusters: int = 5,
    min_matches: int = 20,
    num_runs: int = 3,
    max_iterations: int = 100,
) -> DataFrame:
    """Assign a ``cluster_id`` to each team with enough matches, by k-means on standardised metrics.

    K-means can converge to a poor local optimum or leave a cluster empty, so the best of
    ``num_runs`` runs is kept. With at most ``num_clusters`` distinct points, each point gets its own
    cluster. A warning is logged if the selected model reaches ``max_iterations``.
    """
    is_eligible = F.col("team").isNotNull() & (F.col("matches_played") >= min_matches)
    teams = materialize(
        stats.where(is_eligible).select("team", *STYLE_METRICS).hint("rebalance")
    )

    distinct_points = teams.select(*STYLE_METRICS).distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        points = F.lit([list(point) for point in sorted(distinct_points)]).cast(
            "array<array<double>>"
        )
        position = F.array_position(points, F.array(*STYLE_METRICS))
        return teams.withColumn("cluster_id", (position - 1).cast("int"))

    assembled = VectorAssembler(inputCols=STYLE_METRICS, outputCol="point").transform(
        teams
    )
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    scaled = scaler.fit(assembled).transform(assembled)
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=max_iterations,
            tol=5e-3,
            predictionCol="cluster_id",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        stats.sparkSession, *[partial(kmeans.fit, scaled) for kmeans in estimators]
    )
    best_model = max(
        models,
        key=lambda m: (sum(map(bool, m.summary.clusterSizes)), -m.summary.trainingCost),
    )
    if best_model.summary.numIter >= max_iterations:
        logger.warning(
            "The style clusters may not have settled after %d steps", max_iterations
        )
    return best_model.transform(scaled).select(*teams.columns, "cluster_id")
