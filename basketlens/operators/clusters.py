"""Unsupervised clustering of shoppers on their three values, independent of the label rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.scratch import materialize

_VALUE_COLUMNS = ("value_d", "value_f", "value_p")
_MAX_FIT_ATTEMPTS = 10


def with_cluster(values: DataFrame, num_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Add a k-means ``cluster_id`` based on z-scores, dropping rows with a missing value.

    Duplicate points are fitted as one weighted point. If there are at most ``num_clusters``
    distinct points, each is its own cluster.
    """
    complete_rows = values.dropna(subset=_VALUE_COLUMNS)
    points = materialize(
        complete_rows.groupBy(*_VALUE_COLUMNS).agg(F.count("*").alias("copies"))
    )
    first_points = points.select(*_VALUE_COLUMNS).take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        centroids = F.lit(sorted(map(list, first_points))).cast("array<array<double>>")
        cluster_id = F.array_position(centroids, F.array(*_VALUE_COLUMNS)) - 1
        return complete_rows.withColumn("cluster_id", cluster_id.cast("int"))
    features = _standard_scores(complete_rows)
    model = _fit_kmeans(points.withColumn("features", features), num_clusters, seed)
    return model.transform(complete_rows.withColumn("features", features)).drop(
        "features"
    )


def _standard_scores(values: DataFrame) -> Column:
    stats = values.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _VALUE_COLUMNS)
    ).first()
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_VALUE_COLUMNS, stats)
    )
    return array_to_vector(F.array(*z_scores))


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="copies",
        predictionCol="cluster_id",
        maxIter=100,
        tol=0.005,
    )
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means found no {num_clusters} clusters in {_MAX_FIT_ATTEMPTS} starts"
    )
