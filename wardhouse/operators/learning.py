"""Fitting models with MLlib, and applying them as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.session import map_concurrently

# Fitted numbers are cut to this many decimals. The rest depends on the order in which tasks end.
_DECIMALS = 8


@dataclass(frozen=True)
class LogisticModel:
    """An intercept, and a weight for each feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def fit_logistic_regression(
    rows: DataFrame, features: Sequence[str], label: str
) -> LogisticModel:
    """Minimise the summed log loss plus half the squared weights; the intercept is not penalised.

    Equal rows become one weighted example, so the iterations run over the distinct ones only. With
    one label only, the model gives that label; without rows it gives one half.
    """
    examples = (
        rows.groupBy(*features, label).agg(F.count("*").alias("weight")).persist()
    )
    try:
        class_sizes = dict(examples.groupBy(label).sum("weight").collect())
        if len(class_sizes) < 2:
            certainty = sum(
                math.inf if positive else -math.inf for positive in class_sizes
            )
            return LogisticModel(float(certainty), dict.fromkeys(features, 0.0))
        fitted = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1 / sum(class_sizes.values()),
            standardization=False,
            tol=1e-13,
            maxIter=200,
        ).fit(
            examples.select(
                _feature_vector(features),
                F.col(label).cast("int").alias("label"),
                "weight",
            )
        )
    finally:
        examples.unpersist()
    weights = fitted.coefficients.toArray().round(_DECIMALS).tolist()
    return LogisticModel(
        round(fitted.intercept, _DECIMALS), dict(zip(features, weights))
    )


def fit_kmeans_centroids(
    points: DataFrame, key: str, features: Sequence[str], clusters: int, starts: int
) -> list[list[float]]:
    """The sorted centres of the best of several k-means runs.

    The seeding of k-means depends on where each row lies. The points are therefore laid out by
    their ``key`` and number alone, so that a rerun finds the same centres on any cluster.
    """
    size = points.count()
    if size == 0:
        return []
    partitions = math.ceil(math.sqrt(size) / 30)
    laid_out = points.repartition(partitions, key).sortWithinPartitions(key)
    vectors = laid_out.select(_feature_vector(features)).persist()

    def run(seed: int) -> tuple[float, list[list[float]]]:
        fitted = KMeans(k=clusters, seed=seed, maxIter=30, tol=0.01).fit(vectors)
        centres = sorted(
            centre.round(_DECIMALS).tolist() for centre in fitted.clusterCenters()
        )
        return round(fitted.summary.trainingCost / size, _DECIMALS), centres

    try:
        return min(map_concurrently(points.sparkSession, run, range(starts)).values())[
            1
        ]
    finally:
        vectors.unpersist()


def nearest_centroid(
    features: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """The position of the centre that is closest to a row's features."""
    distances = F.array(
        *[
            sum((F.col(name) - at) ** 2 for name, at in zip(features, centre))
            for centre in centres
        ]
    ).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
