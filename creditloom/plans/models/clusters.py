"""Data-driven customer segmentation using k-means on risk score, age and income."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import holds
from creditloom.runtime import materialize

KMEANS_MAX_ITER = 40

# Use more initialisation steps than the default so a few extreme outliers do not dominate seeding.
KMEANS_INIT_STEPS = 5


def _fit_centroids(
    complete_df: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by customer count and return the sorted centroids."""
    points_df = materialize(
        complete_df.groupBy(F.array(*features).alias("point")).count(), "points"
    )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        initSteps=KMEANS_INIT_STEPS,
        maxIter=KMEANS_MAX_ITER,
        tol=0,
        seed=0,
    )
    model = kmeans.fit(points_df.withColumn("features", array_to_vector("point")))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def customer_clusters(profiles_df: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Assign each complete profile the `cluster_no` of its nearest centroid.

    Clusters are numbered from 1 in ascending order of risk score. Score, age and log income are
    standardised to give them equal weight. Profiles with a missing feature or no credit file get a
    null `cluster_no`.
    """
    features = [
        F.col("risk_score").cast("double"),
        F.col("age"),
        F.ln("monthly_income"),
    ]
    is_complete = holds(
        (F.col("risk_score") >= 0)
        & F.col("age").isNotNull()
        & (F.col("monthly_income") > 0)
    )
    complete_df = profiles_df.filter(is_complete)
    customer_count, means, stddevs = complete_df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()

    cluster_no = F.lit(None)
    if customer_count:
        feature_stats = zip(features, means, stddevs)
        scaled_features = [
            (feature - mean) / (stddev or 1) for feature, mean, stddev in feature_stats
        ]
        # MLlib cannot cluster a single distinct point, so use that point as the centroid.
        centroids = (
            _fit_centroids(complete_df, scaled_features, num_clusters)
            if any(stddevs)
            else [[0.0] * len(scaled_features)]
        )
        distances = F.array(
            *[
                sum(
                    (value - coord) ** 2
                    for value, coord in zip(scaled_features, centroid)
                )
                for centroid in centroids
            ]
        )
        cluster_no = F.when(
            is_complete, F.array_position(distances, F.array_min(distances))
        )
    return profiles_df.select(
        "customer_id",
        is_complete.alias("is_complete"),
        cluster_no.cast("int").alias("cluster_no"),
    )
