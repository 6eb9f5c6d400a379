"""Market segmentation: cluster neighborhoods by price level, home size and building age."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
)

from lintel.catalog import query
from lintel.session import run_in_parallel
from lintel.sources.scratch import stage
from lintel.sources.star import Star, weighted_count, weighted_mean

PROFILE_FEATURES = ("avg_log_unit_price", "avg_surface", "avg_year_built")


def build_location_profiles(star: Star, min_listings: int = 3) -> DataFrame:
    """Compute the ``PROFILE_FEATURES`` for each location with at least ``min_listings`` listings."""
    listings = (
        star.priced()
        .joined(properties=["year_built"])
        .dropna(subset=["location_key", "year_built"])
    )
    means = map(weighted_mean, (log("unit_price"), "surface_m2", "year_built"))
    profiles = listings.groupBy("location_key").agg(
        weighted_count().alias("listings"),
        *(mean.alias(name) for mean, name in zip(means, PROFILE_FEATURES)),
    )
    return profiles.filter(col("listings") >= min_listings).drop("listings")


def with_segments(
    df: DataFrame, features: Sequence[str], k: int = 4, n_init: int = 3
) -> DataFrame:
    """Add a ``segment`` using k-means on the standardized features, keeping the lowest-cost of ``n_init`` runs.

    Segments are numbered in ascending order of their mean of the first feature.
    """
    count, *moments = df.agg(
        F.count("*"), *(struct(avg(name), stddev_pop(name)) for name in features)
    ).first()
    if not count:
        return df.withColumn("segment", lit(0))
    scaled = (
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(features, moments)
    )
    features_df = df.withColumn("features", array_to_vector(array(*scaled)))

    estimators = (
        KMeans(k=k, seed=seed, maxIter=40, tol=5e-3) for seed in range(n_init)
    )
    models = run_in_parallel(
        df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    sorted_clusters = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = array_position(lit(sorted_clusters), col("prediction")) - 1
    return best_model.transform(features_df).select(
        *df.columns, segment.cast("int").alias("segment")
    )


@query
def neighborhood_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's profile and market segment, from cheapest (0) to most expensive (3).

    The profile is the mean log price per square metre, surface area and year built of at least three listings.
    """
    return with_segments(
        stage(build_location_profiles(Star.read(spark, data_dir))), PROFILE_FEATURES
    )
