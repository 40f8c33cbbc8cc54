"""K-means customer segmentation on recency, frequency and monetary value, as an alternative to the fixed RFM grid."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from orderloom.operators.segments import active_profiles
from orderloom.shop import Shop
from orderloom.sources.storage import checkpoint

FEATURE_COLUMNS = ("recency_axis", "frequency_axis", "monetary_axis")


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add the RFM features as z-scores. Frequency and spend are long-tailed, so they are log-transformed first."""
    spend = greatest(profiles.monetary.cast("double"), lit(0))
    features = dict(
        zip(
            FEATURE_COLUMNS,
            (profiles.recency_days.cast("double"), log1p("frequency"), log1p(spend)),
        )
    )
    stats = profiles.agg(
        *[
            struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
            for value in features.values()
        ]
    ).first()
    return profiles.withColumns(
        {
            name: (value - mean) / stddev if has_variance else lit(0.0)
            for (name, value), (mean, stddev, has_variance) in zip(
                features.items(), stats
            )
        }
    )


def customer_clusters(shop: Shop, count: int = 9, seed: int = 1) -> DataFrame:
    """Return recently active customers with their `cluster_id` and `distance` from the cluster centroid."""
    profiles = checkpoint(active_profiles(shop))
    points = _standardise_features(profiles).withColumn(
        "features", array_to_vector(array(*FEATURE_COLUMNS))
    )
    if profiles.isEmpty():
        assigned = points.withColumn("cluster_id", lit(0))
    else:
        # Only the row solver handles having fewer distinct points than clusters.
        k_means = KMeans(
            k=count,
            seed=seed,
            solver="row",
            tol=0.02,
            maxIter=50,
            predictionCol="cluster_id",
        )
        assigned = k_means.fit(points).transform(points)
    centroids = assigned.groupBy("cluster_id").agg(
        *[avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS]
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in FEATURE_COLUMNS)
    )
    return assigned.join(broadcast(centroids), "cluster_id").select(
        *profiles.columns, "cluster_id", distance.alias("distance")
    )
