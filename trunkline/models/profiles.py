"""Cluster customer trunks by their hourly call distribution."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from trunkline.workspace import materialize

_HOURS = range(24)
_NUM_RESTARTS = 2
_SEEDS = range(50)
_MAX_ITERATIONS = 100_000
_FLOAT_TOLERANCE = 1e-10


def daily_profiles(facts: DataFrame, min_calls: int = 20) -> DataFrame:
    """Return ``calls`` and ``profile`` (share of calls per UTC hour) for each known, active customer trunk."""
    shares = "transform(sequence(0, 23), hour -> coalesce(try_element_at(by_hour, hour), 0) / calls)"
    return (
        facts.filter("early_event = 0 AND cust_id <> 0")
        .groupBy("cust_id", F.hour("call_ts").alias("hour"))
        .count()
        .groupBy("cust_id")
        .agg(
            expr("sum(count) AS calls"),
            expr("map_from_entries(collect_list((hour, count))) AS by_hour"),
        )
        .filter(col("calls") >= min_calls)
        .selectExpr("cust_id", "calls", f"{shares} AS profile")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster trunks with k-means. Trunks in different clusters peak at different times and can share capacity.

    ``cluster_id`` is the smallest ``cust_id`` in the cluster; ``centre_distance`` is the Euclidean
    distance from a trunk's profile to the cluster centroid.
    """
    profiles = materialize(profiles)
    if profiles.select("profile").distinct().count() <= num_clusters:
        assignments = profiles.withColumn("cluster", col("profile"))
    else:
        assignments = _fit_best_clustering(profiles, num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        expr("min(cust_id) AS cluster_id"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS centre"
        ),
    )
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    distance = (
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    # The centroids are small enough to broadcast: one row per cluster.
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "cust_id", "calls", "cluster_id", f"{distance} AS centre_distance"
    )


def _fit_best_clustering(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign clusters using the lowest-cost converged k-means restart, skipping runs with an empty cluster."""
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster",
        initSteps=4,
        tol=_FLOAT_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in _SEEDS)
    valid_models = (
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
    )
    best_model = min(
        islice(valid_models, _NUM_RESTARTS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).drop("features")
