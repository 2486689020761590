"""Cluster projects by hourly activity profile to give small projects peer groups for comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from editpulse.functions.clock import HOURS_PER_DAY, epoch_hour
from editpulse.lineage import materialize
from editpulse.operators.enrich import filter_not_null

_MAX_ITERATIONS = 1_000
_MAX_STARTS = 20


def cluster_hourly_profiles(
    edits: DataFrame, n_clusters: int = 4, min_edits: int = HOURS_PER_DAY
) -> DataFrame:
    """Run k-means to convergence on the projects' edit distributions by UTC hour of day.

    ``distance`` is the Euclidean distance from a project's profile to its centroid. Fewer than
    ``n_clusters`` clusters are returned only if there are fewer distinct profiles.
    """
    profiles = materialize(_build_hourly_profiles(edits, min_edits))
    k = profiles.select("shares").distinct().limit(n_clusters).count()
    if k < 2:
        clustered = profiles.withColumns(
            {"cluster_id": lit(0), "centre": col("shares")}
        )
    else:
        clustered = _run_kmeans(
            profiles.withColumn("features", array_to_vector("shares")), k
        )
    squared_diffs = zip_with(
        "shares", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.select(
        "project", "edits", "peak_hour", "cluster_id", distance.alias("distance")
    )


def _build_hourly_profiles(edits: DataFrame, min_edits: int) -> DataFrame:
    edits_with_hour = filter_not_null(edits, "project").withColumn(
        "hour", pmod(epoch_hour("ts"), HOURS_PER_DAY)
    )
    counts = edits_with_hour.groupBy("project", "hour").count()
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    all_hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    projects = (
        counts.groupBy("project")
        .agg(F.sum("count").alias("edits"), counts_by_hour.alias("by_hour"))
        .withColumn(
            "counts", transform(all_hours, lambda h: zeroifnull(col("by_hour")[h]))
        )
    )
    return projects.filter(col("edits") >= min_edits).select(
        "project",
        "edits",
        (array_position("counts", array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("counts", lambda count: count / col("edits")).alias("shares"),
    )


def _run_kmeans(profiles: DataFrame, k: int) -> DataFrame:
    """Run k-means, retrying with a new seed in the rare case that a cluster ends up empty."""
    kmeans = KMeans(k=k, tol=1e-9, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id")
    for seed in range(_MAX_STARTS):
        model = kmeans.setSeed(seed).fit(profiles)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"k-means reached no fixed point in {_MAX_ITERATIONS} iterations"
            )
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and all(cluster_sizes):
            centroids = lit([centroid.tolist() for centroid in model.clusterCenters()])
            return model.transform(profiles).withColumn(
                "centre", centroids[col("cluster_id")]
            )
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
