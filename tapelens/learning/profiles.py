"""Cluster symbols by intraday volume profile to find peers with similar trading patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelens.functions import exprs
from tapelens.functions.clock import utc_hour
from tapelens.session import checkpoint_to_shared_dir, run_concurrently

# UTC hours that cover the trading session under both standard and daylight saving time.
PROFILE_HOURS = range(13, 21)
MIN_PROFILE_BARS = 100
NUM_CLUSTERS = 4

# k-means can converge to a poor local optimum, so fit several seeds and keep the best model.
NUM_RESTARTS = 3


def build_volume_profiles(
    bars: DataFrame, min_bars: int = MIN_PROFILE_BARS
) -> DataFrame:
    """Compute each symbol's hourly mean volume relative to its overall mean; empty hours get 1."""
    hourly_ratios = ", ".join(
        f"coalesce(avg(volume) FILTER (WHERE hour = {hour}) / avg(volume), 1)"
        for hour in PROFILE_HOURS
    )
    return (
        bars.selectExpr("symbol", "volume", f"{utc_hour('bar_time')} AS hour")
        .groupBy("symbol")
        .agg(*exprs("count(*) AS bar_count", f"array({hourly_ratios}) AS profile"))
        .filter(f"bar_count >= {min_bars}")
    )


def cluster_profiles(profiles: DataFrame, k: int = NUM_CLUSTERS) -> DataFrame:
    """Return each symbol's k-means cluster and its squared distance from the cluster centroid."""
    profiles = checkpoint_to_shared_dir(profiles)
    if profiles.isEmpty():
        return profiles.selectExpr(
            "symbol", "bar_count", "0 AS cluster_id", "0D AS squared_distance"
        )
    # The default solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        featuresCol="profile", predictionCol="cluster_id", k=k, solver="row"
    )
    fit_jobs = (
        partial(kmeans.copy().setSeed(seed).fit, profiles)
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(profiles.sparkSession, *fit_jobs)
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        profiles
    )
    hourly_means = ", ".join(f"avg(profile[{i}])" for i in range(len(PROFILE_HOURS)))
    centroids = assignments.groupBy("cluster_id").agg(
        *exprs(f"array({hourly_means}) AS centre")
    )
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    # There is only one centroid per cluster, so the table is always small enough to broadcast.
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "symbol",
        "bar_count",
        "cluster_id",
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square) AS squared_distance",
    )
