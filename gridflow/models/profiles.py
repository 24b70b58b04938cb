"""Daily load profiles per meter, and k-means clustering of those profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gridflow.functions.clock import hour_of_day, sent_at
from gridflow.models.holdout import SEED, repartition_for_training
from gridflow.session import reliable_checkpoint

NUM_CLUSTERS = 4

_HOURS = range(24)
_MAX_ITERATIONS = 300
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_SEEDS = 20
# Digits beyond this depend on summation order and would make identical profiles compare unequal.
_PROFILE_DIGITS = 13


def build_daily_profiles(billable: DataFrame) -> DataFrame:
    """Return each meter's mean energy per UTC hour of the day, normalised to sum to 1.

    Missing hours are imputed with the mean of the others. Meters with no consumption are dropped.
    """
    hourly_means = (avg(when(col("hour") == hour, col("energy"))) for hour in _HOURS)
    non_null_means = array_compact("means")

    def normalize(mean: Column) -> Column:
        day_total = col("typical") * len(_HOURS)
        return F.round(coalesce(mean, "typical") / day_total, _PROFILE_DIGITS)

    return (
        billable.select(
            "meter_id",
            hour_of_day(sent_at()).alias("hour"),
            col("energy_consumption").alias("energy"),
        )
        # Narrow rows are cheaper to shuffle than partial aggregates for every hour.
        .repartition("meter_id")
        .groupBy("meter_id")
        .agg(array(*hourly_means).alias("means"))
        .withColumn(
            "typical", try_divide(_array_sum(non_null_means), size(non_null_means))
        )
        .filter(col("typical") > 0)
        .select("meter_id", transform("means", normalize).alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its Euclidean ``distance`` from the centroid.

    Clusters are numbered in centroid order, so the same input always gives the same cluster ids.
    """
    profiles = reliable_checkpoint(profiles)
    profiles = reliable_checkpoint(
        repartition_for_training(profiles, ["meter_id"], profiles.count())
    )
    k = profiles.select(xxhash64("profile")).distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)})
    predictions, centroids = _fit_without_empty_cluster(profiles, k)
    labels = sorted(centroids, key=centroids.get)
    cluster = (array_position(lit(labels), col("prediction")) - 1).cast("int")
    centroid = array(*(lit(centroids[label]) for label in labels))[cluster]
    squared_diffs = zip_with(
        "profile", centroid, lambda value, mean: (value - mean) ** 2
    )
    return predictions.select(
        *profiles.columns,
        cluster.alias("cluster"),
        sqrt(_array_sum(squared_diffs)).alias("distance"),
    )


def _fit_without_empty_cluster(
    profiles: DataFrame, num_clusters: int
) -> tuple[DataFrame, dict[int, Sequence[float]]]:
    """Return k-means predictions and centroids, retrying with a new seed if a cluster is empty."""
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    for seed in range(SEED, SEED + _MAX_SEEDS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        )
        predictions = kmeans.fit(vectors).transform(vectors)
        centroids = dict(predictions.groupBy("prediction").agg(mean_profile).collect())
        if len(centroids) == num_clusters:
            return predictions, centroids
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty from every start"
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
