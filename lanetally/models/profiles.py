"""Clustering of cameras by weekly traffic profile, e.g. into commuter and leisure roads."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.operators.selection import all_not_null
from lanetally.plans.views import read_table
from lanetally.scratch import cached, materialize
from lanetally.store.schema import TRAFFIC_COUNTS

CLUSTERS = 4
NUM_RESTARTS = 3
PROFILES_PER_TASK = 250_000


def build_weekday_profiles(traffic: DataFrame) -> DataFrame:
    """Compute each weekday's share of a camera's mean weekly traffic, starting with Monday.

    Cameras without a positive count for all seven weekdays are excluded.
    """
    weekday_means = (
        F.avg(F.when(F.weekday("date") == weekday, F.col("count")))
        for weekday in range(7)
    )
    weekly_total = F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
    return (
        traffic.filter(F.col("count") > 0)
        .groupBy("location_code")
        .agg(F.array(*weekday_means).alias("means"))
        .withColumn("week", weekly_total)
        .filter(all_not_null("week"))
        .select(
            "location_code",
            # Round so that identical profiles compare equal despite floating-point noise.
            F.transform("means", lambda mean: F.round(mean / F.col("week"), 12)).alias(
                "profile"
            ),
            ((F.get("means", 5) + F.get("means", 6)) / F.col("week")).alias(
                "weekend_share"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Add a k-means ``cluster`` to each profile, numbered by ascending weekend share."""
    profiles = materialize(profiles)
    distinct_profiles = profiles.groupBy("profile").agg(F.count("*").alias("cameras"))
    num_profiles = distinct_profiles.count()
    if num_profiles < 2:
        return profiles.withColumn("cluster", F.lit(0))

    # K-means initialisation samples by position, so make partitioning and row order deterministic.
    points = (
        distinct_profiles.repartition(1 + num_profiles // PROFILES_PER_TASK, "profile")
        .sortWithinPartitions("profile")
        .withColumn("features", array_to_vector("profile"))
    )
    with cached(points):
        candidate_models = (
            KMeans(k=clusters, seed=seed, initSteps=clusters, weightCol="cameras").fit(
                points
            )
            for seed in range(NUM_RESTARTS)
        )
        model = min(candidate_models, key=_model_selection_key)

    weekend_shares = [
        (sum(centroid[5:]), index)
        for index, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = [sorted(weekend_shares).index(share) for share in weekend_shares]
    predictions = model.transform(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    return predictions.select(
        *profiles.columns, F.get(F.lit(cluster_ranks), "prediction").alias("cluster")
    )


def cluster_weekday_profiles(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster cameras by their weekly traffic profile, independent of traffic volume."""
    profiles = build_weekday_profiles(read_table(spark, data_dir, TRAFFIC_COUNTS))
    return cluster_profiles(profiles, clusters).drop("profile")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_non_empty, round(model.summary.trainingCost, 12)
