"""Behavioural segmentation of listeners."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from playstats.scratch import materialize
from playstats.session import run_concurrently

FEATURES = ("log_plays", "skip_share", "mobile_share", "variety")


def build_listener_features(events: DataFrame) -> DataFrame:
    """Compute each listener's log play count, skip rate, share of mobile plays and distinct artists per play."""
    play_count = count("*")
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            log(play_count).alias("log_plays"),
            (count_if("skipped") / play_count).alias("skip_share"),
            (count_if(col("device") == "mobile") / play_count).alias("mobile_share"),
            (count_distinct("artist_id") / play_count).alias("variety"),
        )
    )


def segment_listeners(
    events: DataFrame, num_segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Return each listener's features and `segment`, using the lowest-cost of several k-means runs on z-scores."""
    listeners = materialize(build_listener_features(events))
    feature_stats = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURES
    ]
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            FEATURES, listeners.agg(*feature_stats).first()
        )
        if has_variance
    ]
    if not z_scores:
        return listeners.withColumn("segment", lit(0))

    features_df = listeners.withColumn("features", array_to_vector(array(*z_scores)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(events.sparkSession, fit_kmeans, range(restarts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
