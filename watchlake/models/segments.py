"""Behavioural segmentation of viewers by play count, distinct videos and watch depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    expm1,
    lit,
    log1p,
    stddev_pop,
)

from watchlake.functions.values import is_valid_percent
from watchlake.operators.frames import filter_not_null
from watchlake.operators.metrics import avg_watched_pct
from watchlake.scratch import materialize_measured

# A feature with a standard deviation below this is constant apart from floating-point noise.
_MIN_SPREAD = 1e-9


def viewer_segments(
    plays: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each visitor's play count, video count and mean watch depth, with their k-means `segment`.

    Both counts are log-transformed and all three features are standardized, so that neither
    outliers such as kiosks nor the wider range of percentages dominate the distance.
    """
    valid_plays = filter_not_null(plays, "visitor_id").where(
        is_valid_percent(col("watched_percent"))
    )
    visitor_stats = valid_plays.groupBy("visitor_id").agg(
        count("*").alias("plays"),
        count_distinct("media_id").alias("videos"),
        avg_watched_pct(),
    )
    features = [log1p("plays"), log1p("videos"), col("avg_watched_pct")]
    viewers, metrics = materialize_measured(
        visitor_stats,
        "viewers",
        means=array(*map(avg, features)),
        spreads=array(*map(stddev_pop, features)),
    )
    scaled_features = [
        (value - mean) / stddev
        for value, mean, stddev in zip(features, metrics["means"], metrics["spreads"])
        if stddev is not None and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return viewers.withColumn("segment", lit(0))
    feature_vectors = viewers.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed).fit(feature_vectors)
    return viewers.withColumn(
        "segment",
        _nearest_centroid(
            scaled_features,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        ),
    )


def segment_report(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in the original units of the three features."""
    return segmented.groupBy("segment").agg(
        count("*").alias("visitors"),
        expm1(avg(log1p("plays"))).alias("plays"),
        expm1(avg(log1p("videos"))).alias("videos"),
        avg("avg_watched_pct").alias("avg_watched_pct"),
    )


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
