"""K-means user segmentation by learning and purchase activity."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.plans.audience.users import lifetime_counts
from lessontrail.sources.files import Location
from lessontrail.sources.scratch import materialize

FEATURE_COLUMNS = (
    "active_days",
    "videos_started",
    "videos_finished",
    "page_visits",
    "order_count",
)


def build_segments(events: DataFrame, model: str, segments: int = 5) -> DataFrame:
    """Cluster all users by their standardized log counts, and return each with their segment.

    The scaling parameters and centroids are saved as JSON to the path ``model``, which must not
    exist. Segments are numbered from least to most active.
    """
    users = materialize(lifetime_counts(events, *FEATURE_COLUMNS[1:]))
    moments = users.select(
        [
            F.array(F.avg(F.log1p(c)), F.round(F.stddev_pop(F.log1p(c)), 12)).alias(c)
            for c in FEATURE_COLUMNS
        ]
    ).first()
    scaling = {
        name: dict(zip(("mean", "deviation"), moments[name]))
        for name in FEATURE_COLUMNS
    }
    model_params = {
        "scaling": scaling,
        "centres": _fit_centroids(users, scaling, segments),
    }
    Location(events.sparkSession, model).publish_text(
        json.dumps(model_params, indent=2)
    )
    return _with_segment(users, **model_params)


def assign_segments(events: DataFrame, model: str) -> DataFrame:
    """Assign users, including new ones, to segments using a saved model."""
    model_params = json.loads(Location(events.sparkSession, model).read_text())
    return _with_segment(lifetime_counts(events, *FEATURE_COLUMNS[1:]), **model_params)


def _scaled_features(scaling: dict) -> list[Column]:
    return [
        (
            (F.log1p(name) - stats["mean"]) / stats["deviation"]
            if stats["deviation"]
            else F.lit(0.0)
        )
        for name, stats in scaling.items()
    ]


def _fit_centroids(users: DataFrame, scaling: dict, segments: int) -> list[list[float]]:
    # Many users have identical counts, so run k-means on distinct points weighted by frequency.
    # Sorting the points makes the seeded initialization reproducible.
    features = array_to_vector(F.array(*_scaled_features(scaling))).alias("features")
    points = (
        users.groupBy(*FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .select(features, "count")
    )
    # If there are no more points than segments, each point is its own centroid.
    centres = [row.features.toArray() for row in points.take(segments + 1)]
    if len(centres) > segments:
        kmeans = KMeans(k=segments, weightCol="count", maxIter=100, tol=0.002, seed=1)
        centres = kmeans.fit(points).clusterCenters()
    return sorted((centre.tolist() for centre in centres), key=sum) or [
        [0.0] * len(scaling)
    ]


def _with_segment(
    users: DataFrame, scaling: dict, centres: list[list[float]]
) -> DataFrame:
    features = _scaled_features(scaling)
    squared_distances = [
        sum((x - c) ** 2 for x, c in zip(features, centre)) for centre in centres
    ]
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return users.withColumn("distances", F.array(*squared_distances)).select(
        *users.columns, nearest_index.cast("int").alias("segment")
    )
