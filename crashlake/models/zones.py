"""Cluster crash locations into compact zones for placing patrols or ambulances."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    hypot,
    lit,
    struct,
    zip_with,
)

from crashlake.analysis.places import located
from crashlake.datasets import CRASH, CRASH_ID, read_raw
from crashlake.lake import Lake
from crashlake.session import materialize, create_small_dataframe

log = logging.getLogger(__name__)

Centroid = tuple[float, float]

_ZONE_SCHEMA = "zone_no int, zone_latitude double, zone_longitude double"
_MAX_ITERATIONS = 40
# A few outliers can exhaust the k-means|| initialisation steps and leave clusters empty, so retry with more steps.
_SEEDING_STEPS = (3, 10, 30)


def crash_points(crashes: DataFrame) -> DataFrame:
    """Deduplicate crashes that have coordinates, keeping the minimum ``(lat, lon)`` reported for each."""
    min_points = (
        located(crashes)
        .groupBy(CRASH_ID)
        .agg(F.min(struct("lat", "lon")).alias("point"))
    )
    return min_points.select(CRASH_ID, "point.*")


def fit_centroids(points: DataFrame, num_zones: int, seed: int) -> list[Centroid]:
    """Return ``num_zones`` k-means centroids sorted south to north, or fewer if there are fewer distinct points."""
    point_counts = materialize(points.groupBy("lat", "lon").count())
    first_points = point_counts.take(num_zones + 1)
    if len(first_points) <= num_zones:
        return sorted((point.lat, point.lon) for point in first_points)
    vectors = point_counts.withColumn("features", array_to_vector(array("lat", "lon")))
    for init_steps in _SEEDING_STEPS:
        k_means = KMeans(
            k=num_zones,
            weightCol="count",
            seed=seed,
            initSteps=init_steps,
            maxIter=_MAX_ITERATIONS,
            tol=0.0,
        )
        model = k_means.fit(vectors)
        if all(model.summary.clusterSizes):
            break
    else:
        log.warning(
            "%d of %d zones have no crash; try another seed",
            model.summary.clusterSizes.count(0),
            num_zones,
        )
    return sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())


def assign_zones(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Return each crash with the index and coordinates of its nearest centroid, by Euclidean distance in degrees."""
    latitudes, longitudes = (
        lit([centroid[axis] for centroid in centroids]).cast("array<double>")
        for axis in (0, 1)
    )
    distances = zip_with(
        latitudes, longitudes, lambda y, x: hypot(col("lat") - y, col("lon") - x)
    )
    nearest_index = array_position("distances", array_min("distances")) - 1
    assignments = points.withColumn("distances", distances).select(
        CRASH_ID, nearest_index.cast("int").alias("zone_no")
    )
    zone = col("zone_no")
    return assignments.withColumns(
        {"zone_latitude": get(latitudes, zone), "zone_longitude": get(longitudes, zone)}
    )


def crash_location_zones(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zones: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Cluster crash locations into compact zones, save the centroids, and assign each crash to a zone."""
    points = materialize(crash_points(read_raw(spark, data_dir, CRASH)))
    centroids = fit_centroids(points, zones, seed)
    centroid_rows = [(zone_no, *centroid) for zone_no, centroid in enumerate(centroids)]
    Lake.at(spark, output).report("zone_centres").replace(
        create_small_dataframe(spark, centroid_rows, _ZONE_SCHEMA)
    )
    return assign_zones(points, centroids)
