"""Cluster customers into four care segments by the mean and volatility of their scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.models.storage import PersistenceMixin, new_model_path
from fallwatch.operators.ordered import exact_median
from fallwatch.operators.risk import readings
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

FEATURE_COLUMNS = ("mean_score", "spread")
NUM_SEGMENTS = 4
MIN_READINGS = 5

# K-means has converged when at most this fraction of customers would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01
# Squared distances up to this value are treated as floating-point error.
_DISTANCE_EPSILON = 1e-12

Point = Sequence[float]


def _squared_distance(centroid: Point, scales: Point) -> Column:
    return sum(
        ((F.col(name) - coord) * scale) ** 2
        for name, coord, scale in zip(FEATURE_COLUMNS, centroid, scales)
    )


def _nearest_centroid(centroids: Mapping[int, Point], scales: Point) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and that centroid's ``label``."""
    candidates = (
        F.struct(
            _squared_distance(centroid, scales).alias("distance"),
            F.lit(label).alias("label"),
        )
        for label, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


@dataclass(frozen=True)
class Segmentation(PersistenceMixin):
    """K-means parameters: factors that scale each feature to unit variance, and centroids in the original units."""

    scales: list[float]
    centres: list[list[float]]

    def segment(self) -> Column:
        return _nearest_centroid(dict(enumerate(self.centres)), self.scales).label


def build_score_profiles(scores: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of scores for each customer with enough readings."""
    profiles = scores.groupBy("customer").agg(
        F.avg("score").alias("mean_score"),
        F.stddev_pop("score").alias("spread"),
        F.count("*").alias("readings"),
    )
    return materialize(
        profiles.filter(F.col("readings") >= MIN_READINGS).drop("readings")
    )


def _recompute_centroids(
    profiles: DataFrame, label: Column, prev_label: Column
) -> tuple[dict[int, Point], int]:
    """Return the mean of each cluster under ``label`` and the number of reassigned customers."""
    cluster_stats = profiles.groupBy(label.alias("label")).agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
        F.count_if(label != prev_label).alias("moved"),
    )
    rows = cluster_stats.collect()
    return {row.label: row.mean for row in rows}, sum(row.moved for row in rows)


def _reseed_empty_clusters(
    profiles: DataFrame, means: Mapping[int, Point], scales: Point
) -> dict[int, Point]:
    """Return the means as centroids, reseeding each empty cluster with the point farthest from its nearest centroid."""
    centroids = dict(means)
    for label in sorted(set(range(NUM_SEGMENTS)) - set(centroids)):
        distance, *point = profiles.agg(
            F.max(
                F.array(_nearest_centroid(centroids, scales).distance, *FEATURE_COLUMNS)
            )
        ).first()[0]
        if distance > _DISTANCE_EPSILON:
            centroids[label] = point
    return centroids


def fit_segmentation(profiles: DataFrame) -> Segmentation:
    """Fit k-means, initialised from the four quadrants around the feature medians.

    This initialisation needs no random seed. No iteration increases the clustering cost, so the result is
    never worse than the quadrant split.
    """
    stddevs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        for name in FEATURE_COLUMNS
    )
    num_customers, *stddevs = profiles.agg(F.count("*"), *stddevs).first()
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    if not num_customers:
        return Segmentation(scales, [[0.0] * len(FEATURE_COLUMNS)])

    medians = exact_median(
        profiles.unpivot([], list(FEATURE_COLUMNS), "measure", "value"),
        ["measure"],
        "value",
    )
    medians = dict(medians.select("measure", "median").collect())
    label = sum(
        (F.col(name) > medians[name]).cast("int") * 2**index
        for index, name in enumerate(FEATURE_COLUMNS)
    )
    means, _ = _recompute_centroids(profiles, label, label)
    centroids = None
    while True:
        next_centroids = _reseed_empty_clusters(profiles, means, scales)
        next_label = _nearest_centroid(next_centroids, scales).label
        next_means, num_reassigned = _recompute_centroids(profiles, next_label, label)
        if (
            centroids
            and num_reassigned <= _CONVERGENCE_THRESHOLD * num_customers
            and len(means) == len(next_centroids)
        ):
            labels_by_spread = sorted(means, key=lambda cluster: means[cluster][::-1])
            return Segmentation(
                scales, [centroids[cluster] for cluster in labels_by_spread]
            )
        centroids, label, means = next_centroids, next_label, next_means


def customer_risk_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit and save the segmentation model, then assign each customer to a segment."""
    model_path = model_path or new_model_path(spark, "segments")
    profiles = build_score_profiles(readings(Dataset(spark, data_dir).risk_events))
    fit_segmentation(profiles).save(spark, model_path)
    return profiles.withColumn(
        "segment", Segmentation.load(spark, model_path).segment()
    )
