"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_frame

SEGMENT_MODEL_TABLE = "models.user_segments"

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)


def _log_scale_features() -> list[Column]:
    """Log-transform the RFM features so that a few outlier accounts don't form their own cluster."""
    return [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "total_orders", "lifetime_value")
    ]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    feature_stats = zip(_log_scale_features(), means, stddevs)
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in feature_stats
    ]


def fit_segment_model(
    rfm_df: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Fit k-means on the materialized output of ``compute_rfm_metrics``.

    Return one row per segment with its centroid and the scaling parameters, ordered by ascending customer value.
    """
    user_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, _log_scale_features())),
        F.array(*map(F.stddev_pop, _log_scale_features())),
    ).first()
    # Fall back to a single segment if all features have zero variance, since k-means would fail.
    centroids = [[0.0] * len(means)] if user_count else []
    if any(stddevs):
        scaled_features = _standardise_features(means, stddevs)
        features_df = rfm_df.select(
            array_to_vector(F.array(*scaled_features)).alias("features"),
            scaled_features[-1].alias("value"),
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(
            features_df
        )
        cluster_values = (
            model.transform(features_df)
            .groupBy("prediction")
            .agg(F.avg("value"))
            .collect()
        )
        centroids = [
            model.clusterCenters()[cluster_id].tolist()
            for cluster_id, _ in sorted(cluster_values, key=lambda row: row[1])
        ]
    rows = [
        (segment, centroid, means, stddevs)
        for segment, centroid in enumerate(centroids, start=1)
    ]
    return literal_frame(rfm_df.sparkSession, rows, _MODEL_SCHEMA)


def assign_segments(rfm_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``learned_segment``, the segment with the nearest centroid. Also works for users not seen in training."""
    distances = []
    for segment, centroid, means, stddevs in model_df.collect():
        deltas = [
            feature - coordinate
            for feature, coordinate in zip(
                _standardise_features(means, stddevs), centroid
            )
        ]
        distances.append(
            F.struct(
                sum(delta * delta for delta in deltas).alias("distance"),
                F.lit(segment).alias("segment"),
            )
        )
    nearest_segment = (
        F.array_min(F.array(*distances))["segment"]
        if distances
        else F.lit(None).cast("int")
    )
    return rfm_df.withColumn("learned_segment", nearest_segment)
