"""Automatic albums from k-means clustering of image label sets."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lensmood.models.features import build_term_hasher


def fit_albums(
    label_sets: DataFrame, n_albums: int = 16, seed: int = 0
) -> PipelineModel:
    """Fit a model that adds `cluster_id` to rows with a `labels` array. Requires at least one row."""
    hasher = build_term_hasher(label_sets, "labels", binary=True)
    kmeans = KMeans(k=n_albums, maxIter=12, seed=seed, predictionCol="cluster_id")
    return Pipeline(stages=[hasher, kmeans]).fit(label_sets)


def derive_album_names(clustered_images: DataFrame) -> DataFrame:
    """Return each cluster's most frequent label as its `album_name`, breaking ties lexicographically."""
    return (
        clustered_images.selectExpr("cluster_id", "explode(labels) AS label")
        .groupBy("cluster_id", "label")
        .count()
        .groupBy("cluster_id")
        .agg(expr("min_by(label, struct(-count, label)) AS album_name"))
    )
