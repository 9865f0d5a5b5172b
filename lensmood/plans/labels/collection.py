"""Queries for label statistics, search, similarity and clustering over an image collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lensmood.jobs.labelling import build_search_index
from lensmood.jobs.training import build_albums
from lensmood.operators import (
    cooccurrence,
    label_stats,
    similarity,
    suggestions,
    taxonomy,
)
from lensmood.sources.tables import Tables
from lensmood.workspace import new_folder


def label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's image count, confidence statistics and how often it ranks first."""
    return label_stats.compute_label_frequencies(
        Tables(spark, data_dir)["label_candidates"]
    )


def label_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled images by bucket and category, with subtotals that count each image once."""
    tables = Tables(spark, data_dir)
    return taxonomy.compute_category_totals(
        tables["label_candidates"], tables["label_taxonomy"]
    )


def label_ancestor_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each image's labels with all their taxonomy ancestors."""
    tables = Tables(spark, data_dir)
    return taxonomy.with_ancestors(tables["label_candidates"], tables["label_taxonomy"])


def label_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index from label names and aliases to their top 20 images."""
    tables = Tables(spark, data_dir)
    store = build_search_index(
        tables["label_candidates"],
        tables["label_taxonomy"],
        new_folder(spark, "search"),
    )
    return store.read("index")


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring label pairs and their lift."""
    return cooccurrence.compute_pair_metrics(
        Tables(spark, data_dir)["label_candidates"]
    )


def label_theme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group labels into themes: the connected components of strongly co-occurring labels."""
    return cooccurrence.cluster_labels(Tables(spark, data_dir)["label_candidates"])


def frequent_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent label sets of any size that occur in at least 1% of images."""
    return cooccurrence.find_frequent_label_sets(
        Tables(spark, data_dir)["label_candidates"]
    )


def missing_label_suggestions(
    spark: SparkSession, data_dir: str, model_version: str = "v1"
) -> DataFrame:
    """Suggest three labels per image that a model version likely missed, using only that version's output."""
    candidates = Tables(spark, data_dir)["label_candidates"]
    return suggestions.suggest_labels(
        candidates.filter(col("model_version") == model_version)
    )


def similar_images_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five images with similar labels for each image."""
    return similarity.find_similar_images(Tables(spark, data_dir)["label_candidates"])


def image_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labelled images into 16 albums, each named after its most frequent label."""
    return build_albums(
        Tables(spark, data_dir)["label_candidates"], new_folder(spark, "albums")
    ).read("members")
