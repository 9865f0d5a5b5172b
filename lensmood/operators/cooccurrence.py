"""Label co-occurrence analysis: pair metrics, clusters and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from lensmood.operators.candidates import (
    filter_confident_candidates,
    image_labels,
    collect_label_sets,
    top_labels,
)
from lensmood.operators.graphs import connected_components
from lensmood.operators.partitioning import packed
from lensmood.workspace import materialize, materialize_and_count

MIN_IMAGES = 3
TILE_SIZE = 32


def count_label_pairs(
    labels: DataFrame, min_images: int = MIN_IMAGES, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the label pairs (`label_a` < `label_b`) that co-occur in at least `min_images` images.

    Takes one row per image and label, and returns `n_both`, `n_a`, `n_b` and the total image count,
    `n_all`. The counts are exact. Skew from images with very many labels is limited in three ways:

    - Labels too rare to form a frequent pair are pruned before each image's labels are collected.
    - The `min_images` - 1 images with the most labels cannot make a pair frequent on their own. They are
      excluded from pair generation and only add to the counts of pairs found in other images.
    - Every other image's pair matrix is split into tiles of `tile_size` labels per side. Identical tiles
      are aggregated and hash-partitioned, which spreads a large image's work across tasks.
    """
    labels_with_counts = labels.join(
        labels.groupBy(packed("label_name")).count().select("key.*", "count"),
        "label_name",
    )
    pruned_labels = labels_with_counts.withColumn(
        "label_name", when(col("count") >= min_images, col("label_name"))
    )
    label_sets, n_all = materialize_and_count(
        collect_label_sets(pruned_labels).select(
            monotonically_increasing_id().alias("id"), "labels"
        )
    )
    largest_set_ids = [
        row["id"]
        for row in label_sets.orderBy(size("labels").desc(), "id")
        .select("id")
        .take(min_images - 1)
    ]
    is_largest_set = col("id").isin(largest_set_ids)
    label_stats = (
        label_sets.selectExpr("id", "explode(labels) AS label")
        .groupBy("label")
        .agg(count("*"), collect_list(when(is_largest_set, col("id"))))
    )
    return (
        _count_by_tiles(label_sets.filter(~is_largest_set), tile_size)
        .join(label_stats.toDF("label_a", "n_a", "widest_a"), "label_a")
        .join(label_stats.toDF("label_b", "n_b", "widest_b"), "label_b")
        .withColumn(
            "n_both", expr("n_both + size(array_intersect(widest_a, widest_b))")
        )
        .filter(col("n_both") >= min_images)
        .select("label_a", "label_b", "n_both", "n_a", "n_b", lit(n_all).alias("n_all"))
    )


def _count_by_tiles(label_sets: DataFrame, tile_size: int) -> DataFrame:
    """Compute the upper triangle of the co-occurrence matrix, with partial aggregation before the shuffle."""
    return (
        label_sets.filter("size(labels) > 1")
        .selectExpr(
            "labels", f"explode(sequence(1, size(labels), {tile_size})) AS row_start"
        )
        .selectExpr(
            "*",
            f"explode(sequence(row_start, size(labels), {tile_size})) AS column_start",
        )
        .selectExpr(
            f"slice(labels, row_start, {tile_size}) AS side_a",
            f"slice(labels, column_start, {tile_size}) AS side_b",
        )
        .groupBy("side_a", "side_b")
        .count()
        .selectExpr("explode(side_a) AS label_a", "side_b", "count")
        .selectExpr("label_a", "explode(side_b) AS label_b", "count")
        .filter("label_a < label_b")
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("n_both"))
    )


def compute_pair_metrics(
    candidates: DataFrame, min_images: int = MIN_IMAGES
) -> DataFrame:
    """Compute the `lift` and `jaccard` similarity of co-occurring label pairs."""
    return count_label_pairs(image_labels(candidates), min_images).selectExpr(
        "* EXCEPT (n_all)",
        "double(n_both) * n_all / (double(n_a) * n_b) AS lift",
        "n_both / (n_a + n_b - n_both) AS jaccard",
    )


def cluster_labels(
    candidates: DataFrame, min_images: int = MIN_IMAGES, min_jaccard: float = 0.2
) -> DataFrame:
    """Cluster labels into connected components of pairs meeting `min_jaccard`, each named after its smallest label."""
    similar_pairs = compute_pair_metrics(candidates, min_images).filter(
        col("jaccard") >= min_jaccard
    )
    edges = materialize(similar_pairs.selectExpr("label_a AS a", "label_b AS b"))
    cluster_members = (
        filter_confident_candidates(candidates)
        .selectExpr("label_name", "0 AS link")
        .unionByName(
            edges.selectExpr("explode(array(a, b)) AS label_name", "1 AS link")
        )
        .groupBy("label_name")
        .agg(expr("int(sum(link)) AS n_links"))
        .join(
            connected_components(edges).withColumnRenamed("node", "label_name"),
            "label_name",
            "left",
        )
        .withColumn("group_name", coalesce("component", "label_name"))
    )
    cluster_sizes = cluster_members.groupBy("group_name").agg(
        expr("int(count(*)) AS group_size")
    )
    return cluster_members.join(cluster_sizes, "group_name").select(
        "label_name", "group_name", "group_size", "n_links"
    )


def find_frequent_label_sets(
    candidates: DataFrame, min_images: int = MIN_IMAGES, min_support: float = 0.01
) -> DataFrame:
    """Find the itemsets of two or more top labels that meet both `min_images` and `min_support`."""
    label_sets, n_images = materialize_and_count(
        collect_label_sets(top_labels(candidates)).select("labels")
    )
    min_count = max(min_images, math.ceil(Fraction(str(min_support)) * n_images))
    if min_count > n_images:
        itemsets = label_sets.selectExpr("labels AS items", "0L AS freq").limit(0)
    else:
        # FPGrowth rounds minSupport up to a count; subtract 0.5 so floating-point error cannot raise that count.
        itemsets = (
            FPGrowth(itemsCol="labels", minSupport=(min_count - 0.5) / n_images)
            .fit(label_sets)
            .freqItemsets
        )
    return itemsets.filter("size(items) >= 2").selectExpr(
        "sort_array(items) AS labels",
        "size(items) AS set_size",
        "freq AS n_images",
        f"freq / {n_images} AS support",
    )
