"""Nearest-neighbour search by Jaccard similarity of label sets. Avoids all-pairs comparison, even within large groups."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from lensmood.functions.labels import MAX_LABELS
from lensmood.operators import IMAGE_KEY
from lensmood.operators.candidates import collect_label_sets, top_labels
from lensmood.operators.partitioning import broadcast_if_small, get_task_count
from lensmood.operators.ranking import top_k_per_group
from lensmood.workspace import materialize_and_count

IMAGES_PER_TASK = 20_000
SORT_ORDERS_PER_DOUBLING = 3


def find_similar_images(
    candidates: DataFrame,
    per_image: int = 5,
    min_similarity: float = 0.4,
    exact: bool = False,
) -> DataFrame:
    """Find up to `per_image` nearest neighbours of each image by Jaccard similarity of top labels. Ties are broken arbitrarily.

    Similarity values are always exact, but the default search is approximate and misses about 1% of neighbours.
    Setting `exact` finds them all and shuffles about ten times as many rows.
    """
    label_sets = collect_label_sets(top_labels(candidates)).withColumn(
        "id", monotonically_increasing_id()
    )
    label_sets, n_images = materialize_and_count(label_sets)
    n_partitions = max(
        get_task_count(label_sets.sparkSession), n_images // IMAGES_PER_TASK
    )
    if exact:
        scored_pairs = _match_by_subsets(
            label_sets.repartition(n_partitions, "id"), per_image, min_similarity
        )
    else:
        n_sort_orders = math.ceil(SORT_ORDERS_PER_DOUBLING * math.log2(n_images + 2))
        scored_pairs = _match_by_minhash(
            label_sets, per_image, min_similarity, n_sort_orders, n_partitions
        )
    match_lookup = label_sets.selectExpr(
        "id AS match_id", "bucket_name AS match_bucket", "object_key AS match_key"
    )
    return (
        top_k_per_group(
            scored_pairs,
            ["id"],
            [desc("similarity"), "match_id"],
            per_image,
            "match_rank",
        )
        .join(label_sets, "id")
        .join(match_lookup, "match_id")
        .select(*IMAGE_KEY, "match_rank", "match_bucket", "match_key", "similarity")
    )


def _match_by_minhash(
    label_sets: DataFrame,
    max_offset: int,
    min_similarity: float,
    n_sort_orders: int,
    n_partitions: int,
) -> DataFrame:
    """Sort images by their smallest label hashes under several seeds, and score pairs up to `max_offset` rows apart.

    This is MinHash LSH banding with a band length that adapts to each neighbourhood, and with no oversized buckets.
    """

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            sizes = batch["hashes"].value_lengths().to_numpy()
            is_label = np.arange(MAX_LABELS) < sizes[:, None]
            hashes = np.zeros(is_label.shape, np.int64)
            hashes[is_label] = batch["hashes"].flatten().to_numpy()
            for offset in range(1, max_offset + 1):
                n_shared = (
                    (hashes[offset:, :, None] == hashes[:-offset, None, :]).any(axis=2)
                    & is_label[offset:]
                ).sum(axis=1)
                similarity = n_shared / (sizes[offset:] + sizes[:-offset] - n_shared)
                match_idx = np.flatnonzero(
                    (n_shared > 0) & (similarity >= min_similarity)
                )
                for left, right in (
                    (match_idx, match_idx + offset),
                    (match_idx + offset, match_idx),
                ):
                    yield pa.record_batch(
                        {
                            "id": ids[left],
                            "match_id": ids[right],
                            "similarity": similarity[match_idx],
                        }
                    )

    signatures = label_sets.selectExpr(
        "id", "labels", f"explode(sequence(1, {n_sort_orders})) AS seed"
    ).selectExpr(
        "seed",
        "sort_array(transform(labels, label -> xxhash64(seed, label))) AS hashes",
        "id",
    )
    sorted_signatures = signatures.repartitionByRange(
        n_partitions, *signatures.columns
    ).sortWithinPartitions(signatures.columns)
    return sorted_signatures.mapInArrow(
        score_pairs, "id bigint, match_id bigint, similarity double"
    ).distinct()


def _match_by_subsets(
    label_sets: DataFrame, per_image: int, min_similarity: float
) -> DataFrame:
    """Index the images with the fewest labels for each label subset, then join every image's subsets to that index.

    Two images whose labels intersect in exactly S have similarity |S| / (|A| + |B| - |S|). Among the images that
    contain S, those with the fewest labels are therefore the best matches for any image. An image with ten
    labels has 848 subsets large enough to meet the default threshold.
    """
    subsets = _hash_label_subsets(label_sets, min_similarity)
    # Keep one extra image per subset to allow for self-matches. Most subsets occur in only one image.
    subset_index = (
        top_k_per_group(
            subsets.drop("shared"), ["subset"], ["size", "id"], per_image + 1, "place"
        )
        .groupBy("subset")
        .agg(
            expr("collect_list(struct(id AS match_id, size AS match_size)) AS partners")
        )
        .filter("size(partners) > 1")
    )
    return (
        subsets.join(broadcast_if_small(subset_index), "subset")
        .selectExpr("id", "size", "shared", "inline(partners)")
        .withColumn("similarity", expr("shared / (size + match_size - shared)"))
        .filter(expr("id <> match_id") & (col("similarity") >= min_similarity))
        .groupBy("id", "match_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def _hash_label_subsets(label_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Enumerate each image's label subsets large enough to match, encoded as the XOR of their labels' 64-bit hashes."""
    positions = range(MAX_LABELS)
    subset_hash_sql = " ^ ".join(
        f"(hash_{i} & -bigint(shiftright(mask, {i}) & 1))" for i in positions
    )
    return (
        label_sets.selectExpr(
            "id",
            "size(labels) AS size",
            *(f"xxhash64(get(labels, {i})) AS hash_{i}" for i in positions),
        )
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size) - 1)) AS mask")
        .filter(expr("bit_count(mask) / size") >= min_similarity)
        .selectExpr(
            "id", "size", "bit_count(mask) AS shared", f"{subset_hash_sql} AS subset"
        )
    )
