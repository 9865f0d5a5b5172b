"""Derive each image's labels from raw model scores, given as one row per label candidate.

An image has a label if any candidate with that exact name meets the confidence threshold, and the
label takes the highest such confidence. Candidates are deduplicated before an image's rows are
collected, so an image never has more rows than there are distinct label names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    sort_array,
    when,
)

from lensmood.functions.labels import (
    MAX_LABELS,
    MIN_CONFIDENCE,
    is_confident,
    select_top_labels,
    round_confidences,
)
from lensmood.operators import IMAGE_KEY
from lensmood.operators.ranking import top_k_per_group

VERSIONED_IMAGE_KEY = [*IMAGE_KEY, "model_version"]


def meets_confidence(min_confidence: float = MIN_CONFIDENCE) -> Column:
    """Return a predicate for candidates that have a label name and meet `min_confidence`."""
    return is_confident(col("label_name"), col("confidence"), min_confidence)


def filter_confident_candidates(
    candidates: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep named candidates whose unrounded confidence is between `min_confidence` and 100."""
    return candidates.filter(meets_confidence(min_confidence))


def image_labels(
    candidates: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    group_cols: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Return one row per image and confident label, with its maximum `confidence`."""
    confident_candidates = filter_confident_candidates(candidates, min_confidence)
    return confident_candidates.groupBy(*group_cols, "label_name").agg(
        F.max("confidence").alias("confidence")
    )


def image_labels_with_unlabelled(
    candidates: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    group_cols: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Return the rows of `image_labels`, plus one null-label row per image that has rejected candidates.

    The extra row preserves unlabelled images without a second scan and an outer join.
    """
    meets_threshold = meets_confidence(min_confidence)
    return candidates.groupBy(
        *group_cols, when(meets_threshold, col("label_name")).alias("label_name")
    ).agg(F.max(when(meets_threshold, col("confidence"))).alias("confidence"))


def top_labels(
    candidates: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_labels: int = MAX_LABELS,
    group_cols: Sequence[str] = IMAGE_KEY,
) -> DataFrame:
    """Return each image's top `max_labels` labels with a `label_rank` by unrounded confidence, then name."""
    labels = image_labels(candidates, min_confidence, group_cols)
    return top_k_per_group(
        labels, group_cols, [desc("confidence"), "label_name"], max_labels, "label_rank"
    )


def collect_label_sets(labels: DataFrame) -> DataFrame:
    """Collect one row per image and label into one row per image, with the sorted names in `labels`."""
    return labels.groupBy(*IMAGE_KEY).agg(
        sort_array(collect_list("label_name")).alias("labels")
    )


def nest_labels(
    candidates: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return one row per `image` with `analyzed_at` and its top `labels` (possibly empty), confidences rounded."""
    latest_scored_at = candidates.groupBy(*IMAGE_KEY).agg(
        F.max("scored_at").alias("scored_at")
    )
    return (
        top_labels(candidates, min_confidence, max_labels)
        .unionByName(latest_scored_at, allowMissingColumns=True)
        .groupBy("bucket_name", col("object_key").alias("image"))
        .agg(
            expr("max(scored_at) AS analyzed_at"),
            expr("collect_list(struct(label_name AS name, confidence)) AS labels"),
        )
        .withColumn(
            "labels",
            round_confidences(select_top_labels("labels", min_confidence, max_labels)),
        )
    )


def flatten_labels(results: DataFrame) -> DataFrame:
    """Flatten nested results to one row per image and label. Unlabelled images are dropped."""
    return results.select(
        "bucket_name", "image", inline("labels").alias("label", "confidence")
    )


def explode_ranked_labels(results: DataFrame) -> DataFrame:
    """Explode nested results to one row per label with its `label_rank`. Unlabelled images get one row of rank 0."""
    return results.selectExpr(
        "*", "posexplode_outer(labels) AS (index, label)"
    ).selectExpr(
        "bucket_name",
        "image",
        "coalesce(index + 1, 0) AS label_rank",
        "label.name AS label_name",
        "label.confidence",
        "analyzed_at",
    )
